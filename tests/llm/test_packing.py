"""Tests for tokenisation against the reference tokenizer and for sequence packing invariants."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pulsefold.execution import create_local_df
from pulsefold.llm import queries, tokenizing
from pulsefold.llm.packing import assemble_sequences, pack_pieces
from pulsefold.llm.packing_plan import (
    enumerate_exact_packings,
    non_negative_least_squares,
    plan_windows,
)
from pulsefold.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    sort_rows,
    generate_text,
)


def expected_chunks(rows, window, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), ids[start : start + window].tobytes()


def check_contiguous_sequences(chunks, window) -> dict[int, list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert (
            offsets == [chunk.offset for chunk in sequence_chunks]
            and total_length <= window
        )
    return sequences


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("as't1 .,\n\t\x0b\x1c\x85  　é字🙂", min_size=1, max_size=20))
def test_segment_boundaries_align_with_pre_tokenizer_splits(text):
    splitter = ByteLevel(add_prefix_space=False)
    data = text.encode()
    bounds = [
        0,
        *(
            np.flatnonzero(
                tokenizing._find_byte_level_boundaries(np.frombuffer(data, np.uint8))
            )
            + 1
        ),
        len(data),
    ]
    actual = [
        word
        for low, high in pairwise(bounds)
        for word, _ in splitter.pre_tokenize_str(data[low:high].decode())
    ]
    assert actual == [word for word, _ in splitter.pre_tokenize_str(text)]


def test_enumerates_all_exact_packings_up_to_max_depth():
    expected = (
        c
        for n in (1, 2, 3)
        for c in combinations_with_replacement(range(12, 0, -1), n)
        if sum(c) == 12
    )
    assert sorted(enumerate_exact_packings(12, 3)) == sorted(expected)


@pytest.mark.parametrize("shape", [(30, 8), (8, 30)])
def test_non_negative_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(1)
    matrix = rng.random(shape)
    target = rng.normal(1, 2, shape[0])
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() == 0
        and neg_gradient.max() < 1e-7
        and np.abs(neg_gradient[solution > 0]).max() < 1e-7
    )


def test_plan_finds_exact_packing_missed_by_greedy_largest_first():
    plan = plan_windows({51: 600, 27: 600, 26: 600, 23: 1200, 50: 600}, 100, 3)
    assert sorted((sorted(pattern.elements()), n) for pattern, n in plan) == [
        ([23, 26, 51], 600),
        ([23, 27, 50], 600),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 9) | st.integers(1, 10**11)))
def test_plan_assigns_each_chunk_exactly_once(histogram):
    assigned = Counter()
    for pattern, repeats in plan_windows(histogram, 32, 3):
        assert sum(pattern.elements()) <= 32 and repeats > 0
        assigned.update({size: count * repeats for size, count in pattern.items()})
    assert assigned == histogram


def test_query_packs_all_tokens_with_low_padding(spark, medium_dir):
    chunks = queries.sequence_packing(spark, medium_dir).collect()
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = (
        (*chunk[:3], len(chunk[3]) // 4, zlib.crc32(chunk[3]))
        for chunk in expected_chunks(rows, 2048)
    )
    assert sort_rows(
        (c.doc_id, c.start, c.doc_tokens, c.length, c.ids_crc32) for c in chunks
    ) == sort_rows(expected)
    assert sum(chunk.length for chunk in chunks) > 0.99 * 2048 * len(
        check_contiguous_sequences(chunks, 2048)
    )


def test_packs_and_assembles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>",
        generate_text(1, 9000),
        " a" * 63,
        " a" * 64,
        *["tie"] * 40,
    ]
    rows = [*with_ids(texts), (3, "one"), (None, "no id")]
    docs = documents(spark, rows).withColumn("length", lit("theirs"))
    chunks = tokenizing.tokenize_to_pieces(
        docs, queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER), 64
    )
    packed = pack_pieces(
        chunks.withColumns({"offset": lit("theirs"), "size": lit(5), "rank": lit(6)}),
        64,
        2,
    )
    actual = packed.collect()
    assert sort_rows(
        (c.doc_id, c.start, c.doc_tokens, bytes(c.ids)) for c in actual
    ) == sort_rows(expected_chunks(rows, 64))
    assert {(chunk.size, chunk.rank) for chunk in actual} == {(5, 6)}

    sequences = check_contiguous_sequences(actual, 64)
    for row in assemble_sequences(packed, 64, pad_id=7).collect():
        ids = np.frombuffer(
            b"".join(chunk.ids for chunk in sequences.pop(row.sequence_id)), "<u4"
        ).tolist()
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + [7] * (
            0 if len(ids).bit_count() == 1 else 64 - len(ids)
        )
    assert not sequences


def test_other_tokenizer_types_encode_unsegmented_text(spark):
    rows = with_ids([*EDGE_CASE_TEXTS, generate_text(1, 200)])
    tokenizer_name = "word_bpe_49k.json"
    actual = tokenizing.tokenize_to_pieces(
        documents(spark, rows), queries.resolve_tokenizer_path(tokenizer_name), 64
    ).collect()
    expected = expected_chunks(rows, 64, tokenizer_name)
    assert sort_rows(
        (c.doc_id, c.start, c.doc_tokens, bytes(c.ids)) for c in actual
    ) == sort_rows(expected)


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert queries.packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length from 1 to 2048"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, 2049)], "doc_id long, start long, length long"
            )
        )
