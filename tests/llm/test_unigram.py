"""Test unigram encoding against exhaustive search and SentencePiece, and check encode/decode round trips."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from pulsefold.execution import create_local_df
from pulsefold.llm import queries
from pulsefold.llm.double_array import DoubleArray
from pulsefold.llm.segments import SegmentEncoder
from pulsefold.llm.unigram import (
    Vocabulary,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    sort_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("ab\x00ÿ", min_size=1, max_size=4)),
    st.text("abc\x00ÿ", max_size=30),
)
def test_trie_finds_every_occurrence(keys, text):
    entries = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    actual = DoubleArray.build(entries).occurrences(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    expected = [
        (i, i + len(key), key_id)
        for key, key_id in entries.items()
        for i in range(len(data))
        if data.startswith(key, i)
    ]
    assert sorted(zip(*actual, strict=True)) == sorted(expected)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("aé▁", min_size=1, max_size=3), st.integers(-9, -1), min_size=1
    ),
    st.text("aé z", max_size=9),
)
def test_encoder_finds_highest_scoring_segmentation(scores, text):
    def compute_best_score(suffix: str) -> float:
        candidate_scores = [
            score + compute_best_score(suffix[len(piece) :])
            for piece, score in scores.items()
            if suffix.startswith(piece)
        ]
        return (
            max(
                [
                    min(scores.values()) - 10 + compute_best_score(suffix[1:]),
                    *candidate_scores,
                ]
            )
            if suffix
            else 0
        )

    small_vocab = Vocabulary.of(dict(enumerate(scores.items(), 256)), range(256))
    ids = SegmentEncoder(small_vocab.may_cut, small_vocab.best_paths)(pa.array([text]))[
        0
    ].as_py()
    assert small_vocab.scores[ids].sum() == compute_best_score(text.replace(" ", "▁"))
    assert b"".join(small_vocab.spellings[i].as_py() for i in ids) == text.encode()


def test_ties_are_broken_by_longest_last_piece():
    small_vocab = Vocabulary.of({256: ("a", -1.0), 257: ("aa", -1.0)}, range(256))
    assert small_vocab.best_paths(pa.array(["aaa"])).to_pylist() == [[256, 257]]


def test_token_ids_match_sentencepiece_given_same_scores(vocabulary, monkeypatch):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(
        SentencePieceProcessor(
            queries.resolve_tokenizer_path(queries.PIECE_MODEL)
        ).serialized_model_proto()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores, strict=True):
        piece.score = score
    reference_tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    monkeypatch.setattr("pulsefold.llm.segments.MEMO_BYTES", 2000)
    encode = SegmentEncoder(vocabulary.may_cut, vocabulary.best_paths)
    for text in [
        *(generate_text(seed, 60) for seed in range(30)),
        "Hello, wörld!\n\t日本語 𓀀 12",
    ]:
        assert encode(pa.array([f" {text}"]))[0].as_py() == reference_tokenizer.encode(
            text
        )


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "<s> <0x41>",
        generate_text(1, 30_000),
        "z" * 20_000,
    ]
    docs_df = documents(
        spark, [*with_ids(texts), (3, "one"), (None, "no id")]
    ).withColumn("ids", lit("theirs"))
    rows = decode_ids(encode_texts(docs_df, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) + 2 and all(row.decoded == row.text for row in rows)
    assert {row.text: row.ids for row in rows if not row.text} == {None: None, "": []}
    assert sort_rows(encode_and_decode(docs_df, vocabulary).collect()) == sort_rows(
        rows
    )
    assert encode_texts(documents(spark, []), vocabulary).collect() == []


def test_decode_skips_special_and_invalid_ids_and_replaces_invalid_utf8(
    spark, vocabulary
):
    letter_id = int(vocabulary.byte_ids[ord("A")])
    invalid_byte_id = int(vocabulary.byte_ids[0xFF])
    ids_df = create_local_df(
        spark,
        [([1, letter_id, None, -5, 10**6, invalid_byte_id, 2],)],
        "ids array<int>",
    )
    assert decode_ids(ids_df, vocabulary).first().decoded == "A�"


def test_query_round_trips_every_document(spark, small_dir):
    rows = queries.sentencepiece_round_trip(spark, small_dir).collect()
    assert len(rows) == 200 and all(
        row.round_trip and row.n_tokens == len(row.ids) > 0 for row in rows
    )
