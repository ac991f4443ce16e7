"""Tests for suffix-array and substring deduplication against brute-force reference implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsefold.llm import passages, queries, queries_sql, units
from pulsefold.llm.anchoring import AnchorScheme
from pulsefold.llm.substring_dedup import remove_repeated_passages
from pulsefold.llm.suffix_dedup import remove_earlier_strings, sort_suffixes
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = ("spans", "found_id", "tags", "a.b")


def build_coverage_mask(n: int, starts: list[int], window: int) -> list[bool]:
    mask = [False] * n
    for start in starts:
        mask[start : start + window] = [True] * window
    return mask


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def expected_byte_dedup(rows, window):
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank = {}
    for _, rank, data in sorted(texts, key=lambda row: row[1]):
        for i in range(len(data) - window + 1):
            min_rank.setdefault(data[i : i + window], rank)
    for doc_id, rank, data in texts:
        starts = [
            i
            for i in range(len(data) - window + 1)
            if min_rank[data[i : i + window]] < rank
        ]
        mask = build_coverage_mask(len(data), starts, window)
        yield doc_id, len(data), sum(mask), mask_to_spans(mask), bytes(
            b for b, drop in zip(data, mask) if not drop
        )


def expected_word_dedup(rows, window):
    texts = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    counts = Counter(
        words[i : i + window]
        for _, words in texts
        for i in range(len(words) - window + 1)
    )
    for doc_id, words in texts:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if counts[words[i : i + window]] > 1
        ]
        mask = build_coverage_mask(len(words), starts, window)
        yield doc_id, len(words), sum(mask), mask_to_spans(mask), [
            w for w, drop in zip(words, mask) if not drop
        ]


def byte_results(result):
    return sort_rows(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            list(map(tuple, r.spans)),
            bytes(r.kept_bytes),
        )
        for r in result
    )


def word_results(result):
    return sort_rows(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            list(map(tuple, r.spans)),
            (r.kept_text or "").encode().split(),
        )
        for r in result
    )


def make_edge_case_corpus() -> list[tuple]:
    shared_text = generate_text(1, 80)
    long_text = generate_text(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(10 + i, 30)} {shared_text}\n{generate_text(40 + i, 30)}"
            for i in range(12)
        ),
        shared_text.replace(" ", "\t \n"),
        long_text,
        long_text[100_000:100_900],
        f"{generate_text(3, 50)} between {generate_text(3, 50)}",
        "again " * 90,
        "a" * 300,
        # Matches at and just below each length threshold, plus one that only exists across a document boundary.
        *(
            f"<{i}> {' '.join(generate_text(n, n).split())} [{i}]"
            for n in (34, 35)
            for i in range(2)
        ),
        *(
            f"{i}{random.Random(n).randbytes(n).hex()[:n]}{i}"
            for n in (49, 50)
            for i in range(2)
        ),
        generate_text(4, 12)[:30],
        generate_text(4, 12)[30:60],
        generate_text(4, 12),
    ]
    duplicate = (500, generate_text(5, 60))
    return [
        *with_ids(texts, -3),
        duplicate,
        duplicate,
        (500, generate_text(6, 60)),
        (None, generate_text(6, 45)),
        (None, generate_text(7, 45)),
    ]


def make_repetitive_corpus() -> list[tuple]:
    rng = random.Random(0)
    return with_ids(
        " ".join(rng.choices(["a", "bb", "é"], k=rng.randrange(40))) for _ in range(60)
    )


def test_suffix_dedup_handles_edge_cases(spark):
    rows = make_edge_case_corpus()
    result = remove_earlier_strings(
        with_conflicting_columns(documents(spark, rows), CONFLICTING_COLUMNS)
    ).collect()
    assert byte_results(result) == sort_rows(expected_byte_dedup(rows, 50))
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS[1:]} == {
        "theirs"
    }


def test_substring_dedup_handles_edge_cases(spark):
    rows = make_edge_case_corpus()
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), CONFLICTING_COLUMNS)
    ).collect()
    assert word_results(result) == sort_rows(expected_word_dedup(rows, 35))
    assert all(row.kept_text == row.text for row in result if row.n_removed == 0)


@pytest.mark.parametrize("group_size", [2, 2048])
def test_splitting_skewed_anchors_preserves_results(spark, group_size):
    rows = make_repetitive_corpus()
    docs = documents(spark, rows)
    by_bytes = remove_earlier_strings(docs, 19, group_size).collect()
    assert byte_results(by_bytes) == sort_rows(expected_byte_dedup(rows, 19))
    by_words = remove_repeated_passages(docs, 8, 2, group_size).collect()
    assert word_results(by_words) == sort_rows(expected_word_dedup(rows, 8))
    assert (
        0.2
        < sum(row.n_removed for row in by_words) / sum(row.n_words for row in by_words)
        < 0.8
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_earlier_strings(documents(spark, [])).collect() == []
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_queries_match_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, queries_sql.SUFFIX_DEDUP_SQL)
    assert_same_rows(queries.suffix_array_dedup(spark, small_dir), expected)
    assert_same_rows(
        queries.substring_dedup(spark, small_dir),
        run_sql(small_dir, queries_sql.SUBSTRING_DEDUP_SQL),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("a\x00", max_size=60), min_size=1, max_size=5), st.integers(1, 30)
)
def test_suffixes_are_sorted_and_bucketed_by_prefix(texts, depth):
    data = "".join(texts).encode()
    suffix_lengths = np.array(
        [len(text) - i for text in texts for i in range(len(text))], np.int64
    )
    suffixes, pointers = sort_suffixes(
        np.frombuffer(data, np.uint8), suffix_lengths, depth
    )
    starts = [start for start in suffixes if suffix_lengths[start] >= depth]
    prefixes = [data[start : start + depth] for start in starts]
    assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(prefixes)
    assert (
        len(set(prefixes))
        == len(set(pointers[starts]))
        == len(set(zip(prefixes, pointers[starts], strict=True)))
    )


@pytest.mark.parametrize("kind", [units.Bytes, units.Words])
def test_each_window_has_one_content_defined_anchor(kind, monkeypatch):
    monkeypatch.setattr(units, "WINDOWS_PER_STEP", 37)
    sequence = kind(
        pa.array([text for _, text in make_repetitive_corpus()] + EDGE_CASE_TEXTS)
    )
    anchor_by_content, seen = {}, []
    for anchor, _, position, first_start, n_windows in zip(
        *units.winnow(sequence, 6, 2), strict=True
    ):
        for start in range(first_start, first_start + n_windows):
            content = sequence.extract(np.array([start]), np.array([6]))[0].as_py()
            assert anchor_by_content.setdefault(
                content, (anchor, position - start)
            ) == (anchor, position - start)
            seen.append(start)
    assert seen == [
        i
        for low, high in zip(sequence.bounds, sequence.bounds[1:])
        for i in range(low, high - 5)
    ]


def test_skewed_passage_splits_into_two_rows_not_one_per_window(spark):
    # Synthetic passages with 27 windows each.
    literals = (
        "7L AS anchor",
        "0 AS least_place",
        "26 AS seed_at",
        "27 AS n_windows",
        "1L AS copies",
    )
    skewed_df = spark.range(10).selectExpr(
        *literals, "id AS first_id", "binary(repeat(string(id), 76)) AS passage"
    )
    splits = passages._split_skewed_passages(
        skewed_df, AnchorScheme(units.Bytes, 50, 24, within_text=False), 16
    ).collect()
    assert len(splits) == 20 and sum(row.n_windows for row in splits) == 270
