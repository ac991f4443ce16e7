"""Test the quality rules against a brute-force reference, and the classifier's gradient and held-out accuracy."""

import math
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from pulsefold.execution import create_local_df
from pulsefold.llm import queries
from pulsefold.llm.byte_network import CHUNK_BYTES, FILTER_BYTES, ByteNetwork, Chunks
from pulsefold.llm.quality_classifier import fit_quality_classifier, score_quality
from pulsefold.llm.quality_rules import (
    OUTPUT_COLUMNS,
    apply_quality_rules,
    fit_references,
)
from pulsefold.llm.tables import read_corpus_table
from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic low-quality texts: symbols after every word, all uppercase, and no common words.
LOW_QUALITY_TEXTS = [
    generate_text(90, 300).replace(" ", "### "),
    generate_text(91, 300).upper(),
    " ".join(
        word
        for word in generate_text(92, 600).split()
        if word not in COMMON_WORDS["en"]
    ),
]


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def class_counts(words):
    def classify_char(char):
        category = unicodedata.category(char)
        class_matches = [
            category in ("Ll", "Lo") or category[0] == "M",
            category == "Lu",
            category[0] == "N",
            char in ".,",
        ]
        return [*class_matches, char in "#*$%&|<>", True].index(True)

    counts = Counter(map(classify_char, "".join(words)))
    return [*(counts[class_id] for class_id in range(6)), len(words)]


def distance(counts, reference_counts):
    p, q = (
        np.array(histogram) / sum(histogram) for histogram in (counts, reference_counts)
    )
    return math.sqrt(
        sum(a * math.log2(2 * a / (a + b)) for a, b in [*zip(p, q), *zip(q, p)] if a)
        / 2
    )


@pytest.fixture(scope="module")
def references(spark):
    english_df = documents(spark, with_ids(generate_text(i, 400) for i in range(20)))
    german_df = documents(
        spark, with_ids((generate_text(i, 400, "de") for i in range(20)), 20), "de"
    )
    return fit_references(
        english_df.union(german_df).union(
            documents(spark, with_ids(EDGE_CASE_TEXTS, 40), None)
        ),
        n_common=8,
    )


def test_references_count_all_words_per_language(references):
    german, english = references
    words = [word for i in range(20) for word in split_words(generate_text(i, 400))]
    assert (german.language, sorted(german.common_words)) == (
        "de",
        sorted(COMMON_WORDS["de"]),
    )
    assert english.class_counts == class_counts(words) and sum(
        english.word_counts
    ) == len(words)
    assert english.word_counts[:-1] == [
        words.count(word) for word in english.common_words
    ]


def test_rules_match_brute_force(spark, references):
    clean_texts = [
        generate_text(50, 12),
        generate_text(51, 60),
        generate_text(52, 30_000),
        generate_text(53, 400, "de"),
    ]
    repetitive_texts = [
        "a b c d e x a b c d e",
        "go " * 6,
        "l1\nl1\n \n \nl1\r\nl2\nl1",
        f"{generate_text(54, 40)} p q r s t p q r s t",
    ]
    texts = [*clean_texts, *LOW_QUALITY_TEXTS, *repetitive_texts, *EDGE_CASE_TEXTS]
    docs_df = documents(
        spark,
        [*with_ids(texts), (0, clean_texts[0]), (None, clean_texts[1])],
        lang=None,
    )
    result_df = apply_quality_rules(
        docs_df.withColumn("KEPT", lit("theirs")), references
    )
    rows = result_df.collect()
    assert (
        result_df.columns == [*docs_df.columns, *OUTPUT_COLUMNS]
        and len(rows) == len(texts) + 2
    )
    for row in rows:
        assert tuple(row[name] for name in OUTPUT_COLUMNS[:6]) == base_counts(row.text)
        assert row.kept == (row.text in clean_texts or row.text == repetitive_texts[-1])
        assert (row.word_distance is None) == (row.n_words < 30)
        if row.word_distance is not None:
            (reference,) = (r for r in references if r.language == row.closest_language)
            words = split_words(row.text)
            common_word_counts = [words.count(word) for word in reference.common_words]
            assert row.word_distance == pytest.approx(
                distance(
                    [*common_word_counts, len(words) - sum(common_word_counts)],
                    reference.word_counts,
                )
            )
            assert row.character_distance == pytest.approx(
                distance(class_counts(words), reference.class_counts)
            )
    assert [row.closest_language for row in rows if row.text == clean_texts[3]] == [
        "de"
    ]
    assert not any(row.base_failed for row in rows if row.text in LOW_QUALITY_TEXTS)


def test_base_counts_handle_all_separators_and_heavy_repetition(spark):
    # The synthetic vocabulary is small so n-grams repeat. Its two non-ASCII whitespace characters are not separators.
    rng, vocabulary = np.random.default_rng(0), ["a", "é\u00a0B", "#\u0085"]
    separators = [" ", "  ", "\t", "\n", "\v", "\f", "\r\n"]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(vocabulary[:n_distinct])
            for _ in range(n_words)
        )
        for n_words in range(40)
        for n_distinct in (1, 2, 3)
    ]
    for row in apply_quality_rules(documents(spark, with_ids(texts)), []).collect():
        assert tuple(row[name] for name in OUTPUT_COLUMNS[:6]) == base_counts(row.text)


def test_rules_handle_empty_input_and_no_references(spark):
    assert fit_references(documents(spark, [])) == []
    assert apply_quality_rules(documents(spark, []), []).collect() == []
    result_df = apply_quality_rules(
        documents(spark, with_ids([LOW_QUALITY_TEXTS[0], "short"])), []
    ).select("doc_id", "kept")
    assert dict(result_df.collect()) == {0: True, 1: False}


def test_rules_avoid_python_udfs_and_keep_high_quality_documents(spark, medium_dir):
    result_df = queries.quality_rules(spark, medium_dir)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    labeled_df = result_df.where("NOT base_failed").join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.25


def test_chunks_cover_every_filter_window():
    lengths = [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 5000]
    chunks = Chunks.of(pa.array(["x" * length for length in lengths]))
    for length, start_index, end_index in zip(lengths, chunks.edges, chunks.edges[1:]):
        offsets = chunks.starts[start_index:end_index] - chunks.starts[start_index]
        assert (
            offsets[-1] == max(length - CHUNK_BYTES, 0)
            and (np.diff(offsets) <= CHUNK_BYTES - FILTER_BYTES).all()
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in ByteNetwork.untrained(rng))
    )
    texts = pa.array([generate_text(1, 150), "ab " * 300, "", "é"])
    labels = np.array([1, 0, 0, 1])

    def compute_loss(model):
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    scored_df = queries.quality_classifier(spark, medium_dir)
    rows = scored_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [row for row in rows if row.held_out]
    recalls = [
        np.mean([row.predicted == label for row in held_out if row.quality == label])
        for label in (0, 1)
    ]
    assert recalls[0] >= 0.75 and recalls[1] >= 0.97


def test_training_ignores_held_out_invalid_and_duplicate_labels(spark):
    rows = with_ids(
        [
            *(generate_text(i, 40) for i in range(20)),
            *LOW_QUALITY_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )
    labels = [(doc_id, int(doc_id < 20)) for doc_id, _ in rows]
    noisy_labels = [
        (i, quality ^ (zlib.crc32(str(i).encode()) % 5 == 0)) for i, quality in labels
    ]
    noisy_labels += [(None, 1), (1, None), (999, 0), *noisy_labels[:4]]
    baseline_model = fit_quality_classifier(
        documents(spark, rows),
        create_local_df(spark, labels, LABEL_SCHEMA),
        max_rows=15,
        n_steps=20,
    )
    docs_df = documents(spark, [*rows, *rows[:4], (None, "no id")])
    noisy_model = fit_quality_classifier(
        docs_df,
        create_local_df(spark, noisy_labels, LABEL_SCHEMA),
        max_rows=15,
        n_steps=20,
    )
    assert (
        all(map(np.array_equal, baseline_model, noisy_model))
        and baseline_model.output.any()
    )

    long_text = generate_text(1, 40_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + LOW_QUALITY_TEXTS[0]]
    scored_df = score_quality(
        documents(spark, with_ids(texts)).withColumn("score", lit("theirs")),
        baseline_model,
    )
    scores = {row.text: row.score for row in scored_df.collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] and scores[long_text] != scores[texts[-1]]


def test_classifier_handles_empty_input_and_no_labels(spark):
    network = fit_quality_classifier(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(documents(spark, []), network).collect() == []
    scored_row = score_quality(documents(spark, [(1, "any")]), network).first()
    assert (scored_row.score, scored_row.predicted) == (0.5, 1)
