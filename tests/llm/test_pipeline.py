"""Test each corpus pipeline stage on a synthetic corpus with injected defects."""

from pathlib import Path

import pytest

import corpus_pipeline
from pulsefold.execution import shared_folder, create_local_df
from pulsefold.llm.staging import scratch_tables, stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(300, 60)
CLEAN_DOCS = with_ids(
    [*(generate_text(seed, 200) for seed in range(39)), generate_text(39, 20_000)]
)
LOW_QUALITY_DOCS = with_ids(
    (generate_text(seed, 150).replace(" ", "### ") for seed in range(100, 120)), 100
)
REPETITIVE_DOC = (200, " ".join([generate_text(200, 40)] * 5))
DUPLICATE_DOCS = [
    (201, CLEAN_DOCS[0][1]),
    (202, CLEAN_DOCS[39][1] + " more"),
    CLEAN_DOCS[1],
]
SHARED_PASSAGE_DOCS = [
    (doc_id, f"{generate_text(doc_id, 100)} x{doc_id} {PASSAGE}")
    for doc_id in (203, 204)
]
CONFLICTING_COLUMNS = ("score", "kept", "row", "n_words", "fingerprint", "start")


def write_tables(spark, data_dir, rows, labels):
    with_conflicting_columns(documents(spark, rows), CONFLICTING_COLUMNS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_removes_its_target_defect_and_keeps_clean_documents(
    spark, tmp_path
):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        REPETITIVE_DOC,
        *DUPLICATE_DOCS,
        *SHARED_PASSAGE_DOCS,
        *with_ids(EDGE_CASE_TEXTS, 300),
        (None, generate_text(400, 200)),
    ]
    write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS],
    )
    input_df = docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    rows_by_stage = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage(apply_stage(spark, docs_df, str(tmp_path)))
        rows_by_stage[name] = docs_df.collect()
    ids_by_stage = {
        name: {row.doc_id for row in stage_rows}
        for name, stage_rows in rows_by_stage.items()
    }

    expected_ids = {*range(40), 203, 204, None}
    assert ids_by_stage["quality_classifier"] >= expected_ids | {
        200,
        201,
        202,
    } and ids_by_stage["quality_classifier"].isdisjoint(dict(LOW_QUALITY_DOCS))
    assert ids_by_stage["quality_rules"] == expected_ids | {201, 202}
    assert ids_by_stage["simhash_near_dedup"] == ids_by_stage[
        "packing"
    ] == expected_ids and len(rows_by_stage["substring_dedup"]) == len(expected_ids)
    for row in rows_by_stage["substring_dedup"]:
        assert row.text == dict(rows)[row.doc_id].removesuffix(
            PASSAGE
        ) and row.n_chars == len(row.text)
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"theirs"}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    with pytest.raises(RuntimeError), scratch_tables(spark) as materialize:
        assert materialize(spark.range(5)).count() == 5 and list(
            shared_dir.glob("scratch-*")
        )
        raise RuntimeError
    assert not list(shared_dir.glob("scratch-*"))
