"""Test scalability safeguards and the query plans that rely on them."""

import contextlib
import io
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from pulsefold import execution
from pulsefold.operators import blocks, ordering, summaries
from pulsefold.operators.reshaping import count_values
from pulsefold.plans import cohorts, curation, exploration, preparation, preparation_sql
from tests.helpers import assert_same_rows, run_sql


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture
def many_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_fake_cluster_session(settings: dict):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        execution.shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        execution.shared_folder(make_fake_cluster_session({}))


def test_only_small_tables_are_broadcast_or_collected(spark, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", 10 * execution.NARROW_ROW_BYTES)
    df = spark.range(10)
    small_df, large_df = (
        execution.broadcast_if_small(df, n_elements) for n_elements in (0, 1)
    )
    assert small_df.count() == large_df.count() == 10
    assert "LocalTableScan" in get_query_plan(
        small_df
    ) and "LocalTableScan" not in get_query_plan(large_df)
    hinted_df, unhinted_df = (
        df.join(execution.materialize_lookup(df, n_elements), "id")
        for n_elements in (0, 1)
    )
    assert "ResolvedHint" in hinted_df._jdf.queryExecution().toString()
    assert "ResolvedHint" not in unhinted_df._jdf.queryExecution().toString()
    with pytest.raises(ValueError, match="at most 9 ids"):
        execution.collect_bounded(df, 9, "ids")


def test_results_are_unchanged_when_broadcast_is_disabled(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", 0)
    standardized_df = preparation.standardize_features(spark, odd_dir)
    assert_same_rows(
        standardized_df, run_sql(odd_dir, preparation_sql.STANDARDIZED_EXAMS)
    )
    assert_same_rows(
        preparation.class_weights(spark, odd_dir),
        run_sql(odd_dir, preparation_sql.CLASS_WEIGHTS),
    )


def test_running_sums_span_partitions_and_keep_null_groups(spark, many_slices):
    df = spark.range(600).selectExpr("nullif(least(id % 6, 2), 1) AS part", "id")
    result_pdf = (
        ordering.with_running_sums(df, ["part"], [desc("id")], ["id"])
        .toPandas()
        .sort_values("id", ascending=False)
    )
    grouped_ids = result_pdf.groupby("part", dropna=False).id
    assert len(result_pdf) == 600
    assert (result_pdf.running_id == grouped_ids.cumsum()).all() and (
        result_pdf.total_id == grouped_ids.transform("sum")
    ).all()


@pytest.mark.parametrize("size", [0, 1, 377, 999, 1000, 2000])
def test_exact_sample_returns_requested_size(spark, monkeypatch, size):
    monkeypatch.setattr(ordering, "BUCKETS", 4)
    df = spark.range(1000)
    assert df.where(
        ordering.exact_sample_condition(df, "id", "test", lambda _: size)
    ).count() == min(size, 1000)


def test_statistics_match_pandas_when_group_spans_partitions(spark, many_slices):
    values = pd.Series(1e9 + np.random.default_rng(0).normal(size=1000).round(2))
    value_counts_df = count_values(
        spark.createDataFrame(pd.DataFrame({"x": values})), ["x"]
    )
    actual = (
        summaries.describe(value_counts_df, ["column_name"])
        .select("n_values", *summaries.STATISTICS)
        .first()
    )
    np.testing.assert_allclose(list(actual), values.describe(), rtol=0, atol=1e-5)


def test_report_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(exploration.category_crosstabs(spark, small_dir))
    assert (
        "IsNotNull(thalach)" in plan
        and "examined_at" not in plan
        and "slope" not in plan
    )
    assert plan.count(") Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        curation.complete_cases,
        curation.cohort_union,
        preparation.train_test_split,
        preparation.exact_split,
    ],
)
def test_row_level_reports_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    plan = get_query_plan(job(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_preview_applies_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 5, Partial" in get_query_plan(
        curation.site_preview(spark, small_dir)
    )


def test_large_standardized_datasets_are_materialized_to_files(
    spark, odd_dir, monkeypatch
):
    examples_df = cohorts.load_exam_examples(spark, odd_dir, per_site=True)
    monkeypatch.setattr(execution, "MANY_ROWS", 1)
    scaler, materialized_df = cohorts.standardize_and_materialize(examples_df)
    assert materialized_df.inputFiles()
    assert_same_rows(materialized_df, scaler.transform(examples_df))


def test_apply_by_key_groups_interleaved_keys_into_large_blocks(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr("id % 3 AS id")
    lookup_df = spark.range(3)
    block_sizes_df = blocks.apply_by_key(
        df,
        lookup_df,
        "id",
        lambda block, _: [{"id": [len(block)]}],
        lookup_df.schema,
        0,
    )
    assert [row.id for row in block_sizes_df.collect()] == [10_000] * 3
