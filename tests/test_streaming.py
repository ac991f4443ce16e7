"""Streams end in the same state whatever the order of arrival, the batching and the interruptions."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulsefold import execution
from pulsefold.plans import ingest, ingest_sql
from pulsefold.sources import outputs
from pulsefold.sources.outputs import read_published
from pulsefold.sources.versions import Versions
from pulsefold.streaming import (
    accuracy,
    deliveries,
    monitoring,
    results_sql,
    runner,
    scoring,
)
from tests.helpers import assert_same_rows, run_sql

REFERENCE_SQL_BY_JOB = {
    deliveries.stream_file_ingest: ingest_sql.SITE_FILES_COHORT,
    scoring.stream_intake_scoring: results_sql.VISIT_SCORES,
    scoring.stream_latest_risk: results_sql.LATEST_RISKS,
    monitoring.stream_missingness: results_sql.MONTHLY_MISSINGNESS,
    monitoring.stream_crosstabs: results_sql.MONTHLY_CROSSTABS,
    accuracy.stream_accuracy: results_sql.MONTHLY_ACCURACY,
}
N_PARTS = 3

parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def write_parts_to_inbox(source_dir: str, inbox: Path, parts: list[int]) -> None:
    """Add some random thirds of each streamed table to the inbox. Later files carry older dates."""
    for name in ("site_files", "intake", "exams", "assessments"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled = np.random.default_rng(1).permutation(len(table))
        (inbox / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in parts:
            draft = inbox / f"{name}.parquet" / "_draft"
            pq.write_table(table.take(shuffled[part::N_PARTS]), draft)
            os.utime(draft, (time.time(), time.time() - part * 30 * 86_400))
            draft.rename(draft.with_name(f"part-{part}.parquet"))
    shutil.copy(f"{source_dir}/scorecards.parquet", inbox)


def write_ordered_files_to_inbox(
    source_dir: str, inbox: Path, table: str, key: str, order: str = "ascending"
) -> None:
    """Put a whole table into the inbox as twenty files, which arrive in the given order of its key."""
    (inbox / f"{table}.parquet").mkdir(parents=True)
    rows = pq.read_table(f"{source_dir}/{table}.parquet").sort_by([(key, order)])
    for number, part in enumerate(np.array_split(np.arange(len(rows)), 20)):
        pq.write_table(
            rows.take(part), inbox / f"{table}.parquet" / f"part-{number}.parquet"
        )


@pytest.fixture
def one_file_per_batch(spark):
    spark.conf.set("spark.pulsefold.stream.maxFilesPerTrigger", "1")
    yield
    spark.conf.unset("spark.pulsefold.stream.maxFilesPerTrigger")


@parametrize_streaming_jobs
def test_stream_matches_its_sql(spark, medium_dir, job):
    assert_same_rows(
        job(spark, medium_dir), run_sql(medium_dir, REFERENCE_SQL_BY_JOB[job])
    )


@parametrize_streaming_jobs
def test_stream_resumes_with_late_and_repeated_records(
    spark, odd_dir, tmp_path, one_file_per_batch, job
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    for parts in ([0], [1, 2], []):
        write_parts_to_inbox(odd_dir, inbox, parts)
        assert_same_rows(
            job(spark, str(inbox), output),
            run_sql(str(inbox), REFERENCE_SQL_BY_JOB[job]),
        )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
@pytest.mark.parametrize(
    "job",
    [job for job in REFERENCE_SQL_BY_JOB if job is not scoring.stream_intake_scoring],
    ids=lambda job: job.__name__,
)
def test_crash_in_second_batch_loses_and_doubles_nothing(
    spark, odd_dir, tmp_path, monkeypatch, job, committed
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    commit = Versions.commit

    def crash(versions, number, manifest):
        if committed:
            commit(versions, number, manifest)
        raise OSError("crash made up for the test")

    write_parts_to_inbox(odd_dir, inbox, [0])
    job(spark, str(inbox), output)
    write_parts_to_inbox(odd_dir, inbox, [1, 2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Versions, "commit", crash)
        job(spark, str(inbox), output)
    assert_same_rows(
        job(spark, str(inbox), output), run_sql(odd_dir, REFERENCE_SQL_BY_JOB[job])
    )


def test_streamed_quarantine_equals_that_of_a_batch_load(
    spark, odd_dir, tmp_path, one_file_per_batch
):
    write_parts_to_inbox(odd_dir, tmp_path / "inbox", [0, 1, 2])
    deliveries.stream_file_ingest(spark, f"{tmp_path}/inbox", f"{tmp_path}/stream")
    ingest.site_files_ingest(spark, odd_dir, f"{tmp_path}/batch")
    streamed = deliveries.DeliveredCohort(spark, f"{tmp_path}/stream").quarantine()
    assert_same_rows(streamed, read_published(spark, f"{tmp_path}/batch/quarantine"))


def test_with_an_interval_a_stream_keeps_running(spark, odd_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output = f"{tmp_path}/output"
    write_parts_to_inbox(odd_dir, inbox, [0])
    spark.conf.set("spark.pulsefold.stream.interval", "100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(monitoring.stream_crosstabs, spark, str(inbox), output)
        while not (spark.streams.active or running.done()):
            time.sleep(0.05)
        spark.conf.unset("spark.pulsefold.stream.interval")
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_parts_to_inbox(odd_dir, inbox, [1, 2])
            # The first wait may be ended by a look at the folder that began before the delivery.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(running.result(), run_sql(odd_dir, results_sql.MONTHLY_CROSSTABS))


@pytest.mark.parametrize(
    ("job", "table", "key", "output"),
    [
        (deliveries.stream_file_ingest, "site_files", "file_name", "lines"),
        (scoring.stream_latest_risk, "intake", "patient_id", "risks"),
    ],
)
def test_twenty_batches_never_read_or_rewrite_the_whole_table(
    spark,
    medium_dir,
    tmp_path,
    monkeypatch,
    one_file_per_batch,
    job,
    table,
    key,
    output,
):
    inbox = tmp_path / "inbox"
    read_buckets = outputs._read_buckets
    buckets_read = []
    write_ordered_files_to_inbox(medium_dir, inbox, table, key)
    shutil.copy(f"{medium_dir}/scorecards.parquet", inbox)

    def record(*arguments):
        buckets_read.append(len(arguments[-1]))
        return read_buckets(*arguments)

    monkeypatch.setattr(outputs, "_read_buckets", record)
    assert_same_rows(
        job(spark, str(inbox), f"{tmp_path}/out"),
        run_sql(medium_dir, REFERENCE_SQL_BY_JOB[job]),
    )
    *by_batches, by_final_reader = buckets_read
    assert max(by_batches, default=0) < by_final_reader / 10
    written = sum(
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "out" / output).rglob("*.parquet")
    )
    assert written < 1.5 * read_published(spark, f"{tmp_path}/out/{output}").count()


def test_twenty_batches_of_accuracy_write_each_state_row_once(
    spark, small_dir, tmp_path, monkeypatch, one_file_per_batch
):
    inbox = tmp_path / "inbox"
    start = runner._start
    started = []
    # In opposite orders, so that each side has to wait for the other.
    write_ordered_files_to_inbox(small_dir, inbox, "exams", "exam_id")
    write_ordered_files_to_inbox(
        small_dir, inbox, "assessments", "exam_id", "descending"
    )

    def record(*arguments):
        started.append(start(*arguments))
        return started[-1]

    monkeypatch.setattr(runner, "_start", record)
    report = accuracy.stream_accuracy(spark, str(inbox), f"{tmp_path}/out")
    assert_same_rows(report, run_sql(small_dir, results_sql.MONTHLY_ACCURACY))
    batches = [
        progress.stateOperators
        for progress in started[0].recentProgress
        if progress.numInputRows
    ]
    written = [sum(state.numRowsUpdated for state in batch) for batch in batches]
    held = sum(state.numRowsTotal for state in batches[-1])
    assert len(batches) == 20 and sum(written) == held and max(written) < held / 10


def test_accuracy_writes_nothing_but_its_report_and_state(spark, odd_dir, tmp_path):
    accuracy.stream_accuracy(spark, odd_dir, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {"report", "checkpoint"}


def test_a_cluster_has_to_choose_its_state_partitions():
    cluster = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="yarn"))
    assert runner.get_state_partition_count(cluster) == 24
    cluster.conf["spark.sql.shuffle.partitions"] = "500"
    assert runner.get_state_partition_count(cluster) == 500


@pytest.fixture
def unconfigured_cluster(spark, monkeypatch):
    """The session as it looks on a cluster, with an address made up for the test, that sets no partition count."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://example.invalid:7077")
    monkeypatch.setattr(
        execution, "shared_folder", lambda _spark: execution._get_local_temp_dir().name
    )
    spark.conf.unset("spark.sql.shuffle.partitions")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", configured)


def assert_matches_reference_sql(job, spark, data_dir, output):
    assert_same_rows(
        job(spark, data_dir, str(output)), run_sql(data_dir, REFERENCE_SQL_BY_JOB[job])
    )
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_accuracy_runs_on_an_unconfigured_cluster(
    unconfigured_cluster, odd_dir, tmp_path
):
    assert_matches_reference_sql(
        accuracy.stream_accuracy, unconfigured_cluster, odd_dir, tmp_path
    )


def test_crosstabs_run_on_an_unconfigured_cluster(
    unconfigured_cluster, odd_dir, tmp_path
):
    assert_matches_reference_sql(
        monitoring.stream_crosstabs, unconfigured_cluster, odd_dir, tmp_path
    )


def test_file_ingest_runs_on_an_unconfigured_cluster(
    unconfigured_cluster, odd_dir, tmp_path
):
    assert_matches_reference_sql(
        deliveries.stream_file_ingest, unconfigured_cluster, odd_dir, tmp_path
    )


def test_latest_risk_runs_on_an_unconfigured_cluster(
    unconfigured_cluster, odd_dir, tmp_path
):
    assert_matches_reference_sql(
        scoring.stream_latest_risk, unconfigured_cluster, odd_dir, tmp_path
    )


def test_intake_scoring_runs_on_an_unconfigured_cluster(
    unconfigured_cluster, odd_dir, tmp_path
):
    assert_matches_reference_sql(
        scoring.stream_intake_scoring, unconfigured_cluster, odd_dir, tmp_path
    )


def test_missingness_runs_on_an_unconfigured_cluster(
    unconfigured_cluster, odd_dir, tmp_path
):
    assert_matches_reference_sql(
        monitoring.stream_missingness, unconfigured_cluster, odd_dir, tmp_path
    )


@pytest.mark.parametrize(
    ("master", "expected"),
    [("local", 2), ("local[2]", 2), ("local-cluster[3,4,1024]", 24)],
)
def test_state_partitions_ignore_how_many_executors_have_joined(master, expected):
    session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master=master, defaultParallelism=2)
    )
    assert runner.get_state_partition_count(session) == expected


def assert_resumes_once_partitions_are_set(job, spark, data_dir, folder):
    inbox = folder / "inbox"
    output = str(folder / "output")
    write_parts_to_inbox(data_dir, inbox, [0])
    job(spark, str(inbox), output)
    write_parts_to_inbox(data_dir, inbox, [1, 2])
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    assert_same_rows(
        job(spark, str(inbox), output), run_sql(data_dir, REFERENCE_SQL_BY_JOB[job])
    )


def test_file_ingest_resumes_with_another_partition_count(
    unconfigured_cluster, odd_dir, tmp_path
):
    assert_resumes_once_partitions_are_set(
        deliveries.stream_file_ingest, unconfigured_cluster, odd_dir, tmp_path
    )


def test_latest_risk_resumes_with_another_partition_count(
    unconfigured_cluster, odd_dir, tmp_path
):
    assert_resumes_once_partitions_are_set(
        scoring.stream_latest_risk, unconfigured_cluster, odd_dir, tmp_path
    )
