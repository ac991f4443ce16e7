"""Incrementally update the cohort from CSV deliveries, which may arrive out of order."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulsefold.execution import resolve_output_dir, create_local_df
from pulsefold.sources import site_csv
from pulsefold.sources.deliveries import FILE_KEY, VALID, quarantine
from pulsefold.sources.outputs import read_published, upsert
from pulsefold.sources.tables import stream_table
from pulsefold.streaming.runner import (
    arrival_bucket,
    batch_time,
    get_bucket_count,
    run_stream,
)

_ARRIVAL_SCHEMA = "file_id bigint, site_id bigint, file_name string, body string, delivered_us bigint, first_seen bigint"


def _emit_latest_delivery(
    _file: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a file's latest delivery if it is newer than the one tracked in state. The body is not stored in state."""
    latest_delivery = None
    for pdf in arrivals:
        *sort_key, row_index = max(
            zip(
                pdf.delivered_us.tolist(),
                pdf.file_id.tolist(),
                range(len(pdf)),
                strict=True,
            )
        )
        if not state.exists or tuple(sort_key) > state.get[:2]:
            state.update(
                (
                    *sort_key,
                    (
                        state.get[2]
                        if state.exists
                        else int(pdf.first_seen.iloc[row_index])
                    ),
                )
            )
            latest_delivery = pdf.iloc[row_index : row_index + 1]
    if latest_delivery is not None:
        yield latest_delivery.assign(first_seen=state.get[2])


def _to_storage_rows(arrivals: DataFrame, n_buckets: int) -> DataFrame:
    bucketed_df = arrivals.withColumn(
        "bucket", arrival_bucket(FILE_KEY, n_buckets)
    ).drop("delivered_us", "first_seen")
    lines = site_csv.with_values(site_csv.entries(bucketed_df))
    return lines.withColumn("text", when(col("verdict") != VALID, col("text")))


class DeliveredCohort:
    """Store the lines of each file's latest delivery with their validation status.

    A rejected file still has a row for line 1, which replaces the file's previous rows. The cohort and quarantine
    are views of the same table, so they are updated together atomically.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir
        self._path = f"{output_dir}/lines"
        self._schema = _to_storage_rows(
            create_local_df(spark, [], _ARRIVAL_SCHEMA), n_buckets=1
        ).schema

    def _lines(self) -> DataFrame:
        return read_published(self._spark, self._path, empty=self._schema)

    def replace(self, deliveries: DataFrame) -> None:
        """Upsert the deliveries, replacing all stored lines for the same files."""
        upsert(
            _to_storage_rows(
                deliveries, get_bucket_count(self._spark, self._output_dir)
            ),
            self._path,
            FILE_KEY,
        )

    def cohort(self) -> DataFrame:
        """Return the valid lines as typed records."""
        return site_csv.select_valid_records(self._lines())

    def quarantine(self) -> DataFrame:
        """Return rejected files and invalid lines with their rejection reason."""
        return quarantine(self._lines())


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV deliveries into the cohort, replacing a file's rows when it is redelivered."""
    output_dir = resolve_output_dir(spark, output_dir)
    deliveries = stream_table(spark, data_dir, "site_files").select(
        "file_id",
        *FILE_KEY,
        "body",
        unix_micros("delivered_at").alias("delivered_us"),
        batch_time("first_seen"),
    )
    state_schema = "delivered_us bigint, file_id bigint, first_seen bigint"
    updates = deliveries.groupBy(*FILE_KEY).applyInPandasWithState(
        _emit_latest_delivery,
        _ARRIVAL_SCHEMA,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    sink = DeliveredCohort(spark, output_dir)
    run_stream(
        spark,
        updates.writeStream.foreachBatch(
            lambda batch_df, _batch_id: sink.replace(batch_df)
        ),
        output_dir,
    )
    return sink.cohort()
