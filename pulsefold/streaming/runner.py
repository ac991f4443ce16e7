"""Helpers for running streaming queries and deduplicating their records."""

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, current_timestamp, pmod, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulsefold.sources.outputs import publish, read_published
from pulsefold.sources.versions import Versions

# State grows with the data, so keep it on disk in RocksDB and use changelog checkpointing.
# All state stores on an executor share one memory limit, regardless of its partition count.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1024",
}

# Not derived from cluster size, because only a few executors may have registered when a stream starts.
CLUSTER_STATE_PARTITIONS = 24

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_start_lock = threading.Lock()


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state store partitions to use. A query's count is fixed when it first starts."""
    if configured := spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        return int(configured)
    if spark.sparkContext.master.partition("[")[0] != "local":
        return CLUSTER_STATE_PARTITIONS
    return spark.sparkContext.defaultParallelism


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, temporarily applying defaults for any state settings not configured on the session."""
    defaults = _STATE_STORE_SETTINGS | {
        _SHUFFLE_PARTITIONS_KEY: get_state_partition_count(spark)
    }
    with _start_lock:
        unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
        try:
            for name in unset_keys:
                spark.conf.set(name, defaults[name])
            return writer.start()
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def run_stream(spark: SparkSession, writer: DataStreamWriter, output_dir: str) -> None:
    """Process all data that has arrived since the last run with the same ``output_dir``, then stop.

    If ``spark.pulsefold.stream.interval`` is set (e.g. '5 minutes'), the query keeps running at that trigger interval.
    """
    interval = spark.conf.get("spark.pulsefold.stream.interval", None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = _start(
        spark, writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_report(aggregate_df: DataFrame, output_dir: str) -> DataFrame:
    """Republish a low-cardinality streaming aggregate after every micro-batch and return the latest result.

    There is no watermark, so arbitrarily late records still update their group.
    """
    spark = aggregate_df.sparkSession
    path = f"{output_dir}/report"

    def republish(report: DataFrame, _batch_id: int) -> None:
        publish(report, path)

    run_stream(
        spark,
        aggregate_df.writeStream.outputMode("complete").foreachBatch(republish),
        output_dir,
    )
    return read_published(spark, path, empty=aggregate_df.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``. There is no watermark, so arbitrarily late duplicates are dropped too."""
    return stream.dropDuplicates([key])


def batch_time(name: str) -> Column:
    """Return the current micro-batch's start time in epoch milliseconds, which is stable across replays."""
    return unix_millis(current_timestamp()).alias(name)


def get_bucket_count(spark: SparkSession, output_dir: str) -> int:
    """Return the number of output buckets that each micro-batch's new keys are hashed into.

    Bucket assignments must be stable across sessions, so the initial count is persisted with the output.
    """
    layout = Versions(spark, f"{output_dir}/layout")
    if not layout.latest():
        layout.commit(
            layout.next_number(), {"n_buckets": get_state_partition_count(spark)}
        )
    return layout.latest()["n_buckets"]


def arrival_bucket(keys: Sequence[str], n_buckets: int) -> Column:
    """Derive a key's output bucket from its hash and the ``first_seen`` batch time in its state.

    Each bucket holds a subset of the keys first seen in one micro-batch, so it does not grow with the stream's history.
    """
    return concat_ws("-", "first_seen", pmod(F.hash(*keys), n_buckets))
