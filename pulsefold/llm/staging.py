"""Bound the disk and memory usage of corpus jobs with staging tables in the shared folder and small Arrow batches."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pulsefold.execution import shared_folder

Stager = Callable[[DataFrame], DataFrame]

BATCH_BYTES = 1 << 22
ROW_GROUP_BYTES = 1 << 23

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already configures a byte limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def stage(df: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a new compressed Parquet table in ``staging_dir`` (default: the shared folder) and read it back.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = f"{staging_dir or shared_folder(spark)}/table-{uuid.uuid4().hex}"
    previous_cleanup_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stager]:
    """Yield a :func:`stage` function that writes to a temporary directory, which is deleted on exit."""
    scratch_dir = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield lambda df: stage(df, scratch_dir)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
