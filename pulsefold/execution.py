"""Helpers for checkpointing, caching, broadcasting and collecting DataFrames safely."""

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = 1 << 27
# Conservative upper bound on the size of a row of numbers and short strings in a hash table.
NARROW_ROW_BYTES = 512
CONCURRENT_JOBS = 8
# Row count above which a table is worth compressing; see :func:`store`.
MANY_ROWS = 1 << 19
STORED_ROWS_PER_FILE = 1 << 17

_checkpoint_lock = threading.Lock()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pulsefold-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_temp_dir().name


def resolve_output_dir(spark: SparkSession, requested: str | None) -> str:
    """Return the requested output directory, defaulting to a unique path under the shared directory."""
    return requested or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, truncating its lineage. The result survives executor loss."""
    spark = frame.sparkSession
    with _checkpoint_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return frame.checkpoint()


def store(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, which uses far less disk space than :func:`materialize`."""
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    frame.write.option("maxRecordsPerFile", STORED_ROWS_PER_FILE).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(frame.schema).parquet(path)


def materialize_by_size(frame: DataFrame, n_rows: int) -> DataFrame:
    """Materialize ``frame`` as Parquet or as a checkpoint, depending on the estimated row count ``n_rows``."""
    return store(frame) if n_rows > MANY_ROWS else materialize(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of an iterative algorithm; lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``frame`` to the driver, raising instead of truncating if it exceeds ``max_rows``."""
    rows = frame.limit(max_rows + 1).toArrow().to_pylist()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return [Row(**row) for row in rows]


def max_broadcast_rows(n_elements: int = 0) -> int:
    """Return the broadcast row limit, given at most ``n_elements`` numeric array elements in total per row."""
    return BROADCAST_BYTES // (NARROW_ROW_BYTES + 8 * n_elements)


def collect_if_small(frame: DataFrame, n_elements: int = 0) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table if it is within the broadcast limit; otherwise return ``None``."""
    max_rows = max_broadcast_rows(n_elements)
    head = frame.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def broadcast_if_small(frame: DataFrame, n_elements: int = 0) -> DataFrame:
    """Broadcast a lookup table if :func:`collect_if_small` accepts it; otherwise checkpoint it for a shuffle join."""
    table = collect_if_small(frame, n_elements)
    return (
        materialize(frame)
        if table is None
        else broadcast(frame.sparkSession.createDataFrame(table, frame.schema))
    )


def materialize_lookup(frame: DataFrame, n_elements: int = 0) -> DataFrame:
    """Checkpoint a lookup table that grows with the data, adding a broadcast hint if its row count allows."""
    lookup = materialize(frame)
    if not (n_rows := lookup.count()):
        # The optimizer eliminates joins against a relation it knows is empty.
        return lookup.limit(0)
    return broadcast(lookup) if n_rows <= max_broadcast_rows(n_elements) else lookup


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or model summaries as a local relation, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work; large scans are unchanged.

    Do not use on plans that contain a shuffle: counting the partitions would trigger it.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if 2 * scan.rdd.getNumPartitions() <= parallelism
        else scan
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return functools.reduce(lambda left, right: left.unionByName(right), frames)


def union_with_source(frames: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        frame.select(lit(name).alias(source_column), "*")
        for name, frame in frames.items()
    )


def run_concurrently[K, V](
    spark: SparkSession, steps: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent steps in a thread pool so their short stages overlap and keep the cluster busy."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
