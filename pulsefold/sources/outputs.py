"""Publish results atomically, so that an interrupted or repeated run never exposes a partial write.

Every write goes to a new version directory under the table's path and becomes visible only once its manifest
is committed. Readers use the latest committed version, so a rerun replaces the previous output
atomically. Nothing is deleted here; expiring old versions is left to the storage retention policy.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pulsefold.execution import collect_bounded, run_concurrently, materialize
from pulsefold.sources.versions import Versions

# Maximum number of buckets that a single upsert may modify.
MAX_BUCKETS = 1 << 20

_FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true"}}

# If building a report triggers Spark jobs, pass it as a callable so that those jobs also run concurrently.
Report = DataFrame | Callable[[], DataFrame]


def write_files(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> dict:
    """Write ``df`` to a new directory and return the metadata that :func:`read_files` needs.

    The rebalance hint coalesces small partitions into few files and splits large ones across tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.format(file_format).options(
        **_FORMAT_OPTIONS[file_format]
    ).partitionBy(*partition_by).save(folder)
    return {"format": file_format, "schema": df.schema.jsonValue()}


def read_files(spark: SparkSession, folder: str, description: Mapping) -> DataFrame:
    """Read the output of :func:`write_files`, preserving column names, types and order."""
    schema = StructType.fromJson(description["schema"])
    file_format = description["format"]
    reader = (
        spark.read.format(file_format)
        .options(**_FORMAT_OPTIONS[file_format])
        .schema(schema)
    )
    return reader.load(folder).select(*schema.names)


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Commit ``df`` as a new version of the table at ``path`` and read it back."""
    versions = Versions(df.sparkSession, path)
    version = versions.next_number()
    metadata = write_files(df, versions.folder(version), partition_by, file_format)
    versions.commit(version, metadata)
    return read_files(df.sparkSession, versions.folder(version), metadata)


def publish_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, Report]
) -> dict[str, DataFrame]:
    """Publish reports concurrently, each under its own name, and read them back."""

    def build_and_publish(name: str) -> DataFrame:
        report = reports[name]
        return publish(
            report if isinstance(report, DataFrame) else report(), f"{folder}/{name}"
        )

    return run_concurrently(
        spark, {name: partial(build_and_publish, name) for name in reports}
    )


def upsert(updates: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Atomically upsert ``updates``, replacing all existing rows with matching keys.

    A key's ``bucket`` must never change. Only affected buckets are read and rewritten, and the
    manifest maps each bucket to the version that holds it. The operation is idempotent, so
    replaying a micro-batch is safe.
    """
    spark, updates = updates.sparkSession, materialize(updates)
    versions = Versions(spark, path)
    previous_manifest = versions.latest() or {"buckets": {}}
    version = versions.next_number()
    updated_buckets = {
        row.bucket
        for row in collect_bounded(
            updates.select("bucket").distinct(), MAX_BUCKETS, "buckets"
        )
    }
    if stale_buckets := updated_buckets & previous_manifest["buckets"].keys():
        existing_df = _read_buckets(spark, versions, previous_manifest, stale_buckets)
        updates = updates.unionByName(
            existing_df.join(updates.select(*keys).distinct(), list(keys), "anti")
        )
    metadata = write_files(
        updates.withColumn("folder", col("bucket")),
        versions.folder(version),
        ["folder"],
    )
    bucket_versions = previous_manifest["buckets"] | dict.fromkeys(
        updated_buckets, version
    )
    versions.commit(
        version,
        metadata | {"schema": updates.schema.jsonValue(), "buckets": bucket_versions},
    )


def read_published(
    spark: SparkSession, path: str, empty: StructType | None = None
) -> DataFrame:
    """Read the latest committed version. If none exists, return an empty DataFrame with schema ``empty``, if given."""
    versions = Versions(spark, path)
    if manifest := versions.latest():
        if "buckets" in manifest:
            return _read_buckets(spark, versions, manifest, manifest["buckets"])
        return read_files(spark, versions.folder(manifest["version"]), manifest)
    if empty is None:
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return spark.createDataFrame([], empty).limit(0)


def _read_buckets(
    spark: SparkSession, versions: Versions, manifest: Mapping, buckets: Iterable[str]
) -> DataFrame:
    bucket_paths = (
        f"{versions.folder(manifest['buckets'][bucket])}/folder={bucket}"
        for bucket in buckets
    )
    return spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
        *bucket_paths
    )
