"""Readers for the patient tables, each stored as a Parquet file or directory with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. The explicit schema avoids a schema inference job and keeps report column types stable."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up newly added files.

    ``spark.pulsefold.stream.maxFilesPerTrigger`` limits the number of files per micro-batch.
    """
    options = {
        "maxFilesPerTrigger": spark.conf.get(
            "spark.pulsefold.stream.maxFilesPerTrigger", "10000"
        ),
        # By default, Spark skips files more than a week older than the latest file it has seen.
        "maxFileAge": "36500d",
    }
    # The file source rejects a plain path to a single file; a single-alternative glob matches a file or a directory.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(table_path(data_dir, "{" + name + "}"))
    )


def measure_columns(df: DataFrame) -> list[str]:
    """Return the measurement and code column names, excluding IDs, timestamps and strings."""
    return [name for name, dtype in df.dtypes if dtype in ("int", "double")]
