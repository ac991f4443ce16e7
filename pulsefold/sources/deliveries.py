"""Logs of delivered text files: one row per delivery, with the full file contents in ``body``.

The three format parsers split deliveries into *entries*: one row per line or record, with its ``text`` and
a validation status in ``verdict``. Valid entries become typed records; the rest are ignored or quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, make_valid_utf8, substring_index, xxhash64

from pulsefold.operators.ordering import top_n_per_group

VALID = "valid"
IGNORED_STATUSES = ("header", "blank", "comment")
FILE_KEY = ("site_id", "file_name")


def read_delivery_folder(
    spark: SparkSession, path: str, max_bytes: int = 1 << 27
) -> DataFrame:
    """Read the files in ``path/site_id=<id>/`` as deliveries, timestamped by modification time.

    Each file is loaded into one row, so a file over ``max_bytes`` raises an error; use ``csv_files`` for those.
    """
    files = spark.read.format("binaryFile").load(path)
    if oversized := files.where(col("length") > max_bytes).select("path").first():
        raise ValueError(
            f"{oversized.path} is too large for a delivery; import it as a table."
        )
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("site_id").cast("bigint"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("delivered_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``file_id``."""
    return deliveries.dropDuplicates(["file_id"])


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each site and file name."""
    return top_n_per_group(
        deliveries, FILE_KEY, [desc("delivered_at"), desc("file_id")]
    ).drop("place")


def quarantine(entries: DataFrame) -> DataFrame:
    """Return rejected files, lines or records with their rejection reason and original text."""
    position_column = "record_no" if "record_no" in entries.columns else "line_no"
    rejected_df = entries.where(~col("verdict").isin(VALID, *IGNORED_STATUSES))
    return rejected_df.select(
        "file_id", position_column, *FILE_KEY, col("verdict").alias("reason"), "text"
    )
