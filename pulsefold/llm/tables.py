"""Reader for the corpus tables, each stored as one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))
