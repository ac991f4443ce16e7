"""Bootstrap a data directory from plain CSV files so that every job can run on them."""

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from pulsefold.execution import create_local_df
from pulsefold.schema import TABLE_SCHEMAS
from pulsefold.sources.csv_files import read_cohort
from pulsefold.sources.tables import measure_columns, read_table, table_path

IMPORTABLE_TABLES = ("exams", "recoded_exams", "followups", "intake")


def import_table(
    spark: SparkSession, name: str, paths: Sequence[str], data_dir: str
) -> DataFrame:
    """Create and return a patient table from CSV files containing its measure columns. The table must not exist yet.

    Each path is one site, numbered from 1 in the order given. Rows get generated IDs and the current time as
    ``received_at``. Importing ``exams`` also creates ``sites``, with each site named after its path.
    """
    template_df = create_local_df(spark, [], TABLE_SCHEMAS[name])
    dtypes = dict(template_df.dtypes)
    measures = measure_columns(template_df)
    site_paths = {str(site_id): path for site_id, path in enumerate(paths, start=1)}
    source_df = read_cohort(
        spark,
        site_paths,
        ", ".join(f"{measure} {dtypes[measure]}" for measure in measures),
    )
    exprs = {measure: col(measure) for measure in measures} | {
        template_df.columns[0]: monotonically_increasing_id(),
        "site_id": col("site"),
        "received_at": current_timestamp(),
    }
    df = source_df.select(
        *(
            exprs.get(column, lit(None)).cast(dtype).alias(column)
            for column, dtype in dtypes.items()
        )
    )
    df.write.parquet(table_path(data_dir, name))
    if name == "exams":
        site_rows = (
            (int(site_id), PurePosixPath(path).stem, False)
            for site_id, path in site_paths.items()
        )
        create_local_df(spark, site_rows, TABLE_SCHEMAS["sites"]).write.parquet(
            table_path(data_dir, "sites")
        )
    return read_table(spark, data_dir, name)
