"""Ingest delivered text files into typed tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from pulsefold.execution import (
    cached,
    run_concurrently,
    resolve_output_dir,
    create_local_df,
    union_all,
    union_with_source,
)
from pulsefold.functions.arithmetic import count_where, percent
from pulsefold.functions.cells import count_non_null
from pulsefold.operators import cleaning, profiling, tabulation
from pulsefold.schema import CLINICAL_COLUMNS, EXAM_FEATURES
from pulsefold.sources import archive, site_csv, symbolic
from pulsefold.sources.csv_files import read_unknown_csv
from pulsefold.sources.deliveries import (
    deduplicate_deliveries,
    get_latest_deliveries,
    quarantine,
    read_delivery_folder,
)
from pulsefold.sources.outputs import publish, publish_reports
from pulsefold.sources.tables import read_table

PARSERS = {"csv": site_csv, "symbolic": symbolic, "archive": archive}

_SOURCE_PROFILE_SCHEMA = (
    "table_name string, column_name string, column_no int, inferred_type string, n_rows bigint, n_null bigint, "
    "min_value double, max_value double, mean double"
)


def load_entries(
    entries: DataFrame, to_records: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    """Publish valid entries to ``cohort``, partitioned by site, and rejects to ``quarantine``; return the cohort."""
    with cached(entries) as cached_entries:
        writes = {
            "cohort": lambda: publish(
                to_records(cached_entries), f"{output_dir}/cohort", ["site_id"]
            ),
            "quarantine": lambda: publish(
                quarantine(cached_entries), f"{output_dir}/quarantine"
            ),
        }
        return run_concurrently(entries.sparkSession, writes)["cohort"]


def site_files_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_files: bool = False,
) -> DataFrame:
    """Load the latest CSV delivery of each file into one typed table, quarantining invalid files and lines.

    With ``as_files``, ``data_dir`` holds the raw delivery files, in one ``site_id=<id>`` directory per site.
    """
    delivery_log = (
        read_delivery_folder(spark, data_dir)
        if as_files
        else read_table(spark, data_dir, "site_files")
    )
    deliveries = get_latest_deliveries(delivery_log)
    return load_entries(
        site_csv.entries(deliveries),
        site_csv.records,
        resolve_output_dir(spark, output_dir),
    )


def symbolic_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the word-coded exports into the numeric clinical schema, quarantining invalid lines."""
    deliveries = deduplicate_deliveries(read_table(spark, data_dir, "symbolic_files"))
    return load_entries(
        symbolic.entries(deliveries),
        symbolic.records,
        resolve_output_dir(spark, output_dir),
    )


def archive_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the 14 clinical columns from full archive records, quarantining malformed and truncated records."""
    deliveries = deduplicate_deliveries(read_table(spark, data_dir, "archive_files"))
    return load_entries(
        archive.entries(deliveries),
        archive.records,
        resolve_output_dir(spark, output_dir),
    )


def _parse_entries_by_format(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        "csv": site_csv.entries(
            get_latest_deliveries(read_table(spark, data_dir, "site_files"))
        ),
        "symbolic": symbolic.entries(
            deduplicate_deliveries(read_table(spark, data_dir, "symbolic_files"))
        ),
        "archive": archive.entries(
            deduplicate_deliveries(read_table(spark, data_dir, "archive_files"))
        ),
    }


def delivered_cohort_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all three delivery formats into one cohort with normalised missing values and a binary diagnosis.

    ``complete`` flags the records that models can use. Quarantined entries, and each site's missing-value and
    class counts, are published alongside the cohort.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    entries = _parse_entries_by_format(spark, data_dir)

    def union_formats(build_df: Callable[[str], DataFrame]) -> DataFrame:
        dfs_by_format = {
            name: build_df(name).withColumnRenamed("line_no", "record_no")
            for name in entries
        }
        return union_with_source(dfs_by_format, "file_format")

    records = union_formats(lambda name: PARSERS[name].records(entries[name]))
    records_with_sites = records.join(
        read_table(spark, data_dir, "sites"), "site_id", "left"
    )
    is_complete = (
        count_non_null([*EXAM_FEATURES, "target"]) == len(EXAM_FEATURES) + 1
    ).alias("complete")
    normalized = cleaning.normalize(records_with_sites, col("zero_is_missing")).select(
        *records.columns, is_complete
    )
    cohort = publish(normalized, f"{output_dir}/cohort", ["site_id"])
    reports = {
        "quarantine": union_formats(lambda name: quarantine(entries[name])),
        "missing_values": profiling.null_counts(cohort, CLINICAL_COLUMNS, ["site_id"]),
        "class_counts": tabulation.count_classes(
            cohort.withColumnRenamed("target", "label"), ["site_id"]
        ),
    }
    publish_reports(spark, output_dir, reports)
    return cohort


def describe_csv_sources(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Load named CSV sources of unknown schema, and report each column's inferred type, null count, range and mean."""

    def profile_table(table_name: str) -> DataFrame:
        df = read_unknown_csv(spark, paths[table_name])
        n_rows = count("*")

        def profile_column(column_no: int, name: str, dtype: str) -> Column:
            source_col = df[f"`{name}`"]
            value = (
                source_col.cast("double")
                if dtype in ("int", "bigint", "double")
                else lit(None).cast("double")
            )
            metadata = (
                lit(table_name),
                lit(name),
                lit(column_no),
                when(count(source_col) > 0, dtype),
            )
            stats = struct(
                *metadata,
                n_rows,
                n_rows - count(source_col),
                F.min(value),
                F.max(value),
                avg(value),
            )
            return stats.cast(StructType.fromDDL(_SOURCE_PROFILE_SCHEMA))

        column_profiles = array(
            *(profile_column(i, *column) for i, column in enumerate(df.dtypes, start=1))
        )
        return (
            df.agg(column_profiles.alias("columns"))
            .select(inline("columns"))
            .where("n_rows > 0")
        )

    table_profiles = run_concurrently(
        spark, {name: partial(profile_table, name) for name in paths}
    )
    return union_all(
        [create_local_df(spark, [], _SOURCE_PROFILE_SCHEMA), *table_profiles.values()]
    )


def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined entries by site, format and reason, to help prioritise data quality fixes."""
    entries = _parse_entries_by_format(spark, data_dir)
    quarantined = {
        name: quarantine(df).select("site_id", "reason", "file_id")
        for name, df in entries.items()
    }
    return (
        union_with_source(quarantined, "file_format")
        .groupBy("site_id", "file_format", "reason")
        .agg(count("*").alias("n_refused"), count_distinct("file_id").alias("n_files"))
    )


def site_files_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each site's CSV deliveries are unreadable, and count invalid lines by reason."""
    return site_csv.build_file_report(
        site_csv.entries(
            deduplicate_deliveries(read_table(spark, data_dir, "site_files"))
        )
    )


def site_files_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per site from the raw CSV text, to detect non-numeric values in numeric columns."""
    return site_csv.infer_column_types(
        deduplicate_deliveries(read_table(spark, data_dir, "site_files"))
    )


def site_files_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing-value markers (empty, '?', -9 or 0) in the CSV deliveries, per site and column."""
    return site_csv.count_missing_markers(
        deduplicate_deliveries(read_table(spark, data_dir, "site_files")),
        cleaning.ZERO_AS_MISSING_COLUMNS,
    )


def archive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 75 archive attributes per site, to identify those complete enough for analysis."""
    attribute_values = archive.explode_attributes(
        archive.entries(
            deduplicate_deliveries(read_table(spark, data_dir, "archive_files"))
        )
    )
    value, frequency = col("value"), col("count")
    n_records = F.sum(frequency)
    n_missing = count_where(value.isNull(), "count")
    return (
        attribute_values.groupBy("site_id", "attribute_no", "value")
        .count()
        .groupBy("site_id", "attribute_no")
        .agg(
            n_records.alias("n_records"),
            n_missing.alias("n_missing"),
            percent(n_missing, n_records).alias("missing_pct"),
            count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(F.sum(value * frequency), n_records - n_missing).alias("mean"),
        )
    )
