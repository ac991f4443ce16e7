"""Data profiling: table shape, missing values, duplicates, and column types and cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    when,
)

from pulsefold.functions.arithmetic import percent
from pulsefold.functions.cells import count_non_null
from pulsefold.operators.reshaping import count_values

# A column with at most this many distinct values, null included, is categorical.
MAX_CATEGORIES = 10

# Theta sketches are exact up to 2**14 values and have a standard error below 1% beyond that.
SKETCH_BITS = 14


def column_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and non-null count, plus the table's shape."""
    names, dtypes = map(list, zip(*df.dtypes, strict=True))
    counts = df.agg(
        array(*map(count, names)).alias("filled"), count("*").alias("n_rows")
    )
    position = col("position")
    return counts.select(
        "n_rows", posexplode("filled").alias("position", "n_filled")
    ).select(
        lit(names)[position].alias("column_name"),
        (position + 1).alias("column_no"),
        lit(dtypes)[position].alias("data_type"),
        "n_filled",
        "n_rows",
        lit(len(names)).alias("n_columns"),
    )


def mask_nulls(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with null indicators and add each row's null count as ``n_missing``."""
    n_missing = len(columns) - count_non_null(columns)
    return df.select(
        *keep,
        *(isnull(name).alias(name) for name in columns),
        n_missing.alias("n_missing"),
    )


def null_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return ``n_rows``, ``n_null`` and ``null_pct`` per group and column, plus any group-level ``extra_aggs``.

    Supports streaming DataFrames.
    """
    non_null_counts = map_from_arrays(lit(list(columns)), array(*map(count, columns)))
    counts = df.groupBy(*by).agg(
        *extra_aggs, count("*").alias("n_rows"), non_null_counts.alias("filled")
    )
    long_df = (
        counts.select("*", explode_outer("filled").alias("column_name", "n_filled"))
        .withColumn("n_null", col("n_rows") - col("n_filled"))
        .drop("filled", "n_filled")
    )
    return long_df.withColumn("null_pct", percent(col("n_null"), col("n_rows")))


def rank_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank columns containing nulls by descending null count. ``overall_pct`` is their total nulls per 100 rows."""
    # The report has one row per column, so these windows are tiny.
    window = Window.partitionBy("n_rows")
    n_null, n_rows = col("n_null"), col("n_rows")
    return (
        null_counts(df, columns)
        .where(n_null > 0)
        .select(
            "column_name",
            n_null.alias("n_missing"),
            (n_null * 100.0 / n_rows).alias("missing_pct"),
            F.row_number()
            .over(window.orderBy(n_null.desc(), "column_name"))
            .alias("place"),
            percent(F.sum(n_null).over(window), n_rows).alias("overall_pct"),
        )
    )


def duplicate_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n_rows``) and duplicates beyond the first occurrence (``n_repeats``) per group."""
    counts = df.groupBy(*by, *columns).count()
    return counts.groupBy(*by).agg(
        F.sum("count").alias("n_rows"), F.sum(col("count") - 1).alias("n_repeats")
    )


def _classify_cardinality(n_distinct: Column) -> Column:
    return when(n_distinct <= MAX_CATEGORIES, "categorical").otherwise("continuous")


def classify_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count, its ``kind`` and, if categorical, its sorted ``levels``."""
    distinct_values = count_values(df, columns).drop("n")
    counts = distinct_values.groupBy("column_name").agg(
        count("*").alias("n_distinct"), bool_or(isnull("value")).alias("has_null")
    )
    # Collect only the lowest MAX_CATEGORIES values per column, which covers every level of a categorical column.
    row_number = F.row_number().over(Window.partitionBy("column_name").orderBy("value"))
    lowest_values = distinct_values.withColumn("place", row_number).where(
        col("place") <= MAX_CATEGORIES
    )
    levels = lowest_values.groupBy("column_name").agg(
        sort_array(collect_list("value")).alias("levels")
    )
    kind = _classify_cardinality(col("n_distinct"))
    return counts.join(levels, "column_name").select(
        *counts.columns,
        kind.alias("kind"),
        when(kind == "categorical", col("levels")).alias("levels"),
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Estimate every column's distinct count in one pass using fixed-size sketches. Small counts are exact."""

    def estimate_cardinality(name: str) -> Column:
        sketch = f"theta_sketch_agg(if(`{name}` IS NULL, NULL, xxhash64(`{name}`)), {SKETCH_BITS})"
        return expr(
            f"theta_sketch_estimate({sketch}) + int(count(`{name}`) < count(*))"
        )

    estimates = map_from_arrays(
        lit(df.columns), array(*map(estimate_cardinality, df.columns))
    )
    counts = df.agg(estimates.alias("all")).select(
        explode_outer("all").alias("column_name", "n_distinct")
    )
    return counts.withColumn("kind", _classify_cardinality(col("n_distinct")))
