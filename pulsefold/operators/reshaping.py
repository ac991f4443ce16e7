"""Reshaping tables and reports between wide and long formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, first, lit, posexplode


def _explode_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], dtype: str
) -> DataFrame:
    return df.select(
        *by,
        posexplode(array(*columns).cast(f"array<{dtype}>")).alias(
            "column_name", "value"
        ),
    )


def _resolve_column_names(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the column index in ``column_name`` with the corresponding name."""
    return long_df.withColumn("column_name", lit(list(columns))[col("column_name")])


def melt(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), dtype: str = "double"
) -> DataFrame:
    """Unpivot ``columns`` to long format, returning the ``by`` columns, ``column_name`` and ``value``.

    Aggregating the result covers all columns in a single scan, with partial aggregation before the shuffle.
    """
    return _resolve_column_names(_explode_columns(df, columns, by, dtype), columns)


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like :func:`melt`, then count the occurrences of each distinct value in ``n``.

    Clinical values have low cardinality, so the counts are tiny but sufficient for any single-column statistic.
    """
    counts = (
        _explode_columns(df, columns, by, "double")
        .groupBy(*by, "column_name", "value")
        .agg(count("*").alias("n"))
    )
    return _resolve_column_names(counts, columns)


def pivot_report(
    report: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence,
    value_col: str,
) -> DataFrame:
    """Pivot a report from long to wide format, with one column for each of ``pivot_values``."""
    return (
        report.groupBy(*by).pivot(pivot_col, list(pivot_values)).agg(first(value_col))
    )
