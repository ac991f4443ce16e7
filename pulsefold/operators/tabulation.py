"""Frequency tables for categorical columns and cross-tabulations against a binary ``label``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from pulsefold.functions.arithmetic import count_where, percent
from pulsefold.operators.reshaping import melt


def _melt_codes(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    return (
        melt(df, columns, by, "int")
        .withColumnRenamed("value", "code")
        .where(col("code").isNotNull())
    )


def count_classes(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return ``n_healthy`` and ``n_diseased`` per group, with a count of 0 for an absent class."""
    n_healthy, n_diseased = (
        count_where(col("label") == label, weight) for label in (0, 1)
    )
    return df.groupBy(*by).agg(
        n_healthy.alias("n_healthy"), n_diseased.alias("n_diseased")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each category code per column, ranked by descending frequency in ``place``."""
    row_number = F.row_number().over(
        Window.partitionBy("column_name").orderBy(desc("n"), "code")
    )
    counts = (
        _melt_codes(df, columns, ())
        .groupBy("column_name", "code")
        .agg(count("*").alias("n"))
    )
    return counts.withColumn("place", row_number)


def crosstabs(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Cross-tabulate each column's codes against the label, including zero counts. Supports streaming DataFrames."""
    return count_classes(
        _melt_codes(df, columns, [*by, "label"]), [*by, "column_name", "code"]
    )


def class_shares(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return the count, integer percentage and pie chart angles (in radians) for both classes in each group."""
    n_healthy = col("n_healthy")
    n_diseased = col("n_diseased")

    def to_angle(n: Column) -> Column:
        return try_divide(n, n_healthy + n_diseased) * math.tau

    def build_wedge(label: int, n: Column, start_angle: Column) -> Column:
        return struct(
            lit(label).alias("label"),
            n.alias("n"),
            percent(n, n_healthy + n_diseased, 0).cast("int").alias("pct"),
            to_angle(n).alias("angle"),
            start_angle.alias("start_angle"),
            (start_angle + to_angle(n)).alias("end_angle"),
        )

    wedges = array(
        build_wedge(0, n_healthy, lit(0.0)),
        build_wedge(1, n_diseased, to_angle(n_healthy)),
    )
    return count_classes(df, by, weight).select(*by, inline(wedges))
