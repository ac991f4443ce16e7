"""Summary statistics: exact, approximate, and mergeable across batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    first,
    floor,
    inline_outer,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from pulsefold.functions.arithmetic import percent
from pulsefold.operators.ordering import with_running_sums

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")
MOMENTS = ("n_rows", "n_values", "mean", "squares", "min_value", "max_value")

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def _sample_stddev(
    sum_squares: Column, n: Column, min_value: Column, max_value: Column
) -> Column:
    return (
        when(n < 2, None)
        .when(min_value == max_value, 0.0)
        .otherwise(sqrt(sum_squares / (n - 1)))
    )


def describe(tallies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-group row and null counts, mean, sample stddev, min, max and exact quartiles from value counts.

    Quartiles are derived from cumulative counts so that no task holds all of a group's values, as the
    built-in exact percentile would require.
    """
    value = col("value")
    n = col("n")
    n_values = col("total_n")
    sum_cols = {
        "n_cells": n,
        "n": when(value.isNull(), 0).otherwise(n),
        "mass": coalesce(value * n, lit(0.0)),
    }
    cumulative_df = with_running_sums(
        tallies.withColumns(sum_cols), by, ["value"], ["n", "mass"]
    )

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("running_n") > index, value))

    def compute_quantile(p: float) -> Column:
        position = p * (n_values - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    mean = try_divide(col("total_mass"), n_values)
    sum_squares = F.sum(n * (value - mean) * (value - mean))
    n_rows = F.sum("n_cells")
    return cumulative_df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        (n_rows - F.sum(n)).alias("n_null"),
        percent(n_rows - F.sum(n), n_rows).alias("null_pct"),
        F.sum(n).alias("n_values"),
        F.max(mean).alias("mean"),
        _sample_stddev(sum_squares, F.sum(n), F.min(value), F.max(value)).alias("std"),
        F.min(value).alias("min_value"),
        *(compute_quantile(p).alias(name) for name, p in QUARTILES.items()),
        F.max(value).alias("max_value"),
    )


def compute_approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max in a single pass."""

    def summarise_column(name: str) -> Column:
        value = col(name).cast("double")
        approx_quartiles = percentile_approx(
            value, list(QUARTILES.values()), SKETCH_ACCURACY
        )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            *(
                approx_quartiles[i].alias(quartile)
                for i, quartile in enumerate(QUARTILES)
            ),
            F.max(value).alias("max_value"),
        )

    summaries = df.groupBy(*by).agg(
        array(*map(summarise_column, columns)).alias("summaries")
    )
    return summaries.select(*by, inline_outer("summaries"))


def compute_moments(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute batch statistics for :func:`accumulate_moments`; ``squares`` sums squared deviations from the mean."""
    return long_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        avg("value").alias("mean"),
        (var_pop("value") * count("value")).alias("squares"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def accumulate_moments(batches: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Compute cumulative statistics up to and including each batch. A batch may span several input rows.

    Means are shifted by the first batch's mean to avoid catastrophic cancellation in the merged sum of squares.
    """
    window = Window.partitionBy(*by).orderBy(order)
    shifted = batches.withColumn(
        "shift", col("mean") - first("mean", ignorenulls=True).over(window)
    )

    def running_sum(term: Column | str) -> Column:
        return F.sum(term).over(window)

    n_values = col("n_values")
    shift = col("shift")
    n = running_sum(n_values)
    shifted_sum = running_sum(n_values * shift)
    sum_squares = running_sum(col("squares") + n_values * shift * shift) - try_divide(
        shifted_sum * shifted_sum, n
    )
    min_value = F.min("min_value").over(window)
    max_value = F.max("max_value").over(window)
    keys = [name for name in batches.columns if name not in MOMENTS]
    return shifted.select(
        *keys,
        running_sum("n_rows").alias("n_rows"),
        (running_sum("n_rows") - n).alias("n_null"),
        try_divide(running_sum(n_values * col("mean")), n).alias("mean"),
        _sample_stddev(sum_squares, n, min_value, max_value).alias("std"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    ).dropDuplicates(keys)
