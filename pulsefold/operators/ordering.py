"""Ranking, running sums and exact-size sampling that avoid processing a whole group in one task."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, spark_partition_id, struct

from pulsefold.execution import broadcast_if_small, collect_bounded, materialize
from pulsefold.functions.hashing import uniform

SLICES_PER_PARTITION = 4
BUCKETS = 4096


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_<name>`` (including the current row) and ``total_<name>`` for each of ``sum_cols``.

    Rows are range-partitioned into evenly sized slices, so a large group spans many tasks. The slices are
    checkpointed because their boundaries are sampled and must not change between the two passes.
    """
    sliced = materialize(
        df.repartitionByRange(*by, *order).withColumn("slice", spark_partition_id())
    )
    return _apply_slice_offsets(
        sliced, _compute_slice_offsets(sliced, by, sum_cols), by, order, sum_cols
    )


def with_random_rank(
    df: DataFrame, key: str, salt: str, by: Sequence[str], group_share: Column | int = 1
) -> DataFrame:
    """Add a reproducible, 0-based random ``rank`` within each group.

    With many groups, pass each group's fraction of all rows as ``group_share`` so small groups use fewer slices.
    """
    random_value = uniform(salt, key)
    n_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced = df.withColumns(
        {"slice": floor(random_value * n_slices * group_share), "one": lit(1)}
    )
    offsets = broadcast_if_small(_compute_slice_offsets(sliced, by, ["one"]))
    ranked = _apply_slice_offsets(sliced, offsets, by, [random_value, key], ["one"])
    return ranked.select(*df.columns, (col("running_one") - 1).alias("rank"))


def exact_sample_condition(
    df: DataFrame, key: str, salt: str, size_fn: Callable[[int], int]
) -> Column:
    """Return a predicate that selects exactly ``size_fn(n)`` random rows out of the n in ``df``.

    Input rows are not shuffled. The cutoff is found from successive histograms of the rows' random values, each
    narrowing the search by a factor of ``BUCKETS``.
    """
    sort_key = struct(uniform(salt, key).alias("number"), col(key).alias("key"))
    candidates = df.select(sort_key.alias("ticket"))
    n_buckets = 1
    n_remaining = None
    while True:
        n_buckets *= BUCKETS
        bucket = floor(col("ticket.number") * n_buckets).alias("bucket")
        histogram = sorted(
            collect_bounded(candidates.groupBy(bucket).count(), BUCKETS, "buckets")
        )
        offsets = list(accumulate((size for _, size in histogram), initial=0))
        if n_remaining is None:
            n_remaining = size_fn(offsets[-1])
            if not 0 < n_remaining < offsets[-1]:
                return lit(n_remaining > 0)
        cutoff_idx = bisect_left(offsets, n_remaining) - 1
        candidates = candidates.where(bucket == histogram[cutoff_idx].bucket)
        n_remaining = n_remaining - offsets[cutoff_idx]
        if n_remaining <= BUCKETS:
            cutoff = (
                candidates.orderBy("ticket")
                .limit(n_remaining)
                .agg(F.max("ticket"))
                .first()[0]
            )
            return sort_key <= struct(
                lit(cutoff.number).alias("number"), lit(cutoff.key).alias("key")
            )


def _compute_slice_offsets(
    sliced: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute each slice's exclusive prefix sums and group totals. The windows process only one row per slice."""
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = sliced.groupBy(*by, "slice").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return sums.select(
        struct(*by, "slice").alias("slice_key"),
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in sum_cols),
    )


def _apply_slice_offsets(
    sliced: DataFrame,
    offsets: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    window = (
        Window.partitionBy("slice_key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(window)
        for name in sum_cols
    }
    # Use a struct as the join key to preserve groups with null keys.
    keyed = sliced.withColumn("slice_key", struct(*by, "slice"))
    return (
        keyed.join(offsets, "slice_key")
        .withColumns(running_sums)
        .drop("slice", "slice_key")
    )
