"""Deterministic train/test splits and cross-validation folds, based on row keys rather than row order."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, explode, lit, sequence, when

from pulsefold.functions.hashing import held_out
from pulsefold.operators.ordering import exact_sample_condition, with_random_rank


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def split_by_key(df: DataFrame, key: str, seed: int, test_share: float) -> DataFrame:
    """Add ``split`` ('train' or 'test') by key hash. Needs no shuffle and is stable as rows are added or removed."""
    return df.withColumn("split", _split_label(held_out(key, seed, test_share)))


def split_exact(df: DataFrame, key: str, seed: int, test_share: Fraction) -> DataFrame:
    """Add ``split`` so that exactly ``test_share`` of the rows, rounded up, are test rows."""
    is_test = exact_sample_condition(
        df, key, f"split {seed}", lambda n_rows: math.ceil(test_share * n_rows)
    )
    return df.withColumn("split", _split_label(is_test))


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.where(col("split") == "train")


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.where(col("split") == "test")


def assign_stratified_folds(df: DataFrame, key: str, **n_folds: int) -> DataFrame:
    """Add one fold column per keyword, e.g. ``fold=5``. Within each label, fold sizes differ by at most one."""
    ranked = with_random_rank(df, key, "folds", by=["label"])
    fold_cols = (
        (col("rank") % count).cast("int").alias(name) for name, count in n_folds.items()
    )
    return ranked.select(*df.columns, *fold_cols)


def build_fold_cohorts(
    examples: DataFrame, n_folds: int
) -> tuple[DataFrame, DataFrame]:
    """Return training and validation DataFrames with one cohort per fold. Each cohort trains on the other folds."""
    other_folds = array_remove(sequence(lit(0), lit(n_folds - 1)), col("fold")).cast(
        "array<bigint>"
    )
    return examples.withColumn("cohort", explode(other_folds)), examples.withColumn(
        "cohort", col("fold").cast("bigint")
    )
