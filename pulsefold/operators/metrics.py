"""Binary classification metrics, all derived from confusion matrix counts computed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from pulsefold.functions.arithmetic import count_where, percent, ratio_or_zero

# Maps each outcome to its (actual, predicted) class pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def outcome_counts(weight: str | None = None) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates from the ``label`` and ``prediction`` columns."""
    label = col("label")
    prediction = col("prediction")
    return [
        count_where((label == actual) & (prediction == predicted), weight).alias(name)
        for name, (actual, predicted) in OUTCOMES.items()
    ]


def count_outcomes(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix counts for each group."""
    return predictions.groupBy(*by).agg(*outcome_counts())


def n_cases() -> Column:
    """Return the total number of cases."""
    return expr("tp + fp + fn + tn")


def n_right() -> Column:
    """Return the number of correct predictions across both classes."""
    return expr("tp + tn")


def n_correct(label: int = 1) -> Column:
    """Return the number of correct predictions for class ``label``."""
    return col("tp" if label else "tn")


def n_predicted(label: int = 1) -> Column:
    """Return the number of cases predicted as class ``label``."""
    return expr("tp + fp" if label else "tn + fn")


def support(label: int = 1) -> Column:
    """Return the number of cases whose actual class is ``label``."""
    return expr("tp + fn" if label else "tn + fp")


def accuracy() -> Column:
    """Return the fraction of predictions that are correct."""
    return ratio_or_zero(n_right(), n_cases())


def precision(label: int = 1) -> Column:
    """Return the fraction of predictions of class ``label`` that are correct."""
    return ratio_or_zero(n_correct(label), n_predicted(label))


def recall(label: int = 1) -> Column:
    """Return the fraction of actual cases of class ``label`` that are predicted correctly."""
    return ratio_or_zero(n_correct(label), support(label))


def f1(label: int = 1) -> Column:
    """Return the harmonic mean of precision and recall for class ``label``."""
    return ratio_or_zero(2 * n_correct(label), n_predicted(label) + support(label))


def confusion_table(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's confusion matrix, with a row per actual class and a column per predicted class."""
    rows = expr("stack(2, 0, tn, fp, 1, fn, tp)").alias(
        "actual", "predicted_0", "predicted_1"
    )
    return counts.select(*by, rows)


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, followed by accuracy and the macro and weighted averages."""
    metrics = {"precision": precision, "recall": recall, "f1": f1}
    healthy_scores, diseased_scores = (
        [metric(label) for metric in metrics.values()] for label in (0, 1)
    )
    pairs = list(zip(healthy_scores, diseased_scores, strict=True))

    def build_row(name: str, values: Sequence[Column], size: Column) -> Column:
        metric_cols = (
            value.alias(metric) for metric, value in zip(metrics, values, strict=True)
        )
        return struct(lit(name).alias("entry"), *metric_cols, size.alias("support"))

    rows = array(
        build_row("0", healthy_scores, support(0)),
        build_row("1", diseased_scores, support(1)),
        build_row("accuracy", [accuracy()] * len(metrics), n_cases()),
        build_row("macro avg", [(a + b) / 2 for a, b in pairs], n_cases()),
        build_row(
            "weighted avg",
            [
                ratio_or_zero(a * support(0) + b * support(1), n_cases())
                for a, b in pairs
            ],
            n_cases(),
        ),
    )
    return counts.select(*by, inline(rows))


def compare_splits(
    counts: DataFrame, by: Sequence[str], split: str = "split"
) -> DataFrame:
    """Return the case count, accuracy percentage and F1 of the train and test splits side by side."""
    split_names = ("train", "test")

    def agg_for_split(name: str, value: Column) -> Column:
        return F.max(when(col(split) == name, value))

    return counts.groupBy(*by).agg(
        *(
            coalesce(agg_for_split(name, n_cases()), lit(0)).alias(f"n_{name}")
            for name in split_names
        ),
        *(
            agg_for_split(name, percent(n_right(), n_cases())).alias(f"{name}_accuracy")
            for name in split_names
        ),
        *(
            agg_for_split(name, bround(f1(), 2)).alias(f"{name}_f1")
            for name in split_names
        ),
    )


def build_quality_reports(counts: DataFrame, by: Sequence[str]) -> dict[str, DataFrame]:
    """Build the evaluation reports that every model study publishes, keyed by report name."""
    return {
        "scores": counts.select(*by, accuracy().alias("accuracy"), f1().alias("f1")),
        "classification_report": class_report(counts, by),
        "confusion_matrix": confusion_table(counts, by),
    }
