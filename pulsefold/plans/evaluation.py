"""Evaluation reports for the external calculators and the site scorecards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when

from pulsefold.functions.arithmetic import round_for_ranking, sigmoid
from pulsefold.functions.scorecards import scorecard_logit
from pulsefold.operators import metrics, roc
from pulsefold.plans.cohorts import load_labelled_exams, load_scored_assessments
from pulsefold.sources.tables import read_table

CURVE_KEYS = ("calculator", "phase")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted diagnoses per calculator and site."""
    group_keys = ("calculator", "site_id")
    return metrics.confusion_table(
        metrics.count_outcomes(load_scored_assessments(spark, data_dir), group_keys),
        group_keys,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per class, with accuracy and averages, per calculator and phase."""
    return metrics.class_report(
        metrics.count_outcomes(load_scored_assessments(spark, data_dir), CURVE_KEYS),
        CURVE_KEYS,
    )


def train_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each calculator's accuracy and F1 on the training and test sets to detect overfitting."""
    counts = metrics.count_outcomes(
        load_scored_assessments(spark, data_dir), CURVE_KEYS
    )
    return metrics.compare_splits(counts, ["calculator"], split="phase")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calculator's full ROC curve for the training and test exams."""
    return roc.curve_points(load_scored_assessments(spark, data_dir), CURVE_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per calculator, phase and site."""
    return roc.area_under_curve(
        load_scored_assessments(spark, data_dir), [*CURVE_KEYS, "site_id"]
    )


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each calculator's ROC curve with 101 points for plotting, and include its AUC."""
    return roc.sketch_curve(load_scored_assessments(spark, data_dir), CURVE_KEYS)


def calculator_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per calculator with its accuracy, AUC and F1 on the test exams."""
    test_assessments = load_scored_assessments(spark, data_dir).where(
        col("phase") == "test"
    )
    return roc.outcomes_with_auc(test_assessments, ["calculator"]).select(
        "calculator",
        metrics.n_cases().alias("n_test"),
        metrics.accuracy().alias("accuracy"),
        "auc",
        metrics.f1().alias("f1"),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the calculators by accuracy, AUC and F1 on the test exams."""
    scores = calculator_scoreboard(spark, data_dir).unpivot(
        "calculator", ["accuracy", "auc", "f1"], "metric", "score"
    )
    rank = F.rank().over(
        Window.partitionBy("metric").orderBy(
            round_for_ranking(col("score")).desc_nulls_last()
        )
    )
    return scores.withColumn("place", when(isnotnull("score"), rank))


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every revision of each site's scorecard on that site's exams."""
    scorecards = read_table(spark, data_dir, "scorecards")
    revision_keys = ["site_id", "revision"]
    results = (
        load_labelled_exams(spark, data_dir)
        .join(scorecards, "site_id")
        .withColumn("logit", scorecard_logit())
        .withColumn("prediction", (col("logit") > 0).cast("int"))
        .groupBy(*revision_keys)
        .agg(
            *metrics.outcome_counts(),
            avg(sigmoid(col("logit"))).alias("mean_probability")
        )
        .withColumns({"accuracy": metrics.accuracy(), "f1": metrics.f1()})
    )
    all_revisions = (
        scorecards.select(*revision_keys)
        .join(results, revision_keys, "left")
        .fillna(0, list(metrics.OUTCOMES))
    )
    return all_revisions.select(
        *revision_keys, *metrics.OUTCOMES, "accuracy", "f1", "mean_probability"
    )
