"""Predictions, coefficients and feature importances of individual models."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, posexplode, row_number

from pulsefold.execution import materialize, repartition_small_scan
from pulsefold.learning import inference, pooled, transfer
from pulsefold.learning.bagging import ForestShape
from pulsefold.learning.base import Model
from pulsefold.learning.binning import Binned
from pulsefold.learning.forest import Forest, feature_importance, grow_trees
from pulsefold.learning.kernel import LANDMARKS, CalibratedSvm
from pulsefold.learning.linear import Logistic, coefficient_terms
from pulsefold.learning.lineup import MODEL_TRAINERS
from pulsefold.learning.search import with_folds
from pulsefold.learning.selection import TREE_DEPTH, TREES_PER_CANDIDATE, rank_features
from pulsefold.operators import metrics
from pulsefold.operators.splitting import filter_test_rows, filter_train_rows
from pulsefold.plans.cohorts import (
    load_exam_examples,
    load_extract_examples,
    standardize_examples,
    load_study_examples,
)
from pulsefold.schema import RISK_FACTORS

LASSO_STRENGTHS = (0.01, 0.1, 1.0, 10.0, 100.0)
FOREST_SIZES = range(1, 1000, 100)
CALIBRATION_FOLDS = 5


def _predict_exams(
    exams: DataFrame,
    fit: Callable[[DataFrame], Model],
    score_col: str,
    *extra_cols: str
) -> DataFrame:
    scored = fit(filter_train_rows(exams)).score(exams.drop("site_id"))
    renamed = scored.withColumnsRenamed({"row_id": "exam_id", "score": score_col})
    return renamed.select(
        "exam_id", "split", "label", *extra_cols, score_col, "prediction"
    )


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regularised logistic regression on all sites and predict each exam's disease probability."""
    _, exams = standardize_examples(load_exam_examples(spark, data_dir))
    return _predict_exams(exams, pooled.fit_logistic, "probability")


def svm_rbf_predict(
    spark: SparkSession, data_dir: str, n_landmarks: int = LANDMARKS
) -> DataFrame:
    """Fit one RBF SVM on all sites, approximating the kernel with ``n_landmarks`` rows; return each exam's margin."""
    _, exams = standardize_examples(
        repartition_small_scan(load_exam_examples(spark, data_dir))
    )
    return _predict_exams(
        exams, partial(MODEL_TRAINERS["svm"], n_landmarks=n_landmarks), "margin"
    )


def forest_predict(spark: SparkSession, data_dir: str, max_depth: int = 8) -> DataFrame:
    """Fit a 400-tree random forest of ``max_depth`` on all sites and predict each exam's disease probability."""
    exams = materialize(repartition_small_scan(load_exam_examples(spark, data_dir)))
    return _predict_exams(
        exams, partial(MODEL_TRAINERS["forest"], max_depth=max_depth), "probability"
    )


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one unpruned decision tree on all sites and return each exam's leaf ID and probability."""
    return _predict_exams(
        load_exam_examples(spark, data_dir),
        MODEL_TRAINERS["tree"],
        "probability",
        "leaf_id",
    )


def site_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression per site and return its coefficients on the standardised scale."""
    scaler, train = standardize_examples(
        filter_train_rows(load_exam_examples(spark, data_dir, per_site=True))
    )
    coefficients = Logistic.fit(train).coefficients
    return coefficients.select(
        col("cohort").alias("site_id"), coefficient_terms(scaler.features), "n_train"
    )


def cross_site_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each site's logistic regression on every site's test exams, to measure cross-site generalisation."""
    exams = load_exam_examples(spark, data_dir, per_site=True)
    scaler, train = standardize_examples(filter_train_rows(exams))
    results = transfer.validate_across_cohorts(
        scaler, Logistic.fit(train), filter_test_rows(exams)
    )
    return results.withColumnsRenamed(
        {"model_cohort": "train_site_id", "cohort": "test_site_id", "n_rows": "n_test"}
    )


def sparse_balanced_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced logistic regressions at five L1 strengths, to show which coefficients shrink to zero."""
    scaler, train = standardize_examples(
        filter_train_rows(load_study_examples(spark, data_dir, RISK_FACTORS))
    )
    regularization_path = pooled.lasso_path(train, LASSO_STRENGTHS, balanced=True)
    return regularization_path.select(
        "grid_no", "c", coefficient_terms(scaler.features), "objective"
    )


def logit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of the main risk factors, without an intercept, with standard errors and p-values."""
    return inference.estimate_effects(load_study_examples(spark, data_dir)).drop(
        "cohort", "with_intercept"
    )


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each main risk factor's per-unit odds ratio and 95% confidence interval, without and with an intercept."""
    effects = inference.estimate_effects(
        load_study_examples(spark, data_dir), intercepts=(False, True)
    )
    return inference.to_odds_ratios(effects).drop("cohort")


def svm_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert RBF SVM margins to calibrated probabilities for the extract's test records."""
    _, records = standardize_examples(load_extract_examples(spark, data_dir))
    model = CalibratedSvm.fit(
        with_folds(filter_train_rows(records), CALIBRATION_FOLDS), CALIBRATION_FOLDS
    )
    scored = model.score(filter_test_rows(records))
    return scored.select(
        col("row_id").alias("record_id"),
        "label",
        col("score").alias("margin"),
        "probability",
    )


def forest_importance(
    spark: SparkSession, data_dir: str, max_depth: int = 6
) -> DataFrame:
    """Rank the risk factors by importance in a class-balanced random forest of 1,000 trees of ``max_depth``."""
    binned = Binned.of(load_study_examples(spark, data_dir, RISK_FACTORS))
    trees = grow_trees(
        binned.blocks, binned.width, ForestShape(1000, max_depth, balanced=True)
    )
    cohort_sizes = binned.blocks.groupBy("cohort").agg(F.max("n_rows").alias("n"))
    features = cohort_sizes.select(
        "*", posexplode(lit(list(RISK_FACTORS))).alias("position", "feature")
    )
    importances = features.join(
        feature_importance(trees), ["cohort", "position"], "left"
    ).fillna(0.0, ["importance"])
    rank = row_number().over(
        Window.partitionBy("cohort").orderBy(desc("importance"), "position")
    )
    return importances.select("feature", "n", "importance", rank.alias("place"))


def forest_size_sweep(
    spark: SparkSession, data_dir: str, max_depth: int = 6
) -> DataFrame:
    """Report test accuracy on the encoded extract for random forests of 1 to 901 trees of ``max_depth``."""
    records = materialize(
        repartition_small_scan(load_extract_examples(spark, data_dir, encoded=True))
    )
    train = filter_train_rows(records)
    scored = Forest.fit(train, max(FOREST_SIZES), max_depth).score_by_size(
        filter_test_rows(records), FOREST_SIZES
    )
    return metrics.count_outcomes(scored, ["n_trees"]).select(
        "n_trees",
        lit(train.count()).cast("bigint").alias("n_train"),
        metrics.n_cases().alias("n_test"),
        metrics.n_right().alias("n_correct"),
        metrics.accuracy().alias("test_accuracy"),
    )


def shadow_feature_selection(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = TREE_DEPTH,
    trees_per_candidate: int = TREES_PER_CANDIDATE,
) -> DataFrame:
    """Select all relevant risk factors by repeatedly testing them against shuffled copies (shadow features).

    Each trial's forest has ``trees_per_candidate`` trees of ``max_depth`` for each candidate feature at a split.
    """
    examples = load_study_examples(spark, data_dir, RISK_FACTORS)
    return rank_features(
        examples, max_depth=max_depth, trees_per_candidate=trees_per_candidate
    )
