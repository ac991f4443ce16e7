"""Logistic regression and linear support vector classifiers."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, explode, lit, map_from_arrays

from pulsefold.execution import broadcast_if_small, create_local_df
from pulsefold.functions.arithmetic import sigmoid, total
from pulsefold.learning.base import with_prediction
from pulsefold.learning.objective import FitConfig
from pulsefold.learning.problem import FitResult
from pulsefold.learning.solver import HINGE_LOSS, LOG_LOSS, fit_linear_models
from pulsefold.operators.examples import feature_names, feature_values

COEFFICIENTS_SCHEMA = "cohort bigint, grid_no int, c double, weights array<double>, intercept double, objective double, n_train bigint"


def build_coefficient_table(
    spark: SparkSession, fits: Mapping[int, Mapping[FitConfig, FitResult]]
) -> DataFrame:
    """Build a table with one row per cohort and config; ``grid_no`` is the 1-based config index."""
    rows = (
        (
            cohort,
            grid_no,
            config.c,
            fit.weights,
            fit.intercept,
            fit.objective,
            fit.n_train,
        )
        for cohort, cohort_fits in fits.items()
        for grid_no, (config, fit) in enumerate(cohort_fits.items(), start=1)
    )
    return create_local_df(spark, rows, COEFFICIENTS_SCHEMA)


def coefficient_terms(features: list[str]) -> Column:
    """Explode a coefficient table row into a ``term`` and ``coefficient`` for each feature and the intercept."""
    coefficients = array_append("weights", col("intercept"))
    return explode(map_from_arrays(lit([*features, "intercept"]), coefficients)).alias(
        "term", "coefficient"
    )


def _compute_margins(
    examples: DataFrame, coefficients: DataFrame, *extra_columns: str
) -> DataFrame:
    margin = col("intercept") + total(
        feature_values(examples, "features[{i}] * weights[{i}]")
    )
    models = coefficients.select("cohort", *extra_columns, "weights", "intercept")
    joined = examples.join(
        broadcast_if_small(models, len(feature_names(examples))), "cohort"
    )
    return joined.withColumn("score", margin).drop("features", "weights", "intercept")


@dataclass(frozen=True)
class Logistic:
    """Regularized logistic regression per cohort. The score is the probability of label 1."""

    coefficients: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        c: float = 1.0,
        penalty: str = "l2",
        balanced: bool = False,
    ) -> Self:
        """Minimize the penalty plus ``c`` times the summed log loss."""
        fits = fit_linear_models(train, LOG_LOSS, [FitConfig(c, penalty, balanced)])
        return cls(build_coefficient_table(train.sparkSession, fits))

    def score(self, examples: DataFrame) -> DataFrame:
        """See :meth:`pulsefold.learning.base.Model.score`."""
        return with_prediction(
            _compute_margins(examples, self.coefficients).withColumn(
                "score", sigmoid(col("score"))
            ),
            0.5,
        )

    def predict_grid(self, examples: DataFrame) -> DataFrame:
        """Score each row once per ``grid_no`` in its cohort, returning that model's logit as ``score``."""
        return with_prediction(
            _compute_margins(examples, self.coefficients, "grid_no"), 0.0
        )


@dataclass(frozen=True)
class LinearSvm:
    """Linear support vector classifier per cohort. The score is the margin. Feature scaling is not required."""

    coefficients: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, c: float = 1.0) -> Self:
        """Minimize half the squared weight norm plus ``c`` times the summed hinge loss."""
        return cls(
            build_coefficient_table(
                train.sparkSession, fit_linear_models(train, HINGE_LOSS, [FitConfig(c)])
            )
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """See :meth:`pulsefold.learning.base.Model.score`."""
        return with_prediction(_compute_margins(examples, self.coefficients), 0.0)
