"""Shared classifier interface and helpers."""

from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit. An unconverged model is never returned."""


class Model(Protocol):
    """One fitted classifier per cohort, with parameters stored in DataFrames keyed by ``cohort``."""

    def score(self, examples: DataFrame) -> DataFrame:
        """Replace ``features`` with a ``score`` and a 0/1 ``prediction``, dropping cohorts that have no model."""


def with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    """Add a ``prediction`` column that is 1 where the score is strictly above the threshold."""
    return scored.withColumn("prediction", (col("score") > threshold).cast("int"))


def create_rng(*keys: int) -> np.random.Generator:
    """Create a random generator seeded by ``keys``, so task retries are deterministic."""
    return np.random.default_rng([int(key) % 2**64 for key in keys])
