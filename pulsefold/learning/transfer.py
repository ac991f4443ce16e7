"""Cross-cohort validation: evaluate each cohort's logistic model on every cohort."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.execution import collect_bounded, create_local_df, union_all
from pulsefold.learning.linear import Logistic
from pulsefold.operators.arrays import to_matrix, iter_groups
from pulsefold.operators.scaling import Scaler

# The output has one row per pair of cohorts, which limits the practical number of cohorts.
MAX_MODELS = 20_000
MODELS_PER_SCAN = 500

_SUMS_SCHEMA = "model_cohort bigint, cohort bigint, n_rows bigint, n_right bigint, probability double"


def validate_across_cohorts(
    scaler: Scaler, model: Logistic, examples_df: DataFrame
) -> DataFrame:
    """Compute ``n_rows``, ``mean_probability`` and ``accuracy`` per ``model_cohort`` and ``cohort`` on unscaled rows.

    Each model's scaling is folded into its coefficients. Tasks score a block of rows against a batch of models
    with one matrix multiplication and emit partial sums, which avoids a cross join of rows and models.
    """
    model_rows = collect_bounded(
        model.coefficients.join(scaler.scaling, "cohort"), MAX_MODELS, "models"
    )
    input_df = examples_df.select("cohort", "features", "label")
    partial_sums = [create_local_df(examples_df.sparkSession, [], _SUMS_SCHEMA)]
    for model_batch in batched(model_rows, MODELS_PER_SCAN):
        weights = np.array([np.divide(row.weights, row.spreads) for row in model_batch])
        intercepts = np.array(
            [
                row.intercept - model_weights @ row.centers
                for row, model_weights in zip(model_batch, weights, strict=True)
            ]
        )
        evaluate = partial(
            _compute_validation_sums,
            owners=[row.cohort for row in model_batch],
            weights=weights,
            intercepts=intercepts,
        )
        partial_sums.append(input_df.mapInArrow(evaluate, _SUMS_SCHEMA))
    n_rows = F.sum("n_rows")
    return (
        union_all(partial_sums)
        .groupBy("model_cohort", "cohort")
        .agg(
            n_rows.alias("n_rows"),
            (F.sum("probability") / n_rows).alias("mean_probability"),
            (F.sum("n_right") / n_rows).alias("accuracy"),
        )
    )


def _compute_validation_sums(
    batches: Iterator[pa.RecordBatch],
    owners: list[int],
    weights: np.ndarray,
    intercepts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for cohort, rows in (
        group for batch in batches for group in iter_groups(batch, "cohort")
    ):
        logits = to_matrix(rows["features"]) @ weights.T + intercepts
        yield pa.record_batch(
            {
                "model_cohort": owners,
                "cohort": [cohort] * len(owners),
                "n_rows": [len(rows)] * len(owners),
                "n_right": ((logits > 0) == rows["label"].to_numpy()[:, None]).sum(
                    axis=0
                ),
                "probability": np.exp(-np.logaddexp(0, -logits)).sum(axis=0),
            }
        )
