"""Warm-start fitting of linear models on a bounded sample of each cohort, parallelized over cohorts and configs."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from pulsefold.execution import collect_bounded, materialize, create_local_df
from pulsefold.functions.hashing import uniform
from pulsefold.learning.objective import (
    FeatureMap,
    Loss,
    RbfKernel,
    FitConfig,
    compute_block_gram,
    compute_block_sums,
)
from pulsefold.learning.problem import FIT_SCHEMA, ClassCounts, CohortProblem
from pulsefold.operators import blocks
from pulsefold.operators.arrays import to_matrix, single_row_columns
from pulsefold.operators.ordering import top_n_per_group

MAX_STEPS = 5000
# Maximum number of design matrix entries used for the initial curvature estimate.
GRAM_TERMS = 1 << 23
# The relative objective gap between the sample and cohort optima is about terms / rows. Fit to this fraction of it.
WARM_START_PRECISION = 0.05

_STATE_SCHEMA = (
    "start array<double>, rounding double, history array<double>, gram array<double>"
)


def draw_samples(
    rows: DataFrame, counts: dict[int, ClassCounts], sample_size: int, n_landmarks: int
) -> DataFrame:
    """Sample about ``sample_size`` rows per cohort, plus landmarks. Each kernel uses a prefix of the landmarks."""
    rates = [
        (cohort, sample_size / class_counts.n_rows)
        for cohort, class_counts in counts.items()
    ]
    with_rate_df = rows.join(
        broadcast(
            create_local_df(rows.sparkSession, rates, "cohort bigint, rate double")
        ),
        "cohort",
    )
    samples_df = with_rate_df.withColumn("draw", uniform("rehearsal", "row_id")).where(
        col("draw") < col("rate")
    )
    if not n_landmarks:
        return samples_df
    landmarks_df = _select_landmarks(
        with_rate_df, [cohort for cohort, rate in rates if rate < 1], n_landmarks
    )
    return samples_df.unionByName(landmarks_df, allowMissingColumns=True)


def fit_warm_starts(
    samples_df: DataFrame,
    counts: dict[int, ClassCounts],
    loss: Loss,
    settings: Sequence[FitConfig],
    kernel: RbfKernel | None,
) -> DataFrame:
    """Return one row per ``cohort`` and ``model`` with its sample fit and state for :func:`resume_from_warm_start`."""
    n_cores = samples_df.sparkSession.sparkContext.defaultParallelism
    n_cohorts = max(len(counts), 1)
    n_shares = min(len(settings), math.ceil(n_cores / n_cohorts))
    fit_group = partial(
        _fit_sample,
        counts=counts,
        loss=loss,
        settings=settings,
        kernel=kernel,
        n_shares=n_shares,
    )
    schema = StructType.fromDDL(
        f"cohort bigint, model bigint, {FIT_SCHEMA}, {_STATE_SCHEMA}"
    )
    return blocks.apply_to_groups(
        samples_df,
        ["cohort"],
        fit_group,
        schema,
        n_shares,
        min(n_cores, n_cohorts * n_shares),
    )


def _select_landmarks(
    with_rate_df: DataFrame, large_cohorts: Sequence[int], n_landmarks: int
) -> DataFrame:
    """Select the distinct feature vectors with the lowest ``draw`` values in each cohort.

    Rows with a draw above the cohort's sampling ``rate`` are shuffled only if too few fall below it.
    """
    candidates_df = with_rate_df.withColumn("draw", uniform("landmark", "features"))

    def select_lowest_draws(rows: DataFrame) -> DataFrame:
        distinct_df = rows.select("cohort", "features", "draw").distinct()
        return top_n_per_group(distinct_df, ["cohort"], ["draw"], n_landmarks).drop(
            "place"
        )

    landmarks_df = select_lowest_draws(candidates_df.where(col("draw") < col("rate")))
    if not large_cohorts:
        return landmarks_df
    landmarks_df = materialize(landmarks_df)
    counts_df = (
        landmarks_df.where(col("cohort").isin(large_cohorts)).groupBy("cohort").count()
    )
    landmark_counts = dict(collect_bounded(counts_df, len(large_cohorts), "cohorts"))
    needs_fallback = col("cohort").isin(
        [
            cohort
            for cohort in large_cohorts
            if landmark_counts.get(cohort, 0) < n_landmarks
        ]
    )
    return landmarks_df.where(~needs_fallback).unionByName(
        select_lowest_draws(candidates_df.where(needs_fallback))
    )


def _fit_sample(
    sample: pa.Table,
    counts: dict[int, ClassCounts],
    loss: Loss,
    settings: Sequence[FitConfig],
    kernel: RbfKernel | None,
    n_shares: int,
) -> Iterator[dict]:
    """Fit this task's share of the models to one cohort's sample. Rows with a null label are landmarks."""
    sample = sample.sort_by("draw")
    is_landmark = sample["label"].is_null().to_numpy()
    landmarks = to_matrix(sample["features"])[is_landmark][
        : kernel.n_landmarks if kernel else 0
    ]
    feature_map, sample = FeatureMap.of(landmarks, kernel), sample.filter(~is_landmark)
    cohort, share, rate = (
        sample[name][0].as_py() for name in ("cohort", "share", "rate")
    )
    scale = counts[cohort].n_rows / len(sample)
    model_ids = np.array_split(range(len(settings)), n_shares)[share]
    chunks = list(feature_map.pieces(sample))
    gram_chunks = [
        terms for terms, _ in chunks[: math.ceil(GRAM_TERMS / chunks[0][0].size)]
    ]
    gram = (
        counts[cohort].n_rows
        / sum(map(len, gram_chunks))
        * sum(compute_block_gram(terms, feature_map.basis) for terms in gram_chunks)
    )
    if kernel and rate < 1:
        loss = replace(
            loss,
            tolerance=max(
                loss.tolerance,
                WARM_START_PRECISION * (1 - rate) * len(gram) / len(sample),
            ),
        )
    problem = CohortProblem(
        feature_map,
        gram,
        counts[cohort],
        loss,
        [settings[model_id] for model_id in model_ids],
    )
    for _ in range(MAX_STEPS):
        if not (trials := problem.trials()):
            break
        sums = scale * sum(
            compute_block_sums(loss.name, terms, feature_map.basis, chunk, trials)
            for terms, chunk in chunks
        )
        for model_id, vector in zip(trials["models"], sums, strict=True):
            problem.descents[model_id].advance(vector)

    labels = sample["label"].to_numpy()
    folds = sample["fold"].to_numpy()
    for model_id, fit, optimizer in zip(
        model_ids, problem.fits(), problem.descents, strict=True
    ):
        # A sample can be separable or miss a class even when the full cohort does not, so its estimate diverges.
        train_labels = labels[folds != optimizer.setting.fold]
        has_optimum = 0 < train_labels.sum() < len(
            train_labels
        ) and not optimizer.runs_away(gram)
        yield single_row_columns(
            cohort=cohort,
            model=model_id,
            **vars(fit),
            start=optimizer.best_point() * has_optimum,
            rounding=optimizer.rounding,
            history=np.ravel(optimizer.history) if rate < 1 else None,
            gram=gram.ravel() if rate < 1 and model_id == 0 else None,
        )


def resume_from_warm_start(
    states: pa.Table,
    feature_map: FeatureMap,
    counts: ClassCounts,
    loss: Loss,
    settings: Sequence[FitConfig],
) -> CohortProblem:
    """Initialize a large cohort's optimizers from their warm-start states."""
    states = states.sort_by("model")
    shape = feature_map.basis.shape
    problem = CohortProblem(
        feature_map,
        to_matrix(states["gram"][:1]).reshape(shape),
        counts,
        loss,
        settings,
    )
    state_columns = (
        to_matrix(states["start"]),
        states["rounding"].to_numpy(),
        states["history"],
    )
    for optimizer, initial_point, rounding, history in zip(
        problem.descents, *state_columns, strict=True
    ):
        optimizer.trial, optimizer.rounding = initial_point, rounding
        optimizer.history.extend(
            history.values.to_numpy().reshape(-1, 2, len(initial_point))
        )
    return problem
