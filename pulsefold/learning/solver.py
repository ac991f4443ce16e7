"""Distributed solver that fits many linear models in a few shared passes over the data.

A grid of 20 configs and 10 folds is 200 models, and there may be one such grid per site. Fitting them
one at a time would scan the data thousands of times. Instead:

1. Every model is *warm-started* on a bounded sample of its cohort. If the cohort is no larger than the
   sample, this is the final fit.
2. Models for larger cohorts then train to convergence on the full cohort. Each pass computes the loss and
   its derivatives for every unconverged model. Spark aggregates them, and only the sums reach the driver.
   Hinge models need many iterations, so they train on progressively larger random subsamples (*tiers*),
   ending with the full cohort. The larger the cohort, the fewer iterations remain for that final tier.

In both cases a model must meet the same convergence criterion on all its rows, or the call fails.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import fields
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, floor, least, lit, log

from pulsefold.execution import (
    BROADCAST_BYTES,
    cached,
    collect_bounded,
    run_concurrently,
    materialize,
)
from pulsefold.functions.hashing import uniform
from pulsefold.learning.base import ConvergenceError
from pulsefold.learning.objective import (
    N_TOTALS,
    ROWS_PER_CHUNK,
    FeatureMap,
    Loss,
    RbfKernel,
    FitConfig,
    compute_block_sums,
)
from pulsefold.learning.problem import ClassCounts, FitResult, CohortProblem
from pulsefold.learning.rehearsal import (
    draw_samples,
    fit_warm_starts,
    resume_from_warm_start,
)
from pulsefold.operators import blocks
from pulsefold.operators.arrays import (
    to_column_dict,
    iter_rows,
    coalesce_batches,
    to_list_column,
    to_matrix,
    single_row_columns,
    iter_groups,
)
from pulsefold.operators.examples import feature_names
from pulsefold.operators.tabulation import count_classes

LOG_LOSS = Loss("log", tolerance=1e-13)
HINGE_LOSS = Loss("hinge", tolerance=1e-7, max_gap=2e-3)

REHEARSAL_ROWS = 1 << 15
MAX_PASSES = 1000
MAX_MODELS = 20_000
# Large cohorts are trained in batches of about this many models to bound the data sent and collected per pass.
MODELS_PER_WAVE = 256
ROWS_PER_TASK = 1 << 20
# Tier 0 contains all rows, and each subsequent tier is smaller by this factor.
TIER_RATIO = 4
MIN_TIER_ROWS_PER_LABEL = 100
# Approximate number of design matrix entries processed at a time, sized to fit in the CPU cache.
TERMS_PER_CHUNK = 1 << 17
# Memory used by one model's intermediate results per row, measured in design matrix entries.
TERMS_PER_MODEL = 10

_PACKED_DTYPES = {
    "features": np.float64,
    "unseen": np.float64,
    "label": np.int8,
    "fold": np.int32,
}
_BLOCKS_SCHEMA = "cohort bigint, tier bigint, " + ", ".join(
    f"{name} binary" for name in _PACKED_DTYPES
)
_SUMS_SCHEMA = "cohort bigint, kernel bigint, model bigint, vector array<double>"


def fit_linear_models(
    train_df: DataFrame,
    loss: Loss,
    settings: Sequence[FitConfig],
    kernel: RbfKernel | None = None,
) -> dict[int, dict[FitConfig, FitResult]]:
    """Fit each config on every cohort where its training rows have both classes. Folds require a ``fold`` column."""
    return fit_per_kernel(train_df, loss, {kernel: settings})[kernel]


def fit_per_kernel(
    train_df: DataFrame,
    loss: Loss,
    grids: Mapping[RbfKernel | None, Sequence[FitConfig]],
) -> dict[RbfKernel | None, dict[int, dict[FitConfig, FitResult]]]:
    """Fit each kernel's configs as in :func:`fit_linear_models`, sharing passes over a single copy of the data."""
    has_folds = any(
        config.fold is not None for settings in grids.values() for config in settings
    )
    fold_col = col("fold") if has_folds else lit(0)
    n_features = len(feature_names(train_df))
    rows = train_df.select(
        "cohort", "row_id", "features", "label", fold_col.alias("fold")
    )
    counts = _collect_class_counts(rows, MAX_MODELS // max(map(len, grids.values())))
    large_cohorts = [
        cohort
        for cohort, class_counts in counts.items()
        if class_counts.n_rows > REHEARSAL_ROWS
    ]
    n_landmarks = [kernel.n_landmarks if kernel else 0 for kernel in grids]
    samples_df = draw_samples(rows, counts, REHEARSAL_ROWS, max(n_landmarks))
    samples_df = materialize(samples_df) if len(grids) > 1 else samples_df
    fits = {kernel: {cohort: {} for cohort in counts} for kernel in grids}

    def run_warm_start(kernel: RbfKernel | None) -> DataFrame:
        states_df = fit_warm_starts(samples_df, counts, loss, grids[kernel], kernel)
        states_df = materialize(states_df) if large_cohorts else states_df
        results_df = states_df.select(
            "cohort", "model", *(field.name for field in fields(FitResult))
        )
        for cohort, model_id, *fit_values in sorted(
            collect_bounded(
                results_df.where(~_in_cohorts(large_cohorts)), MAX_MODELS, "models"
            )
        ):
            fits[kernel][cohort][grids[kernel][model_id]] = FitResult(*fit_values)
        return states_df

    warm_starts = run_concurrently(
        train_df.sparkSession,
        {kernel: partial(run_warm_start, kernel) for kernel in grids},
    )
    n_configs = sum(map(len, grids.values()))
    feature_map_bytes = sum(16 * (1 + n_features + n) ** 2 for n in n_landmarks)
    for cohort_batch in batched(
        large_cohorts,
        max(1, min(MODELS_PER_WAVE // n_configs, BROADCAST_BYTES // feature_map_bytes)),
    ):
        problems = defaultdict(list)
        for kernel, settings in grids.items():
            for cohort, states in iter_groups(
                warm_starts[kernel].where(_in_cohorts(cohort_batch)).toArrow(), "cohort"
            ):
                feature_map = FeatureMap.of(
                    to_matrix(states["landmarks"])[0].reshape(-1, n_features), kernel
                )
                problems[cohort].append(
                    resume_from_warm_start(
                        states, feature_map, counts[cohort], loss, settings
                    )
                )
        _run_until_converged(rows.where(_in_cohorts(cohort_batch)), loss, problems)
        for cohort, cohort_problems in problems.items():
            for kernel, problem in zip(grids, cohort_problems, strict=True):
                fits[kernel][cohort] = dict(
                    zip(grids[kernel], problem.fits(), strict=True)
                )
    return {
        kernel: _require_converged_fits(kernel_fits, counts)
        for kernel, kernel_fits in fits.items()
    }


def _require_converged_fits(
    fits: dict[int, dict[FitConfig, FitResult]], counts: dict[int, ClassCounts]
) -> dict[int, dict[FitConfig, FitResult]]:
    """Return the fits trained on both classes. Raise ``ConvergenceError`` if any model did not converge."""
    if n_unconverged := sum(
        not fit.converged
        for cohort_fits in fits.values()
        for fit in cohort_fits.values()
    ):
        raise ConvergenceError(
            f"{n_unconverged} models reached the step limit before converging."
        )
    return {
        cohort: {
            config: fit
            for config, fit in cohort_fits.items()
            if counts[cohort].can_fit(config.fold)
        }
        for cohort, cohort_fits in fits.items()
    }


def _in_cohorts(cohorts: Sequence[int]) -> Column:
    return col("cohort").isin(list(cohorts))


def _collect_class_counts(rows: DataFrame, max_cohorts: int) -> dict[int, ClassCounts]:
    """Collect per-fold class counts for the cohorts that contain both classes."""
    counts_df = (
        count_classes(rows, ["cohort", "fold"])
        .groupBy("cohort")
        .agg(
            collect_list(array("fold", "n_healthy", "n_diseased")).alias("folds"),
            least(F.sum("n_healthy"), F.sum("n_diseased")).alias("n_rarer"),
        )
    )
    count_rows = sorted(
        collect_bounded(counts_df.where(col("n_rarer") > 0), max_cohorts, "cohorts")
    )
    return {
        row.cohort: ClassCounts(
            {fold: class_counts for fold, *class_counts in row.folds}
        )
        for row in count_rows
    }


def _run_until_converged(
    rows: DataFrame, loss: Loss, problems_by_cohort: dict[int, list[CohortProblem]]
) -> None:
    """Iterate until every model converges on its full cohort or hits the pass limit. Cohorts have one problem per kernel."""
    sc = rows.sparkSession.sparkContext
    problems = {
        (cohort, kernel): problem
        for cohort, group in problems_by_cohort.items()
        for kernel, problem in enumerate(group)
    }
    n_cores = sc.defaultParallelism
    n_rows = sum(group[0].counts.n_rows for group in problems_by_cohort.values())
    n_tasks = n_cores * (1 + n_rows // (n_cores * ROWS_PER_TASK))
    initial_tiers = {
        key: _choose_initial_tier(problem, loss) for key, problem in problems.items()
    }
    tier_col = least(
        floor(-log(float(TIER_RATIO), uniform("tier", "row_id"))),
        lit(max(initial_tiers.values())),
    )
    designs = sc.broadcast(
        {
            cohort: [vars(problem.design) for problem in group]
            for cohort, group in problems_by_cohort.items()
        }
    )
    tiered_df = rows.withColumn("tier", tier_col).drop("row_id")
    packed_df = tiered_df.mapInArrow(
        partial(_pack_blocks, block_rows=min(n_rows // (16 * n_tasks) + 1, 1 << 13)),
        _BLOCKS_SCHEMA,
    )
    packed_df = packed_df.repartition(n_cores) if n_tasks == n_cores else packed_df
    with cached(
        packed_df.mapInArrow(partial(_add_unseen, designs=designs), _BLOCKS_SCHEMA)
    ) as cached_df:
        for tier in range(max(initial_tiers.values()), -1, -1):
            active_problems = {
                key: problem
                for key, problem in problems.items()
                if initial_tiers[key] >= tier
            }
            for _ in range(MAX_PASSES):
                trials = {
                    key: pending
                    for key, problem in active_problems.items()
                    if (pending := problem.trials())
                }
                if not trials:
                    break
                evaluate = partial(
                    _partition_sums, loss=loss.name, designs=designs, trials=trials
                )
                active_df = cached_df.where(
                    (col("tier") >= tier)
                    & _in_cohorts(sorted({cohort for cohort, _ in trials}))
                )
                sums_df = blocks.sum_vectors(
                    active_df.mapInArrow(evaluate, _SUMS_SCHEMA),
                    ["cohort", "kernel", "model"],
                    n_tasks,
                )
                for cohort, cohort_sums in iter_groups(sums_df.toArrow(), "cohort"):
                    for kernel, kernel_sums in iter_groups(cohort_sums, "kernel"):
                        _apply_tier_sums(problems[cohort, kernel], kernel_sums)
            for problem in active_problems.values() if tier else ():
                problem.reopen()
    designs.unpersist()


def _choose_initial_tier(problem: CohortProblem, loss: Loss) -> int:
    """Choose the smallest subsample well above the warm-start size with enough minority-class rows for each model."""
    active_folds = [
        optimizer.setting.fold for optimizer in problem.descents if not optimizer.done
    ]
    n_minority = min(
        (problem.counts.outside(fold).min() for fold in active_folds), default=0
    )
    max_downsampling = min(
        problem.counts.n_rows / (2 * REHEARSAL_ROWS),
        n_minority / MIN_TIER_ROWS_PER_LABEL,
    )
    return (
        int(math.log(max_downsampling, TIER_RATIO))
        if loss.name == "hinge" and max_downsampling > 1
        else 0
    )


def _apply_tier_sums(problem: CohortProblem, sums: pa.Table) -> None:
    """Scale a tier's sums to the cohort size, project them onto the basis and step the optimizers.

    The last element of each vector is the tier's row count.
    """
    vectors = to_matrix(sums["vector"])
    basis = problem.design.basis
    vectors = vectors[:, :-1] * (problem.counts.n_rows / vectors[:, -1:])
    gradient_slice = slice(N_TOTALS, N_TOTALS + len(basis))
    vectors[:, gradient_slice] = vectors[:, gradient_slice] @ basis
    if (hessians := vectors[:, gradient_slice.stop :]).size:
        hessians[:] = (basis.T @ hessians.reshape(-1, *basis.shape) @ basis).reshape(
            hessians.shape
        )
    for model_id, vector in zip(sums["model"].to_pylist(), vectors, strict=True):
        problem.descents[model_id].advance(vector)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows into binary blocks by cohort and tier to avoid per-row conversion on every pass."""
    for cohort, cohort_rows in (
        group
        for table in coalesce_batches(batches)
        for group in iter_groups(table, "cohort")
    ):
        for tier, rows in iter_groups(cohort_rows, "tier"):
            for block in rows.to_batches(block_rows):
                columns = to_column_dict(block) | {
                    "features": to_matrix(block["features"]),
                    "unseen": [],
                }
                packed = {
                    name: np.asarray(columns[name]).astype(dtype).tobytes()
                    for name, dtype in _PACKED_DTYPES.items()
                }
                yield pa.record_batch(
                    single_row_columns(cohort=cohort, tier=tier, **packed)
                )


def _iter_block_chunks(
    block: dict, feature_map: FeatureMap, kernel: int = 0, n_models: int = 0
) -> Iterator[dict[str, np.ndarray]]:
    """Unpack a block into chunks of column arrays. Its ``unseen`` buffer concatenates the values of all kernels."""
    columns = {
        name: np.frombuffer(block[name], dtype)
        for name, dtype in _PACKED_DTYPES.items()
    }
    terms_per_row = max(len(feature_map.basis), TERMS_PER_MODEL * n_models)
    n_rows = len(columns["label"])
    chunk_size = np.clip(TERMS_PER_CHUNK // terms_per_row, 256, ROWS_PER_CHUNK)
    columns |= {
        "features": columns["features"].reshape(n_rows, -1),
        "unseen": columns["unseen"][kernel * n_rows :],
    }
    for start in range(0, n_rows, chunk_size):
        yield {
            name: values[start : min(start + chunk_size, n_rows)]
            for name, values in columns.items()
        }


def _add_unseen(
    batches: Iterator[pa.RecordBatch], designs: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        feature_maps = (FeatureMap(**attrs) for attrs in designs.value[block["cohort"]])
        unseen = [
            feature_map.unseen(chunk["features"])
            for feature_map in feature_maps
            for chunk in _iter_block_chunks(block, feature_map)
        ]
        yield pa.RecordBatch.from_pylist(
            [block | {"unseen": np.concatenate(unseen).tobytes()}]
        )


def _partition_sums(
    batches: Iterator[pa.RecordBatch], loss: str, designs: Broadcast, trials: dict
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    row_counts = defaultdict(int)
    for block in iter_rows(batches):
        for kernel, attrs in enumerate(designs.value[block["cohort"]]):
            if (key := (block["cohort"], kernel)) not in trials:
                continue
            feature_map = FeatureMap(**attrs)
            for chunk in _iter_block_chunks(
                block, feature_map, kernel, len(trials[key]["models"])
            ):
                sums[key] += compute_block_sums(
                    loss, feature_map.terms(chunk["features"]), None, chunk, trials[key]
                )
                row_counts[key] += len(chunk["label"])
    for key, vectors in sums.items():
        model_ids = trials[key]["models"]
        vectors_with_count = np.column_stack(
            [vectors, np.full(len(vectors), row_counts[key])]
        )
        key_columns = {
            "cohort": [key[0]] * len(model_ids),
            "kernel": [key[1]] * len(model_ids),
            "model": model_ids,
        }
        yield pa.record_batch(
            key_columns | {"vector": to_list_column(vectors_with_count)}
        )
