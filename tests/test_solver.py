"""Test the solver shared by all linear models on difficult inputs."""

import numpy as np
import pytest

from pulsefold.learning import rehearsal, solver
from pulsefold.learning.base import ConvergenceError
from pulsefold.learning.linear import LinearSvm, Logistic
from pulsefold.learning.objective import (
    FeatureMap,
    RbfKernel,
    FitConfig,
    compute_weighted_grams,
)
from pulsefold.learning.solver import LOG_LOSS, fit_linear_models
from pulsefold.operators import blocks
from tests import brute_force
from tests.helpers import make_examples, make_overlapping_classes


@pytest.mark.parametrize(
    "rehearsal_rows", [1000, 60], ids=["small cohorts", "large cohorts"]
)
def test_each_cohort_config_and_fold_matches_an_independent_fit(
    spark, monkeypatch, rehearsal_rows
):
    monkeypatch.setattr(solver, "REHEARSAL_ROWS", rehearsal_rows)
    monkeypatch.setattr(solver, "MODELS_PER_WAVE", 8)
    monkeypatch.setattr(blocks, "MAX_FAN_IN", 2)
    points, label = make_overlapping_classes(900)
    cohort = np.arange(900) % 3 - 1
    fold = np.arange(900) % 2
    configs = [
        FitConfig(c, balanced=c > 1, fold=held_out_fold)
        for c in (0.1, 5)
        for held_out_fold in (0, 1)
    ]
    fits = fit_linear_models(
        make_examples(spark, points, label, cohort, fold=fold), LOG_LOSS, configs
    )
    assert list(fits) == [-1, 0, 1]
    for cohort_id, cohort_fits in fits.items():
        assert list(cohort_fits) == configs
        for config, fit in cohort_fits.items():
            train = (cohort == cohort_id) & (fold != config.fold)
            test = (cohort == cohort_id) & (fold == config.fold)
            weight = brute_force.balanced(label[train]) if config.balanced else 1.0
            expected = brute_force.logistic(
                points[train], label[train], config.c, weight
            )
            np.testing.assert_allclose(
                [*fit.weights, fit.intercept], expected, atol=1e-9
            )
            is_correct = (brute_force.add_intercept(points) @ expected > 0) == label
            assert (fit.n_train, fit.fold_accuracy) == (
                train.sum(),
                is_correct[test].mean(),
            )


def test_fit_raises_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(rehearsal, "MAX_STEPS", 2)
    with pytest.raises(ConvergenceError):
        LinearSvm.fit(make_examples(spark, *make_overlapping_classes(100)))


def test_objective_is_within_one_percent_of_minimum_on_small_separable_cohorts(
    spark, small_dir
):
    exams = brute_force.exams(small_dir)
    points = exams.points[:360]
    label = exams.label[:360]
    cohort = np.arange(360) // 18
    for fit in LinearSvm.fit(
        make_examples(spark, points, label, cohort), c=4.0
    ).coefficients.collect():
        cohort_mask = cohort == fit.cohort
        assert (
            fit.objective
            <= 1.01
            * brute_force.fit_linear_svm(points[cohort_mask], label[cohort_mask], 4.0)[
                1
            ]
        )


def test_single_class_cohort_is_skipped(spark):
    points, label = make_overlapping_classes(40)
    examples = make_examples(
        spark, points, np.where(np.arange(40) < 20, label, 1), np.arange(40) // 20
    )
    assert {row.cohort for row in Logistic.fit(examples).score(examples).collect()} == {
        0
    }


@pytest.mark.parametrize(
    "kind", ["overlapping", "separable", "rare class", "constant feature"]
)
def test_hinge_objective_is_within_one_percent_of_minimum_without_scaling(spark, kind):
    points, label = make_overlapping_classes(300)
    label = (
        {"separable": points[:, 0] > 0, "rare class": np.arange(300) % 20 == 0}
        .get(kind, label)
        .astype(int)
    )
    points = points * [10, 0.5, 60, kind != "constant feature"] + [50, 0, 240, 7]
    fit = LinearSvm.fit(make_examples(spark, points, label), c=4.0).coefficients.first()
    hinge_loss = np.maximum(
        1 - (2 * label - 1) * (points @ fit.weights + fit.intercept), 0
    )
    assert fit.objective == pytest.approx(
        np.dot(fit.weights, fit.weights) / 2 + 4 * hinge_loss.sum()
    )
    assert fit.objective <= 1.01 * brute_force.fit_linear_svm(points, label, 4.0)[1]


def test_fits_class_too_rare_for_warm_start_sample(spark, monkeypatch):
    monkeypatch.setattr(solver, "REHEARSAL_ROWS", 20)
    points = make_overlapping_classes(3000)[0]
    label = (np.arange(3000) < 2).astype(int)
    fit = Logistic.fit(make_examples(spark, points, label)).coefficients.first()
    np.testing.assert_allclose(
        [*fit.weights, fit.intercept], brute_force.logistic(points, label)
    )


def test_cache_eviction_between_passes_does_not_affect_fit(spark, monkeypatch):
    sum_vectors = blocks.sum_vectors

    def clear_cache_and_sum_vectors(*args):
        spark.catalog.clearCache()
        return sum_vectors(*args)

    monkeypatch.setattr(solver, "REHEARSAL_ROWS", 100)
    monkeypatch.setattr(blocks, "sum_vectors", clear_cache_and_sum_vectors)
    points, label = make_overlapping_classes(1000)
    fit = Logistic.fit(make_examples(spark, points, label)).coefficients.first()
    np.testing.assert_allclose(
        [*fit.weights, fit.intercept], brute_force.logistic(points, label)
    )


@pytest.mark.parametrize("n_models", [1, 40])
def test_weighted_grams_match_reference_for_few_and_many_models(n_models):
    points = make_overlapping_classes(100)[0]
    weights = np.random.default_rng(0).random((n_models, 100))
    expected = np.einsum("mn,ni,nj->mij", weights, points, points).reshape(n_models, -1)
    np.testing.assert_allclose(compute_weighted_grams(points, weights), expected)


def test_narrow_kernel_does_not_underflow_on_distant_points():
    points = 4 * make_overlapping_classes(200, width=13)[0]
    feature_map = FeatureMap.of(points[:40], RbfKernel(1.0, 40))
    with np.errstate(under="raise"):
        design_matrix = feature_map.terms(points)
        residuals = feature_map.unseen(points)
    expected = np.exp(-((points[:, None] - points[:40]) ** 2).sum(axis=2))
    np.testing.assert_allclose(design_matrix[:, :-1], expected, atol=1e-40)
    np.testing.assert_allclose(residuals, np.arange(200) >= 40, atol=1e-6)
