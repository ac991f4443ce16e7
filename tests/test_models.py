"""Test model jobs against exact single-machine fits, or against test accuracy when no exact reference exists."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pulsefold.operators.splitting import filter_train_rows
from pulsefold.plans import models
from pulsefold.schema import EXAM_FEATURES, MAIN_RISK_FACTORS, RISK_FACTORS
from tests import brute_force
from tests.helpers import assert_same_rows, write_table


def collect_predictions(job, spark, data_dir):
    exams = brute_force.exams(data_dir)
    actual = job(spark, data_dir).toPandas().set_index("exam_id").sort_index()
    assert list(actual.index) == list(exams.rows.index)
    assert (actual.label == exams.label).all() and (
        (actual.split == "test") == exams.test
    ).all()
    return exams, actual


def assert_equal_features_score_equally(points, scores):
    _, first_indices, inverse_indices = np.unique(
        points, axis=0, return_index=True, return_inverse=True
    )
    assert len(first_indices) < len(points)
    assert (
        scores.to_numpy() == scores.to_numpy()[first_indices][inverse_indices]
    ).all()


def test_pooled_logistic_probabilities_match_reference(spark, data_dir):
    exams, actual = collect_predictions(models.logistic_predict, spark, data_dir)
    np.testing.assert_allclose(
        actual.probability, exams.logistic_probability(), rtol=1e-8
    )
    assert (actual.prediction == (actual.probability > 0.5)).all()


@pytest.mark.parametrize(
    "job",
    [
        models.logistic_predict,
        models.forest_predict,
        models.tree_predict,
        models.svm_rbf_predict,
    ],
)
def test_held_out_rows_do_not_leak_into_training(spark, odd_dir, tmp_path, job):
    exams = pq.read_table(f"{odd_dir}/exams.parquet").to_pylist()
    overrides = {"age": 999, "cp": -7, "target": 1}
    corrupted = [
        exam | overrides if brute_force.is_held_out(exam["exam_id"], 0, "4") else exam
        for exam in exams
    ]
    write_table(tmp_path, "exams", corrupted)
    assert_same_rows(
        filter_train_rows(job(spark, str(tmp_path))),
        filter_train_rows(job(spark, odd_dir)),
    )


def get_populations_by_site(data_dir):
    exams = brute_force.exams(data_dir)
    return {
        site: exams.where(exams.rows.site_id == site)
        for site in exams.rows.site_id.unique()
    }


def can_be_fitted(site):
    return len(set(site.label[~site.test])) == 2


def test_site_coefficients_match_per_site_reference(spark, data_dir):
    actual = (
        models.site_logistic_models(spark, data_dir)
        .toPandas()
        .set_index(["site_id", "term"])
        .sort_index()
    )
    sites = {
        site_id: site
        for site_id, site in get_populations_by_site(data_dir).items()
        if can_be_fitted(site)
    }
    assert len(actual) == 10 * len(sites)
    for site_id, site in sites.items():
        site_model = actual.loc[site_id].loc[[*EXAM_FEATURES, "intercept"]]
        np.testing.assert_allclose(
            site_model.coefficient, site.logistic_coefficients(), atol=1e-9
        )
        assert (site_model.n_train == (~site.test).sum()).all()


def test_cross_site_validation_uses_training_site_scaling(spark, data_dir):
    actual = models.cross_site_validation(spark, data_dir).toPandas()
    sites = get_populations_by_site(data_dir)
    assert len(actual) == sum(map(can_be_fitted, sites.values())) * sum(
        site.test.any() for site in sites.values()
    )
    exams = brute_force.exams(data_dir)
    for train_site_id, results in actual.groupby("train_site_id"):
        probability = sites[train_site_id].logistic_probability(exams.points)
        for row in results.itertuples():
            test_mask = exams.test & (exams.rows.site_id == row.test_site_id).to_numpy()
            assert row.n_test == test_mask.sum()
            assert row.mean_probability == pytest.approx(
                probability[test_mask].mean(), rel=1e-7
            )
            unambiguous = test_mask & (np.abs(probability - 0.5) > 1e-9)
            n_correct = ((probability > 0.5) == exams.label)[unambiguous].sum()
            assert (
                n_correct
                <= round(row.accuracy * row.n_test)
                <= n_correct + (test_mask & ~unambiguous).sum()
            )


def test_lasso_reaches_the_optimum_with_exact_zeros(spark, data_dir):
    study = brute_force.study(data_dir, RISK_FACTORS)
    actual = models.sparse_balanced_logistic(spark, data_dir).toPandas()
    points = study.scaled()[~study.test]
    label = study.label[~study.test]
    assert list(actual.groupby("grid_no").c.first()) == list(models.LASSO_STRENGTHS)
    for c, model in actual.groupby("c"):
        expected, objective = brute_force.lasso(
            points, label, c, brute_force.balanced(label)
        )
        coefficients = (
            model.set_index("term").coefficient[[*RISK_FACTORS, "intercept"]].to_numpy()
        )
        np.testing.assert_allclose(coefficients, expected, atol=1e-5)
        assert ((coefficients == 0) == (expected == 0))[:-1].all()
        np.testing.assert_allclose(model.objective, objective, rtol=1e-9)


def fit_maximum_likelihood(study, intercept):
    design_matrix = (
        brute_force.add_intercept(study.points) if intercept else study.points
    )
    coefficients, information = brute_force.fit_logistic_newton(
        design_matrix, study.label
    )
    return coefficients[:7], np.sqrt(np.linalg.inv(information).diagonal())[:7]


def test_logit_summary_matches_maximum_likelihood_fit(spark, data_dir):
    study = brute_force.study(data_dir, MAIN_RISK_FACTORS)
    actual = (
        models.logit_summary(spark, data_dir)
        .toPandas()
        .set_index("feature")
        .loc[list(MAIN_RISK_FACTORS)]
    )
    coefficients, std_errors = fit_maximum_likelihood(study, intercept=False)
    np.testing.assert_allclose(
        actual[["coefficient", "std_error"]].T, [coefficients, std_errors]
    )
    np.testing.assert_allclose(actual.z, coefficients / std_errors)
    np.testing.assert_allclose(
        actual.p_value, [1 - math.erf(abs(z) / 2**0.5) for z in actual.z], atol=1e-12
    )
    log_likelihood = -np.logaddexp(
        0, (1 - 2 * study.label) * (study.points @ coefficients)
    ).sum()
    np.testing.assert_allclose(actual.log_likelihood, log_likelihood)
    assert (actual.n == len(study.label)).all()


def test_odds_ratios_with_and_without_intercept(spark, data_dir):
    study = brute_force.study(data_dir, MAIN_RISK_FACTORS)
    actual = models.odds_ratios(spark, data_dir).toPandas()
    for intercept in (False, True):
        ratios = (
            actual[actual.with_intercept == intercept]
            .set_index("feature")
            .loc[list(MAIN_RISK_FACTORS)]
        )
        coefficients, std_errors = fit_maximum_likelihood(study, intercept)
        expected = np.exp(
            [coefficients + z * std_errors for z in (0, -1.959964, 1.959964)]
        )
        np.testing.assert_allclose(
            ratios[["odds_ratio", "ci_low", "ci_high"]].T, expected
        )


def test_forest_is_within_tolerance_of_logistic_baseline(spark, medium_dir):
    exams, actual = collect_predictions(models.forest_predict, spark, medium_dir)
    test_mask = exams.test
    assert (actual.prediction == exams.label)[
        test_mask
    ].mean() >= exams.logistic_accuracy() - 0.02
    baseline_auc = brute_force.auc(
        exams.logistic_probability()[test_mask], exams.label[test_mask]
    )
    assert (
        brute_force.auc(actual.probability[test_mask], exams.label[test_mask])
        >= baseline_auc - 0.02
    )
    assert_equal_features_score_equally(exams.points, actual.probability)


def test_tree_probabilities_equal_leaf_positive_rates(spark, data_dir):
    exams, actual = collect_predictions(models.tree_predict, spark, data_dir)
    positive_rates = actual[~exams.test].groupby("leaf_id").label.mean()
    np.testing.assert_allclose(actual.probability, positive_rates[actual.leaf_id])
    is_correct = actual.prediction == exams.label
    assert is_correct[~exams.test].mean() > 0.99
    assert is_correct[exams.test].mean() >= exams.logistic_accuracy() - 0.12
    assert_equal_features_score_equally(exams.points, actual.leaf_id)


def test_rbf_svm_agrees_with_exact_kernel(spark, data_dir):
    exams, actual = collect_predictions(models.svm_rbf_predict, spark, data_dir)
    scaled, is_test = exams.scaled(), exams.test
    expected = brute_force.rbf_svm_margins(
        scaled[~is_test], exams.label[~is_test], scaled[is_test], gamma=0.1, c=1.0
    )
    assert (actual.prediction[is_test] == (expected > 0)).mean() >= 0.96
    assert_equal_features_score_equally(exams.points, actual.margin)


def test_calibrated_probabilities_are_an_increasing_sigmoid_of_the_margin(
    spark, medium_dir
):
    extract = brute_force.extract(medium_dir)
    actual = (
        models.svm_probability(spark, medium_dir).toPandas().sort_values("record_id")
    )
    assert list(actual.record_id) == list(extract.rows.index[extract.test])
    logit = np.log(actual.probability / (1 - actual.probability))
    assert np.corrcoef(actual.margin, logit)[0, 1] == pytest.approx(1)
    assert actual.probability.mean() == pytest.approx(actual.label.mean(), abs=0.05)
    baseline_brier_score = (
        (extract.logistic_probability() - extract.label)[extract.test] ** 2
    ).mean()
    assert (
        (actual.probability - actual.label) ** 2
    ).mean() <= baseline_brier_score + 0.02


def get_most_correlated_factor(data_dir):
    study = brute_force.study(data_dir, RISK_FACTORS)
    return RISK_FACTORS[
        np.abs(np.corrcoef(study.points.T, study.label)[-1, :-1]).argmax()
    ]


def test_importance_ranks_most_correlated_factor_in_top_three(spark, medium_dir):
    actual = models.forest_importance(spark, medium_dir).toPandas().sort_values("place")
    assert (
        actual.importance.sum() == pytest.approx(1)
        and actual.importance.is_monotonic_decreasing
    )
    assert get_most_correlated_factor(medium_dir) in list(actual.feature[:3])


def test_constant_feature_has_zero_importance(spark, odd_dir):
    lowest_ranked = models.forest_importance(spark, odd_dir).where("place = 14").first()
    assert (lowest_ranked.feature, lowest_ranked.importance) == ("bp_meds", 0)
    assert lowest_ranked.n == len(brute_force.study(odd_dir, RISK_FACTORS).label)


def test_larger_forests_outperform_a_single_tree(spark, medium_dir):
    extract = brute_force.extract(medium_dir, encoded=True)
    actual = (
        models.forest_size_sweep(spark, medium_dir)
        .toPandas()
        .set_index("n_trees")
        .sort_index()
    )
    assert list(actual.index) == list(range(1, 1000, 100))
    assert (actual.n_train == (~extract.test).sum()).all() and (
        actual.n_test == extract.test.sum()
    ).all()
    accuracies = actual.test_accuracy.loc[101:]
    assert (
        accuracies.min() > actual.test_accuracy[1]
        and accuracies.min() >= extract.logistic_accuracy() - 0.04
    )
