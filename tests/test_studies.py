"""Test the results, published reports and saved models of the end-to-end jobs."""

import json

import numpy as np
import pandas as pd
import pytest

from pulsefold.learning.lineup import MODEL_TRAINERS
from pulsefold.learning.storage import Classifier
from pulsefold.operators.summaries import STATISTICS
from pulsefold.plans import exploration, exploration_sql, training
from pulsefold.plans.cohorts import load_labelled_exams
from pulsefold.schema import EXAM_FEATURES
from pulsefold.sources.outputs import read_published
from pulsefold.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_same_rows, run_sql

QUALITY_REPORTS = {"scores", "classification_report", "confusion_matrix", "comparison"}


def assert_published(spark, output_dir, report_names):
    assert {path.name for path in output_dir.iterdir()} - {"models"} == report_names
    assert not any(
        read_published(spark, f"{output_dir}/{name}").isEmpty() for name in report_names
    )


def test_exploration_reports_match_standalone_jobs(spark, odd_dir, tmp_path):
    exploration.site_exploration(spark, odd_dir, str(tmp_path))
    sql_by_report = {
        "class_shares": exploration_sql.CLASS_BALANCE,
        "crosstabs": exploration_sql.CATEGORY_CROSSTABS,
        "histograms": exploration_sql.CLASS_DENSITY_HISTOGRAMS,
        "headlines": exploration_sql.SITE_SUMMARY,
    }
    assert_published(
        spark,
        tmp_path,
        {*sql_by_report, "statistics_and_missing_values", "repeats", "correlations"},
    )
    for name, sql in sql_by_report.items():
        assert_same_rows(
            read_published(spark, f"{tmp_path}/{name}"), run_sql(odd_dir, sql)
        )
    actual = read_published(spark, f"{tmp_path}/statistics_and_missing_values").where(
        "column_name = 'chol'"
    )
    expected = (
        pd.read_parquet(f"{odd_dir}/exams.parquet").groupby("site_id").chol.describe()
    )
    np.testing.assert_allclose(
        actual.orderBy("site_id").select("n_values", *STATISTICS).toPandas(), expected
    )


def test_site_models_are_saved_and_reproduce_their_accuracy(spark, odd_dir, tmp_path):
    actual = (
        training.site_train_compare(spark, odd_dir, str(tmp_path))
        .toPandas()
        .set_index(["model", "site_id"])
    )
    assert_published(spark, tmp_path, QUALITY_REPORTS | {"skipped_sites"})
    assert dict(read_published(spark, f"{tmp_path}/skipped_sites").collect()) == {
        3: "only one training label",
        4: "too few training rows",
        5: "no complete exam",
        8: "too few training rows",
    }
    assert set(actual.index) == {
        (name, site) for name in MODEL_TRAINERS for site in (1, 2, 6)
    }
    test_df = load_labelled_exams(spark, odd_dir).where("split = 'test'")
    for name in MODEL_TRAINERS:
        classifier = Classifier.load(spark, f"{tmp_path}/models/{name}")
        scored = classifier.score(test_df, "exam_id", ["site_id", "label"]).toPandas()
        accuracy = (
            100 * (scored.prediction == scored.label).groupby(scored.site_id).mean()
        )
        np.testing.assert_allclose(
            accuracy, actual.test_accuracy[name].sort_index(), atol=0.005
        )


def test_site_models_are_within_tolerance_of_logistic_baseline(spark, medium_dir):
    actual = training.site_train_compare(spark, medium_dir).toPandas()
    exams = brute_force.exams(medium_dir)
    for name, results in actual.groupby("model"):
        baseline = [
            100 * exams.where(exams.rows.site_id == site).logistic_accuracy()
            for site in results.site_id
        ]
        accuracy_gap = np.average(
            baseline - results.test_accuracy, weights=results.n_test
        )
        assert accuracy_gap <= {"logistic": 0.01, "tree": 12}.get(name, 6)


def test_pooled_models_are_within_tolerance_of_logistic_baseline(
    spark, medium_dir, tmp_path
):
    actual = training.pooled_train_compare(spark, medium_dir, str(tmp_path)).toPandas()
    exams = brute_force.exams(medium_dir)
    assert (
        {path.name for path in (tmp_path / "models").iterdir()}
        == set(actual.model)
        == set(MODEL_TRAINERS)
    )
    for name, results in actual.groupby("model"):
        assert (results.n_test.sum(), results.n_positive.sum()) == (
            exams.test.sum(),
            exams.label[exams.test].sum(),
        )
        accuracy_gap = exams.logistic_accuracy() - np.average(
            results.accuracy, weights=results.n_test
        )
        assert accuracy_gap <= {"logistic": 1e-9, "tree": 0.12}.get(name, 0.05)


def test_reloaded_model_reproduces_scores_on_raw_visits(spark, medium_dir, tmp_path):
    actual = (
        training.saved_model_scoring(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("visit_id")
        .sort_index()
    )
    visits = (
        pd.read_parquet(f"{medium_dir}/intake.parquet")
        .drop_duplicates()
        .set_index("visit_id")
        .sort_index()
    )
    features = visits[list(EXAM_FEATURES)]
    assert actual.scorable.equals(
        features.notna().all(axis=1)
    ) and actual.margin.notna().equals(actual.scorable)
    assert actual.margin.equals(actual.margin_before)
    baseline_predictions = (
        brute_force.exams(medium_dir).logistic_probability(features.dropna().to_numpy())
        > 0.5
    )
    assert (actual.prediction.dropna() == baseline_predictions).mean() >= 0.8
    with pytest.raises(ValueError, match="chol"):
        training.score_visits(
            f"{tmp_path}/model", read_table(spark, medium_dir, "intake").drop("chol")
        )


def test_every_saved_model_scores_every_visit(spark, medium_dir):
    actual = (
        training.saved_lineup_scoring(spark, medium_dir)
        .toPandas()
        .set_index(["model", "visit_id"])
        .sort_index()
    )
    visits = (
        pd.read_parquet(f"{medium_dir}/intake.parquet")
        .drop_duplicates()
        .set_index("visit_id")
        .sort_index()
    )
    exams = brute_force.exams(medium_dir)
    expected_status = pd.Series("no_model", visits.index)
    for site_id, site_visits in visits.groupby("site_id"):
        site = exams.where(exams.rows.site_id == site_id)
        complete_visits = site_visits[list(EXAM_FEATURES)].dropna()
        if (
            (~site.test).sum() >= 5
            and len(set(site.label[~site.test])) == 2
            and site.test.any()
        ):
            (
                expected_status[site_visits.index],
                expected_status[complete_visits.index],
            ) = ("incomplete", "scored")
            expected_scores = site.logistic_probability(complete_visits.to_numpy())
            np.testing.assert_allclose(
                actual.score["logistic"][complete_visits.index],
                expected_scores,
                atol=1e-6,
            )
    assert all(
        (actual.status[name] == expected_status).all() for name in MODEL_TRAINERS
    )
    assert (actual.score.notna() == (actual.status == "scored")).all()
    predictions = actual.prediction.dropna()
    for name, min_agreement in {"forest": 0.8, "tree": 0.73}.items():
        assert (predictions[name] == predictions["logistic"]).mean() >= min_agreement
