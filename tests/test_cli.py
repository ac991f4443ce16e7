"""Test the command-line interface using synthetic delivery files."""

import pytest

from pulsefold import cli
from pulsefold.learning.linear import Logistic
from pulsefold.learning.storage import Classifier
from pulsefold.plans import ingest
from pulsefold.plans.cohorts import load_exam_examples, standardize_examples
from pulsefold.sources.deliveries import read_delivery_folder
from pulsefold.sources.outputs import read_published
from tests.odd_tables import BUSY, HEADER, CSV_LINE


@pytest.mark.parametrize(
    ("job", "table"),
    [("class_balance", "class_balance"), ("cohort_normalize", "cohort")],
)
def test_run_publishes_job_output(spark, odd_dir, tmp_path, job, table):
    cli.main(["run", job, "--input", odd_dir, "--output", str(tmp_path)])
    assert not read_published(spark, f"{tmp_path}/{table}").isEmpty()


def test_run_passes_parameters_to_job(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="landmarks"):
        cli.main(
            [
                "run",
                "svm_rbf_predict",
                "--input",
                odd_dir,
                "--output",
                str(tmp_path),
                "--set",
                "n_landmarks=9999",
            ]
        )


def test_load_ingests_delivery_folder(spark, tmp_path):
    for site_id, content in {
        3: f"{HEADER}\n{CSV_LINE}\n".encode() + b"\xff\n",
        4: b"no header",
    }.items():
        (tmp_path / "inbox" / f"site_id={site_id}").mkdir(parents=True)
        (tmp_path / "inbox" / f"site_id={site_id}" / "march.csv").write_bytes(content)
    cli.main(["load", "csv", "--input", f"{tmp_path}/inbox", "--output", str(tmp_path)])
    assert read_published(spark, f"{tmp_path}/cohort").select(
        "site_id", "line_no", "age"
    ).collect() == [(3, 2, 47)]
    quarantined_rows = (
        read_published(spark, f"{tmp_path}/quarantine")
        .select("site_id", "file_name", "reason")
        .collect()
    )
    assert sorted(quarantined_rows) == [
        (3, "march.csv", "wrong_width"),
        (4, "march.csv", "bad_header"),
    ]
    ingested_df = ingest.site_files_ingest(spark, f"{tmp_path}/inbox", as_files=True)
    assert (
        ingested_df.collect() == read_published(spark, f"{tmp_path}/cohort").collect()
    )
    with pytest.raises(ValueError, match="too large"):
        read_delivery_folder(spark, f"{tmp_path}/inbox", max_bytes=20)


def test_score_keeps_visits_from_sites_without_a_model(spark, odd_dir, tmp_path):
    scaler, train = standardize_examples(
        load_exam_examples(spark, odd_dir, per_site=True).where(f"site_id = {BUSY}")
    )
    Classifier(scaler, Logistic.fit(train), "site_id").save(f"{tmp_path}/model")
    cli.main(
        ["score", f"{tmp_path}/model", "--input", odd_dir, "--output", str(tmp_path)]
    )
    scores_pdf = read_published(spark, f"{tmp_path}/scores").toPandas()
    assert sorted(scores_pdf.visit_id) == list(range(90))
    assert set(scores_pdf.site_id[scores_pdf.scorable]) == {BUSY}
