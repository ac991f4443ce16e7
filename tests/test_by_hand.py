"""Test exact reports on small synthetic inputs against hand-computed results, independent of any SQL."""

from datetime import UTC, datetime

import pytest

from pulsefold.plans import curation, evaluation, exploration, ingest
from pulsefold.schema import CLINICAL_COLUMNS
from pulsefold.sources.outputs import read_published
from pulsefold.streaming import accuracy, scoring
from tests.helpers import write_table
from tests.odd_tables import HEADER, CSV_LINE, SYMBOLIC_LINE, make_delivery_log

PATIENT = dict(
    zip(
        CLINICAL_COLUMNS,
        (47, 0, 2, 118, 207, 0, 1, 163, 1, 0.7, 2, 1, 7, 0),
        strict=True,
    )
)
JANUARY = datetime(2024, 1, 31, 23, 59, tzinfo=UTC)
FEBRUARY = datetime(2024, 2, 1, tzinfo=UTC)


def write_exams(data_dir, row_overrides: list[dict]) -> str:
    defaults = PATIENT | {"site_id": 1, "received_at": JANUARY}
    write_table(
        data_dir,
        "exams",
        [
            defaults | {"exam_id": exam_id} | overrides
            for exam_id, overrides in enumerate(row_overrides)
        ],
    )
    return str(data_dir)


def rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


@pytest.fixture
def assessed_dir(tmp_path) -> str:
    """Write the exams and assessments tables and return their directory.

    Exams 0 and 1 are diseased, 2 and 3 are healthy, exam 4 has no diagnosis and exam 9 does not exist.
    """
    scores = {
        "tied": {0: 0.9, 1: 0.5, 2: 0.5, 3: 0.1, 4: 0.9, 9: 0.9},
        "timid": {2: 0.2, 3: 0.3, 0: None},
    }
    predictions = [
        (name, exam_id, probability)
        for name, scores_by_exam in scores.items()
        for exam_id, probability in scores_by_exam.items()
    ]
    assessments = [
        {
            "assessment_id": i,
            "calculator": name,
            "exam_id": exam_id,
            "probability": probability,
        }
        | {"phase": "test", "assessed_at": FEBRUARY if exam_id == 3 else JANUARY}
        for i, (name, exam_id, probability) in enumerate(predictions)
    ]
    write_table(tmp_path, "assessments", assessments + assessments[:2])
    return write_exams(tmp_path, [{"target": grade} for grade in (3, 1, 0, 0, None)])


def test_crosstabs_include_zero_count_cells(spark, tmp_path):
    data_dir = write_exams(
        tmp_path,
        [{"sex": 0, "target": 2}, {"sex": 1}, {"sex": 1}, {"sex": 1, "chol": None}],
    )
    by_sex_df = exploration.category_crosstabs(spark, data_dir).where(
        "column_name = 'sex'"
    )
    assert rows(by_sex_df, "code", "n_healthy", "n_diseased") == [(0, 0, 1), (1, 2, 0)]


def test_correlations_use_pairwise_complete_rows(spark, tmp_path):
    values = [(1, 1, 5), (2, 3, 5), (3, 2, None), (2_000_000_000, None, None)]
    data_dir = write_exams(
        tmp_path,
        [
            dict(zip(("age", "chol", "ca"), row_values, strict=True))
            for row_values in values
        ],
    )
    age_correlations = (
        exploration.correlation_matrix(spark, data_dir)
        .where("x_column = 'age'")
        .collect()
    )
    actual = {row.y_column: (row.n, row.r) for row in age_correlations}
    assert [actual[name] for name in ("age", "chol", "ca")] == [
        (4, 1.0),
        (3, pytest.approx(0.5)),
        (2, None),
    ]


def test_zeros_become_null_only_for_sites_with_zero_is_missing(spark, tmp_path):
    data_dir = write_exams(
        tmp_path,
        [
            {"site_id": site_id, "chol": 0, "ca": -9, "target": 3}
            for site_id in (1, 2, 3)
        ],
    )
    write_table(
        tmp_path,
        "sites",
        [
            {"site_id": site_id, "site_name": "x", "zero_is_missing": site_id == 1}
            for site_id in (1, 2)
        ],
    )
    actual = rows(
        curation.cohort_normalize(spark, data_dir),
        "site_id",
        "chol",
        "ca",
        "sex",
        "target",
    )
    assert actual == [(1, None, None, 0, 1), (2, 0, None, 0, 1), (3, 0, None, 0, 1)]


def test_tied_scores_share_one_roc_point_and_get_half_credit_in_auc(
    spark, assessed_dir
):
    roc_df = evaluation.roc_curve(spark, assessed_dir).where("calculator = 'tied'")
    assert rows(roc_df, "threshold", "tpr", "fpr") == [
        (0.1, 1.0, 1.0),
        (0.5, 1.0, 0.5),
        (0.9, 0.5, 0.0),
    ]
    assert rows(evaluation.roc_auc(spark, assessed_dir), "calculator", "auc") == [
        ("tied", 3.5 / 4),
        ("timid", None),
    ]


def test_metrics_are_zero_for_absent_class(spark, assessed_dir):
    report_df = evaluation.classification_report(spark, assessed_dir).where(
        "entry IN ('0', '1')"
    )
    assert rows(
        report_df, "calculator", "entry", "precision", "recall", "f1", "support"
    ) == [
        ("tied", "0", 2 / 3, 1.0, 0.8, 2),
        ("tied", "1", 1.0, 0.5, 2 / 3, 2),
        ("timid", "0", 1.0, 1.0, 1.0, 2),
        ("timid", "1", 0.0, 0.0, 0.0, 0),
    ]


def test_streaming_accuracy_per_month(spark, assessed_dir):
    assert rows(accuracy.stream_accuracy(spark, assessed_dir)) == [
        ("tied", "2024-01", 1, 0, 1, 1, 2 / 3, 2 / 3),
        ("tied", "2024-02", 0, 0, 0, 1, 1.0, 0.0),
        ("timid", "2024-01", 0, 0, 0, 1, 1.0, 0.0),
        ("timid", "2024-02", 0, 0, 0, 1, 1.0, 0.0),
    ]


def test_latest_visit_is_scored_with_latest_scorecard_revision(spark, tmp_path):
    scorecard = {
        "site_id": 1,
        "centers": [50.0] * 9,
        "spreads": [0.0] * 9,
        "weights": [0.5] + [0.0] * 8,
    }
    write_table(
        tmp_path,
        "scorecards",
        [scorecard | {"revision": n, "intercept": -float(n)} for n in (1, 2)],
    )
    visit = PATIENT | {"patient_id": 7, "site_id": 1, "received_at": FEBRUARY}
    older_visit = visit | {"visit_id": 2, "measured_at": JANUARY}
    write_table(
        tmp_path,
        "intake",
        [visit | {"visit_id": 1, "age": 54}, older_visit, older_visit],
    )
    assert rows(scoring.stream_latest_risk(spark, str(tmp_path))) == [(7, 1, 1, 2, 0.5)]


def test_parsers_load_valid_records_and_quarantine_invalid_ones_with_reason(
    spark, tmp_path
):
    field_positions = (3, 4, 9, 10, 12, 16, 19, 32, 38, 40, 41, 44, 51, 58)
    values_by_position = dict(zip(field_positions, CSV_LINE.split(","), strict=True))
    record = " ".join(
        values_by_position.get(position, "-9") for position in range(1, 76)
    )
    csv_lines = [HEADER, CSV_LINE, "", f"{CSV_LINE},", f"47.5{CSV_LINE[2:]}"]
    symbolic_lines = [
        "% remark",
        SYMBOLIC_LINE,
        SYMBOLIC_LINE.replace("buff", "sick"),
        SYMBOLIC_LINE[5:],
    ]
    archive_records = [
        record,
        record[3:],
        record.replace("47", "47.5"),
        record.replace("47", "x"),
        "1 2",
    ]
    write_table(
        tmp_path,
        "site_files",
        make_delivery_log(["\n".join(csv_lines), CSV_LINE, None]),
    )
    write_table(
        tmp_path, "symbolic_files", make_delivery_log(["\n".join(symbolic_lines)])
    )
    write_table(
        tmp_path, "archive_files", make_delivery_log([" name\n".join(archive_records)])
    )
    write_table(tmp_path, "sites", [])

    cohort_df = ingest.delivered_cohort_build(spark, str(tmp_path), f"{tmp_path}/out")
    valid_record_numbers = {"archive": 1, "csv": 2, "symbolic": 2}
    assert rows(cohort_df) == [
        (file_format, 0, record_no, 0, *PATIENT.values(), True)
        for file_format, record_no in valid_record_numbers.items()
    ]
    quarantine_df = read_published(spark, f"{tmp_path}/out/quarantine")
    assert rows(quarantine_df, "file_format", "file_id", "record_no", "reason") == [
        ("archive", 0, 2, "wrong_width"),
        ("archive", 0, 3, "not_whole"),
        ("archive", 0, 4, "bad_value"),
        ("archive", 0, 5, "cut_off"),
        ("csv", 0, 4, "wrong_width"),
        ("csv", 0, 5, "bad_value"),
        ("csv", 1, 1, "bad_header"),
        ("csv", 2, 1, "empty"),
        ("symbolic", 0, 3, "bad_value"),
        ("symbolic", 0, 4, "wrong_width"),
    ]


def test_missing_value_markers_are_counted_separately(spark, tmp_path):
    chol_values = ["?", " ? ", "-9.0", "-09", "0", "", "-9.5", "90"]
    lines = [HEADER, *(CSV_LINE.replace("207", value) for value in chol_values)]
    write_table(tmp_path, "site_files", make_delivery_log(["\n".join(lines)]))
    markers_df = ingest.site_files_markers(spark, str(tmp_path)).where(
        "column_name IN ('chol', 'sex')"
    )
    assert rows(markers_df) == [
        (0, "chol", 8, 1, 2, 2, 1, "?"),
        (0, "sex", 8, 0, 0, 0, 0, None),
    ]


def test_csv_schema_is_inferred_across_all_site_partitions(spark, tmp_path):
    for site_id, text in {
        3: "﻿id,dose,gap\r\n1,2,\r\n",
        5: "id,dose,gap\n4000000001,2.5,\n4,,\n",
    }.items():
        (tmp_path / f"site_id={site_id}").mkdir()
        (tmp_path / f"site_id={site_id}" / "part.csv").write_bytes(text.encode())
    assert rows(
        ingest.describe_csv_sources(spark, {"trial": str(tmp_path)}).drop("table_name")
    ) == [
        ("dose", 2, "double", 3, 1, 2.0, 2.5, 2.25),
        ("gap", 3, None, 3, 3, None, None, None),
        ("id", 1, "bigint", 3, 0, 1.0, 4000000001.0, 4000000006 / 3),
        ("site_id", 4, "int", 3, 0, 3.0, 5.0, 13 / 3),
    ]
