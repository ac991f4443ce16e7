"""Column names and declared schemas of the patient tables."""

from collections.abc import Iterable

# The clinical columns of an exam, in stored order.
CLINICAL_COLUMNS = (
    "age",
    "sex",
    "cp",
    "trestbps",
    "chol",
    "fbs",
    "restecg",
    "thalach",
    "exang",
    "oldpeak",
    "slope",
    "ca",
    "thal",
    "target",
)
CLINICAL_FEATURES = CLINICAL_COLUMNS[:-1]
CATEGORICAL_COLUMNS = (
    "sex",
    "cp",
    "fbs",
    "restecg",
    "exang",
    "slope",
    "ca",
    "thal",
    "target",
)

# Columns that most sites rarely fill. Models leave out fasting blood sugar as well.
SPARSE_COLUMNS = ("slope", "ca", "thal")
DENSE_COLUMNS = tuple(name for name in CLINICAL_COLUMNS if name not in SPARSE_COLUMNS)
EXAM_FEATURES = (
    "age",
    "sex",
    "cp",
    "trestbps",
    "chol",
    "restecg",
    "thalach",
    "exang",
    "oldpeak",
)
EXAM_CATEGORIES = ("sex", "cp", "restecg", "exang")
EXAM_MEASUREMENTS = ("age", "trestbps", "chol", "thalach")

# Columns of the ten-year study, in stored order.
RISK_FACTORS = (
    "male",
    "age",
    "current_smoker",
    "cigs_per_day",
    "bp_meds",
    "prevalent_stroke",
    "prevalent_hyp",
    "diabetes",
    "tot_chol",
    "sys_bp",
    "dia_bp",
    "bmi",
    "heart_rate",
    "glucose",
)
MAIN_RISK_FACTORS = (
    "age",
    "tot_chol",
    "sys_bp",
    "dia_bp",
    "bmi",
    "heart_rate",
    "glucose",
)
STUDY_COLUMNS = (*RISK_FACTORS, "ten_year_chd")

# The number that sites write for a value they do not know.
MISSING_MARKER = -9


def clinical_type(name: str) -> str:
    """Only the ST depression has decimals."""
    return "double" if name == "oldpeak" else "int"


def clinical_schema(names: Iterable[str] = CLINICAL_COLUMNS) -> str:
    """The named clinical columns as a DDL schema."""
    return ", ".join(f"{name} {clinical_type(name)}" for name in names)


_DELIVERY_SCHEMA = "file_id bigint, site_id bigint, file_name string, delivered_at timestamp, body string"

TABLE_SCHEMAS = {
    "exams": f"exam_id bigint, site_id bigint, examined_at timestamp, received_at timestamp, {clinical_schema()}",
    "sites": "site_id bigint, site_name string, zero_is_missing boolean",
    "codebook": "column_name string, code int, meaning string",
    "site_files": _DELIVERY_SCHEMA,
    "symbolic_files": _DELIVERY_SCHEMA,
    "archive_files": _DELIVERY_SCHEMA,
    "recoded_exams": f"record_id bigint, {clinical_schema()}",
    "followups": (
        "person_id bigint, male int, age int, education int, current_smoker int, cigs_per_day double, "
        "bp_meds int, prevalent_stroke int, prevalent_hyp int, diabetes int, tot_chol double, sys_bp double, "
        "dia_bp double, bmi double, heart_rate double, glucose double, ten_year_chd int"
    ),
    "intake": (
        "visit_id bigint, patient_id bigint, site_id bigint, measured_at timestamp, received_at timestamp, "
        + clinical_schema(CLINICAL_FEATURES)
    ),
    "scorecards": (
        "site_id bigint, revision int, intercept double, "
        "centers array<double>, spreads array<double>, weights array<double>"
    ),
    "assessments": (
        "assessment_id bigint, exam_id bigint, calculator string, phase string, probability double, "
        "assessed_at timestamp"
    ),
}
