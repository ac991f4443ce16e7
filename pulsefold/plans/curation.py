"""Curation jobs that normalize, validate and decode the exams and prepare them for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from pulsefold.execution import resolve_output_dir, union_with_source
from pulsefold.functions.cells import binary_label, count_non_null
from pulsefold.operators import cleaning
from pulsefold.operators.ordering import top_n_per_group
from pulsefold.plans.cohorts import load_exam_examples
from pulsefold.schema import (
    CLINICAL_COLUMNS,
    CATEGORICAL_COLUMNS,
    EXAM_FEATURES,
    CLINICAL_FEATURES,
    DENSE_COLUMNS,
)
from pulsefold.sources.outputs import publish
from pulsefold.sources.tables import read_table

# Per-column mapping from extract codes to the equivalent exam codes.
EXTRACT_CODES = {
    "cp": {0: 4, 1: 2, 2: 3, 3: 1},
    "restecg": {0: 2, 1: 0, 2: 1},
    "slope": {0: 3, 1: 2, 2: 1},
    "ca": {0: 0, 1: 1, 2: 2, 3: 3},
    "thal": {1: 6, 2: 3, 3: 7},
}

# Documented (min, max) values per column.
DOCUMENTED_RANGES = {"trestbps": (94, 200), "thalach": (71, 202)}

# Exams with fewer non-null values than this in the dense columns are dropped.
MIN_NON_NULL_VALUES = 3


def cohort_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish CSV partitioned by site, nulling sentinels and zeros declared missing, and binarizing the diagnosis."""
    site_flags = read_table(spark, data_dir, "sites").select(
        "site_id", "zero_is_missing"
    )
    exams = read_table(spark, data_dir, "exams").join(site_flags, "site_id", "left")
    cohort = cleaning.normalize(exams, col("zero_is_missing")).select(
        "exam_id", "site_id", *CLINICAL_COLUMNS
    )
    return publish(
        cohort, f"{resolve_output_dir(spark, output_dir)}/cohort", ["site_id"], "csv"
    )


def cohort_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the exams and the extract using exam codes. The extract's target is inverted because 1 means healthy."""
    exams = read_table(spark, data_dir, "exams").withColumns(
        {"row_id": col("exam_id"), "diseased": binary_label("target")}
    )
    extract = cleaning.recode_columns(
        read_table(spark, data_dir, "recoded_exams"), EXTRACT_CODES
    ).withColumns(
        {
            "row_id": col("record_id"),
            "site_id": lit(None).cast("bigint"),
            "diseased": 1 - binary_label("target"),
        }
    )
    columns = ("row_id", "site_id", *CLINICAL_FEATURES, "diseased")
    return union_with_source(
        {"exams": exams.select(*columns), "recoded_exams": extract.select(*columns)},
        "table_name",
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every exam value outside the documented codes or ranges."""
    exams = read_table(spark, data_dir, "exams")
    id_columns = ["exam_id", "site_id"]
    violations_by_reason = {
        "unknown_code": cleaning.find_unknown_codes(
            exams,
            read_table(spark, data_dir, "codebook"),
            CATEGORICAL_COLUMNS,
            id_columns,
        ),
        "out_of_range": cleaning.out_of_range(exams, DOCUMENTED_RANGES, id_columns),
    }
    violations = union_with_source(violations_by_reason, "reason")
    return violations.select(
        "exam_id", "column_name", "site_id", col("value").alias("bad_value"), "reason"
    )


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the exams' category codes with their codebook descriptions and add the site name."""
    exams = read_table(spark, data_dir, "exams").join(
        read_table(spark, data_dir, "sites"), "site_id", "left"
    )
    coded = exams.select("exam_id", "site_name", "age", *CATEGORICAL_COLUMNS)
    decoded = cleaning.decode(
        coded, read_table(spark, data_dir, "codebook"), CATEGORICAL_COLUMNS
    )
    return decoded.withColumnRenamed("target", "diagnosis")


def site_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five exams per site, ordered by ``exam_id``."""
    preview = top_n_per_group(
        read_table(spark, data_dir, "exams"), ["site_id"], ["exam_id"], 5
    )
    return preview.select(
        "site_id", col("place").alias("row_no"), "exam_id", *CLINICAL_COLUMNS
    )


def usable_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sparse columns, then drop exams with too few non-null values in the dense columns."""
    exams = read_table(spark, data_dir, "exams").select(
        "exam_id", "site_id", *DENSE_COLUMNS
    )
    return exams.dropna(thresh=MIN_NON_NULL_VALUES, subset=list(DENSE_COLUMNS))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table, with a vector of nine features and a label for each complete exam."""
    return load_exam_examples(spark, data_dir).select(
        col("row_id").alias("exam_id"), "site_id", "features", "label"
    )


def cleaning_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exams per site and outcome that pass each cleaning rule, from least to most strict."""
    target = col("target")
    outcome = (
        when(target > 0, "diseased")
        .when(target.isNull(), "unknown")
        .otherwise("healthy")
    )
    core_columns = (*EXAM_FEATURES, "target")
    return (
        read_table(spark, data_dir, "exams")
        .groupBy("site_id", outcome.alias("outcome"))
        .agg(
            count("*").alias("n_rows"),
            count_if(count_non_null(DENSE_COLUMNS) >= MIN_NON_NULL_VALUES).alias(
                "n_three_values"
            ),
            count_if(count_non_null(core_columns) == len(core_columns)).alias(
                "n_core_complete"
            ),
            count_if(count_non_null(CLINICAL_COLUMNS) == len(CLINICAL_COLUMNS)).alias(
                "n_all_complete"
            ),
        )
    )
