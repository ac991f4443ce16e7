"""Shared definitions of the cleaned cohorts used by the reports and models.

* The *exams* are examinations with a diagnosis, collected by the sites.
* The *study* is a ten-year follow-up study.
* The *extract* is a teaching dataset of exams with its own category codes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from pulsefold.execution import materialize_by_size, repartition_small_scan
from pulsefold.functions.cells import binary_label
from pulsefold.operators.encoding import Encoder
from pulsefold.operators.examples import to_examples
from pulsefold.operators.scaling import Scaler
from pulsefold.operators.splitting import split_by_key, filter_train_rows
from pulsefold.schema import (
    CLINICAL_COLUMNS,
    EXAM_FEATURES,
    CLINICAL_FEATURES,
    MAIN_RISK_FACTORS,
    STUDY_COLUMNS,
)
from pulsefold.sources.tables import read_table


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with no nulls in ``columns``. Unlike ``dropna``, these filters are pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def clean_exams(exams: DataFrame) -> DataFrame:
    """Keep exams that have a diagnosis and all nine model features, and add a binary ``label``."""
    return filter_complete_rows(exams, [*EXAM_FEATURES, "target"]).withColumn(
        "label", binary_label("target")
    )


def load_labelled_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned exams with a 75/25 train/test split."""
    return split_by_key(
        clean_exams(read_table(spark, data_dir, "exams")),
        "exam_id",
        seed=0,
        test_share=0.25,
    )


def load_labelled_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete study records (education may be null) with an 80/20 train/test split."""
    participants = filter_complete_rows(
        read_table(spark, data_dir, "followups"), STUDY_COLUMNS
    )
    return split_by_key(
        participants.withColumn("label", binary_label("ten_year_chd")),
        "person_id",
        seed=42,
        test_share=0.2,
    )


def load_labelled_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete extract records with a 75/25 train/test split. In this dataset, label 1 means healthy."""
    records = filter_complete_rows(
        read_table(spark, data_dir, "recoded_exams"), CLINICAL_COLUMNS
    )
    return split_by_key(
        records.withColumn("label", binary_label("target")),
        "record_id",
        seed=0,
        test_share=0.25,
    )


def load_exam_examples(
    spark: SparkSession, data_dir: str, per_site: bool = False
) -> DataFrame:
    """Load the cleaned exams as model examples, in a single cohort or one cohort per site."""
    exams = load_labelled_exams(spark, data_dir)
    cohort_column = "site_id" if per_site else None
    return to_examples(
        exams, "exam_id", EXAM_FEATURES, ["label", "split", "site_id"], cohort_column
    )


def load_study_examples(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MAIN_RISK_FACTORS
) -> DataFrame:
    """Load the study participants as model examples."""
    return to_examples(
        load_labelled_study(spark, data_dir), "person_id", features, ["label", "split"]
    )


def load_extract_examples(
    spark: SparkSession, data_dir: str, encoded: bool = False
) -> DataFrame:
    """Load the extract as model examples, one-hot encoding the categorical features if ``encoded`` is set."""
    records = load_labelled_extract(spark, data_dir)
    columns = (
        Encoder.detect(records, CLINICAL_FEATURES) if encoded else Encoder({})
    ).encode(CLINICAL_FEATURES)
    return to_examples(
        records.withColumns(columns), "record_id", list(columns), ["label", "split"]
    )


def standardize_examples(examples: DataFrame) -> tuple[Scaler, DataFrame]:
    """Fit a scaler on the training rows and return it along with all examples standardized."""
    scaler = Scaler.fit(filter_train_rows(examples))
    return scaler, scaler.transform(examples)


def standardize_and_materialize(examples: DataFrame) -> tuple[Scaler, DataFrame]:
    """Apply :func:`standardize_examples` and materialize the result so multiple models can reuse it."""
    scaler, scaled = standardize_examples(examples)
    return scaler, materialize_by_size(repartition_small_scan(scaled), examples.count())


def load_scored_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated successful assessments of diagnosed exams, with ``score``, ``prediction`` and ``label``."""
    assessments = derive_predictions(
        read_table(spark, data_dir, "assessments").drop("assessed_at")
    ).distinct()
    return assessments.join(
        get_diagnosis_labels(read_table(spark, data_dir, "exams")), "exam_id"
    )


def derive_predictions(assessments: DataFrame) -> DataFrame:
    """Keep assessments with a non-null probability, rename it to ``score`` and predict disease above 0.5."""
    scored = assessments.where(isnotnull("probability")).withColumnRenamed(
        "probability", "score"
    )
    return scored.withColumn("prediction", (col("score") > 0.5).cast("int"))


def get_diagnosis_labels(exams: DataFrame) -> DataFrame:
    """Return the site and binary ``label`` of each exam that has a diagnosis."""
    return exams.where(isnotnull("target")).select(
        "exam_id", "site_id", binary_label("target").alias("label")
    )
