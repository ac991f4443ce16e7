"""Preprocessing for modelling: encoding, scaling, splitting and weighting."""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from pulsefold.execution import resolve_output_dir, create_local_df
from pulsefold.functions.arithmetic import snap_to_zero
from pulsefold.operators import splitting
from pulsefold.operators.encoding import Encoder
from pulsefold.operators.examples import unpack_features
from pulsefold.operators.rebalancing import balanced_weights
from pulsefold.operators.scaling import Scaler
from pulsefold.plans.cohorts import (
    load_exam_examples,
    load_labelled_exams,
    load_labelled_study,
)
from pulsefold.schema import EXAM_CATEGORIES, EXAM_FEATURES, CLINICAL_FEATURES
from pulsefold.sources.outputs import publish
from pulsefold.sources.tables import read_table


def _publish_feature_names(
    spark: SparkSession, names: Iterable[str], path: str
) -> None:
    publish(create_local_df(spark, enumerate(names), "position int, name string"), path)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the extract's categorical features, and publish the feature names."""
    records = read_table(spark, data_dir, "recoded_exams")
    encoder = Encoder.detect(records, CLINICAL_FEATURES)
    columns = encoder.encode(CLINICAL_FEATURES)
    _publish_feature_names(
        spark, columns, f"{resolve_output_dir(spark, output_dir)}/feature_names"
    )
    features = array(*columns.values()).cast("array<double>")
    return records.select(
        "record_id",
        features.alias("features"),
        encoder.active().alias("active"),
        "target",
    )


def dummies_drop_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append indicators for all but the first level of each categorical exam feature, and publish their names."""
    exams = load_labelled_exams(spark, data_dir)
    encoder = Encoder.fit(exams, EXAM_CATEGORIES).without_first_levels()
    columns = encoder.indicators()
    _publish_feature_names(
        spark, columns, f"{resolve_output_dir(spark, output_dir)}/indicator_names"
    )
    indicators = array(*columns.values()).cast("array<int>").alias("indicators")
    return exams.select(
        "exam_id", *EXAM_FEATURES, "label", indicators, encoder.active().alias("active")
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise each site's exams using its training statistics, and publish the means and standard deviations."""
    examples = load_exam_examples(spark, data_dir, per_site=True)
    scaler = Scaler.fit(splitting.filter_train_rows(examples))
    scaler_stats = scaler.scaling.withColumnRenamed("cohort", "site_id").withColumn(
        "features", lit(scaler.features)
    )
    publish(scaler_stats, f"{resolve_output_dir(spark, output_dir)}/scaling")
    scaled_cols = (snap_to_zero(col(name)).alias(name) for name in EXAM_FEATURES)
    wide_df = unpack_features(scaler.transform(examples))
    return wide_df.select(
        col("row_id").alias("exam_id"), "site_id", "split", "label", *scaled_cols
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a quarter of the exams to the test set, deterministically by ID, so every job uses the same split."""
    return load_labelled_exams(spark, data_dir).select(
        "exam_id", "site_id", "label", "split"
    )


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign exactly one fifth of the study participants to the test set."""
    participants = load_labelled_study(spark, data_dir).select("person_id", "label")
    return splitting.split_exact(
        participants, "person_id", seed=42, test_share=Fraction(1, 5)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the study's training rows to 3, 5 and 10 folds, stratified by label."""
    participants = splitting.filter_train_rows(
        load_labelled_study(spark, data_dir)
    ).select("person_id", "label")
    return splitting.assign_stratified_folds(
        participants, "person_id", fold_3=3, fold_5=5, fold_10=10
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight exams so that both classes have the same total weight within each site."""
    return balanced_weights(
        load_labelled_exams(spark, data_dir).select("exam_id", "site_id", "label"),
        ["site_id"],
    )
