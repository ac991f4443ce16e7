"""Exploratory reports: class balance, crosstabs, distributions and correlations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from pulsefold.execution import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    repartition_small_scan,
)
from pulsefold.functions.arithmetic import count_where, percent
from pulsefold.functions.cells import binary_label, count_non_null, recode
from pulsefold.operators import (
    correlation,
    distributions,
    profiling,
    summaries,
    tabulation,
)
from pulsefold.operators.reshaping import count_values
from pulsefold.plans.cohorts import (
    clean_exams,
    load_labelled_exams,
    load_labelled_extract,
    load_labelled_study,
)
from pulsefold.schema import (
    CLINICAL_COLUMNS,
    CATEGORICAL_COLUMNS,
    EXAM_CATEGORIES,
    EXAM_FEATURES,
    EXAM_MEASUREMENTS,
    CLINICAL_FEATURES,
    MAIN_RISK_FACTORS,
    RISK_FACTORS,
    STUDY_COLUMNS,
)
from pulsefold.sources.outputs import Report, publish, publish_reports
from pulsefold.sources.tables import read_table

CLASS_HISTOGRAM_BINS = 40
GRADES = range(5)
REDUNDANCY_THRESHOLD = 0.5

# Display names for levels 0 and 1 of the study's binary risk factors.
FACTOR_LEVELS = {
    "male": ["Female", "Male"],
    "current_smoker": ["Not a Smoker", "Smoker"],
    "diabetes": ["Not Diabetic", "Diabetic"],
    "bp_meds": ["Not on medication", "On Medication"],
    "prevalent_hyp": ["Not Hypertensive", "Hypertensive"],
}


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's healthy and diseased patients, with percentages and pie-chart angles."""
    return tabulation.class_shares(load_labelled_exams(spark, data_dir), ["site_id"])


def severity_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exams in each of the five diagnosis grades per site, including sites with no exams."""
    target = col("target")
    counts = (
        read_table(spark, data_dir, "exams")
        .groupBy("site_id")
        .agg(
            *(count_if(target == grade).alias(f"n_{grade}") for grade in GRADES),
            count_if(target.isNull() | ~target.isin(*GRADES)).alias("n_other"),
            count("*").alias("n_total"),
        )
    )
    return (
        read_table(spark, data_dir, "sites")
        .select("site_id", "site_name")
        .join(counts, "site_id", "full")
        .fillna(0)
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each categorical column of the extract, ranked by descending frequency."""
    return tabulation.value_counts(
        read_table(spark, data_dir, "recoded_exams"), CATEGORICAL_COLUMNS
    )


def category_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical feature against the diagnosis per site, including zero counts."""
    return tabulation.crosstabs(
        load_labelled_exams(spark, data_dir), EXAM_CATEGORIES, ["site_id"]
    )


def extract_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the extract's eight categorical features against the diagnosis, using its original codes."""
    records = load_labelled_extract(spark, data_dir).withColumn(
        "label", 1 - col("label")
    )
    return tabulation.crosstabs(
        records, [name for name in CLINICAL_FEATURES if name in CATEGORICAL_COLUMNS]
    )


def age_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count study participants by age and ten-year outcome."""
    return (
        load_labelled_study(spark, data_dir)
        .groupBy("age", "label")
        .agg(count("*").alias("n"))
    )


def risk_factor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of participants with each outcome, per level of five binary risk factors."""
    counts = tabulation.crosstabs(
        load_labelled_study(spark, data_dir), list(FACTOR_LEVELS)
    )
    outcome_counts = counts.where(col("code").isin(0, 1)).select(
        col("column_name").alias("factor"),
        recode(col("column_name"), FACTOR_LEVELS)[col("code")].alias("level_name"),
        expr("stack(2, 'No Disease', n_healthy, 'Has Disease', n_diseased)").alias(
            "outcome", "n"
        ),
        expr("n_healthy + n_diseased").alias("n_level"),
    )
    return outcome_counts.withColumn("pct", percent(col("n"), col("n_level"))).drop(
        "n_level"
    )


def class_density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of four measurements between healthy and diseased patients at every site."""
    exams = load_labelled_exams(spark, data_dir)
    return distributions.histograms(
        exams, EXAM_MEASUREMENTS, CLASS_HISTOGRAM_BINS, ["site_id", "label"]
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram for each column of the cleaned study."""
    return distributions.histograms(
        load_labelled_study(spark, data_dir), STUDY_COLUMNS, bins=10
    ).drop("density")


def pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms (20 by 20 bins) per outcome for a pair plot of the main risk factors."""
    return distributions.pair_grids(
        load_labelled_study(spark, data_dir), MAIN_RISK_FACTORS, bins=20, by=["label"]
    )


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the main risk factors per outcome, for the pair plot's diagonal."""
    curves = distributions.density_curves(
        load_labelled_study(spark, data_dir),
        MAIN_RISK_FACTORS,
        points=200,
        by=["label"],
    )
    return curves.select(
        col("column_name").alias("feature"),
        "label",
        "point_no",
        "x",
        "bandwidth",
        "density",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the clinical columns per site, using pairwise-complete rows."""
    exams = read_table(spark, data_dir, "exams").select("site_id", *CLINICAL_COLUMNS)
    return correlation.correlate_all(
        repartition_small_scan(exams), CLINICAL_COLUMNS, ["site_id"]
    )


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features within each site by their correlation with the diagnosis."""
    pairs = [(feature, "label") for feature in EXAM_FEATURES]
    correlations = correlation.correlate(
        load_labelled_exams(spark, data_dir), pairs, ["site_id"]
    )
    return correlation.rank_against_label(correlations, EXAM_FEATURES, ["site_id"])


def extract_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 13 features of the extract by their correlation with its label, which is 1 for healthy."""
    correlations = correlation.correlate(
        load_labelled_extract(spark, data_dir),
        [(feature, "label") for feature in CLINICAL_FEATURES],
    )
    return correlation.rank_against_label(correlations, CLINICAL_FEATURES)


def study_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the cleaned study's risk factors and ten-year outcome."""
    participants = load_labelled_study(spark, data_dir).select(*RISK_FACTORS, "label")
    return correlation.correlate_all(
        repartition_small_scan(participants), participants.columns
    )


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of risk factors, where one of the two is redundant for modelling."""
    participants = load_labelled_study(spark, data_dir).select(*RISK_FACTORS, "label")
    return correlation.strongly_correlated(
        repartition_small_scan(participants), RISK_FACTORS, REDUNDANCY_THRESHOLD
    )


def site_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full set of exploratory reports for all sites, and return one summary row per site.

    The summary is derived from the published reports, so it is always consistent with them.
    """
    output_dir, exams = resolve_output_dir(spark, output_dir), read_table(
        spark, data_dir, "exams"
    )
    steps = {
        "columns": lambda: publish_reports(
            spark, output_dir, _build_column_reports(exams)
        ),
        "rows": lambda: publish_reports(spark, output_dir, _build_row_reports(exams)),
    }
    published = run_concurrently(spark, steps)
    return publish(
        _build_site_summary(published["columns"] | published["rows"]),
        f"{output_dir}/headlines",
    )


def _build_column_reports(exams: DataFrame) -> dict[str, Report]:
    """Build the per-column reports from shared value counts, so the exams are scanned only once."""
    clean_label = when(
        count_non_null(EXAM_FEATURES) == len(EXAM_FEATURES), binary_label("target")
    )
    value_counts = materialize(
        count_values(
            exams.withColumn("label", clean_label),
            CLINICAL_COLUMNS,
            ["site_id", "label"],
        )
    )
    clean_counts = value_counts.where(isnotnull("label"))
    column_name = col("column_name")
    group_keys = ["site_id", "column_name"]
    code_counts = clean_counts.where(column_name.isin(*EXAM_CATEGORIES)).withColumn(
        "code", col("value").cast("int")
    )
    measurement_counts = clean_counts.where(column_name.isin(*EXAM_MEASUREMENTS))
    return {
        "statistics_and_missing_values": partial(
            summaries.describe, value_counts, group_keys
        ),
        "class_shares": tabulation.class_shares(
            clean_counts.where(column_name == "target"), ["site_id"], "n"
        ),
        "crosstabs": tabulation.count_classes(code_counts, [*group_keys, "code"], "n"),
        "histograms": partial(
            distributions.tallied_histograms,
            measurement_counts,
            CLASS_HISTOGRAM_BINS,
            ["site_id", "label"],
        ),
    }


def _build_row_reports(exams: DataFrame) -> dict[str, Report]:
    cleaned_exams = repartition_small_scan(
        clean_exams(exams).select("site_id", *EXAM_FEATURES, "label")
    )
    return {
        "repeats": profiling.duplicate_counts(exams, CLINICAL_COLUMNS, ["site_id"]),
        "correlations": correlation.correlate_all(
            cleaned_exams, [*EXAM_FEATURES, "label"], ["site_id"]
        ),
    }


def _build_site_summary(reports: dict[str, DataFrame]) -> DataFrame:
    is_diseased = col("label") == 1
    class_stats = (
        reports["class_shares"]
        .groupBy("site_id")
        .agg(
            F.sum("n").alias("n_clean"),
            count_where(is_diseased, "n").alias("n_diseased"),
            F.max(when(is_diseased, col("pct"))).alias("diseased_pct"),
        )
    )
    ranked = correlation.rank_against_label(
        reports["correlations"], EXAM_FEATURES, ["site_id"]
    )
    top_features = ranked.where(col("place") == 1).selectExpr(
        "site_id", "feature AS top_feature", "r AS top_r"
    )
    summary = (
        reports["repeats"]
        .join(class_stats, "site_id", "left")
        .join(top_features, "site_id", "left")
    )
    return summary.fillna(0, ["n_clean", "n_diseased"])
