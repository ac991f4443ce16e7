"""Monthly monitoring reports, updated incrementally as visits and exams arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from pulsefold.execution import resolve_output_dir
from pulsefold.functions.months import utc_month
from pulsefold.operators.profiling import null_counts
from pulsefold.operators.tabulation import crosstabs
from pulsefold.plans.cohorts import clean_exams
from pulsefold.schema import EXAM_CATEGORIES, CLINICAL_FEATURES
from pulsefold.sources.tables import stream_table
from pulsefold.streaming.runner import deduplicate_stream, maintain_report


def stream_missingness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track null counts and percentages for incoming visits per site, month and column."""
    month = utc_month(coalesce("measured_at", "received_at")).alias("visit_month")
    visits = stream_table(spark, data_dir, "intake").select(
        "visit_id", "site_id", month, *CLINICAL_FEATURES
    )
    null_stats = null_counts(
        deduplicate_stream(visits, "visit_id"),
        CLINICAL_FEATURES,
        ["site_id", "visit_month"],
    )
    report = null_stats.selectExpr(
        "site_id",
        "visit_month",
        "column_name",
        "n_rows AS n_visits",
        "n_null",
        "null_pct",
    )
    return maintain_report(report, resolve_output_dir(spark, output_dir))


def stream_crosstabs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly crosstabs of each categorical feature by diagnosis as exams arrive."""
    month = utc_month(coalesce("examined_at", "received_at"))
    exams = clean_exams(stream_table(spark, data_dir, "exams")).withColumn(
        "exam_month", month
    )
    counts = crosstabs(exams, EXAM_CATEGORIES, ["exam_month"])
    report = counts.withColumn(
        "diseased_share", expr("n_diseased / (n_healthy + n_diseased)")
    )
    return maintain_report(report, resolve_output_dir(spark, output_dir))
