"""Streaming jobs that score incoming visits with the latest scorecard for each site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    struct,
    when,
)

from pulsefold.execution import resolve_output_dir
from pulsefold.functions.arithmetic import sigmoid
from pulsefold.functions.scorecards import scorecard_logit
from pulsefold.operators.ordering import top_n_per_group
from pulsefold.sources.outputs import read_published, upsert
from pulsefold.sources.tables import read_table, stream_table
from pulsefold.streaming.runner import (
    arrival_bucket,
    batch_time,
    get_bucket_count,
    deduplicate_stream,
    run_stream,
)


def _stream_scored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the visit stream to the latest scorecards, adding ``revision`` and ``logit`` (null if unavailable)."""
    latest_scorecards = top_n_per_group(
        read_table(spark, data_dir, "scorecards"), ["site_id"], [desc("revision")]
    )
    visits = stream_table(spark, data_dir, "intake")
    return visits.join(latest_scorecards, "site_id", "left").withColumn(
        "logit", scorecard_logit()
    )


def stream_intake_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each new visit to the scores table exactly once, with the reason in ``status`` if it is unscored."""
    output_dir = resolve_output_dir(spark, output_dir)
    logit = col("logit")
    status = (
        when(isnull("revision"), "no_model")
        .when(logit.isNull(), "incomplete")
        .otherwise("scored")
    )
    scores = _stream_scored_visits(spark, data_dir).select(
        "visit_id",
        "site_id",
        "revision",
        status.alias("status"),
        sigmoid(logit).alias("probability"),
        (logit > 0).cast("int").alias("prediction"),
    )
    writer = (
        deduplicate_stream(scores, "visit_id")
        .writeStream.format("parquet")
        .option("path", f"{output_dir}/scores")
    )
    run_stream(spark, writer, output_dir)
    return spark.read.schema(scores.schema).parquet(f"{output_dir}/scores")


def stream_latest_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest risk per patient. Late-arriving visits are counted but never overwrite a newer one."""
    output_dir = resolve_output_dir(spark, output_dir)
    visits = (
        _stream_scored_visits(spark, data_dir)
        .where(isnotnull("patient_id") & isnotnull("logit"))
        .select(
            "patient_id",
            coalesce("measured_at", "received_at").alias("seen_at"),
            "visit_id",
            "site_id",
            "logit",
        )
    )
    latest = F.max(struct("seen_at", "visit_id", "site_id", "logit")).alias("latest")
    bucket = arrival_bucket(["patient_id"], get_bucket_count(spark, output_dir))
    risks = (
        deduplicate_stream(visits, "visit_id")
        .select("*", batch_time("arrived"))
        .groupBy("patient_id")
        .agg(count("*").alias("n_visits"), latest, F.min("arrived").alias("first_seen"))
        .withColumns({"probability": sigmoid(col("latest.logit")), "bucket": bucket})
        .select(
            "patient_id",
            "latest.visit_id",
            "latest.site_id",
            "n_visits",
            "probability",
            "bucket",
        )
    )
    path = f"{output_dir}/risks"
    writer = risks.writeStream.outputMode("update")
    run_stream(
        spark,
        writer.foreachBatch(
            lambda updates, _batch_id: upsert(updates, path, ["patient_id"])
        ),
        output_dir,
    )
    return read_published(spark, path, empty=risks.schema).drop("bucket")
