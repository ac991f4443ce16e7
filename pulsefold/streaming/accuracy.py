"""Track calculator accuracy from separate streams of predictions and diagnoses.

Either side may arrive arbitrarily late, so the stream-stream join has no watermark. Spark keeps both
sides in keyed state, and a micro-batch accesses state only for the exams that it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from pulsefold.execution import materialize, resolve_output_dir
from pulsefold.functions.hashing import hash_bucket
from pulsefold.functions.months import utc_month
from pulsefold.operators import metrics
from pulsefold.plans.cohorts import get_diagnosis_labels, derive_predictions
from pulsefold.sources.outputs import read_published, write_files
from pulsefold.sources.tables import stream_table
from pulsefold.sources.versions import Versions
from pulsefold.streaming.runner import deduplicate_stream, run_stream

_PERIOD_KEYS = ("calculator", "assessed_month")


def _build_report(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*_PERIOD_KEYS).agg(
        *(F.sum(name).alias(name) for name in metrics.OUTCOMES)
    )
    return totals.withColumns({"accuracy": metrics.accuracy(), "f1": metrics.f1()})


def stream_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards_per_exam: int = 2,
) -> DataFrame:
    """Incrementally update each calculator's monthly accuracy and F1 from the assessment and exam streams.

    The join key is salted: an exam's assessments are split across ``shards_per_exam`` shards, with its diagnosis
    replicated to each. The shard count must not change when resuming from the same output directory.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    assessments = derive_predictions(
        stream_table(spark, data_dir, "assessments")
    ).select(
        "assessment_id",
        "exam_id",
        "calculator",
        utc_month(col("assessed_at")).alias("assessed_month"),
        "prediction",
    )
    assessment_shard = hash_bucket("shard", "assessment_id", shards_per_exam).cast(
        "int"
    )
    all_shards = explode(sequence(lit(0), lit(shards_per_exam - 1))).alias("shard")
    labels = get_diagnosis_labels(stream_table(spark, data_dir, "exams")).select(
        "exam_id", "label", all_shards
    )
    salted_assessments = deduplicate_stream(assessments, "assessment_id").withColumn(
        "shard", assessment_shard
    )
    labeled_df = salted_assessments.join(labels, ["exam_id", "shard"])
    path = f"{output_dir}/report"
    schema = _build_report(metrics.count_outcomes(labeled_df, _PERIOD_KEYS)).schema

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch is still evaluated to restore the join state, but its counts are not added again.
        counts = materialize(metrics.count_outcomes(batch_df, _PERIOD_KEYS))
        versions = Versions(spark, path)
        if batch_id > (versions.latest() or {"batch_id": -1})["batch_id"]:
            prior_counts = read_published(spark, path, empty=schema).select(
                *counts.columns
            )
            version = versions.next_number()
            metadata = write_files(
                _build_report(counts.union(prior_counts)), versions.folder(version)
            )
            versions.commit(version, metadata | {"batch_id": batch_id})

    run_stream(
        spark,
        labeled_df.select(
            *_PERIOD_KEYS, "label", "prediction"
        ).writeStream.foreachBatch(merge_batch),
        output_dir,
    )
    return read_published(spark, path, empty=schema)
