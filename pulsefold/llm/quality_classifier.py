"""Model-based quality filter: a byte-level convolutional network trained on a bounded sample and run on every text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from pulsefold.execution import collect_bounded, create_local_df
from pulsefold.llm.byte_network import ByteNetwork, train_network
from pulsefold.llm.staging import limit_arrow_batch_size

HOLDOUT_MODULUS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the holdout set, a deterministic 20% of ids excluded from training."""
    return crc32(doc_id.cast("string").cast("binary")) % HOLDOUT_MODULUS == 0


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8192,
    max_bytes: int = 1 << 25,
    n_steps: int = 400,
) -> ByteNetwork:
    """Train a network to predict ``labels.quality`` (0 or 1) from ``text``, joining on ``doc_id``.

    Training uses the full texts of a random sample of at most ``max_rows`` documents and ``max_bytes`` bytes,
    excluding the holdout set. Sampling is by id hash, so it does not depend on the partitioning. Null ids and
    labels are ignored, duplicate rows count once, and multiple labels for one id are averaged. With no labels,
    every text scores 0.5.
    """
    train_labels = labels.where(col("quality").isin(0, 1) & ~is_held_out(col("doc_id")))
    train_labels = train_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("n_bytes"))
    candidates = (
        sizes.join(train_labels, "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    selected_rows, remaining_bytes = [], max_bytes
    for row in collect_bounded(candidates, max_rows, "labelled documents"):
        if row.n_bytes <= remaining_bytes:
            selected_rows.append((row.doc_id, row.label))
            remaining_bytes -= row.n_bytes
    sample_labels = broadcast(
        create_local_df(docs.sparkSession, selected_rows, "doc_id long, label double")
    )
    sample = (
        texts.join(sample_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    sample = sample.toArrow().sort_by("doc_id")
    return train_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), n_steps
    )


def score_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.3
) -> DataFrame:
    """Add or replace ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the full ``text``, so duplicate rows get the same score. Null text is treated as
    empty. There is no shuffle, and long texts are convolved a few chunks at a time.
    """

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts))

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimiser does not evaluate it again for a filter on the score.
    scored = docs.withColumn(
        "score", predict_proba.asNondeterministic()(col("text").cast("binary"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
