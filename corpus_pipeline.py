"""Corpus pipeline from raw documents to training sequences: two quality filters, two deduplication stages, and packing.

Each stage takes the session, the previous stage's output, and the table directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from pulsefold.execution import repartition_small_scan
from pulsefold.llm.quality_classifier import fit_quality_classifier, score_quality
from pulsefold.llm.quality_rules import apply_quality_rules, fit_references
from pulsefold.llm.queries import packing_manifest
from pulsefold.llm.simhash import drop_near_duplicates
from pulsefold.llm.staging import stage
from pulsefold.llm.substring_dedup import remove_repeated_passages
from pulsefold.llm.tables import read_corpus_table


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns in a ``row`` struct so they cannot be overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the documents and labels in ``sf_dir``.

    Null text is scored as empty, and duplicate rows get the same prediction. Without labels, all rows are kept.
    """
    training_tables = read_corpus_table(spark, sf_dir, "documents"), read_corpus_table(
        spark, sf_dir, "labels"
    )
    return (
        score_quality(_wrap_rows(docs), fit_quality_classifier(*training_tables))
        .where("predicted = 1")
        .select("row.*")
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or match none of the languages in this stage's input.

    Null and empty texts are dropped, a null language is allowed, and duplicate rows get the same result.
    """
    return (
        apply_quality_rules(_wrap_rows(docs), fit_references(docs))
        .where("kept")
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates, choosing the smallest id. Rows with a null id are kept."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of 35 or more words, and update ``n_chars`` where the text changed.

    All rows are kept, even if their text becomes empty. Null text stays null; duplicate rows all end up empty.
    """
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_removed") > 0, n_chars).otherwise(col("row.n_chars"))
        )
    return (
        remove_repeated_passages(_wrap_rows(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences; null or empty text contributes only its end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, repartition_small_scan(docs), sf_dir))
    return docs
