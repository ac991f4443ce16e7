"""Queries that run each corpus operator with its production settings on a full table in the data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pulsefold.execution import repartition_small_scan
from pulsefold.llm.chat import extract_ranges, parse_turns
from pulsefold.llm.embedding_dedup import link_embeddings
from pulsefold.llm.expressions import words
from pulsefold.llm.licenses import scan_licenses
from pulsefold.llm.packing import pack_pieces
from pulsefold.llm.quality_classifier import (
    fit_quality_classifier,
    is_held_out,
    score_quality,
)
from pulsefold.llm.quality_rules import (
    OUTPUT_COLUMNS,
    apply_quality_rules,
    fit_references,
)
from pulsefold.llm.simhash import group_near_duplicates
from pulsefold.llm.substring_dedup import remove_repeated_passages
from pulsefold.llm.suffix_dedup import remove_earlier_strings
from pulsefold.llm.tables import read_corpus_table
from pulsefold.llm.tokenizing import tokenize_to_pieces
from pulsefold.llm.unigram import Vocabulary, encode_and_decode

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices in each document, with their template coverage."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "license", "coverage", "matches"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and divergence from the corpus's languages."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, fit_references(docs)).select(
        "doc_id", *OUTPUT_COLUMNS
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a checksum after removing 50-byte substrings found in an earlier document."""
    return remove_earlier_strings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that are connected by a cosine similarity of at least 0.93."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum instead of its token ids."""
    pieces = tokenize_to_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences with little padding."""
    return packing_manifest(_read_documents(spark, data_dir), tokenizer_dir)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a checksum after removing 35-word passages that are repeated in the corpus."""
    digest = sha2(concat_ws(" ", words(col("kept_text"))), 256)
    deduped = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with 20% of the labels held out, and score every document."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_classifier(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", "predicted"
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the SentencePiece model and check whether decoding restores the original text."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_and_decode(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        "ids",
        coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles differ in at most two bits."""
    groups = group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Audit formatted conversations by parsing back the turns and the loss-target text, then counting and hashing them."""
    text = col("formatted")
    loss_text = concat_ws("", extract_ranges(text, col("loss_mask")))
    parsed = conversations.withColumns(
        {"turns": parse_turns(text), "learned": loss_text}
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", serialized_turns), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length(text).cast("long").alias("formatted_chars"),
        size("attachments").cast("long").alias("n_attachments"),
        "expanded_tokens",
    )
