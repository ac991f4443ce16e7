"""Distributed exact-substring deduplication: co-locate identical windows, then remove the matched ranges.

Every window of a text selects an anchor by winnowing. A *passage* is the span covered by consecutive windows
that selected the same anchor, so identical windows fall in passages with the same anchor. The steps are:

1. Deduplicate the texts and find the anchors that recur among them. Only hashes are shuffled.
2. Extract and deduplicate the passages of those anchors, since no other passage can contain a repeat.
3. Partition the distinct passages by anchor and compare them with the operator's *matcher*. Skewed anchors are
   split by the text around their seed, which bounds the group size without truncating any group.
4. Join the matches back to every occurrence and remove them from the texts.

Passages are compared by content. The join keys for step 4 are hashes: 96 bits for texts and 128 bits for passages.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    try_add,
    when,
    xxhash64,
)

from pulsefold.execution import max_broadcast_rows
from pulsefold.llm.anchoring import (
    DEDUPED_TEXT_SCHEMA,
    PACKETS_SCHEMA,
    PASSAGES_SCHEMA,
    RECURRING_TAGS_SCHEMA,
    AnchorScheme,
    recurring_tags,
)
from pulsefold.llm.buffers import mark_duplicate_runs, mark_run_starts, rebatch_by_group
from pulsefold.llm.staging import Stager, limit_arrow_batch_size, scratch_tables, stage

# Takes complete groups of passages. Returns, per match: the passage's row index, the offset and length in units,
# and the smallest document id from which the match should be removed.
Matcher = Callable[
    [pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]

TEXT_BYTES_PER_SHARD = 1 << 24
# Tables without text are much smaller than the corpus, so they are compacted into fewer files.
SHARDS_PER_FILE = 16
FIRST_ID, LAST_ID = -(2**63), 2**63 - 1

_TEXT_KEY_COLUMNS = ("text_hash", "text_check")


def find_repeats(
    docs: DataFrame, scheme: AnchorScheme, matcher: Matcher, max_group_size: int
) -> DataFrame:
    """Return one row per distinct text that has a duplicate or a match.

    No task receives more than ``max_group_size`` passages for a single anchor.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        *_identity_columns(docs), docs["text"].cast("binary").alias("text")
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    with scratch_tables(docs.sparkSession) as stage_temp:
        distinct_texts = texts.groupBy(
            *_TEXT_KEY_COLUMNS, octet_length("text").alias("n_bytes")
        ).agg(*_duplicate_aggregates())
        distinct_texts = stage_temp(distinct_texts.repartition(parallelism))
        n_bytes = (
            distinct_texts.agg(F.sum(col("n_bytes") * col("copies"))).first()[0] or 0
        )
        n_shards = max(math.ceil(n_bytes / TEXT_BYTES_PER_SHARD), parallelism)
        n_files = max(n_shards // SHARDS_PER_FILE, parallelism)

        def stage_compacted(df: DataFrame) -> DataFrame:
            return stage_temp(df.repartition(n_files))

        tags = stage_compacted(_find_recurring_anchors(texts, scheme, n_shards))
        candidates = distinct_texts.select(
            col("first_id").alias("doc_id"), *_TEXT_KEY_COLUMNS
        ).join(tags, "text_hash")
        passages = stage_temp(
            texts.join(candidates, ["doc_id", *_TEXT_KEY_COLUMNS]).mapInArrow(
                scheme.passages, PASSAGES_SCHEMA
            )
        )
        distinct_passages = stage_temp(
            passages.groupBy("anchor", "seed_at", "n_windows", "passage").agg(
                *_duplicate_aggregates()
            )
        )
        matches = stage_compacted(
            _match_passages(
                distinct_passages, scheme, matcher, max_group_size, stage_compacted
            )
        )

        repeats = distinct_texts.join(
            _build_removal_ranges(passages, matches), ["first_id", "text_check"], "left"
        )
        repeats = repeats.where("copies > 1 OR ranges IS NOT NULL").select(
            *_TEXT_KEY_COLUMNS, _first_removed_doc_id(scheme), "ranges"
        )
        return stage(repeats.repartition(n_files))


def remove_repeats(
    docs: DataFrame,
    repeats: DataFrame,
    scheme: AnchorScheme,
    build_outputs: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Remove ``repeats`` from each text and add the columns returned by ``build_outputs`` to ``docs``.

    ``build_outputs`` receives a struct of ``n_units``, ``n_removed``, ``spans`` and ``kept``.
    """

    @arrow_udf(DEDUPED_TEXT_SCHEMA)
    def remove_ranges(
        texts: pa.Array, ranges: pa.Array, is_duplicate: pa.Array
    ) -> pa.Array:
        return scheme.cut(texts, ranges, is_duplicate)

    doc_id, text_hash, text_check = _identity_columns(docs)
    joined = docs.join(
        repeats,
        (text_hash == repeats["text_hash"]) & (text_check == repeats["text_check"]),
        "left",
    )
    result = remove_ranges(
        docs["text"].cast("binary"),
        repeats["ranges"],
        coalesce(doc_id >= repeats["from_id"], lit(False)),
    )
    return joined.withColumns(build_outputs(result)).drop(
        *(repeats[name] for name in repeats.columns)
    )


def _identity_columns(docs: DataFrame) -> tuple[Column, Column, Column]:
    """Return the document id, with nulls mapped to sort last, and the two hashes that form the text key."""
    doc_id = coalesce(docs["doc_id"].cast("long"), lit(LAST_ID))
    return (
        doc_id.alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
        F.hash(docs["text"]).alias("text_check"),
    )


def _passage_digest() -> Column:
    """Return the hash that identifies a passage within its anchor group."""
    return xxhash64("passage").alias("digest")


def _duplicate_aggregates() -> tuple[Column, Column]:
    return F.min("doc_id").alias("first_id"), count("*").alias("copies")


def _first_removed_doc_id(scheme: AnchorScheme) -> Column:
    """Return the smallest document id from which exact duplicates are removed, or null if there is none."""
    first_id = col("first_id")
    has_duplicates = col("copies") > 1
    return when(
        has_duplicates, FIRST_ID if scheme.within_text else try_add(first_id, lit(1))
    ).alias("from_id")


def _find_recurring_anchors(
    texts: DataFrame, scheme: AnchorScheme, n_shards: int
) -> DataFrame:
    """Return, per distinct text, the ``tags`` of its anchors that also occur elsewhere."""
    packets = texts.select("text_hash", "text").mapInArrow(
        lambda batches: (scheme.packets(batch, n_shards) for batch in batches),
        PACKETS_SCHEMA,
    )
    recurring = (
        packets.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(recurring_tags, RECURRING_TAGS_SCHEMA)
    )
    return recurring.groupBy("text_hash").agg(collect_set("tag").alias("tags"))


def _build_removal_ranges(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Return, per distinct text, the ``ranges`` to remove from its first document. Ranges may overlap."""
    start = (col("start") + col("offset")).alias("start")
    return (
        passages.select("doc_id", "text_check", "start", "anchor", _passage_digest())
        .join(matches, ["anchor", "digest"])
        .where(col("doc_id") >= col("from_id"))
        .groupBy(col("doc_id").alias("first_id"), "text_check")
        .agg(collect_list(struct(start, "length")).alias("ranges"))
    )


def _match_passages(
    distinct_passages: DataFrame,
    scheme: AnchorScheme,
    matcher: Matcher,
    max_group_size: int,
    stage_temp: Stager,
) -> DataFrame:
    """Return the matches of all distinct passages, keyed by ``anchor`` and ``digest``."""

    def match_recursively(passages: DataFrame, n_positions: int) -> DataFrame:
        """Match passages, splitting skewed anchor groups recursively.

        In the windows of one anchor, the seed is at one of ``n_positions`` positions starting at ``least_place``.
        """
        skewed_anchors = stage_temp(
            passages.groupBy("anchor")
            .count()
            .where(col("count") > max_group_size)
            .select("anchor")
        )
        n_skewed = skewed_anchors.count()
        if not n_skewed or n_positions == 1:
            return _match_groups(passages, scheme, matcher)
        skewed_anchors = (
            broadcast(skewed_anchors)
            if n_skewed <= max_broadcast_rows()
            else skewed_anchors
        )
        unskewed_matches = _match_groups(
            passages.join(skewed_anchors, "anchor", "left_anti"), scheme, matcher
        )
        splits = stage_temp(
            _split_skewed_passages(
                passages.join(skewed_anchors, "anchor"), scheme, n_positions // 2
            )
        )
        aggregates = F.min("first_id").alias("first_id"), F.sum("copies").alias(
            "copies"
        )
        distinct_splits = stage_temp(
            splits.groupBy(
                "anchor", "least_place", "seed_at", "n_windows", "passage"
            ).agg(*aggregates)
        )
        source_mapping = splits.select(
            "source_anchor", "source", "shift", "anchor", _passage_digest()
        )
        skewed_matches = source_mapping.join(
            match_recursively(distinct_splits, n_positions // 2), ["anchor", "digest"]
        )
        return unskewed_matches.union(
            skewed_matches.selectExpr(
                "source_anchor", "source", "shift + offset", "length", "from_id"
            )
        )

    return match_recursively(
        distinct_passages.withColumn("least_place", lit(0)),
        1 << (scheme.window - scheme.seed).bit_length(),
    )


def _match_groups(
    distinct_passages: DataFrame, scheme: AnchorScheme, matcher: Matcher
) -> DataFrame:
    """Match passages within each anchor group, and add a full-length match for each passage with exact duplicates."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "anchor"):
            if len(
                batch := batch.filter(
                    mark_duplicate_runs(mark_run_starts(batch["anchor"].to_numpy()))
                )
            ):
                row_indices, offsets, lengths, from_ids = matcher(batch)
                match_columns = {
                    "offset": offsets.astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "from_id": from_ids,
                }
                yield pa.record_batch(
                    {
                        name: batch[name].take(row_indices)
                        for name in ("anchor", "digest")
                    }
                    | match_columns
                )

    partitioned = distinct_passages.select(
        "anchor", "passage", "seed_at", "first_id"
    ).repartition("anchor")
    match_schema = "anchor long, digest long, offset int, length int, from_id long"
    matches = (
        partitioned.sortWithinPartitions("anchor")
        .select("*", _passage_digest())
        .mapInArrow(match_partition, match_schema)
    )
    full_match_columns = (
        "anchor",
        _passage_digest(),
        lit(0),
        col("n_windows") + scheme.window - 1,
        _first_removed_doc_id(scheme),
    )
    return matches.union(
        distinct_passages.where("copies > 1").select(*full_match_columns)
    )


def _split_skewed_passages(
    skewed_passages: DataFrame, scheme: AnchorScheme, n_positions: int
) -> DataFrame:
    """Split each passage in two: the windows whose seed is in the first ``n_positions`` positions, and the rest.

    Identical windows have the same seed position. All windows in a split share a longer span around the seed,
    which becomes the split's anchor. With one position left that span is the whole window, so the recursion ends.
    """
    seed_at = col("seed_at")
    min_position = col("least_place")
    shift = col("shift")
    max_position = least(
        min_position + n_positions - 1, lit(scheme.window - scheme.seed)
    )
    n_windows = least(col("n_windows"), seed_at - min_position + 1) - shift
    shared_span = scheme.units.window(
        col("passage"),
        seed_at - min_position,
        min_position + scheme.window - max_position,
    )
    return (
        skewed_passages.withColumn(
            "least_place", explode(array(min_position, min_position + n_positions))
        )
        .withColumn("shift", greatest(seed_at - max_position, lit(0)))
        .where(n_windows > 0)
        .select(
            col("anchor").alias("source_anchor"),
            _passage_digest().alias("source"),
            "shift",
            xxhash64("anchor", min_position, shared_span).alias("anchor"),
            "least_place",
            (seed_at - shift).alias("seed_at"),
            n_windows.alias("n_windows"),
            scheme.units.window(
                col("passage"), shift, n_windows + scheme.window - 1
            ).alias("passage"),
            "first_id",
            "copies",
        )
    )
