"""Suffix-array deduplication by bucket-pointer refinement (Schürmann and Stoye, 2007).

The suffix array is built in independent partitions: ``passages`` sends suffixes that share their first
``min_bytes`` bytes to the same task, and prunes only suffixes that provably share no such prefix.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pulsefold.llm.anchoring import AnchorScheme
from pulsefold.llm.buffers import (
    flatten_to_bytes,
    mark_duplicate_runs,
    sliding_uint64,
    parent_indices,
    run_offsets,
    mark_run_starts,
)
from pulsefold.llm.passages import LAST_ID, remove_repeats, find_repeats
from pulsefold.llm.units import Bytes

GRAM_BYTES = 7


def remove_earlier_strings(
    docs: DataFrame, min_bytes: int = 50, group_size: int = 2048
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    ``docs`` requires ``doc_id`` and ``text``. Returns every row with four columns added or replaced: ``n_bytes``,
    ``n_removed``, ``spans`` (the maximal removed byte ranges, end exclusive) and ``kept_bytes`` (binary, since a
    span may split a multi-byte character). Duplicates are detected on the original input.

    A null text is treated as empty, and a null id sorts last. Rows with the same id are not deduplicated against
    each other, and repeats within one text are ignored. Texts are never truncated. ``group_size`` limits the
    number of passages sorted per anchor; it does not change the result.
    """

    def output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_bytes": result.n_units,
            "n_removed": result.n_removed,
            "spans": result.spans,
            "kept_bytes": result.kept,
        }

    scheme = AnchorScheme(
        Bytes, min_bytes, max((min_bytes - 1) // 2, 1), within_text=False
    )
    repeats = find_repeats(
        docs,
        scheme,
        lambda block: _find_earliest_occurrences(block, min_bytes),
        group_size,
    )
    return remove_repeats(docs, repeats, scheme, output_columns)


def sort_suffixes(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted to ``depth`` bytes, and each suffix's bucket pointer.

    A pointer is the slot at which the suffix's bucket starts. ``suffix_lengths`` measures each suffix up to the
    end of its text. Two suffixes share a bucket if and only if their first ``depth`` bytes are equal.
    """
    suffixes = np.arange(len(data))
    pointers = np.empty(len(data), np.int64)

    def split_buckets(
        slots: np.ndarray, keys: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Sort the slots by key, update their bucket pointers, and return the slots that are still tied."""
        order = np.argsort(keys)
        suffixes[slots] = members = suffixes[slots][order]
        too_short = suffix_lengths[members] < prefix_len
        is_bucket_start = mark_run_starts(keys[order]) | too_short
        pointers[members] = np.maximum.accumulate(np.where(is_bucket_start, slots, 0))
        return slots[mark_duplicate_runs(is_bucket_start)]

    def refine_buckets(slots: np.ndarray, prefix_len: int) -> None:
        """Sort buckets with a common prefix of ``prefix_len`` bytes by the pointers at a later offset.

        Those pointers were just refined to ``prefix_len`` bytes too, so each level doubles the sorted depth.
        """
        if prefix_len < depth and len(slots):
            offset = min(prefix_len, depth - prefix_len)
            members = suffixes[slots]
            next_ranks = np.where(
                suffix_lengths[members] >= prefix_len + offset,
                pointers.take(members + offset, mode="clip") + 1,
                0,
            )
            refine_buckets(
                split_buckets(
                    slots, pointers[members] << 32 | next_ranks, prefix_len + offset
                ),
                prefix_len + offset,
            )

    q = min(GRAM_BYTES, depth)
    grams = sliding_uint64(data).byteswap() >> np.uint64(64 - 8 * q)
    refine_buckets(
        split_buckets(
            np.arange(len(data)), np.where(suffix_lengths >= q, grams + 1, 0), q
        ),
        q,
    )
    return suffixes, pointers


def _find_earliest_occurrences(
    block: pa.RecordBatch, depth: int
) -> tuple[np.ndarray, ...]:
    """Find each passage's runs of windows first seen in the same earlier document, to remove from all later ones."""
    data, offsets = flatten_to_bytes(block["passage"])
    rows = parent_indices(np.diff(offsets))
    suffix_lengths = offsets[rows + 1] - np.arange(len(data))
    _, pointers = sort_suffixes(data, suffix_lengths, depth)

    windows = np.flatnonzero(suffix_lengths >= depth)
    rows, buckets = rows[windows], pointers[windows]
    bucket_min_ids = np.full(len(data), LAST_ID)
    doc_ids = block["first_id"].to_numpy()[rows]
    np.minimum.at(bucket_min_ids, buckets, doc_ids)
    earliest_ids = bucket_min_ids[buckets]
    runs = run_offsets(mark_run_starts(rows, earliest_ids))
    is_earlier = (earliest_ids < doc_ids)[runs[:-1]]
    starts = runs[:-1][is_earlier]
    lengths = np.diff(runs)[is_earlier] + depth - 1
    return (
        rows[starts],
        windows[starts] - offsets[rows[starts]],
        lengths,
        earliest_ids[starts] + 1,
    )
