"""Per-batch steps of substring deduplication: emit anchors, extract candidate passages and remove duplicate spans."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsefold.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    mark_duplicate_runs,
    to_list_array,
    list_lengths,
    parent_indices,
    run_offsets,
    mark_run_starts,
)
from pulsefold.llm.units import Bytes, Words, winnow

PASSAGES_PER_BATCH = 1 << 12

PACKETS_SCHEMA = "shard int, marked_tags binary, holders binary"
RECURRING_TAGS_SCHEMA = "text_hash long, tag int"
PASSAGES_SCHEMA = "doc_id long, text_check int, start int, anchor long, seed_at int, n_windows int, passage binary"
DEDUPED_TEXT_SCHEMA = "n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def _hashes_to_tags(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to 31-bit tags that identify anchors within a shard. A collision only adds a candidate passage."""
    return (hashes >> 33).astype(np.int32)


def recurring_tags(packets: pa.Table) -> pa.Table:
    """Return one shard's (text hash, tag) pairs whose tag is flagged as recurring or also appears in another text."""
    flagged_tags = flatten_to_bytes(packets["marked_tags"].combine_chunks())[0].view(
        np.uint32
    )
    order = np.argsort(flagged_tags)
    flagged_tags = flagged_tags[order]
    text_hashes = flatten_to_bytes(packets["holders"].combine_chunks())[0].view(
        np.int64
    )[order]
    offsets = run_offsets(mark_run_starts(flagged_tags >> 1))
    is_shared = np.minimum.reduceat(text_hashes, offsets[:-1]) < np.maximum.reduceat(
        text_hashes, offsets[:-1]
    )
    is_recurring = (
        np.repeat(is_shared, np.diff(offsets)) | (flagged_tags & 1 == 1)
    ) & mark_run_starts(flagged_tags, text_hashes)
    return pa.table(
        {
            "text_hash": text_hashes[is_recurring],
            "tag": (flagged_tags[is_recurring] >> 1).astype(np.int32),
        }
    )


@dataclass(frozen=True)
class AnchorScheme:
    """Scheme for finding duplicate substrings of at least ``window`` units, anchored on n-grams of ``seed`` units.

    ``within_text`` controls whether repeats within a single text count as duplicates.
    """

    units: type[Bytes] | type[Words]
    window: int
    seed: int
    within_text: bool

    def __post_init__(self):
        if not 1 <= self.seed <= self.window:
            raise ValueError(
                "A seed needs at least one unit and has to fit into the window."
            )

    def packets(self, batch: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
        """Pack a batch's anchors into one row per shard. The lowest bit flags anchors that recur within the batch.

        Only one entry per anchor is partitioned by hash. The rest are already known to recur and are spread evenly.
        """
        text_hashes, unique_indices = np.unique(
            batch["text_hash"].to_numpy(), return_index=True
        )
        anchors = winnow(
            self.units(batch["text"].take(unique_indices)), self.window, self.seed
        )
        order = np.argsort(anchors.hash)
        hashes = anchors.hash[order]
        text_indices = anchors.text[order]
        is_first = mark_run_starts(hashes)
        is_first_in_text = mark_run_starts(hashes, text_indices)
        is_recurring = (
            mark_duplicate_runs(is_first)[is_first_in_text]
            if self.within_text
            else mark_duplicate_runs(is_first[is_first_in_text])
        )
        hashes = hashes[is_first_in_text]
        text_indices = text_indices[is_first_in_text]
        is_first = is_first[is_first_in_text]

        shards = (
            np.where(
                is_first,
                hashes.astype(np.uint32),
                text_indices + np.bitwise_xor.reduce(text_hashes) % n_shards,
            )
            % n_shards
        )
        order = np.argsort(shards * len(batch) + text_indices)
        offsets = run_offsets(mark_run_starts(shards[order]))
        flagged_tags = _hashes_to_tags(hashes).astype(np.uint32) << 1 | is_recurring
        return pa.record_batch(
            {
                "shard": shards[order[offsets[:-1]]].astype(np.int32),
                "marked_tags": to_binary_array(flagged_tags[order], offsets),
                "holders": to_binary_array(text_hashes[text_indices[order]], offsets),
            }
        )

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the passage around each anchor whose tag is in its text's ``tags`` column."""
        for batch in batches:
            units = self.units(batch["text"])
            anchors = winnow(units, self.window, self.seed)
            lookup_keys = (
                parent_indices(list_lengths(batch["tags"])) << 32
                | batch["tags"].flatten().to_numpy()
            )
            recurring_indices = np.flatnonzero(
                pc.is_in(
                    anchors.text << 32 | _hashes_to_tags(anchors.hash),
                    pa.array(lookup_keys),
                )
            )
            for start in range(0, len(recurring_indices), PASSAGES_PER_BATCH):
                anchor_batch = anchors.take(
                    recurring_indices[start : start + PASSAGES_PER_BATCH]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(anchor_batch.text),
                        "text_check": batch["text_check"].take(anchor_batch.text),
                        "start": (
                            anchor_batch.first_window - units.bounds[anchor_batch.text]
                        ).astype(np.int32),
                        "anchor": anchor_batch.hash.view(np.int64),
                        "seed_at": (
                            anchor_batch.position - anchor_batch.first_window
                        ).astype(np.int32),
                        "n_windows": anchor_batch.n_windows.astype(np.int32),
                        "passage": units.extract(
                            anchor_batch.first_window,
                            anchor_batch.n_windows + self.window - 1,
                        ),
                    }
                )

    def cut(
        self, texts: pa.Array, ranges: pa.ListArray, is_duplicate: pa.BooleanArray
    ) -> pa.StructArray:
        """Merge each text's overlapping or adjacent ranges into maximal spans and remove them.

        An exact duplicate of another text is removed entirely if it is at least one window long.
        """
        units = self.units(texts)
        flat_ranges = ranges.flatten()
        text_lengths = np.diff(units.bounds)
        duplicate_indices = np.flatnonzero(
            np.asarray(is_duplicate) & (text_lengths >= self.window)
        )
        text_indices = np.append(
            parent_indices(list_lengths(ranges)), duplicate_indices
        )
        starts = units.bounds[text_indices] + np.append(
            flat_ranges.field("start").to_numpy(), np.zeros_like(duplicate_indices)
        )
        ends = starts + np.append(
            flat_ranges.field("length").to_numpy(), text_lengths[duplicate_indices]
        )
        order = np.argsort(starts)
        text_indices = text_indices[order]
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        merge_offsets = run_offsets(
            mark_run_starts(text_indices) | (starts > np.roll(max_ends, 1))
        )
        text_indices = text_indices[merge_offsets[:-1]]
        starts = starts[merge_offsets[:-1]]
        ends = max_ends[merge_offsets[1:] - 1]

        span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        spans = pa.StructArray.from_arrays(
            [starts - units.bounds[text_indices], ends - units.bounds[text_indices]],
            ["start", "end"],
        )
        byte_ranges = np.column_stack(
            (
                units.byte_offsets(text_indices, starts),
                units.byte_offsets(text_indices, ends),
            )
        )
        segment_lengths = np.diff(
            byte_ranges.ravel(), prepend=0, append=len(units.data)
        )
        retained_bytes = units.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        columns = {
            "n_units": text_lengths,
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "spans": to_list_array(spans, span_offsets),
            "kept": to_binary_array(
                retained_bytes,
                units.edges - lengths_to_offsets(segment_lengths[1::2])[span_offsets],
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))
