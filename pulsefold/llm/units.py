"""Represent a batch of texts as one sequence of bytes or words, and select anchors from it by winnowing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    decode,
    encode,
    lit,
    split,
    substring,
)

from pulsefold.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    flatten_to_bytes,
    sliding_uint64,
    mark_run_starts,
)

WINDOWS_PER_STEP = 1 << 15
SPACE = 0x20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> 32)) * _MULTIPLIER
    return mixed ^ (mixed >> 29)


def _combine_hashes(values: np.ndarray, offsets: list[int], count: int) -> np.ndarray:
    hashes = np.zeros(count, np.uint64)
    for offset in offsets:
        hashes += values[offset : offset + count]
        hashes *= _MULTIPLIER
    return hashes


class Bytes:
    """Texts as UTF-8 bytes. ``bounds`` holds the text boundaries, measured in units."""

    def __init__(self, texts: pa.Array):
        self.data, self.edges = flatten_to_bytes(texts)
        self.bounds = self.edges

    def seed_hashes(self, start: int, count: int, seed: int) -> np.ndarray:
        """Hash the n-gram of ``seed`` units at each of ``count`` positions, beginning at ``start``."""
        grams = (
            sliding_uint64(self.data[start : start + count + seed])
            & _LOW_BYTE_MASKS[min(seed, 8)]
        )
        return _combine_hashes(grams, [*range(0, seed - 8, 8), max(seed - 8, 0)], count)

    def extract(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract ranges of units as binary values that are equal if and only if their units are equal."""
        return to_binary_array(
            self.data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def byte_offsets(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map unit positions to offsets in ``data``; the position after a text's last unit maps to that text's end."""
        return np.minimum(positions, self.edges[text_idx + 1])

    @staticmethod
    def window(passage: Column, offset: Column, length: Column) -> Column:
        """Slice ``length`` bytes from an extracted passage, starting at ``offset``."""
        return substring(passage, offset + 1, length)


class Words:
    """Texts as words delimited by ASCII whitespace, with the same interface as :class:`Bytes`."""

    def __init__(self, texts: pa.Array):
        self.data, self.edges = flatten_to_bytes(texts)
        # Append a space to each text so that words cannot span text boundaries.
        self._spaced = np.insert(self.data, self.edges[1:], SPACE)
        self._spaced[self._spaced - np.uint8(0x09) <= 0x0D - 0x09] = SPACE
        transitions = np.flatnonzero(np.diff(self._spaced != SPACE, prepend=False))
        self._starts = transitions[::2]
        self._sizes = transitions[1::2] - transitions[::2]
        self._grams = sliding_uint64(self._spaced)
        self.bounds = np.searchsorted(
            self._starts, self.edges + np.arange(len(self.edges))
        )

    def seed_hashes(self, start: int, count: int, seed: int) -> np.ndarray:
        """Hash seeds by each word's length, prefix and suffix. Collisions only cost time, since matches are verified."""
        starts = self._starts[start : start + count + seed]
        sizes = self._sizes[start : start + count + seed]
        widths = np.minimum(sizes, 8)
        prefix = self._grams[starts] & _LOW_BYTE_MASKS[widths]
        suffix = self._grams[starts + sizes - widths] & _LOW_BYTE_MASKS[widths]
        return _combine_hashes(
            _mix_hashes(_mix_hashes(prefix) + suffix + sizes.astype(np.uint64)),
            list(range(seed)),
            count,
        )

    def extract(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract ranges of words, with a single space after each word."""
        word_idx = expand_ranges(starts, lengths)
        sizes = self._sizes[word_idx] + 1
        return to_binary_array(
            self._spaced[expand_ranges(self._starts[word_idx], sizes)],
            lengths_to_offsets(sizes)[lengths_to_offsets(lengths)],
        )

    def byte_offsets(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map word positions to start offsets in ``data``, so a word range includes its trailing whitespace."""
        return np.minimum(
            np.append(self._starts, len(self._spaced))[positions] - text_idx,
            self.edges[text_idx + 1],
        )

    @staticmethod
    def window(passage: Column, offset: Column, length: Column) -> Column:
        """Slice ``length`` words from an extracted passage, starting at ``offset``."""
        words = F.slice(split(decode(passage, "ISO-8859-1"), " "), offset + 1, length)
        return encode(concat(array_join(words, " "), lit(" ")), "ISO-8859-1")


class Anchors(NamedTuple):
    """Runs of consecutive windows with the same selected seed. Positions are in units from the start of the batch."""

    hash: np.ndarray
    text: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray

    def take(self, indices: np.ndarray) -> "Anchors":
        """Return the anchors at the given indices."""
        return Anchors(*(column[indices] for column in self))


def winnow(units: Bytes | Words, window: int, seed: int) -> Anchors:
    """Select the seed with the minimum hash in each window of every text, taking the leftmost on ties.

    The selection depends only on the window's content, so identical windows always get the same anchor.
    """
    n_windows = max(int(units.bounds[-1]) - window + 1, 0)
    n_candidates = window - seed + 1
    chunks = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for chunk_start in range(0, n_windows, WINDOWS_PER_STEP):
        hashes = units.seed_hashes(
            chunk_start,
            min(WINDOWS_PER_STEP, n_windows - chunk_start) + n_candidates - 1,
            seed,
        )
        minima = (hashes & ~_LOW_BYTE_MASKS[4]) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            shift = min(width, n_candidates - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        run_starts = np.flatnonzero(mark_run_starts(minima))
        seed_idx = (minima[run_starts] & _LOW_BYTE_MASKS[4]).astype(np.int64)
        chunks.append(
            (
                _mix_hashes(hashes[seed_idx]),
                chunk_start + seed_idx,
                chunk_start + run_starts,
            )
        )

    hashes, positions, starts = (
        np.concatenate(column) for column in zip(*chunks, strict=True)
    )
    is_run_start = mark_run_starts(positions)
    hashes = hashes[is_run_start]
    positions = positions[is_run_start]
    starts = starts[is_run_start]
    text_idx = np.searchsorted(units.bounds, positions, "right") - 1
    # Exclude windows that cross a text boundary.
    ends = np.minimum(
        np.append(starts, n_windows)[1:], units.bounds[text_idx + 1] - window + 1
    )
    starts = np.maximum(starts, units.bounds[text_idx])
    return Anchors(hashes, text_idx, positions, starts, ends - starts).take(
        np.flatnonzero(ends > starts)
    )
