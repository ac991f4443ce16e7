"""Substring deduplication by seed and extend, with winnowed seeds (Schleimer, Wilkerson and Aiken, 2003).

``passages`` joins the documents on their anchors. This module verifies each seed and extends its matches word by
word in both directions. All occurrences of a seed are extended together, as equivalence classes that split where
their words differ, so the cost scales with the number of occurrences rather than the number of pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from pulsefold.llm.anchoring import AnchorScheme
from pulsefold.llm.buffers import to_binary_array, flatten_to_bytes, mark_run_starts
from pulsefold.llm.passages import FIRST_ID, remove_repeats, find_repeats
from pulsefold.llm.units import SPACE, Words

UNMATCHED = -1


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, seed_words: int = 10, group_size: int = 2048
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` consecutive words that also occurs elsewhere.

    All occurrences are removed, including repeats within a document. ``docs`` requires ``doc_id`` and ``text``.
    Returns every row with four columns added or replaced: ``n_words``, ``n_removed``, ``spans`` (the maximal
    removed word ranges, end exclusive) and ``kept_text``, which preserves the whitespace of the remaining words.
    Words are compared without normalisation, and duplicates are detected on the original input.

    A null text has no words and stays null. Ids, null or not, do not affect the result, and repeated rows count
    as duplicates of each other. Texts are never truncated. ``seed_words`` and ``group_size`` (the maximum number
    of passages extended per anchor) affect only performance.
    """

    def output_columns(result: Column) -> dict[str, Column]:
        kept_text = when(docs["text"].isNotNull(), result.kept.cast("string"))
        return {
            "n_words": result.n_units,
            "n_removed": result.n_removed,
            "spans": result.spans,
            "kept_text": kept_text,
        }

    seed_size = min(seed_words, min_words)
    scheme = AnchorScheme(Words, min_words, seed_size, within_text=True)
    repeats = find_repeats(
        docs,
        scheme,
        lambda block: _find_maximal_repeats(block, min_words, seed_size),
        group_size,
    )
    return remove_repeats(docs, repeats, scheme, output_columns)


def _refine_classes(
    classes: np.ndarray, members: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split equivalence classes by their members' keys. Non-members and singletons become ``UNMATCHED``."""
    _, class_ids, sizes = np.unique(
        classes[members] << 32 | keys, return_inverse=True, return_counts=True
    )
    refined = np.full(len(classes), UNMATCHED)
    refined[members] = np.where(sizes[class_ids] > 1, class_ids, UNMATCHED)
    return refined


def _extend_matches(
    word_ids: np.ndarray,
    classes: np.ndarray,
    origin: np.ndarray,
    limit: np.ndarray,
    direction: int,
    n_steps: int,
) -> list[np.ndarray]:
    """Return the match classes after extending by 0 to ``n_steps`` words from ``origin`` towards ``limit``."""
    history = [classes]
    for step in range(n_steps):
        active = np.flatnonzero(
            (history[-1] != UNMATCHED) & (step < (limit - origin) * direction)
        )
        history.append(
            _refine_classes(
                history[-1], active, word_ids[origin[active] + step * direction]
            )
        )
    return history


def _find_maximal_repeats(
    block: pa.RecordBatch, window: int, seed_size: int
) -> tuple[np.ndarray, ...]:
    """Find the span around each passage's seed that is covered by matches of at least ``window`` words."""
    data, byte_offsets = flatten_to_bytes(block["passage"])
    word_offsets = np.append(0, np.flatnonzero(data == SPACE) + 1)
    word_ids = (
        to_binary_array(data, word_offsets).dictionary_encode().indices.to_numpy()
    )
    passage_offsets = np.searchsorted(word_offsets, byte_offsets)
    first = passage_offsets[:-1]
    end = passage_offsets[1:]
    seed_at = block["seed_at"].to_numpy()

    anchor_classes = np.cumsum(mark_run_starts(block["anchor"].to_numpy()))
    right_classes = _extend_matches(
        word_ids, anchor_classes, first + seed_at, end, 1, window
    )
    left_classes = _extend_matches(
        word_ids,
        right_classes[seed_size],
        first + seed_at - 1,
        first - 1,
        -1,
        window - seed_size,
    )

    start, stop = end - first, np.zeros_like(first)
    for n_left, left in enumerate(left_classes):
        # A full window matches only if the same passage matches both the n_left words before the seed and the rest.
        right = right_classes[window - n_left]
        candidates = np.flatnonzero((left != UNMATCHED) & (right != UNMATCHED))
        matched = _refine_classes(left, candidates, right[candidates]) != UNMATCHED
        start = np.where(matched, np.minimum(start, seed_at - n_left), start)
        stop = np.where(matched, np.maximum(stop, seed_at - n_left + window), stop)
    rows = np.flatnonzero(stop > start)
    return rows, start[rows], (stop - start)[rows], np.full(len(rows), FIRST_ID)
