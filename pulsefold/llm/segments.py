"""Cached tokenisation that avoids re-encoding the same text segment within a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsefold.llm.buffers import to_binary_array, flatten_to_bytes, to_list_array

MEMO_BYTES = 1 << 24


class SegmentEncoder:
    """Splits texts into roughly word-sized segments and stores their token ids in a size-bounded cache.

    ``mark_boundaries`` flags each byte after the first that cannot share a token with the preceding byte.
    ``encode`` returns the token ids of segments that are not cached.
    """

    def __init__(
        self,
        mark_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], pa.ListArray],
    ):
        self._may_cut = mark_boundaries
        self._encode = encode
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = flatten_to_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[1:-1] = self._may_cut(data)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._learn(segments.dictionary)
        token_ids = self._ids.take(cache_indices[segments.indices.to_numpy()])
        return to_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``segments``, encoding and caching any misses."""
        if self._known.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Frequent segments tend to appear early, so evict the newer half of the cache.
            self._known, self._ids = (
                self._known[: len(self._known) // 2],
                self._ids[: len(self._known) // 2],
            )
        cache_indices = (
            pc.index_in(segments, self._known).fill_null(-1).to_numpy().copy()
        )
        cache_misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
        return cache_indices
