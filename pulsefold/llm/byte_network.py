"""A small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks. Every filter is convolved over a chunk's byte embeddings and max-pooled.
The chunk features are then mean- and max-pooled across the text and fed to a single logistic output.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pulsefold.llm.buffers import (
    lengths_to_offsets,
    expand_ranges,
    flatten_to_bytes,
    parent_indices,
)

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_BYTES = 5
EMBEDDING_SIZE = 8
N_FILTERS = 32
# Token ID used to pad texts shorter than one chunk.
PADDING = 256
CHUNKS_PER_STEP = 16


class Chunks(NamedTuple):
    """Start and stop positions in ``data`` for a batch's chunks, with the offsets that group the chunks by text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split each text, even an empty one, into at least one chunk. The last chunk is aligned to the text's end."""
        data, offsets = flatten_to_bytes(texts)
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        chunk_counts = 1 - -last_starts // CHUNK_STRIDE
        text_indices = parent_indices(chunk_counts)
        starts = offsets[text_indices] + np.minimum(
            expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * CHUNK_STRIDE,
            last_starts[text_indices],
        )
        return cls(
            np.append(data, np.uint8(0)),
            starts,
            offsets[text_indices + 1],
            lengths_to_offsets(chunk_counts),
        )

    def symbols(self, chunk_slice: slice) -> np.ndarray:
        """Return one row of padded token IDs per selected chunk."""
        positions = self.starts[chunk_slice, None] + np.arange(CHUNK_BYTES)
        return np.where(
            positions < self.stops[chunk_slice, None],
            self.data.take(positions, mode="clip"),
            np.intp(PADDING),
        )

    def steps(self) -> list[slice]:
        """Split the chunks into slices whose activations fit in the CPU cache."""
        return [
            slice(start, start + CHUNKS_PER_STEP)
            for start in range(0, len(self.starts), CHUNKS_PER_STEP)
        ]


class ByteNetwork(NamedTuple):
    """The network's weights, or their gradients, which have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random embeddings and filters with a zero output layer, so every text has probability 0.5."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        embedding = rng.normal(0, 0.5, (PADDING + 1, EMBEDDING_SIZE))
        filters = rng.normal(0, fan_in**-0.5, (N_FILTERS, fan_in))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (
                    embedding,
                    filters,
                    np.zeros((2, N_FILTERS)),
                    np.zeros(1),
                )
            )
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text. Nulls are treated as empty."""
        chunks = Chunks.of(texts)
        chunk_features = np.empty((len(chunks.starts), N_FILTERS), self.filters.dtype)
        for chunk_slice in chunks.steps():
            chunk_features[chunk_slice] = (
                self._convolve(chunks.symbols(chunk_slice)).max(2).T
            )
        return self._predict(_mean_max_pool(chunk_features, chunks.edges))

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss. It backpropagates only through each filter's argmax positions."""
        chunks = Chunks.of(texts)
        chunk_features = np.empty((len(chunks.starts), N_FILTERS), self.filters.dtype)
        argmax_tokens = np.empty((*chunk_features.shape, FILTER_BYTES), np.int16)
        for chunk_slice in chunks.steps():
            token_ids = chunks.symbols(chunk_slice)
            activations = self._convolve(token_ids)
            argmax_positions = activations.argmax(2)
            chunk_features[chunk_slice] = np.take_along_axis(
                activations, argmax_positions[..., None], 2
            )[..., 0].T
            argmax_tokens[chunk_slice] = sliding_window_view(
                token_ids, FILTER_BYTES, 1
            )[np.arange(len(token_ids))[:, None], argmax_positions.T]

        pooled = _mean_max_pool(chunk_features, chunks.edges)
        chunk_counts = np.diff(chunks.edges)
        logit_grads = (self._predict(pooled) - labels) / len(labels)
        text_indices = parent_indices(chunk_counts)
        is_max = chunk_features == pooled[text_indices, 1]
        max_pool_weights = (
            is_max
            / np.add.reduceat(is_max, chunks.edges[:-1], dtype=np.int64)[text_indices]
        )
        feature_grads = logit_grads[text_indices, None] * (
            self.output[0] / chunk_counts[text_indices, None]
            + self.output[1] * max_pool_weights
        )

        # Accumulate the loss gradient for each (filter, position, token) combination.
        n_filter_positions = N_FILTERS * FILTER_BYTES
        flat_indices = argmax_tokens.reshape(-1, n_filter_positions) + np.arange(
            n_filter_positions
        ) * len(self.embedding)
        token_grads = np.bincount(
            flat_indices.ravel(),
            np.repeat(feature_grads, FILTER_BYTES),
            n_filter_positions * len(self.embedding),
        )
        token_grads = token_grads.reshape(n_filter_positions, -1)
        return ByteNetwork(
            token_grads.T @ self.filters.reshape(n_filter_positions, -1),
            (token_grads @ self.embedding).reshape(self.filters.shape),
            np.tensordot(logit_grads, pooled, 1),
            logit_grads.sum(keepdims=True),
        )

    def _convolve(self, token_ids: np.ndarray) -> np.ndarray:
        """Return activations with shape (filters, chunks, positions)."""
        embedded = self.embedding.take(token_ids, axis=0).reshape(len(token_ids), -1)
        windows = sliding_window_view(embedded, self.filters.shape[1], 1)[
            :, ::EMBEDDING_SIZE
        ]
        return (self.filters @ windows.reshape(-1, windows.shape[2]).T).reshape(
            N_FILTERS, len(token_ids), -1
        )

    def _predict(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled * self.output).sum((1, 2)) + self.bias[0]
        return 0.5 + 0.5 * np.tanh(logits / 2)


def _mean_max_pool(chunk_features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    means = (
        np.add.reduceat(chunk_features, offsets[:-1], dtype=np.float64)
        / np.diff(offsets)[:, None]
    )
    return np.stack((means, np.maximum.reduceat(chunk_features, offsets[:-1])), axis=1)


def train_network(
    texts: pa.Array,
    labels: np.ndarray,
    n_steps: int,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train all weights with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1 if len(labels) else 0):
        batch_indices = rng.choice(
            len(labels), min(batch_size, len(labels)), replace=False
        )
        grads = network.gradient(texts.take(batch_indices), labels[batch_indices])
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
