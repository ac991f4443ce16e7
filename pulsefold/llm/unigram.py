"""SentencePiece encoding by unigram Viterbi search (Kudo, 2018), and the matching decoder."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
)
from sentencepiece import SentencePieceProcessor

from pulsefold.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    to_list_array,
    list_lengths,
    run_offsets,
    mark_run_starts,
)
from pulsefold.llm.double_array import DoubleArray
from pulsefold.llm.segments import SegmentEncoder
from pulsefold.llm.staging import limit_arrow_batch_size

WHITESPACE_MARKER = "▁"
# Subtracted from the lowest piece score to score a character encoded with byte fallback.
FALLBACK_PENALTY = 10.0
SEGMENTS_PER_SEARCH = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """A trie of pieces, with the log score and byte sequence of each token id.

    Whitespace markers in pieces are replaced with spaces once, when the vocabulary is built. A literal marker
    character in the input is therefore encoded with byte fallback, and survives the round trip.
    """

    trie: DoubleArray
    scores: np.ndarray
    spellings: pa.Array
    byte_ids: np.ndarray
    adjacent: np.ndarray

    @classmethod
    def of(
        cls, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ) -> "Vocabulary":
        """Build from a mapping of id to (text, log score) and the 256 byte ids. Other ids decode to empty bytes."""
        bytes_by_id = {
            token_id: text.replace(WHITESPACE_MARKER, " ").encode()
            for token_id, (text, _) in pieces.items()
        }
        scores = np.zeros(max([*pieces, *byte_ids]) + 1)
        adjacent = np.zeros(1 << 16, bool)
        scores[list(pieces)] = [score for _, score in pieces.values()]
        # Apply the fallback penalty once per character, on its UTF-8 lead byte.
        scores[list(byte_ids)] = np.where(
            np.arange(256) >> 6 == 0b10, 0, scores.min() - FALLBACK_PENALTY
        )
        adjacent[
            [
                first << 8 | second
                for piece in bytes_by_id.values()
                for first, second in pairwise(piece)
            ]
        ] = True
        trie = DoubleArray.build(
            {piece: token_id for token_id, piece in bytes_by_id.items()}
        )
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        decode_table = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(len(scores) + 1)],
            pa.binary(),
        )
        return cls(trie, scores, decode_table, np.array(byte_ids, np.int32), adjacent)

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load the pieces of a SentencePiece model with byte fallback; text normalisation is not applied.

        A unigram model's scores are used unchanged. A BPE model stores integer merge ranks instead, so its
        pieces are assigned Zipf log probabilities in file order.
        """
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("The model has no byte fallback.")
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        scores = {
            i: model.get_score(i)
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {i: -math.log(rank * harmonic) for rank, i in enumerate(scores, 1)}
        return cls.of(
            {i: (model.id_to_piece(i), score) for i, score in scores.items()}, byte_ids
        )

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Mark byte pairs that occur in no piece. Every path splits there, so the two sides are independent."""
        return ~self.adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def best_paths(self, segments: pa.Array) -> pa.ListArray:
        """Return the highest-scoring sequence of token ids for each segment."""
        starts = range(0, max(len(segments), 1), SEGMENTS_PER_SEARCH)
        return pa.concat_arrays(
            [
                self._viterbi(segments[start : start + SEGMENTS_PER_SEARCH])
                for start in starts
            ]
        )

    def _viterbi(self, segments: pa.Array) -> pa.ListArray:
        """Run Viterbi search vectorised across all segments, one byte offset at a time."""
        data, bounds = flatten_to_bytes(segments)
        lengths = np.diff(bounds)
        positions = np.arange(len(data), dtype=np.int32)
        offsets = positions - np.repeat(bounds[:-1], lengths)
        piece_edges = self.trie.occurrences(data, np.repeat(bounds[1:], lengths))
        fallback_edges = positions, positions + 1, self.byte_ids[data]
        starts, ends, ids = map(
            np.concatenate, zip(fallback_edges, piece_edges, strict=True)
        )

        order = np.argsort(offsets[ends - 1], kind="stable")
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        # best[i] is the score of the best path up to byte i; index 0 is the start node shared by all segments.
        sources = np.where(offsets[starts] == 0, 0, starts)
        scores = self.scores[ids]
        best = np.append(0.0, np.full(len(data), -np.inf))
        for lo, hi in pairwise(
            run_offsets(mark_run_starts(offsets[ends - 1])).tolist()
        ):
            np.maximum.at(best, ends[lo:hi], best[sources[lo:hi]] + scores[lo:hi])

        best_edges = np.flatnonzero(best[sources] + scores == best[ends])
        backpointers = np.zeros(len(best), np.int64)
        np.maximum.at(backpointers, ends[best_edges], best_edges)
        on_path = np.zeros(len(best), bool)
        nodes = bounds[1:][lengths > 0]
        while len(nodes):
            on_path[nodes] = True
            nodes = sources[backpointers[nodes]]
            nodes = nodes[nodes > 0]
        return to_list_array(ids[backpointers[on_path]], np.cumsum(on_path)[bounds])

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the single leading space added during encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.spellings) - 1
        data, offsets = flatten_to_bytes(
            self.spellings.take(
                np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
            )
        )
        decoded = to_binary_array(data, offsets[lengths_to_offsets(list_lengths(ids))])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    input_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add or replace ``output_col`` with the highest-scoring token ids for the full text, prefixed with a space.

    Characters that no piece covers use byte fallback. Ties go to the path whose last piece is longest.
    An empty text yields no ids and a null text yields null. Rows are encoded independently, without a shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            SegmentEncoder(vocabulary.may_cut, vocabulary.best_paths), batches
        )

    return docs.withColumn(
        output_col,
        when(isnotnull(input_col), encode(_add_space_prefix(col(input_col)))),
    )


def decode_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    input_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace ``output_col`` with the decoded text. This exactly reverses :func:`encode_texts`.

    A null list yields null. Null, control and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.spell(ids)

    decoded = make_valid_utf8(decode(input_col).cast("string"))
    return docs.withColumn(output_col, when(col(input_col).isNotNull(), decoded))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``ids`` and ``decoded``, combining :func:`encode_texts` and :func:`decode_ids` in one UDF."""
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("ids array<int>, spelt binary")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(
            SegmentEncoder(vocabulary.may_cut, vocabulary.best_paths), batches
        ):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.spell(ids)], ["ids", "spelt"]
            )

    result = when(isnotnull("text"), round_trip(_add_space_prefix(col("text"))))
    return docs.withColumns(
        {"ids": result.ids, "decoded": make_valid_utf8(result.spelt.cast("string"))}
    )


def _add_space_prefix(text: Column) -> Column:
    return when(text != "", concat(lit(" "), text)).cast("binary")
