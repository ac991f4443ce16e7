"""Tokenise documents and split them into pieces that each fit one training sequence."""

import json
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pulsefold.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    flatten_to_bytes,
    to_list_array,
    list_lengths,
    parent_indices,
)
from pulsefold.llm.segments import SegmentEncoder
from pulsefold.llm.staging import limit_arrow_batch_size

ID_TYPE = np.dtype("<u4")
SEGMENTS_PER_CALL = 256


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_file: str, window: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``eos_id``, and split only sequences longer than ``window``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, needed only on the driver. Returns one row per piece with
    ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit).
    Special token strings are encoded as ordinary text. A null or empty text yields only the EOS id. Each row is
    a separate document, even if its id is null or duplicated, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_bytes = _token_byte_lengths(json.loads(tokenizer_json))
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(_encode_whole, tokenizer)
        if token_bytes is not None:
            encode = SegmentEncoder(
                _find_byte_level_boundaries,
                partial(_encode_segments, tokenizer, token_bytes),
            )
        for batch in batches:
            yield _split_into_pieces(
                batch["doc_id"], encode(batch["text"]), window, eos_id
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each id's byte length, or None unless the tokenizer applies the standard byte-level regex to raw text."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    alters_text = (
        config.get("normalizer")
        or model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
    )
    if (
        not is_standard
        or alters_text
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return None
    if not all(byte in model["vocab"] for byte in ByteLevel.alphabet()):
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int16)
    lengths[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return lengths


def _find_byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where the byte-level regex always splits: after an ASCII word or symbol, and before a word's leading space."""
    codes = np.arange(256)
    is_visible = (codes > 0x20) & (codes < 0x7F)
    is_alnum = np.array([bytes([code]).isalnum() for code in codes])
    is_space = np.array([bytes([code]).isspace() for code in codes])
    is_boundary_pair = np.outer(is_visible, is_space) | np.outer(
        is_alnum, is_visible & ~is_alnum
    )
    # Non-ASCII whitespace has a UTF-8 lead byte of 0xC2 or 0xE1 to 0xE3.
    starts_visible = is_visible | (codes > 0xC2) & ((codes < 0xE1) | (codes > 0xE3))
    boundaries = is_boundary_pair.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    boundaries[:-1] |= (data[1:-1] == 0x20) & starts_visible[data[2:]]
    return boundaries


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _encode_segments(
    tokenizer: Tokenizer, token_bytes: np.ndarray, segments: pa.Array
) -> pa.ListArray:
    """Encode segments in batches, then recover the segment boundaries from the tokens' byte lengths."""
    ids = []
    for batch in batched(segments.cast(pa.string()).to_pylist(), SEGMENTS_PER_CALL):
        ids += tokenizer.encode_batch_fast(
            [list(batch)], is_pretokenized=True, add_special_tokens=False
        )[0].ids
    ids = np.array(ids, np.int32)
    return to_list_array(
        ids,
        np.searchsorted(
            lengths_to_offsets(token_bytes[ids]), flatten_to_bytes(segments)[1]
        ),
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, window: int, eos_id: int
) -> pa.RecordBatch:
    n_tokens = list_lengths(ids).astype(np.int64) + 1
    flat_ids = np.insert(
        ids.flatten().to_numpy(), np.cumsum(n_tokens - 1), eos_id
    ).astype(ID_TYPE)
    n_pieces = -(-n_tokens // window)
    doc_idx = parent_indices(n_pieces)
    starts = expand_ranges(np.zeros_like(n_pieces), n_pieces) * window
    lengths = np.minimum(n_tokens[doc_idx] - starts, window)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": starts,
        "length": lengths,
        "doc_tokens": n_tokens[doc_idx],
    }
    return pa.record_batch(
        columns | {"ids": to_binary_array(flat_ids, lengths_to_offsets(lengths))}
    )
