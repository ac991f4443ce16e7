"""Sequence packing: combine document pieces into training sequences with little padding."""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from pulsefold.execution import collect_bounded, create_local_df
from pulsefold.llm.packing_plan import plan_windows
from pulsefold.llm.staging import stage
from pulsefold.llm.tokenizing import ID_TYPE
from pulsefold.operators.ordering import with_random_rank


def pack_pieces(
    pieces: DataFrame, window_size: int = 2048, granularity: int = 8, max_depth: int = 3
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` so that no sequence exceeds ``window_size`` tokens.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. Other columns are passed through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Lengths are rounded up to multiples of ``granularity``, and
    combinations of up to ``max_depth`` lengths are fitted to the length histogram. Only that histogram is collected
    to the driver. Sequence ids start at 0 and offsets are contiguous. Every row, including duplicates, is assigned
    exactly once, and pieces of equal size are distributed by a hash of ``doc_id`` and ``start``. Raises
    ``ValueError`` if a length is null, below 1 or above ``window_size``.
    """
    if window_size % granularity:
        raise ValueError("The window has to be a multiple of the grain.")
    capacity = window_size // granularity
    length = col("length")
    size = when(length.between(1, window_size), ceil(length / granularity)).alias(
        "size"
    )
    piece = struct("*").alias("piece")
    sized_df = stage(
        pieces.drop("sequence_id", "offset").select(
            piece, size, xxhash64("doc_id", "start").alias("key")
        )
    )
    histogram = dict(
        collect_bounded(sized_df.groupBy("size").count(), capacity + 1, "sizes")
    )
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {window_size}.")

    # Pieces are ranked within each size, and each packing pattern is assigned the next range of ranks.
    rank_ranges = []
    assigned = Counter()
    n_sequences = 0
    for pattern, repeats in plan_windows(histogram, capacity, max_depth):
        for piece_size, count in pattern.items():
            rank_ranges.append(
                (
                    piece_size,
                    assigned[piece_size],
                    assigned[piece_size] + count * repeats - 1,
                    count,
                    n_sequences,
                )
            )
            assigned[piece_size] += count * repeats
        n_sequences += repeats
    schema = "size long, first_rank long, last_rank long, per_sequence long, first_sequence long"
    size_fractions = lit(
        [
            histogram.get(size, 0) / max(assigned.total(), 1)
            for size in range(capacity + 1)
        ]
    )
    packed_df = (
        with_random_rank(
            sized_df, "key", "packing", ["size"], size_fractions[col("size")]
        )
        .join(
            broadcast(create_local_df(pieces.sparkSession, rank_ranges, schema)), "size"
        )
        .where(col("rank").between(col("first_rank"), col("last_rank")))
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
    )
    end_offset = F.sum("piece.length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    return packed_df.select(
        "piece.*", "sequence_id", (end_offset - col("piece.length")).alias("offset")
    )


def assemble_sequences(
    packed_df: DataFrame, window_size: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``n_tokens``, ordered ``pieces`` and concatenated ``ids``.

    The input must have an ``ids`` column. Sequences are padded to ``window_size`` unless their token count is a
    power of two.
    """
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("parts")
    n_tokens = col("n_tokens")
    n_pad_tokens = (
        when(bit_count(n_tokens) == 1, 0).otherwise(window_size - n_tokens).cast("int")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()), n_pad_tokens)
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .select(
            "sequence_id",
            "n_tokens",
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
            concat(token_ids, padding).alias("ids"),
        )
    )
