"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with rigorous error bounds.

A unit vector u is represented as s * q + r: int8 codes q, a scale s, and a residual r with known norm e. By the
Cauchy-Schwarz inequality, the cosine similarity of two vectors exceeds their quantised dot product by at most
e1 + e2 + e1 * e2. Only pairs that could reach the threshold within that bound are recomputed in double precision.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from pulsefold.execution import broadcast_if_small, materialize
from pulsefold.llm.components import connected_components, union_components
from pulsefold.operators.arrays import to_matrix

MAX_CODE = 127
# Well above the worst-case rounding error of a bound evaluated in single precision.
ROUNDING_TOLERANCE = 1e-5
ROWS_PER_CHUNK = 256
ELEMENTS_PER_CHECK = 1 << 20


class Quantised(NamedTuple):
    """Unit vectors with their int8 codes, scale factors and quantisation error norms."""

    unit: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    def part(self, rows: slice) -> "Quantised":
        """Return the given slice of the vectors."""
        return Quantised(*(column[rows] for column in self))


def quantise(vectors: np.ndarray) -> Quantised:
    """Normalise finite, non-zero vectors and quantise them to int8 with a per-vector scale."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(1, keepdims=True)
    norms = np.linalg.norm(scaled, axis=1)
    unit = scaled / norms[:, None]
    codes = np.rint(scaled * MAX_CODE).astype(np.int8)
    scale = 1 / (MAX_CODE * norms)
    return Quantised(
        unit, codes, scale, np.linalg.norm(unit - scale[:, None] * codes, axis=1)
    )


def cosine_upper_bounds(left: Quantised, right: Quantised) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every pair."""
    # NumPy has no fast integer matmul; this float dtype represents every partial sum of the int8 products exactly.
    dtype = np.float32 if left.codes.shape[1] * MAX_CODE**2 < 2**24 else np.float64
    bounds = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    bounds *= np.outer(left.scale.astype(dtype), right.scale.astype(dtype))
    bounds += np.outer((1 + left.error).astype(dtype), (1 + right.error).astype(dtype))
    return bounds - dtype(1 - ROUNDING_TOLERANCE)


def link_embeddings(
    vectors: DataFrame, threshold: float = 0.93, tile_size: int = 2048
) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least ``threshold`` and find their connected components.

    Reads only ``vec_id``, ``embedding`` and ``label``. Returns one row per vector with ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id in its component) and ``kept`` (whether it has that id). There are no false
    negatives. Identical vectors are deduplicated before comparison, and tasks return counts and spanning edges
    instead of all matching pairs. The cost is quadratic in the number of distinct vectors per label; each task
    compares two tiles of about ``tile_size`` vectors.

    A vector has no links if it or its label is null, if it is empty or zero, or if it has a null or non-finite
    element. Vectors of different dimensions are not compared. Rows are deduplicated by id, keeping the maximum
    by label and then embedding, and rows with a null id are dropped.
    """
    df = vectors.where(col("vec_id").isNotNull()).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    df = materialize(
        df.agg(F.max(struct("label", "embedding")).alias("row")).select(
            "vec_id", "row.*"
        )
    )
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_df = df.where(
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    distinct_df = materialize(
        valid_df.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )

    def compare(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, threshold)

    tile_pairs = _replicate_to_tile_pairs(distinct_df, tile_size).groupBy(
        "label", "width", "low_tile", "high_tile"
    )
    matches_df = materialize(
        tile_pairs.applyInArrow(compare, "node long, root long, n_others long")
    )
    components_df = (
        distinct_df.join(
            matches_df.groupBy("node").agg(F.sum("n_others").alias("n_others")),
            "node",
            "left",
        )
        .join(connected_components(matches_df.where("root < node")), "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("n_others", lit(0)))
    )
    component_id = coalesce("root", "node", "vec_id")
    return df.join(components_df, ["label", "embedding"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _replicate_to_tile_pairs(distinct_df: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each label's vectors into tiles and replicate each vector to every pair containing its tile."""
    keyed_df = distinct_df.withColumn("width", size("embedding")).withColumn(
        "space", xxhash64("label", "width")
    )
    tile_counts_df = keyed_df.groupBy("space").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    tiled_df = keyed_df.join(broadcast_if_small(tile_counts_df), "space").select(
        *distinct_df.columns,
        "width",
        pmod(xxhash64("node"), col("n_tiles")).alias("tile"),
        explode(sequence(lit(0), col("n_tiles") - 1)).alias("other"),
    )
    return tiled_df.withColumns(
        {"low_tile": least("tile", "other"), "high_tile": greatest("tile", "other")}
    )


def _compare_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the neighbour count and local component root of each vector with a match across the two tiles."""
    tile_pair = tile_pair.sort_by("tile")
    vectors = quantise(to_matrix(tile_pair["embedding"]))
    copies = tile_pair["copies"].to_numpy()
    nodes, ranks = np.unique(tile_pair["node"].to_numpy(), return_inverse=True)
    n_low = pc.sum(pc.equal(tile_pair["tile"], tile_pair["low_tile"])).as_py()
    same_tile = tile_pair["low_tile"][0] == tile_pair["high_tile"][0]
    roots = np.arange(len(tile_pair))
    n_neighbours = np.zeros(len(tile_pair), np.int64)
    pairs_per_check = max(ELEMENTS_PER_CHECK // vectors.unit.shape[1], 1)

    for row_start in range(0, n_low, ROWS_PER_CHUNK):
        col_start = row_start if same_tile else n_low
        queries = vectors.part(slice(row_start, min(row_start + ROWS_PER_CHUNK, n_low)))
        targets = vectors.part(slice(col_start, None))
        candidates = np.argwhere(cosine_upper_bounds(queries, targets) >= threshold) + (
            row_start,
            col_start,
        )
        candidates = candidates[candidates[:, 0] < candidates[:, 1]]
        for start in range(0, len(candidates), pairs_per_check):
            batch = candidates[start : start + pairs_per_check]
            cosines = np.einsum(
                "ij,ij->i", vectors.unit[batch[:, 0]], vectors.unit[batch[:, 1]]
            )
            left, right = batch[cosines >= threshold].T
            np.add.at(n_neighbours, ranks[left], copies[right])
            np.add.at(n_neighbours, ranks[right], copies[left])
            roots = union_components(roots, ranks[left], ranks[right])
    return pa.table(
        {"node": nodes, "root": nodes[roots], "n_others": n_neighbours}
    ).filter(n_neighbours > 0)
