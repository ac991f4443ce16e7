"""Connected components using the alternating small-star/large-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from pulsefold.execution import materialize

LINKS_SCHEMA = "node long, root long"
BATCHES_PER_CONTRACTION = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    Returns one row per node, omitting the smallest node of each component. The number of iterations is logarithmic
    in the component size. A node's neighbours are only aggregated or joined, never collected into a list.
    """
    edges = _contract_links(edges)
    while not _is_star_forest(edges):
        edges = _contract_links(_large_star(materialize(_small_star(edges))))
    return edges


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find within a task, adding edges to a copy of ``roots`` (each index's smallest reachable index)."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_links(edges: DataFrame) -> DataFrame:
    """Contract bounded chunks of edges into stars with the same components, to reduce the number of iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, BATCHES_PER_CONTRACTION):
            chunk = pa.concat_batches(batch_group)
            nodes, endpoints = np.unique(
                [chunk["node"].to_numpy(), chunk["root"].to_numpy()],
                return_inverse=True,
            )
            roots = nodes[
                union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            ]
            yield pa.record_batch(
                {"node": nodes[roots < nodes], "root": roots[roots < nodes]}
            )

    return materialize(
        edges.select("node", "root")
        .distinct()
        .mapInArrow(contract_partition, LINKS_SCHEMA)
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each node's smallest neighbour.

    The result is materialized because Spark only splits a skewed join when both inputs are plain shuffles.
    """
    return materialize(
        edges.groupBy(col("node").alias("centre")).agg(F.min("root").alias("lowest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    joined_df = edges.join(_find_min_neighbours(edges), col("node") == col("centre"))
    return joined_df.select(relinked_node.alias("node"), col("lowest").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = edges.join(
        _find_min_neighbours(edges), col("root") == col("centre"), "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints_df = edges.select(
        posexplode(array("root", "node")).alias("points", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg((F.max("points") * count("*")).alias("degree"))
        .where("degree > 1")
        .isEmpty()
    )
