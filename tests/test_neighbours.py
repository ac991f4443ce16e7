"""Test the nearest-neighbour join against a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from pulsefold import execution
from pulsefold.operators import blocks, neighbours
from pulsefold.operators.arrays import to_list_column
from pulsefold.operators.neighbours import find_nearest_neighbours, find_nearest_peers
from tests import brute_force
from tests.helpers import make_examples


def make_edge_case_points(n: int, seed: int) -> np.ndarray:
    """Generate points on a coarse grid to force ties, with a third of the rows identical and two extreme outliers."""
    rng = np.random.default_rng(seed)
    points = np.column_stack(
        [rng.integers(2, size=n) * 2.1, rng.normal(size=(n, 2)).round(1), np.zeros(n)]
    )
    points[::3] = 0.0
    points[[1, 2], 1] = 1e6, -300 + seed
    return points


def to_neighbour_matrix(pairs, column, k):
    return pairs.sort_values(["row_id", "place"])[column].to_numpy().reshape(-1, k)


@pytest.mark.parametrize(
    "layout", ["one cell", "several levels", "top level broadcast", "nothing broadcast"]
)
def test_join_matches_brute_force(spark, monkeypatch, layout):
    if layout != "one cell":
        monkeypatch.setattr(neighbours, "CELL_ROWS", 8)
        monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 48)
        monkeypatch.setattr(blocks, "BLOCK_ROWS", 40)
    if layout.endswith("broadcast"):
        monkeypatch.setattr(
            execution, "BROADCAST_BYTES", 0 if layout == "nothing broadcast" else 12_000
        )
    queries = make_edge_case_points(300, seed=1)
    candidates = make_edge_case_points(900, seed=2)
    candidates_df = make_examples(spark, candidates, np.arange(900) % 2)
    actual = find_nearest_neighbours(
        make_examples(spark, queries, 0), candidates_df, 7
    ).toPandas()
    expected_ids, expected_distances = brute_force.nearest(queries, candidates, 7)
    np.testing.assert_array_equal(
        to_neighbour_matrix(actual, "neighbour_id", 7), expected_ids
    )
    np.testing.assert_array_equal(
        to_neighbour_matrix(actual, "neighbour_label", 7), expected_ids % 2
    )
    np.testing.assert_allclose(
        to_neighbour_matrix(actual, "distance", 7), expected_distances
    )


def test_single_level_join_materializes_rows_only_twice(spark, monkeypatch):
    materialized_columns = []

    def spy_materialize(df):
        materialized_columns.append(df.columns)
        return execution.materialize(df)

    monkeypatch.setattr(neighbours, "materialize", spy_materialize)
    examples = make_examples(spark, make_edge_case_points(50, seed=1), 0)
    assert find_nearest_neighbours(examples, examples, 2).count() == 100
    assert sum("row_id" in columns for columns in materialized_columns) == 2


def test_join_stays_within_cohort_and_allows_fewer_than_k_candidates(spark):
    queries = make_examples(spark, [[0], [0], [0]], 0, cohort=[1, 2, 3])
    candidates = make_examples(spark, [[5], [1], [0], [0]], 1, cohort=[1, 1, 2, 4])
    actual = (
        find_nearest_neighbours(queries, candidates, 5)
        .select("row_id", "place", "neighbour_id")
        .collect()
    )
    assert sorted(actual) == [(0, 1, 1), (0, 2, 0), (1, 1, 2)]


def test_peers_include_duplicates_but_exclude_self(spark):
    points = make_edge_case_points(60, seed=3)
    actual = find_nearest_peers(make_examples(spark, points, 1), 5).toPandas()
    all_neighbours = brute_force.nearest(points, points, 60)[0]
    expected = [row[row != row_id][:5] for row_id, row in enumerate(all_neighbours)]
    np.testing.assert_array_equal(
        to_neighbour_matrix(actual, "neighbour_id", 5), expected
    )


def test_most_queries_are_resolved_in_their_first_cell(spark, monkeypatch):
    stored_dfs = []

    def spy_store(df):
        stored_dfs.append(execution.store(df))
        return stored_dfs[-1]

    for name, value in {
        "CELL_ROWS": 1000,
        "MANY_ROWS": 100,
        "store": spy_store,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    points = np.random.default_rng(0).normal(size=(3000, 3))
    examples = make_examples(spark, points, 0)
    actual = find_nearest_neighbours(examples, examples, 3).toPandas()
    np.testing.assert_array_equal(
        to_neighbour_matrix(actual, "neighbour_id", 3),
        brute_force.nearest(points, points, 3)[0],
    )
    assert 0 < stored_dfs[-1].where("NOT settled").count() < 1500


@pytest.mark.parametrize("k", [1, 27])
def test_cell_search_is_exact_and_prunes_most_pairs(monkeypatch, k):
    rng = np.random.default_rng(0)
    search_leaf = neighbours._search_leaf
    pair_counts = []
    points = np.column_stack(
        [3.0 * rng.integers(2, size=(4000, 4)), rng.normal(size=(4000, 2)).round(1)]
    )
    points[:200], points[-1, 5] = 0.0, 1e6

    def spy_search_leaf(points, radius, members, k):
        pair_counts.append(len(points) * len(members))
        return search_leaf(points, radius, members, k)

    monkeypatch.setattr(neighbours, "LEAF_ROWS", 64)
    monkeypatch.setattr(neighbours, "_search_leaf", spy_search_leaf)
    cell = pa.table({"row_id": np.arange(4000), "features": to_list_column(points)})
    queries = points[7::8]
    probes = pa.table(
        {"features": to_list_column(queries), "radius": np.full(len(queries), np.inf)}
    )
    (result,) = neighbours._search_cell(probes, cell, k, {"neighbour_id": "row_id"})
    actual = result["found"].flatten().field("neighbour_id").to_numpy().reshape(-1, k)
    np.testing.assert_array_equal(actual, brute_force.nearest(queries, points, k)[0])
    assert sum(pair_counts) < len(queries) * len(points) / 5
