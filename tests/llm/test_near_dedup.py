"""Tests for SimHash and embedding near-deduplication and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from pulsefold.execution import create_local_df
from pulsefold.llm import components, queries, queries_sql, simhash
from pulsefold.llm.embedding_dedup import cosine_upper_bounds, link_embeddings, quantise
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    with_ids,
    sort_rows,
    generate_text,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_simhash_query_matches_brute_force(spark, tmp_path):
    edited = [f"{generate_text(1, 900)} {generate_text(i, i)}" for i in range(1, 25)]
    rows = with_ids(
        [
            *edited,
            *EDGE_CASE_TEXTS,
            "Two WORDS",
            "two\nwords",
            "É é",
            "é é",
            generate_text(2, 35_000),
            *edited[:3],
        ]
    )
    documents(spark, rows).withColumn("fingerprint", lit("theirs")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = group_by_hamming_distance(expected, 2)
    actual = queries.simhash_near_dedup(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == sort_rows(
        (i, f"{expected[i]:016x}", roots[i]) for i in expected
    )
    assert any(expected[i] != expected[root] for i, root in roots.items())


@pytest.mark.parametrize(("distance", "cell_size"), [(2, 2048), (3, 40)])
def test_finds_all_near_duplicates_in_dense_clusters(spark, distance, cell_size):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flips = (rng.sample(range(40, 64), distance + rng.randrange(3)) for _ in range(450))
    clustered = {
        centre ^ sum(1 << bit for bit in bits)
        for centre, bits in zip(centres * 150, flips, strict=True)
    }
    fingerprints = dict(
        enumerate(clustered | {rng.getrandbits(64) for _ in range(100)})
    )
    signed_rows = [
        (node, int.from_bytes(bits.to_bytes(8), signed=True))
        for node, bits in fingerprints.items()
    ]
    fingerprints_df = create_local_df(spark, signed_rows, "node long, fingerprint long")
    edges = simhash.link_fingerprints(fingerprints_df, distance, 32, cell_size)
    expected = group_by_hamming_distance(fingerprints, distance)
    assert find_connected_components(fingerprints, edges.collect()) == expected
    assert 110 < len(set(expected.values())) < 400


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (5, generate_text(1, 99)),
        (3, generate_text(1, 99)),
        (3, generate_text(1, 99)),
        (7, None),
        (8, ""),
        (9, "x y"),
        (None, "x y"),
    ]
    docs = documents(spark, rows).withColumns(
        {"row": lit(1), "place": lit(2), "component_id": lit(3)}
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id", "place").collect()) == sort_rows(
        [(3, 2), (7, 2), (9, 2), (None, 2)]
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:150], nodes[1:151], strict=True),
        *((nodes[160], leaf) for leaf in nodes[161:]),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], components.LINKS_SCHEMA
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = components.connected_components(edges_df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sort_rows(actual) == sort_rows(
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantised_upper_bounds_never_underestimate_cosine(width):
    rng = np.random.default_rng(width)
    near_zero = rng.normal(size=(80, width)) * 1e-200
    heavy_tailed = rng.standard_cauchy((80, width))
    quantised = quantise(np.vstack([near_zero, heavy_tailed, np.ones((2, width))]))
    slack = (
        cosine_upper_bounds(quantised, quantised) - quantised.unit @ quantised.unit.T
    )
    assert (
        quantised.codes.dtype == np.int8
        and slack.min() >= 0
        and slack[:80, :80].max() < 0.03
    )


@pytest.mark.parametrize("tile_size", [64, 2048])
def test_embedding_links_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(12, 16))[rng.integers(12, size=600)]
        + rng.normal(0, 0.33, (600, 16))
    ).astype("f4")
    points[500:] = points[0]
    labels = rng.choice(2, 600, p=[0.8, 0.2])
    rows = [(i, points[i].tolist(), int(labels[i])) for i in range(600)]
    first_vec = rows[0][1]
    invalid = [
        None,
        [],
        [0.0] * 16,
        *([value, *first_vec[1:]] for value in (None, float("nan"), float("inf"))),
    ]
    singletons = [
        *((vector, 0) for vector in invalid * 2),
        (first_vec, None),
        (first_vec, None),
        (first_vec[:8], 0),
    ]
    all_rows = [
        *rows,
        rows[1],
        (None, first_vec, 0),
        *((1000 + i, *row) for i, row in enumerate(singletons)),
    ]

    normalised = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalised @ normalised.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    roots = find_connected_components(range(600), np.argwhere(adjacency).tolist())
    expected = [
        (i, int(adjacency[i].sum()), roots[i], roots[i] == i) for i in range(600)
    ]
    expected += [(1000 + i, 0, 1000 + i, True) for i in range(len(singletons))]
    vectors = create_local_df(spark, all_rows, VECTOR_SCHEMA).withColumns(
        {"node": lit(1), "kept": lit("theirs")}
    )
    assert sort_rows(
        link_embeddings(vectors, tile_size=tile_size).collect()
    ) == sort_rows(expected)


def test_embedding_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.embedding_near_dedup(spark, small_dir),
        run_sql(small_dir, queries_sql.EMBEDDING_GROUPS_SQL),
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []
    assert link_embeddings(create_local_df(spark, [], VECTOR_SCHEMA)).collect() == []
