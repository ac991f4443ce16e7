"""A k-nearest-neighbour join that uses a spatial index to compare only nearby rows.

Each cohort's candidates are recursively partitioned into cells of thousands of rows until no cell is
oversized, and every cell's bounding box is recorded. A query first searches the nearest (home) cell,
which gives an upper bound on the distance to its k-th neighbour, and then only the cells whose box is within
that radius. The index is stored as DataFrames, so neither it nor any cohort has to fit on one machine.

Each cell searched requires shuffling a copy of the query (a probe). Cells are therefore large enough for most
queries to be resolved in the first one. Within a cell, a task prunes the same way, using the boxes of small *leaves*.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    rint,
    spark_partition_id,
    when,
    xxhash64,
)

from pulsefold.execution import (
    MANY_ROWS,
    max_broadcast_rows,
    materialize,
    union_all,
    store,
    materialize_lookup,
)
from pulsefold.functions.arithmetic import RANKING_DECIMALS
from pulsefold.functions.hashing import hash_bucket
from pulsefold.operators import blocks
from pulsefold.operators.arrays import (
    to_column_dict,
    traverse_tree,
    coalesce_batches,
    to_matrix,
    iter_groups,
)
from pulsefold.operators.examples import feature_bounds, feature_names
from pulsefold.operators.ordering import top_n_per_group

CELL_ROWS = 1 << 15
# Approximate joins use smaller cells because slack saves work by pruning whole cells.
APPROX_CELL_ROWS = 1024
LEAF_ROWS = 512
# Split a cell again when it exceeds this multiple of the target row count.
MAX_CELL_SIZE_FACTOR = 4
# Splits are chosen from this many sampled rows; nodes with SAMPLES_PER_CELL samples or fewer are not split further.
SAMPLE_ROWS = 8192
SAMPLES_PER_CELL = 32
# Route one in this many queries up front to detect skewed cells that receive too many queries for one task.
PILOT_SAMPLE_INTERVAL = 32
# Compute distances in chunks of this size so they fit in the CPU cache.
CHUNK_SIZE = 1 << 16
# Widen bounds by this tolerance so floating-point error never drops a tie.
DISTANCE_TOLERANCE = 1e-8


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    keep: Sequence[str] = (),
    fetch: Sequence[str] = ("label",),
    slack: float = 0.0,
) -> DataFrame:
    """Return the ``k`` nearest candidates in each query's cohort, or all of them if there are fewer.

    The output has one row per pair: the query's ``cohort``, ``row_id`` and ``keep`` columns; ``neighbour_id`` and
    each ``fetch`` column as ``neighbour_<name>``; the Euclidean ``distance``; and the rank in ``place``, with ties
    broken by the smaller id. The result is exact unless ``slack`` is positive, in which case fewer cells are
    searched and a neighbour may be up to ``1 + slack`` times as far as the true one.
    """
    candidates = candidates.select(
        *dict.fromkeys(["cohort", "row_id", "features", *fetch])
    )
    n_copies = k if "features" in fetch else 1
    persist = store if candidates.count() * n_copies > MANY_ROWS else materialize
    index = _build_index(
        candidates, k, max(APPROX_CELL_ROWS if slack else CELL_ROWS, k), persist
    )
    query_cols = ["cohort", "row_id", *keep]
    fetched = {"neighbour_id": "row_id"} | {f"neighbour_{name}": name for name in fetch}
    dtypes = dict(index.cells.dtypes)
    fields = ", ".join(f"{name}: {dtypes[source]}" for name, source in fetched.items())
    found_ddl = f"found array<struct<{fields}, distance: double>>"
    route_in_radius = partial(_route_to_boxes_in_radius, slack=slack)

    def search(
        probes: DataFrame, route_fn: blocks.CogroupFunc, output_cols: Sequence[str]
    ) -> DataFrame:
        routed = _route_probes(probes, index, route_fn)
        pilot_sample = _route_probes(
            probes.where(hash_bucket("scout", "row_id", PILOT_SAMPLE_INTERVAL) == 0),
            index,
            route_fn,
        )
        sizes = pilot_sample.groupBy("cell").agg(
            (PILOT_SAMPLE_INTERVAL * count("*")).alias("count")
        )
        schema = blocks.extend_schema(routed.select(*output_cols), found_ddl)
        search_fn = partial(_search_cell, k=k, fetched=fetched)
        return blocks.cogroup_blocks(
            routed, index.cells, ["cell"], search_fn, schema, sizes=sizes
        )

    queries = queries.select(
        *dict.fromkeys([*query_cols, "features"]), lit(float("inf")).alias("radius")
    )
    home_matches = search(
        queries, partial(_route_to_nearest_box, k=k), [*queries.columns, "cell"]
    ).withColumnRenamed("cell", "home")
    home_matches = _mark_settled(home_matches, index, route_in_radius)
    search_only_cols = [name for name in ("features", "radius") if name not in keep]
    home_matches = persist(
        home_matches.withColumns(
            {name: when(~col("settled"), col(name)) for name in search_only_cols}
        )
    )
    unsettled = home_matches.where(~col("settled"))
    other_matches = search(
        unsettled.select(*queries.columns, "home"), route_in_radius, query_cols
    )
    pairs = union_all(
        df.select(*query_cols, inline("found")) for df in (unsettled, other_matches)
    )
    distance_key = rint(col("distance") * float(10**RANKING_DECIMALS))
    settled = home_matches.where("settled").select(*query_cols, posexplode("found"))
    settled = settled.select(*query_cols, "col.*", (col("pos") + 1).alias("place"))
    return top_n_per_group(
        pairs, ["row_id", "cohort"], [distance_key, "neighbour_id"], k
    ).unionByName(settled)


@dataclass(frozen=True)
class _SpatialIndex:
    """Candidates assigned to their final ``cell``, plus the bounding boxes of each cell's children at every level.

    Upper levels are broadcast while their combined size fits the broadcast limit; lower levels remain DataFrames.
    """

    cells: DataFrame
    upper_levels: Broadcast
    lower_levels: list[DataFrame]


def _build_index(
    candidates: DataFrame,
    k: int,
    cell_rows: int,
    persist: Callable[[DataFrame], DataFrame],
) -> _SpatialIndex:
    # Among duplicate candidates, only the k smallest ids can be selected. Dropping the rest limits skew and
    # ensures every oversized cell can be split. The digest is only there to avoid array comparisons in the sort.
    sample_source = candidates.withColumnRenamed("cohort", "cell")
    hashed = sample_source.withColumn("digest", xxhash64("cell", "features"))
    pending = top_n_per_group(
        hashed, ["digest", "cell", "features"], ["row_id"], k
    ).drop("digest", "place")
    broadcast_budget = max_broadcast_rows(2 * len(feature_names(candidates)))
    finished, upper_levels, lower_levels = [], [], []
    while True:
        assigned = persist(
            _split_cells(
                pending, sample_source, len(upper_levels) + len(lower_levels), cell_rows
            )
        )
        is_oversized = count("*") > MAX_CELL_SIZE_FACTOR * cell_rows
        boxes = materialize(
            assigned.groupBy("cell", "child").agg(
                count("*").alias("n_rows"),
                is_oversized.alias("divided"),
                *feature_bounds(candidates),
            )
        )
        n_boxes, n_oversized = boxes.agg(count("*"), count_if("divided")).first()
        broadcast_budget -= n_boxes
        if broadcast_budget >= 0:
            upper_levels.append(boxes.toArrow())
        else:
            lower_levels.append(boxes)
        assigned = assigned.drop("cell").withColumnRenamed("child", "cell")
        if not n_oversized:
            return _SpatialIndex(
                union_all([*finished, assigned]),
                candidates.sparkSession.sparkContext.broadcast(upper_levels),
                lower_levels,
            )
        oversized_cells = materialize_lookup(
            boxes.where("divided").select(col("child").alias("cell"))
        )
        finished.append(assigned.join(oversized_cells, "cell", "anti"))
        pending = sample_source = assigned.join(oversized_cells, "cell", "semi")


def _split_cells(
    rows: DataFrame, sample_source: DataFrame, level: int, cell_rows: int
) -> DataFrame:
    """Assign each row to a ``child`` of its cell. The child id bit-packs the level, split tree id and leaf index."""
    split_fn = partial(_choose_splits, cell_rows=cell_rows)
    cuts = blocks.summarise_sample(
        sample_source,
        "cell",
        SAMPLE_ROWS,
        split_fn,
        "feature array<int>, threshold array<double>, left array<int>",
    )
    tree_id = (
        spark_partition_id().cast("bigint") * 2**20
        + monotonically_increasing_id() % 2**20
    )
    cuts = materialize(cuts.withColumn("first_child", level * 2**56 + tree_id * 2**16))
    return blocks.apply_by_key(
        rows,
        cuts,
        "cell",
        _assign_child_cells,
        blocks.extend_schema(rows, "child bigint"),
        4 * SAMPLE_ROWS,
    )


def _traverse_levels(
    rows: pa.Table, levels: list[dict], route_fn: blocks.CogroupFunc
) -> Iterator[pa.RecordBatch]:
    if not levels:
        yield from rows.to_batches()
        return
    yield from rows.filter(pc.invert(rows["divided"])).to_batches()
    for cell, block in iter_groups(rows.filter(rows["divided"]), "cell"):
        for routed in route_fn(block, levels[0][cell]) if cell in levels[0] else ():
            yield from _traverse_levels(pa.table(routed), levels[1:], route_fn)


def _group_boxes_by_cell(upper_levels: Broadcast) -> list[dict]:
    return [
        dict(iter_groups(boxes.combine_chunks(), "cell"))
        for boxes in upper_levels.value
    ]


def _mark_settled(
    probes: DataFrame, index: _SpatialIndex, route_in_radius: blocks.CogroupFunc
) -> DataFrame:
    """Add a ``settled`` flag, true when the broadcast levels prune every cell except the probe's ``home``."""
    upper_levels = index.upper_levels

    def add_settled_flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _group_boxes_by_cell(upper_levels)
        for batch in batches:
            settled = np.ones(len(batch), bool)
            routing_cols = {
                "cell": batch["cohort"],
                "divided": settled.copy(),
                "number": np.arange(len(batch)),
            }
            rows = pa.table(
                to_column_dict(batch.select(["features", "radius", "home"]))
                | routing_cols
            )
            for routed in _traverse_levels(rows, levels, route_in_radius):
                settled[routed["number"].to_numpy()] = False
            yield batch.append_column("settled", pa.array(settled))

    return probes.mapInArrow(
        add_settled_flag, blocks.extend_schema(probes, "settled boolean")
    )


def _route_probes(
    probes: DataFrame, index: _SpatialIndex, route_fn: blocks.CogroupFunc
) -> DataFrame:
    """Route probes through the index to their final cells, using ``route_fn`` to select children at each level."""
    probes = probes.withColumns({"cell": col("cohort"), "divided": lit(True)})
    schema = probes.schema.toNullable()
    upper_levels = index.upper_levels

    def traverse_upper_levels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        levels = _group_boxes_by_cell(upper_levels)
        for rows in coalesce_batches(batches):
            yield from _traverse_levels(
                pa.table(to_column_dict(rows)), levels, route_fn
            )

    routed = probes.mapInArrow(traverse_upper_levels, schema)
    finished = []
    for boxes in index.lower_levels:
        routed = materialize(routed)
        finished.append(routed.where(~col("divided")))
        routed = blocks.cogroup_blocks(
            routed.where("divided"), boxes, ["cell"], route_fn, schema
        )
    return union_all([*finished, routed]).drop("divided")


def _choose_splits(sample: np.ndarray, n_rows: int, cell_rows: int) -> dict:
    """Build a split tree from a sample by maximising variance reduction, which favours gaps between category codes."""
    max_leaf_samples = max(
        cell_rows * len(sample) / n_rows, min(SAMPLES_PER_CELL, cell_rows)
    )
    nodes, cuts = [sample], []
    for points in nodes:
        if len(points) <= max_leaf_samples or (points == points[0]).all():
            cuts.append((0, 0.0, 0))
            continue
        ordered = np.sort(points, axis=0)
        n_left = np.arange(1, len(points))[:, None]
        gain = np.cumsum(ordered - ordered.mean(axis=0), axis=0)[:-1] ** 2 / (
            n_left * (len(points) - n_left)
        )
        row, feature = np.unravel_index(
            np.where(ordered[1:] > ordered[:-1], gain, -1).argmax(), gain.shape
        )
        cuts.append((feature, ordered[row, feature], len(nodes)))
        above = points[:, feature] > ordered[row, feature]
        nodes += [points[~above], points[above]]
    return dict(
        zip(("feature", "threshold", "left"), zip(*cuts, strict=True), strict=True)
    )


def _assign_child_cells(rows: pa.Table, cuts: pa.Table) -> Iterator[dict]:
    feature, threshold, left = (
        to_matrix(cuts[name])[0] for name in ("feature", "threshold", "left")
    )
    leaf = traverse_tree(to_matrix(rows["features"]), feature, threshold, left)
    yield to_column_dict(rows) | {"child": cuts["first_child"][0].as_py() + leaf}


def _chunk_slices(
    probes: pa.Table | np.ndarray, values_per_probe: int
) -> Iterator[slice]:
    step = max(1, CHUNK_SIZE // values_per_probe)
    return (slice(start, start + step) for start in range(0, len(probes), step))


def _iter_box_distances(
    probes: pa.Table, boxes: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the minimum distance from each probe to each bounding box, in chunks."""
    points = to_matrix(probes["features"])[:, :, None]
    low = to_matrix(boxes["low"]).T.copy()
    high = to_matrix(boxes["high"]).T.copy()
    for chunk in _chunk_slices(probes, low.size):
        deltas = np.minimum(np.maximum(points[chunk], low), high) - points[chunk]
        yield chunk, np.sqrt(np.einsum("ijk,ijk->ik", deltas, deltas))


def _assign_to_box(probes: pa.Table, boxes: pa.Table, box_idx: np.ndarray) -> dict:
    return to_column_dict(probes) | {
        "cell": boxes["child"].take(box_idx),
        "divided": boxes["divided"].take(box_idx),
    }


def _route_to_nearest_box(probes: pa.Table, boxes: pa.Table, k: int) -> Iterator[dict]:
    """Route each probe to its nearest box, preferring boxes with at least k rows: only these bound the k-th distance."""
    sizes = boxes["n_rows"].to_numpy()
    boxes = boxes.filter(sizes >= min(k, sizes.max()))
    yield _assign_to_box(
        probes,
        boxes,
        np.concatenate(
            [
                distances.argmin(axis=1)
                for _, distances in _iter_box_distances(probes, boxes)
            ]
        ),
    )


def _route_to_boxes_in_radius(
    probes: pa.Table, boxes: pa.Table, slack: float
) -> Iterator[dict]:
    radius = (
        probes["radius"].to_numpy() * (1 + DISTANCE_TOLERANCE) / (1 + slack)
        + DISTANCE_TOLERANCE
    )
    home_ids = probes["home"].to_numpy()
    child_ids = boxes["child"].to_numpy()
    matches = [np.empty((0, 2), np.int64)]
    for box_idx, point_idx in _match_points_to_boxes(
        to_matrix(probes["features"]),
        radius,
        to_matrix(boxes["low"]),
        to_matrix(boxes["high"]),
    ):
        non_home_idx = point_idx[home_ids[point_idx] != child_ids[box_idx]]
        matches.append(
            np.column_stack([non_home_idx, np.full(len(non_home_idx), box_idx)])
        )
    pairs = np.concatenate(matches)
    for start in range(0, len(pairs), CHUNK_SIZE):
        probe_idx, box_idx = pairs[start : start + CHUNK_SIZE].T
        yield _assign_to_box(probes.take(probe_idx), boxes, box_idx)


def _match_points_to_boxes(
    points: np.ndarray, radius: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[tuple]:
    """Yield each box with the points within ``radius`` of it, bisecting the boxes to prune whole groups at once."""
    stack = [(np.arange(len(low)), np.arange(len(points)))]
    while stack:
        box_idx, point_idx = stack.pop()
        active_points = points.take(point_idx, axis=0)
        deltas = (
            np.minimum(
                np.maximum(active_points, low[box_idx].min(axis=0)),
                high[box_idx].max(axis=0),
            )
            - active_points
        )
        point_idx = point_idx[
            np.sqrt(np.einsum("ij,ij->i", deltas, deltas)) <= radius[point_idx]
        ]
        if len(point_idx) and len(box_idx) == 1:
            yield box_idx[0], point_idx
        elif len(point_idx):
            above = _find_best_split(low[box_idx] + high[box_idx], 1)[0]
            stack += [(box_idx[above], point_idx), (box_idx[~above], point_idx)]


def _find_best_split(
    points: np.ndarray, min_size: int
) -> tuple[np.ndarray, int, float]:
    """Return the upper-side mask, feature and threshold of a split with at least ``min_size`` points per side.

    Uses the mean split with the largest variance reduction, or a median split if all mean splits are too unbalanced.
    """
    centred = points - (mean := points.mean(axis=0))
    n_above = (centred > 0).sum(axis=0)
    n_below = len(points) - n_above
    gain = np.abs(centred).sum(axis=0) ** 2 / np.maximum(n_above * n_below, 1)
    if (is_balanced := np.minimum(n_above, n_below) >= min_size).any():
        feature = np.where(is_balanced, gain, -1).argmax()
        return centred[:, feature] > 0, feature, mean[feature]
    feature = np.minimum(n_above, n_below).argmax()
    return (
        points[:, feature].argsort().argsort() >= len(points) // 2,
        feature,
        np.median(points[:, feature]),
    )


def _split_into_leaves(
    members: np.ndarray, points: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition a cell into leaves of at least k members, yielding each leaf's member and query point indices."""
    stack = [(np.arange(len(members)), np.arange(len(points)))]
    while stack:
        rows, point_idx = stack.pop()
        if len(rows) <= max(LEAF_ROWS, 2 * k) or not len(point_idx):
            yield rows, point_idx
            continue
        members_above, feature, threshold = _find_best_split(
            members.take(rows, axis=0), max(k, LEAF_ROWS // 8)
        )
        points_above = points[point_idx, feature] > threshold
        stack += [
            (rows[members_above], point_idx[points_above]),
            (rows[~members_above], point_idx[~points_above]),
        ]


def _top_k_pairs(
    probe_idx: np.ndarray, member_idx: np.ndarray, distance: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each probe's k nearest pairs sorted by distance, breaking ties by the lower member index."""
    distance_rank = np.unique(distance.round(RANKING_DECIMALS), return_inverse=True)[1]
    order = (
        (probe_idx * len(probe_idx) + distance_rank) * (member_idx.max(initial=0) + 1)
        + member_idx
    ).argsort()
    sizes = np.bincount(probe_idx)
    top_k = order[
        np.arange(len(probe_idx)) - (sizes.cumsum() - sizes).repeat(sizes) < k
    ]
    return probe_idx[top_k], member_idx[top_k], distance[top_k]


def _search_leaf(
    points: np.ndarray, radius: np.ndarray, members: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield candidate pairs that include each point's k nearest members within its ``radius``.

    A matrix product prefilters the pairs; exact distances are computed from differences only for those that remain.
    ``radius`` is tightened in place for points with at least k matches.
    """
    centroid = members.mean(axis=0)
    centred_points, centred_members = points - centroid, members - centroid
    point_sq_norms, member_sq_norms = (
        np.einsum("ij,ij->i", x, x) for x in (centred_points, centred_members)
    )
    centred_points = np.column_stack([centred_points, np.ones(len(points))])
    weights = np.vstack([-2 * centred_members.T, member_sq_norms])
    margin = DISTANCE_TOLERANCE * (1 + point_sq_norms + member_sq_norms.max())
    for chunk in _chunk_slices(points, len(members)):
        scores = centred_points[chunk] @ weights
        bound = radius[chunk] ** 2 - point_sq_norms[chunk] + margin[chunk]
        unbounded = np.flatnonzero(np.isinf(bound)) if len(members) >= k else []
        if len(unbounded):
            bound[unbounded] = (
                np.partition(scores[unbounded], k - 1, axis=1)[:, k - 1]
                + margin[chunk][unbounded]
            )
        probe_idx, member_idx = np.divmod(
            np.flatnonzero(scores <= bound[:, None]), len(members)
        )
        distance = np.linalg.norm(
            points[chunk].take(probe_idx, axis=0) - members.take(member_idx, axis=0),
            axis=1,
        )
        if len(probe_idx) > 2 * k * len(scores):
            probe_idx, member_idx, distance = _top_k_pairs(
                probe_idx, member_idx, distance, k
            )
        max_distance = np.zeros(len(scores))
        has_k_matches = np.bincount(probe_idx, minlength=len(scores)) >= k
        np.maximum.at(max_distance, probe_idx, distance)
        np.minimum(radius[chunk], max_distance, out=radius[chunk], where=has_k_matches)
        yield probe_idx + chunk.start, member_idx, distance


def _search_cell(
    probes: pa.Table, cell: pa.Table, k: int, fetched: dict[str, str]
) -> Iterator[dict]:
    """Search one cell for each probe's k nearest rows within its radius, nearest first, and tighten the radius."""
    cell = cell.sort_by("row_id")
    points, members, radius = (
        to_matrix(probes["features"]),
        to_matrix(cell["features"]),
        probes["radius"].to_numpy().copy(),
    )
    leaves, home_leaf = list(_split_into_leaves(members, points, k)), np.empty(
        len(points), np.int64
    )
    pair_buffer, n_buffered = [], 0

    def visit_leaf(leaf: int, point_idx: np.ndarray) -> None:
        nonlocal pair_buffer, n_buffered
        rows, point_radius = leaves[leaf][0], radius[point_idx]
        for probe_idx, member_idx, distance in _search_leaf(
            points.take(point_idx, axis=0), point_radius, members.take(rows, axis=0), k
        ):
            pair_buffer.append((point_idx[probe_idx], rows[member_idx], distance))
            n_buffered += len(probe_idx)
        radius[point_idx] = point_radius
        if n_buffered > 3 * k * len(points):
            pair_buffer, n_buffered = [merge_top_k()], k * len(points)

    def merge_top_k() -> tuple[np.ndarray, ...]:
        probe_idx, member_idx, distance = _top_k_pairs(
            *map(np.concatenate, zip(*pair_buffer, strict=True)), k
        )
        sizes = np.bincount(probe_idx, minlength=len(points))
        radius[sizes == k] = distance[sizes.cumsum()[sizes == k] - 1]
        return probe_idx, member_idx, distance

    for leaf, (_, point_idx) in enumerate(leaves):
        home_leaf[point_idx] = leaf
        visit_leaf(leaf, point_idx)
    low, high = (
        np.array([agg_fn(members[rows], axis=0) for rows, _ in leaves])
        for agg_fn in (np.min, np.max)
    )
    for leaf, point_idx in _match_points_to_boxes(
        points, radius * (1 + DISTANCE_TOLERANCE) + DISTANCE_TOLERANCE, low, high
    ):
        visit_leaf(leaf, point_idx[home_leaf[point_idx] != leaf])

    probe_idx, member_idx, distance = merge_top_k()
    offsets = np.flatnonzero(np.diff(probe_idx, prepend=-1))
    pairs = {
        name: cell[source].combine_chunks().take(member_idx)
        for name, source in fetched.items()
    }
    pairs |= {"distance": distance}
    neighbours = pa.ListArray.from_arrays(
        np.append(offsets, len(probe_idx)), pa.record_batch(pairs).to_struct_array()
    )
    yield to_column_dict(probes.take(probe_idx[offsets])) | {
        "radius": radius[probe_idx[offsets]],
        "found": neighbours,
    }


def find_nearest_peers(
    examples: DataFrame, k: int, keep: Sequence[str] = (), fetch: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`find_nearest_neighbours` as a self-join. A row never matches itself but can match its duplicates."""
    with_self = find_nearest_neighbours(
        examples, examples, k + 1, keep=keep, fetch=fetch
    ).withColumnRenamed("place", "gross_place")
    without_self = with_self.where(col("neighbour_id") != col("row_id"))
    return top_n_per_group(without_self, ["row_id", "cohort"], ["gross_place"], k).drop(
        "gross_place"
    )
