"""Small helpers for work that runs inside tasks, on Arrow blocks.

Import them by name: whatever a task function refers to travels with it, and a module would travel whole.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_list_column(rows: np.ndarray) -> pa.ListArray:
    """A matrix as a column of lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


def to_column_dict(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    """A table's columns by name, for work that passes them on."""
    return dict(zip(table.column_names, table.columns, strict=True))


def single_row_columns(**values) -> dict[str, list]:
    """Columns that hold a single row."""
    return {name: [value] for name, value in values.items()}


def iter_groups(
    table: pa.Table | pa.RecordBatch, key: str
) -> Iterator[tuple[object, pa.Table]]:
    """Each value of ``key`` with its rows."""
    ordered = pa.table(table)
    if pc.count_distinct(ordered[key]).as_py() > 1:
        ordered = ordered.sort_by(key)
    start = 0
    for run in pc.value_counts(ordered[key]).to_pylist():
        yield run["values"], ordered.slice(start, run["counts"])
        start += run["counts"]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Large rows as Python values, copied one at a time."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 1 << 24
) -> Iterator[pa.Table]:
    """Consecutive batches joined into tables of about ``n_bytes``."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= n_bytes:
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def traverse_tree(
    points: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    start=0,
) -> np.ndarray:
    """The node of a binary tree at which each point comes to rest.

    ``left`` is a node's first child, or 0 at a leaf. Points above the threshold go to the child after it.
    """
    node = np.zeros(len(points), np.int64) + start
    moving = np.flatnonzero(left[node])
    while len(moving):
        at = node[moving]
        node[moving] = left[at] + (points[moving, feature[at]] > threshold[at])
        moving = moving[left[node[moving]] > 0]
    return node
