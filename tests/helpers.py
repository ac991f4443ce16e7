"""Helpers for comparing results and building small test inputs."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pulsefold.operators.examples import to_examples
from pulsefold.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def write_table(directory: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the named patient table's schema, filling missing columns with nulls."""
    fields = (column.split() for column in TABLE_SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def _sorted_rows(table: pa.Table) -> list[list]:
    exact = [
        field.name
        for field in table.schema
        if not pa.types.is_floating(field.type) and not field.type.num_fields
    ]
    floats = [field.name for field in table.schema if pa.types.is_floating(field.type)]
    return [
        list(row.values())
        for row in table.sort_by(
            [(name, "ascending") for name in exact + floats]
        ).to_pylist()
    ]


def assert_same_rows(df: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual = df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _values_equal(actual_row, expected_row), (actual_row, expected_row)


def make_examples(
    spark, points, label, cohort=0, row_id=None, **extra_columns
) -> DataFrame:
    """Build an examples DataFrame from a feature matrix. Row IDs are sequential from 0 by default."""
    points = np.asarray(points, dtype=float)
    names = [f"x{i}" for i in range(points.shape[1])]
    columns = dict(zip(names, points.T.copy(), strict=True)) | extra_columns
    columns["id"] = np.arange(len(points)) if row_id is None else row_id
    columns["label"] = np.broadcast_to(label, len(points)).astype(np.int32)
    columns["group"] = np.broadcast_to(cohort, len(points)).astype(np.int64)
    return to_examples(
        spark.createDataFrame(pa.table(columns)),
        "id",
        names,
        ["label", *extra_columns],
        "group",
    )


def make_overlapping_classes(
    n: int, width: int = 4, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate samples labelled by a logistic model of the first two features; the other features are noise."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, width))
    return points, (
        2 * points[:, 0] - points[:, 1] - 0.5 + rng.logistic(size=n) > 0
    ).astype(int)


def collect_by_row_id(scored_df: DataFrame, column: str = "score") -> np.ndarray:
    """Collect one column of scored examples as a NumPy array, ordered by ``row_id``."""
    return scored_df.toArrow().sort_by("row_id")[column].to_numpy()
