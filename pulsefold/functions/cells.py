"""Row-level column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    create_map,
    expr,
    lit,
    try_element_at,
)


def binary_label(grade_column: str) -> Column:
    """Return 1 for any grade of disease, 0 for no disease, or null if the grade is null."""
    return (col(grade_column) > 0).cast("int")


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return expr(" + ".join(f"int(`{name}` IS NOT NULL)" for name in columns))


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up a value in a small static mapping; unmapped values become null."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), value
    )


def position_in(name: Column, names: Iterable[str]) -> Column:
    """Return the 1-based index of ``name`` in ``names``; used to break ties in table order."""
    return array_position(lit(list(names)), name)
