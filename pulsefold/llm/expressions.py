"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    split,
    transform,
)

# Word delimiters (ASCII whitespace), for use inside a regex character class.
CONTROL_WHITESPACE_CHARS = r"\x09-\x0D"
WHITESPACE_CHARS = rf"\x20{CONTROL_WHITESPACE_CHARS}"


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, leaving the words unchanged and in order. Null yields an empty array."""
    # Splitting on a single literal character avoids a regex match per word.
    space_delimited = regexp_replace(
        coalesce(text, lit("")), f"[{CONTROL_WHITESPACE_CHARS}]", " "
    )
    return array_remove(split(space_delimited, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    A plain column is not enough: the optimiser may inline its expression into a lambda and re-evaluate it per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
