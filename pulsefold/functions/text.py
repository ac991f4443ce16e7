"""Helpers for parsing lines and numbers in delivered text files."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split

from pulsefold.schema import clinical_type

# An optional minus sign, one to nine ASCII digits, and an optional fractional part.
NUMBER_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]{1,9}(?:\.0+)?"


def number_pattern(column: str) -> str:
    """Return the regex for valid values of a clinical column; ``63.0`` is accepted as an integer."""
    return NUMBER_PATTERN if clinical_type(column) == "double" else INTEGER_PATTERN


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``; unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF. A trailing line ending does not produce an extra empty line."""
    return split(regexp_replace(text, r"\r?\n\z", ""), r"\r?\n")
