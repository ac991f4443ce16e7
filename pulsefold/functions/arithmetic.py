"""Ratio, rounding and basic arithmetic expressions that are safe under ANSI mode."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    try_divide,
    when,
)

# Scores are ranked at this precision so that floating-point summation order cannot affect ties.
RANKING_DECIMALS = 9


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return functools.reduce(operator.add, columns)


def count_where(condition: Column, weight_column: str | None = None) -> Column:
    """Count the rows matching ``condition``, optionally using ``weight_column`` as a frequency weight."""
    return (
        coalesce(F.sum(when(condition, col(weight_column))), lit(0))
        if weight_column
        else count_if(condition)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Return a percentage rounded half-even, or null if ``denominator`` is 0.

    Multiplying first leaves only one inexact operation, so exact halves are rounded correctly.
    """
    return bround(try_divide(numerator * 100.0, denominator), decimals)


def round_for_ranking(value: Column) -> Column:
    """Round ``value`` to the precision used for ranking."""
    return F.round(value, RANKING_DECIMALS)


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero floating-point noise with zero."""
    return when(F.abs(value) <= 10.0**-RANKING_DECIMALS, 0.0).otherwise(value)


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + exp(-logit))
