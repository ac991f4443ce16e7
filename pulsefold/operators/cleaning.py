"""Normalise, decode and validate the values in a patient table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from pulsefold.functions.cells import binary_label, recode
from pulsefold.operators.reshaping import melt
from pulsefold.schema import CLINICAL_COLUMNS, MISSING_MARKER

# These measurements cannot be 0 in a living patient, so some sites use 0 for a missing value.
ZERO_AS_MISSING_COLUMNS = ("trestbps", "chol")


def normalize(exams: DataFrame, zero_is_missing: Column) -> DataFrame:
    """Replace missing markers, and zeros where ``zero_is_missing`` is true, with nulls; binarise the diagnosis."""
    cleaned = exams.replace(MISSING_MARKER, None, list(CLINICAL_COLUMNS))
    zero_to_null = {
        name: when(zero_is_missing & (col(name) == 0), None).otherwise(col(name))
        for name in ZERO_AS_MISSING_COLUMNS
    }
    return cleaned.withColumns({**zero_to_null, "target": binary_label("target")})


def recode_columns(df: DataFrame, mappings: Mapping[str, Mapping]) -> DataFrame:
    """Recode each column using its value mapping; unmapped values become null."""
    return df.withColumns(
        {name: recode(col(name), mapping) for name, mapping in mappings.items()}
    )


def decode(df: DataFrame, codebook: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace codes with their meanings from the codebook; unknown codes become null."""
    column_order = df.columns
    for name in columns:
        lookup = codebook.where(col("column_name") == name).select(
            col("code").alias(name), "meaning"
        )
        df = df.join(lookup, name, "left").drop(name).withColumnRenamed("meaning", name)
    return df.select(*column_order)


def find_unknown_codes(
    df: DataFrame,
    codebook: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Return one row per non-null cell whose code is not in the codebook."""
    known_codes = codebook.select("column_name", col("code").alias("value"))
    cells = melt(df, columns, id_columns, "int").where(col("value").isNotNull())
    return cells.join(known_codes, ["column_name", "value"], "anti")


def out_of_range(
    df: DataFrame, ranges: Mapping[str, tuple[int, int]], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-null cell outside its column's inclusive range."""
    name = col("column_name")
    low, high = (
        recode(name, {column: bounds[i] for column, bounds in ranges.items()})
        for i in (0, 1)
    )
    return melt(df, list(ranges), id_columns, "int").where(
        ~col("value").between(low, high)
    )
