"""Readers for well-formed CSV files. For unvalidated deliveries, use :mod:`pulsefold.sources.site_csv`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit, regexp_replace, trim, when
from pyspark.sql.types import IntegralType, StructType

from pulsefold.execution import union_with_source

# Placeholders that sites use for missing values, in addition to empty fields.
NULL_VALUES = ("?", "NA", "-9", "-9.0")

_NUMERIC_TYPE_PRECEDENCE = ("int", "bigint", "double")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    null_values: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Read CSV files with a header, converting empty fields and ``null_values`` to null.

    Columns in ``schema`` are matched by name, ignoring case and underscores, and a value of the wrong type
    raises an error. Without a schema, an extra pass infers each column's narrowest type.
    """
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    df = raw_df.select(
        *(trim(raw_df[name]).alias(name.strip()) for name in raw_df.columns)
    ).replace(["", *null_values], None)
    header_lookup = {_normalize_name(name): name for name in df.columns}
    typed_columns = []
    for field in StructType.fromDDL(schema or _infer_schema(df)):
        if _normalize_name(field.name) not in header_lookup:
            raise ValueError(f"{path} has no column {field.name}.")
        column = df[header_lookup[_normalize_name(field.name)]]
        if isinstance(field.dataType, IntegralType):
            column = regexp_replace(column, r"\.0+\z", "")
        typed_columns.append(column.cast(field.dataType).alias(field.name))
    return df.select(*typed_columns)


def read_unknown_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring the schema from all rows. Only empty fields become null.

    Partition directories such as ``site_id=7`` are read as one cohort, with the partition column last.
    """
    return spark.read.csv(
        path, header=True, inferSchema=True, enforceSchema=False, mode="FAILFAST"
    )


def read_cohort(
    spark: SparkSession, paths: Mapping[str, str], schema: str | None = None
) -> DataFrame:
    """Read one CSV path per site and union the results, adding a ``site`` column."""
    return union_with_source(
        {site: read_csv(spark, path, schema) for site, path in paths.items()}, "site"
    )


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def _infer_schema(df: DataFrame) -> str:
    def infer_type(name: str):
        n_non_null = count(df[name])
        candidates = (
            when(count(df[name].try_cast(dtype)) == n_non_null, dtype)
            for dtype in _NUMERIC_TYPE_PRECEDENCE
        )
        return coalesce(*candidates, lit("string"))

    dtypes = df.agg(*map(infer_type, df.columns)).first()
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in zip(df.columns, dtypes, strict=True)
    )
