"""The row schema shared by scaling, neighbour search, rebalancing and all classifiers.

An *example* has a unique ``row_id``, a ``features`` array of doubles, usually a binary ``label``, and
a ``cohort`` id. Cohorts are independent: every operator fits one result per cohort, so the same code
supports one pooled model, a model per site or a model per cross-validation fold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

POOLED_COHORT = 0


def feature_column(values: Sequence[Column], names: Sequence[str]) -> Column:
    """Build the ``features`` array, storing the feature names in its column metadata."""
    return (
        array(*values)
        .cast("array<double>")
        .alias("features", metadata={"names": list(names)})
    )


def feature_names(examples: DataFrame) -> list[str]:
    """Return the feature names, in array order."""
    return examples.schema["features"].metadata["names"]


def feature_values(
    examples: DataFrame, template: str = "features[{i}]"
) -> list[Column]:
    """Return one column per feature, in order, by substituting its index for ``{i}`` in the SQL ``template``.

    Unrolled expressions support code generation, unlike Spark's higher-order functions.
    """
    return [expr(template.format(i=i)) for i in range(len(feature_names(examples)))]


def feature_bounds(examples: DataFrame) -> list[Column]:
    """Return the aggregate expressions ``low`` and ``high``: a group's per-feature minimum and maximum."""
    return [
        array(*feature_values(examples, "min(features[{i}])")).alias("low"),
        array(*feature_values(examples, "max(features[{i}])")).alias("high"),
    ]


def unpack_features(examples: DataFrame) -> DataFrame:
    """Replace ``features`` with one column per feature."""
    columns = dict(zip(feature_names(examples), feature_values(examples), strict=True))
    return examples.withColumns(columns).drop("features")


def to_examples(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    keep_cols: Sequence[str] = ("label",),
    cohort_col: str | None = None,
) -> DataFrame:
    """Convert ``df`` to the example schema. Without ``cohort_col``, all rows are pooled into one cohort."""
    missing = [name for name in feature_cols if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks the feature columns {missing}.")
    return df.select(
        (col(cohort_col) if cohort_col else lit(POOLED_COHORT))
        .cast("bigint")
        .alias("cohort"),
        col(id_col).cast("bigint").alias("row_id"),
        feature_column([col(f"`{name}`") for name in feature_cols], feature_cols),
        *keep_cols,
    )
