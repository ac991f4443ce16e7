"""One-hot encoding for categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from pulsefold.execution import collect_bounded
from pulsefold.operators.profiling import classify_columns
from pulsefold.operators.reshaping import count_values

# Each level adds an element to every row, so higher cardinalities cannot be treated as categorical.
MAX_INDICATORS = 10_000


@dataclass(frozen=True)
class Encoder:
    """One-hot encoder that stores the levels of each categorical column in ascending order."""

    levels: dict[str, list[float]]

    @classmethod
    def detect(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit an encoder on the columns whose cardinality is low enough to be categorical."""
        profiles = collect_bounded(
            classify_columns(df, columns), len(columns), "columns"
        )
        levels_by_column = {
            row.column_name: row.levels for row in profiles if row.kind == "categorical"
        }
        return cls(
            {
                name: levels_by_column[name]
                for name in columns
                if name in levels_by_column
            }
        )

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit an encoder on all given columns, using their distinct non-null values as levels."""
        value_counts = collect_bounded(
            count_values(df, columns).dropna(), MAX_INDICATORS, "category levels"
        )
        return cls(
            {
                name: sorted(
                    row.value for row in value_counts if row.column_name == name
                )
                for name in columns
            }
        )

    def without_first_levels(self) -> Self:
        """Return an encoder that drops each column's lowest level, which the remaining indicators imply."""
        return type(self)({name: levels[1:] for name, levels in self.levels.items()})

    def indicators(self) -> dict[str, Column]:
        """Return a 0/1 column per level, named like ``cp_2``. Null and unseen values encode as all zeros."""
        return {
            f"{name}_{int(level) if level.is_integer() else level}": col(name)
            .eqNullSafe(level)
            .cast("int")
            for name, levels in self.levels.items()
            for level in levels
        }

    def encode(self, columns: Sequence[str]) -> dict[str, Column]:
        """Return the passthrough columns, followed by the indicators that replace the categorical ones."""
        return {
            name: col(name) for name in columns if name not in self.levels
        } | self.indicators()

    def active(self) -> Column:
        """Return an array column with the names of the indicators set to 1 in each row."""
        names = (
            when(indicator == 1, name) for name, indicator in self.indicators().items()
        )
        return array_compact(array(*names).cast("array<string>"))
