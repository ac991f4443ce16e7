"""Feature standardisation using per-cohort training statistics."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from pulsefold.execution import broadcast_if_small
from pulsefold.operators.examples import feature_column, feature_names, feature_values


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores the feature order and one row of ``centers`` and ``spreads`` per cohort.

    Spreads are population standard deviations. A constant feature uses a spread of 1, so it scales to exactly 0.
    """

    features: list[str]
    scaling: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Compute per-cohort feature means and standard deviations in one pass over the training rows."""
        is_constant = F.min("value") == F.max("value")
        feature_stats = (
            train_df.select("cohort", posexplode("features").alias("position", "value"))
            .groupBy("cohort", "position")
            .agg(
                when(is_constant, F.min("value"))
                .otherwise(avg("value"))
                .alias("centers"),
                when(is_constant, 1.0).otherwise(stddev_pop("value")).alias("spreads"),
            )
        )
        sorted_stats = sort_array(
            collect_list(struct("position", "centers", "spreads"))
        )
        cohort_stats = feature_stats.groupBy("cohort").agg(
            sorted_stats.alias("features")
        )
        scaling = cohort_stats.select("cohort", "features.centers", "features.spreads")
        names = feature_names(train_df)
        return cls(names, broadcast_if_small(scaling, 2 * len(names)))

    def transform(self, examples: DataFrame) -> DataFrame:
        """Standardise features with the fitted statistics. Cohorts with no training rows get all-null features."""
        if feature_names(examples) != self.features:
            raise ValueError(f"Expected the features {self.features}, in this order.")
        scaled = feature_values(
            examples, "(features[{i}] - centers[{i}]) / spreads[{i}]"
        )
        columns = [
            feature_column(scaled, self.features) if name == "features" else name
            for name in examples.columns
        ]
        return examples.join(self.scaling, "cohort", "left").select(*columns)
