"""Persistence for a model together with its scaler and feature order, so that it can score raw rows.

A saved classifier is a single Parquet table, partitioned by cohort, with one struct column per component.
Unlike a pickle, it can scale beyond one machine, can be queried, and executes no code on load.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct

from pulsefold.execution import broadcast_if_small
from pulsefold.learning.base import Model
from pulsefold.learning.forest import Forest
from pulsefold.learning.kernel import CalibratedSvm, KernelSvm
from pulsefold.learning.linear import LinearSvm, Logistic
from pulsefold.learning.tree import Tree
from pulsefold.learning.voting import NeighbourVote
from pulsefold.operators.examples import to_examples
from pulsefold.operators.scaling import Scaler
from pulsefold.sources.outputs import read_files, write_files
from pulsefold.sources.versions import Versions

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (
        Logistic,
        LinearSvm,
        KernelSvm,
        CalibratedSvm,
        Forest,
        Tree,
        NeighbourVote,
    )
}


@dataclass(frozen=True)
class Classifier:
    """A model and its scaler. ``cohort_column`` is the raw column that identifies the cohort, if there are several."""

    scaler: Scaler
    model: Model
    cohort_column: str | None = None

    def score(
        self,
        raw_df: DataFrame,
        key_column: str,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Score raw rows, dropping those with missing feature values. Raise if a feature column is absent."""
        complete_df = raw_df.dropna(
            subset=[name for name in self.scaler.features if name in raw_df.columns]
        )
        examples_df = to_examples(
            complete_df,
            key_column,
            self.scaler.features,
            passthrough_columns,
            self.cohort_column,
        )
        return (
            self.model.score(self.scaler.transform(examples_df))
            .withColumnRenamed("row_id", key_column)
            .drop("cohort")
        )

    def save(self, path: str) -> None:
        """Save the classifier as a new version at ``path``. Readers see the previous version until the commit."""
        components = {"scaling": self.scaler.scaling} | vars(self.model)
        partition_column = self.cohort_column or "cohort"
        tables = {
            name: component.select(
                col("cohort").alias(partition_column),
                struct(*component.drop("cohort").columns).alias(name),
            )
            for name, component in components.items()
            if isinstance(component, DataFrame)
        }
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            tables.values(),
        )
        versions = Versions(combined_df.sparkSession, path)
        version = versions.next_number()
        manifest = write_files(
            combined_df, versions.folder(version), [partition_column]
        ) | {
            "kind": type(self.model).__name__,
            "features": self.scaler.features,
            "cohort_column": self.cohort_column,
            "settings": {
                name: component
                for name, component in components.items()
                if name not in tables
            },
        }
        versions.commit(version, manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest committed classifier from ``path``."""
        versions = Versions(spark, path)
        manifest = versions.latest()
        if manifest is None:
            raise FileNotFoundError(f"No classifier has been saved at {path}.")
        combined_df = read_files(spark, versions.folder(manifest["version"]), manifest)
        features = manifest["features"]
        partition_column, *component_names = combined_df.columns
        cohort = col(partition_column).alias("cohort")
        tables = {
            name: combined_df.where(isnotnull(name)).select(cohort, f"{name}.*")
            for name in component_names
        }
        scaler = Scaler(
            features, broadcast_if_small(tables.pop("scaling"), 2 * len(features))
        )
        return cls(
            scaler,
            _MODEL_CLASSES[manifest["kind"]](**tables, **manifest["settings"]),
            manifest["cohort_column"],
        )
