"""Optimization state and fit results for the linear models of one cohort."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from pulsefold.learning.descent import Optimizer, initial_inverse_hessian
from pulsefold.learning.objective import FeatureMap, Loss, FitConfig

FIT_SCHEMA = (
    "landmarks array<double>, weights array<double>, intercept double, objective double, "
    "n_train bigint, fold_accuracy double, converged boolean"
)

_NO_FOLD = -1


@dataclass(frozen=True)
class FitResult:
    """A fitted model. ``fold_accuracy`` is ``None`` if no rows were held out."""

    landmarks: list[float]
    weights: list[float]
    intercept: float
    objective: float
    n_train: int
    fold_accuracy: float | None
    converged: bool


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for labels 0 and 1 in each fold of a cohort."""

    folds: dict[int, list[int]]

    @property
    def n_rows(self) -> int:
        """Total number of rows in the cohort."""
        return int(self.outside(None).sum())

    def inside(self, fold: int | None) -> np.ndarray:
        """Return the class counts in ``fold``."""
        return np.array(self.folds.get(fold, [0, 0]))

    def outside(self, fold: int | None) -> np.ndarray:
        """Return the class counts of the training rows when ``fold`` is held out."""
        return np.sum(list(self.folds.values()), axis=0) - self.inside(fold)

    def can_fit(self, fold: int | None) -> bool:
        """Return whether both labels occur outside ``fold``."""
        return bool(self.outside(fold).all())


class CohortProblem:
    """The optimization state for one cohort, with one optimizer per config."""

    def __init__(
        self,
        feature_map: FeatureMap,
        gram: np.ndarray,
        counts: ClassCounts,
        loss: Loss,
        settings: Sequence[FitConfig],
    ):
        self.design, self.counts = feature_map, counts
        base_configs = {
            replace(config, fold=None) for config in settings if loss.name == "hinge"
        }
        inverse_hessians = {
            config: initial_inverse_hessian(config, gram) for config in base_configs
        }
        self.descents = [
            Optimizer(
                config,
                loss,
                len(gram),
                inverse_hessians.get(replace(config, fold=None)),
            )
            for config in settings
        ]
        for optimizer in self.descents:
            optimizer.done = not counts.can_fit(optimizer.setting.fold)

    def trials(self) -> dict[str, np.ndarray] | None:
        """Return the per-model arrays a task needs to evaluate the active models, or ``None`` if all are done."""
        active = {
            index: optimizer
            for index, optimizer in enumerate(self.descents)
            if not optimizer.done
        }
        if not active:
            return None
        configs = [optimizer.setting for optimizer in active.values()]
        return {
            "models": np.array(list(active)),
            "coefficients": np.array([optimizer.trial for optimizer in active.values()])
            @ self.design.basis.T,
            "c": np.array([config.c for config in configs]),
            "rounding": np.array([optimizer.rounding for optimizer in active.values()]),
            "fold": np.array(
                [_NO_FOLD if config.fold is None else config.fold for config in configs]
            ),
            "class_weights": np.array(
                [self._class_weights(config) for config in configs]
            ),
        }

    def reopen(self) -> None:
        """Warm-start every trainable model so it can converge again on different rows."""
        for optimizer in self.descents:
            if self.counts.can_fit(optimizer.setting.fold):
                optimizer.reopen()

    def _class_weights(self, config: FitConfig) -> np.ndarray:
        class_counts = self.counts.outside(config.fold)
        return (
            class_counts.mean() / np.maximum(class_counts, 1)
            if config.balanced
            else np.ones(2)
        )

    def fits(self) -> Iterator[FitResult]:
        """Yield each model's fit result at its best point so far."""
        for optimizer in self.descents:
            *weights, intercept = (self.design.basis @ optimizer.best_point()).tolist()
            fold = optimizer.setting.fold
            n_held_out = self.counts.inside(fold).sum()
            yield FitResult(
                landmarks=self.design.landmarks.ravel().tolist(),
                weights=weights,
                intercept=intercept,
                objective=float(optimizer.objective),
                n_train=int(self.counts.outside(fold).sum()),
                fold_accuracy=(
                    float(optimizer.n_right / n_held_out) if n_held_out else None
                ),
                converged=bool(optimizer.done),
            )
