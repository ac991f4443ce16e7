"""Naive single-machine reference implementations of the ML algorithms, used to verify the Spark jobs."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pulsefold.schema import (
    CLINICAL_COLUMNS,
    EXAM_FEATURES,
    CLINICAL_FEATURES,
    STUDY_COLUMNS,
)


def is_held_out(key: int, seed: int, hash_cutoff: str) -> bool:
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest() < hash_cutoff


@dataclass
class Population:
    """Cleaned rows sorted by ID, with their feature matrix, labels and test-set mask."""

    rows: pd.DataFrame
    points: np.ndarray
    label: np.ndarray
    test: np.ndarray

    def where(self, mask) -> "Population":
        mask = np.asarray(mask)
        return Population(
            self.rows[mask], self.points[mask], self.label[mask], self.test[mask]
        )

    def scaled(self, points: np.ndarray | None = None) -> np.ndarray:
        train = self.points[~self.test]
        std = np.where(np.ptp(train, axis=0) == 0, 1, train.std(axis=0))
        return ((self.points if points is None else points) - train.mean(axis=0)) / std

    def logistic_coefficients(self) -> np.ndarray:
        return logistic(self.scaled()[~self.test], self.label[~self.test])

    def logistic_probability(self, points: np.ndarray | None = None) -> np.ndarray:
        return sigmoid(
            add_intercept(self.scaled(points)) @ self.logistic_coefficients()
        )

    def logistic_accuracy(self) -> float:
        return ((self.logistic_probability() > 0.5) == self.label)[self.test].mean()


def _make_population(
    rows: pd.DataFrame, points: pd.DataFrame, outcome: str, seed: int, hash_cutoff: str
) -> Population:
    test_mask = np.array([is_held_out(key, seed, hash_cutoff) for key in rows.index])
    return Population(
        rows, points.to_numpy(float), (rows[outcome] > 0).to_numpy(int), test_mask
    )


def _read_complete_rows(data_dir: str, table: str, key: str, columns) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_dir}/{table}.parquet")
        .dropna(subset=list(columns))
        .set_index(key)
        .sort_index()
    )


def exams(data_dir: str, seed: int = 0, hash_cutoff: str = "4") -> Population:
    rows = _read_complete_rows(data_dir, "exams", "exam_id", [*EXAM_FEATURES, "target"])
    return _make_population(
        rows, rows[list(EXAM_FEATURES)], "target", seed, hash_cutoff
    )


def study(data_dir: str, features) -> Population:
    rows = _read_complete_rows(data_dir, "followups", "person_id", STUDY_COLUMNS)
    return _make_population(rows, rows[list(features)], "ten_year_chd", 42, "3333")


def extract(data_dir: str, encoded: bool = False) -> Population:
    rows = _read_complete_rows(data_dir, "recoded_exams", "record_id", CLINICAL_COLUMNS)
    categorical = [
        name for name in CLINICAL_FEATURES if encoded and rows[name].nunique() <= 10
    ]
    return _make_population(
        rows,
        pd.get_dummies(rows[list(CLINICAL_FEATURES)], columns=categorical),
        "target",
        0,
        "4",
    )


def sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def add_intercept(points: np.ndarray) -> np.ndarray:
    return np.column_stack([points, np.ones(len(points))])


def fit_logistic_newton(
    design: np.ndarray, label: np.ndarray, ridge=0.0, weight=1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression with Newton's method and return the coefficients and final Hessian."""
    coefficients = np.zeros(design.shape[1])
    ridge = np.broadcast_to(ridge, design.shape[1])
    for _ in range(30):
        p = sigmoid(design @ coefficients)
        hessian = (design.T * (weight * p * (1 - p))) @ design + np.diag(ridge)
        coefficients -= np.linalg.solve(
            hessian, design.T @ (weight * (p - label)) + ridge * coefficients
        )
    return coefficients, hessian


def logistic(
    points: np.ndarray, label: np.ndarray, c: float = 1.0, weight=1.0
) -> np.ndarray:
    """Fit L2-regularised logistic regression and return the coefficients, with the intercept last."""
    return fit_logistic_newton(
        add_intercept(points), label, [1 / c] * points.shape[1] + [0], weight
    )[0]


def balanced(label: np.ndarray) -> np.ndarray:
    return len(label) / (2 * np.bincount(label)[label])


def lasso(
    points: np.ndarray, label: np.ndarray, c: float, weight: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L1-regularised logistic regression by proximal gradient descent; return coefficients and objective."""
    design = add_intercept(points)
    step_size = 4 / np.linalg.eigvalsh((design.T * weight) @ design)[-1]
    coefficients = np.zeros(design.shape[1])
    for _ in range(3000):
        coefficients -= step_size * (
            design.T @ (weight * (sigmoid(design @ coefficients) - label))
        )
        coefficients[:-1] -= np.clip(coefficients[:-1], -step_size / c, step_size / c)
    loss = weight @ np.logaddexp(0, (1 - 2 * label) * (design @ coefficients))
    return coefficients, np.abs(coefficients[:-1]).sum() + c * loss


def fit_linear_svm(
    points: np.ndarray, label: np.ndarray, c: float
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss linear SVM by iterative majorisation and return the coefficients and objective."""
    signed = add_intercept(points) * (2 * label[:, None] - 1)
    ridge = np.diag([1.0] * points.shape[1] + [0])
    coefficients = np.zeros(signed.shape[1])
    for _ in range(1000):
        resid = np.maximum(np.abs(1 - signed @ coefficients), 1e-7)
        coefficients = np.linalg.solve(
            ridge + c / 2 * (signed.T / resid) @ signed,
            c / 2 * signed.T @ (1 + 1 / resid),
        )
    return (
        coefficients,
        coefficients @ ridge @ coefficients / 2
        + c * np.maximum(1 - signed @ coefficients, 0).sum(),
    )


def rbf_svm_margins(
    train: np.ndarray, label: np.ndarray, test: np.ndarray, gamma: float, c: float
) -> np.ndarray:
    """Fit an exact RBF-kernel SVM by sequential minimal optimisation (SMO) and return the test margins."""

    def kernel(point: np.ndarray) -> np.ndarray:
        return np.exp(-gamma * ((train - point) ** 2).sum(axis=1))

    residual = 2.0 * label - 1
    low = np.minimum(c * residual, 0)
    high = np.maximum(c * residual, 0)
    dual = np.zeros(len(train))
    while True:
        i = np.where(dual < high, residual, -np.inf).argmax()
        j = np.where(dual > low, residual, np.inf).argmin()
        if residual[i] - residual[j] < 1e-2:
            return (
                np.array([kernel(point) @ dual for point in test])
                + (residual[i] + residual[j]) / 2
            )
        kernel_diff = kernel(train[i]) - kernel(train[j])
        unclipped_step = (residual[i] - residual[j]) / max(
            kernel_diff[i] - kernel_diff[j], 1e-12
        )
        step = min(unclipped_step, high[i] - dual[i], dual[j] - low[j])
        dual[[i, j]] += step, -step
        residual -= step * kernel_diff


def nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest neighbours, breaking ties by lowest index."""
    indices, distances = [], []
    for query in queries:
        distance = np.sqrt(((candidates - query) ** 2).sum(axis=1))
        indices.append(distance.round(9).argsort(kind="stable")[:k].copy())
        distances.append(distance[indices[-1]])
    return np.array(indices), np.array(distances)


def auc(score: np.ndarray, label: np.ndarray) -> float:
    n_positive = label.sum()
    ranks = pd.Series(score).rank().to_numpy()
    return (ranks @ label - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(label) - n_positive)
    )


def gini_cost(label: np.ndarray, left_mask: np.ndarray) -> float:
    """Return the Gini impurity of a split, weighting each side by its row count."""
    return sum(
        2 * len(side) * side.mean() * (1 - side.mean())
        for side in (label[left_mask], label[~left_mask])
    )


def lowest_gini_cost(points: np.ndarray, label: np.ndarray) -> float:
    return min(
        gini_cost(label, values <= threshold)
        for values in points.T
        for threshold in np.unique(values)[:-1]
    )
