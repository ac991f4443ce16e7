"""Objective functions for linear models, with per-block loss and derivative aggregation."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal, Self

import numpy as np
import pyarrow as pa

from pulsefold.operators.arrays import to_matrix

# A block's sums start with the smoothed loss, the exact loss, the duality gap and the number of
# correctly predicted held-out rows, followed by the gradient and, for log loss, the Hessian.
N_TOTALS = 4
ROWS_PER_CHUNK = 2048
# The basis is triangular, so multiplying by column bands skips most of its zeros.
BASIS_BANDS = 8
# Smaller similarities are negligible in any sum, but their products underflow, which is very slow on CPUs.
MIN_EXPONENT = -100.0


@dataclass(frozen=True)
class Loss:
    """A loss function and its convergence thresholds, both relative to the objective value.

    ``tolerance`` is the decrease at which to stop; ``max_gap`` is the duality gap allowed from hinge smoothing.
    """

    name: Literal["log", "hinge"]
    tolerance: float
    max_gap: float = 0.0


@dataclass(frozen=True)
class FitConfig:
    """Config for one fit, which minimizes the penalty plus ``c`` times the summed loss of rows outside ``fold``.

    The penalty is half the squared L2 norm, or the L1 norm, of the coefficients. The intercept is never penalized.
    """

    c: float = 1.0
    penalty: Literal["l2", "l1", "none"] = "l2"
    balanced: bool = False
    intercept: bool = True
    fold: int | None = None


@dataclass(frozen=True)
class RbfKernel:
    """The RBF kernel exp(-gamma * d^2), with a Nystroem approximation based on landmark rows."""

    gamma: float
    n_landmarks: int


@dataclass(frozen=True)
class FeatureMap:
    """Builds a cohort's design matrix: raw features or kernel similarities to landmarks, plus an intercept column.

    The penalty applies to coordinates in ``basis``, which is not needed for scoring.
    """

    basis: np.ndarray | None
    landmarks: np.ndarray
    gamma: float

    @classmethod
    def of(cls, landmarks: np.ndarray, kernel: RbfKernel | None) -> Self:
        """Create a feature map. With a kernel, the basis is chosen so the Euclidean norm equals the kernel norm."""
        if kernel is None:
            return cls(np.eye(landmarks.shape[1] + 1), landmarks, 0.0)
        similarities = _rbf_similarities(
            landmarks, landmarks, kernel.gamma
        ) + 1e-7 * np.eye(len(landmarks))
        basis = np.eye(len(landmarks) + 1)
        basis[:-1, :-1] = np.linalg.inv(np.linalg.cholesky(similarities)).T
        return cls(basis, landmarks, kernel.gamma)

    def pieces(self, rows: pa.Table) -> Iterator[tuple[np.ndarray, pa.Table]]:
        """Split the rows into chunks sized for the CPU cache, and yield each design matrix with its chunk.

        If a basis is set, each chunk gains an ``unseen`` column: the approximation's residual on the kernel diagonal.
        """
        for start in range(0, len(rows), ROWS_PER_CHUNK):
            chunk = rows.slice(start, ROWS_PER_CHUNK)
            points = to_matrix(chunk["features"])
            features = (
                _rbf_similarities(points, self.landmarks, self.gamma)
                if len(self.landmarks)
                else points
            )
            if self.basis is not None:
                chunk = chunk.append_column("unseen", pa.array(self._missed(features)))
            yield np.column_stack([features, np.ones(len(chunk))]), chunk

    def terms(self, points: np.ndarray) -> np.ndarray:
        """Compute the :meth:`pieces` design matrix in one product, for data too large to cache it between passes."""
        if not len(self.landmarks):
            return np.column_stack([points, np.ones(len(points))])
        points = points - self.landmarks[0]
        landmarks = self.landmarks - self.landmarks[0]
        points_aug = np.column_stack(
            [points, np.ones(len(points)), np.einsum("ij,ij->i", points, points)]
        )
        landmarks_aug = np.zeros((len(landmarks) + 1, points_aug.shape[1]))
        landmarks_aug[:-1] = np.column_stack(
            [2 * landmarks, -(landmarks**2).sum(axis=1), -np.ones(len(landmarks))]
        )
        return _clipped_exp(points_aug @ (self.gamma * landmarks_aug.T))

    def unseen(self, points: np.ndarray) -> np.ndarray:
        """Compute only the ``unseen`` residuals of :meth:`pieces`: O(n_landmarks^2) per row, constant across passes."""
        return self._missed(self.terms(points))

    def _missed(self, design_matrix: np.ndarray) -> np.ndarray:
        if not self.gamma:
            return np.zeros(len(design_matrix))
        approx_diagonal = 0.0
        for start, end in pairwise(
            np.linspace(0, len(self.landmarks), BASIS_BANDS + 1, dtype=int)
        ):
            coordinates = design_matrix[:, :end] @ self.basis[:end, start:end]
            approx_diagonal += np.einsum("ij,ij->i", coordinates, coordinates)
        return np.maximum(1 - approx_diagonal, 0)


def _rbf_similarities(
    points: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    points = points - landmarks[0]
    landmarks = landmarks - landmarks[0]
    exponent = points @ (2 * gamma * landmarks.T)
    exponent -= gamma * (points**2).sum(axis=1, keepdims=True)
    exponent -= gamma * (landmarks**2).sum(axis=1)
    return _clipped_exp(exponent)


def _clipped_exp(exponent: np.ndarray) -> np.ndarray:
    if exponent.min(initial=0) < MIN_EXPONENT:
        np.clip(exponent, MIN_EXPONENT, np.inf, out=exponent)
    return np.exp(exponent, out=exponent)


def compute_block_gram(design_matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of a block's coordinates in ``basis``."""
    coordinates = design_matrix @ basis
    return coordinates.T @ coordinates


def compute_weighted_grams(coordinates: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute a flattened weighted Gram matrix per row of ``weights``. Large batches reuse the pairwise products."""
    size = coordinates.shape[1]
    if len(weights) < 2 * size:
        return np.array(
            [
                ((coordinates.T * sample_weight) @ coordinates).ravel()
                for sample_weight in weights
            ]
        )
    (row_idx, col_idx), columns, grams = (
        np.triu_indices(size),
        coordinates.T.copy(),
        np.empty((len(weights), size, size)),
    )
    grams[:, row_idx, col_idx] = grams[:, col_idx, row_idx] = np.hstack(
        [weights @ (columns[i] * columns[i:]).T for i in range(size)]
    )
    return grams.reshape(len(weights), -1)


def compute_block_sums(
    loss: str,
    design_matrix: np.ndarray,
    basis: np.ndarray | None,
    rows: pa.Table | dict,
    trials: dict,
) -> np.ndarray:
    """Compute one row of sums for each model in ``trials``, whose arrays are indexed by model.

    Derivatives are with respect to the coordinates in ``basis``, or to the raw coefficients if it is ``None``.
    """
    label = np.asarray(rows["label"])
    held_out = np.asarray(rows["fold"]) == trials["fold"][:, None]
    weight = trials["class_weights"].take(label, axis=1) * ~held_out
    sign = 2.0 * label - 1
    scores = trials["coefficients"] @ design_matrix.T
    n_correct = (held_out & ((scores > 0) == (sign > 0))).sum(axis=1)
    # A row's dual variable, in [0, 1], is the negative derivative of its loss with respect to its margin.
    if loss == "log":
        # Written out explicitly because np.logaddexp is not SIMD-vectorized.
        smoothed_loss = exact_loss = np.maximum(-sign * scores, 0) + np.log1p(
            np.exp(-np.abs(scores))
        )
        dual, gap = -np.expm1(-exact_loss), np.zeros_like(exact_loss)
        hessian = compute_weighted_grams(
            design_matrix if basis is None else design_matrix @ basis,
            weight * dual * (1 - dual),
        )
    else:
        slack = 1 - sign * scores
        smoothing = trials["rounding"][:, None]
        # The kernel residual acts as an extra feature unique to each row. Minimizing over its weight smooths the hinge
        # and keeps the kernel diagonal exact, so rows far from every landmark do not bias the intercept.
        correction = trials["c"][:, None] * np.asarray(rows["unseen"])
        dual = np.clip((slack + smoothing) / (2 * smoothing + correction), 0, 1)
        exact_dual = np.clip(slack / np.maximum(correction, 1e-100), 0, 1)
        exact_loss, dual_value = exact_dual * (
            slack - correction * exact_dual / 2
        ), dual * (slack - correction * dual / 2)
        smoothed_loss, gap = (
            dual_value + smoothing * dual * (1 - dual),
            exact_loss - dual_value,
        )
        hessian = np.empty((len(smoothing), 0))
    totals = [np.vecdot(weight, values) for values in (smoothed_loss, exact_loss, gap)]
    gradient = -(weight * dual * sign) @ design_matrix
    return np.column_stack(
        [*totals, n_correct, gradient if basis is None else gradient @ basis, hessian]
    )
