"""Optimizer that updates a linear model's coefficients from the aggregates of each pass over the data."""

from collections import deque

import numpy as np

from pulsefold.learning.objective import N_TOTALS, Loss, FitConfig

# Initial smoothing width of the hinge loss, in margin units; reduced as needed to reach the required accuracy.
INITIAL_SMOOTHING = 0.25
# Average second derivative of the hinge loss on overlapping classes; it only scales the first step.
HINGE_CURVATURE = 0.4
MAX_LASSO_SWEEPS = 1000
LBFGS_HISTORY_SIZE = 100


def initial_inverse_hessian(config: FitConfig, gram: np.ndarray) -> np.ndarray:
    """Return the initial inverse Hessian approximation for a hinge loss model."""
    ridge = np.append(np.full(len(gram) - 1, float(config.penalty == "l2")), 0.0)
    n_free = len(gram) - (not config.intercept)
    inverse = np.zeros_like(gram)
    hessian = config.c * HINGE_CURVATURE * gram + np.diag(ridge)
    inverse[:n_free, :n_free] = np.linalg.inv(hessian[:n_free, :n_free])
    return inverse


class Optimizer:
    """Newton's method when a Hessian is available and L-BFGS otherwise, with backtracking line search.

    ``trial`` is the point to evaluate in the next pass. The intercept is the last coordinate.
    """

    def __init__(
        self,
        config: FitConfig,
        loss: Loss,
        size: int,
        inverse_hessian: np.ndarray | None,
    ):
        self.setting, self.loss = config, loss
        penalty_mask = np.arange(size) < size - 1
        self.ridge = penalty_mask * float(config.penalty == "l2")
        self.lasso = penalty_mask * float(config.penalty == "l1")
        self.n_free = size if config.intercept else size - 1
        self.point = self.trial = self.step = self.gradient = np.zeros(size)
        self.guess = inverse_hessian
        self.curvature = None
        self.history = deque(maxlen=LBFGS_HISTORY_SIZE)
        self.value = np.inf
        self.slope = 0.0
        self.length = 1.0
        self.rounding = INITIAL_SMOOTHING
        self.objective = np.inf
        self.n_right = 0.0
        self.done = False

    def penalty(self, coefficients: np.ndarray) -> float:
        """Return the regularization penalty for ``coefficients``."""
        return self.ridge @ coefficients**2 / 2 + self.lasso @ np.abs(coefficients)

    def best_point(self) -> np.ndarray:
        """Return the best point so far. A converged Newton step needs no evaluation and doubles the correct digits."""
        return self.trial if self.done and self.loss.name == "log" else self.point

    def advance(self, sums: np.ndarray) -> None:
        """Update the state from the sums evaluated at ``trial`` and choose the next trial point."""
        c, size = self.setting.c, len(self.point)
        (smoothed_loss, exact_loss, gap, n_correct), derivatives = (
            sums[:N_TOTALS],
            sums[N_TOTALS:],
        )
        value = c * smoothed_loss + self.penalty(self.trial)
        # If the step fails the Armijo condition, backtrack using quadratic interpolation.
        expected_change = self.length * self.slope
        if value > self.value * (1 + 1e-12) + 1e-4 * expected_change:
            self.length *= np.clip(
                -expected_change / (2 * (value - self.value - expected_change)),
                0.1,
                0.5,
            )
            self.trial = self.point + self.length * self.step
            return

        self.objective, self.n_right = (
            c * exact_loss + self.penalty(self.trial),
            n_correct,
        )
        gradient = c * derivatives[:size] + self.ridge * self.trial
        if len(derivatives) > size:
            self.curvature = c * derivatives[size:].reshape(size, size) + np.diag(
                self.ridge
            )
        elif np.isfinite(self.value):
            self._learn_curvature(self.trial - self.point, gradient - self.gradient)
        self.point, self.value, self.gradient, self.length = (
            self.trial,
            value,
            gradient,
            1.0,
        )
        if self.curvature is None:
            self.step = self._remembered_step()
        else:
            self.step = self._lasso_step() if self.lasso.any() else self._newton_step()
        self.trial = self.point + self.step
        self.slope = gradient @ self.step + self.lasso @ (
            np.abs(self.trial) - np.abs(self.point)
        )

        gap_too_large = c * gap > self.loss.max_gap * value
        if self.setting.penalty == "none" and exact_loss < np.log(2):
            # Every row is classified correctly, so the classes are separable and no finite optimum exists.
            self.done = True
        elif gap_too_large and -self.slope <= 0.01 * c * gap:
            self.rounding, self.value = self.rounding / 4, np.inf
        else:
            self.done = -self.slope <= self.loss.tolerance * value and not gap_too_large

    def reopen(self) -> None:
        """Warm-start from the current solution on different rows, keeping the curvature estimate."""
        self.trial, self.value, self.done = (
            self.trial if self.done else self.point,
            np.inf,
            False,
        )

    def runs_away(self, gram: np.ndarray) -> bool:
        """Return whether the fit diverges: with separable classes, each step still changes some logit by about 1."""
        return self.setting.penalty == "none" and self.step @ gram @ self.step > 0.5

    def _learn_curvature(self, point_delta: np.ndarray, grad_delta: np.ndarray) -> None:
        """Update the L-BFGS history, applying Powell damping for regions where the loss is linear."""
        expected_grad_delta = -self.length * self.gradient
        curvature = point_delta @ grad_delta
        expected_curvature = point_delta @ expected_grad_delta
        if curvature < 0.2 * expected_curvature:
            damping = 0.8 * expected_curvature / (expected_curvature - curvature)
            grad_delta = damping * grad_delta + (1 - damping) * expected_grad_delta
        if (curvature := point_delta @ grad_delta) > 0:
            self.history.append(
                np.array([point_delta, grad_delta]) / np.sqrt(curvature)
            )

    def _remembered_step(self) -> np.ndarray:
        step, alphas = -self.gradient, []
        for point_delta, grad_delta in reversed(self.history):
            alphas.append(point_delta @ step)
            step = step - alphas[-1] * grad_delta
        # Scale the initial inverse Hessian to match the curvature observed in the latest step.
        last_grad_delta = self.history[-1][1] if self.history else None
        step = (
            self.guess
            @ step
            / (
                1
                if last_grad_delta is None
                else last_grad_delta @ self.guess @ last_grad_delta
            )
        )
        for point_delta, grad_delta in self.history:
            step += (alphas.pop() - grad_delta @ step) * point_delta
        return step

    def _newton_step(self) -> np.ndarray:
        free = slice(self.n_free)
        hessian = self.curvature[free, free]
        jitter = np.diag(1e-12 * hessian.diagonal() + 1e-100)
        step = np.zeros_like(self.point)
        step[free] = -np.linalg.solve(hessian + jitter, self.gradient[free])
        return step

    def _lasso_step(self) -> np.ndarray:
        """Minimize the quadratic model plus the L1 penalty by coordinate descent, which gives exact zeros."""
        target = self.point.copy()
        gradient = self.gradient.copy()
        for _ in range(MAX_LASSO_SWEEPS):
            previous = target.copy()
            for j, curvature in enumerate(self.curvature.diagonal()[: self.n_free]):
                rho = curvature * target[j] - gradient[j]
                excess = abs(rho) - self.lasso[j]
                new_coef = (
                    np.copysign(excess, rho) / curvature
                    if excess > 0 and curvature > 0
                    else 0.0
                )
                gradient += (new_coef - target[j]) * self.curvature[j]
                target[j] = new_coef
            if (
                np.abs(target - previous).max()
                <= 1e-4 * np.abs(target - self.point).max()
            ):
                break
        return target - self.point
