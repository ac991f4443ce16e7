"""Sequence packing plans from a size histogram, using non-negative least squares (Krell et al., 2021).

The cost depends only on the number of distinct sizes, not on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

TOLERANCE = 1e-9
STEPS_PER_ROW = 20


def enumerate_exact_packings(
    capacity: int, max_depth: int, max_size: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every non-increasing combination of at most ``max_depth`` sizes that sums to ``capacity``."""
    if capacity == 0:
        yield ()
    elif max_depth:
        for size in range(
            min(capacity, max_size or capacity), (capacity - 1) // max_depth, -1
        ):
            yield from (
                (size, *rest)
                for rest in enumerate_exact_packings(
                    capacity - size, max_depth - 1, size
                )
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises ``||matrix @ x - target||``, using the Lawson-Hanson active-set method.

    At most ``len(target)`` entries are positive, so rounding them introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.empty(0, np.int64)
    for _ in range(STEPS_PER_ROW * len(target)):
        neg_gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= TOLERANCE * max(np.abs(target).max(), 1):
            return solution
        active = np.append(active, neg_gradient.argmax())
        while True:
            submatrix = matrix[:, active]
            current = solution[active]
            optimum = np.linalg.solve(submatrix.T @ submatrix, target @ submatrix)
            if (optimum >= 0).all():
                solution[active] = optimum
                break
            # Move towards the unconstrained optimum until the first entry reaches zero, and drop that entry.
            step_sizes = np.divide(
                current,
                current - optimum,
                out=np.full(len(optimum), np.inf),
                where=optimum < 0,
            )
            solution[active] = np.maximum(
                current + step_sizes.min() * (optimum - current), 0
            )
            solution[active[step_sizes.argmin()]] = 0
            active = np.delete(active, step_sizes.argmin())
    raise ArithmeticError("Non-negative least squares did not converge.")


def plan_windows(
    histogram: dict[int, int], capacity: int, max_depth: int
) -> list[tuple[Counter, int]]:
    """Return packing patterns (the number of pieces of each size in a window) with their repeat counts.

    The plan uses every piece in the histogram exactly once. The rounded least-squares counts are applied first,
    capped by the available pieces; the remainder is packed greedily with no depth limit.
    """
    patterns = [
        Counter(sizes)
        for sizes in enumerate_exact_packings(capacity, max_depth)
        if set(sizes) <= histogram.keys()
    ]
    available, plan = Counter(histogram), []

    def apply_pattern(pattern: Counter, max_repeats: float) -> None:
        repeats = int(
            min(
                max_repeats,
                *(available[size] // count for size, count in pattern.items())
            )
        )
        if repeats:
            plan.append((pattern, repeats))
            available.subtract(
                {size: count * repeats for size, count in pattern.items()}
            )

    if patterns:
        matrix = np.zeros((capacity + 1, len(patterns)), order="F")
        for i, pattern in enumerate(patterns):
            matrix[list(pattern), i] = list(pattern.values())
        repeats = non_negative_least_squares(
            matrix, np.array([available[size] for size in range(capacity + 1)], float)
        )
        for i in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
            apply_pattern(patterns[i], round(repeats[i]))
    while available.total():
        apply_pattern(_find_best_fit_pattern(+available, capacity), np.inf)
    return plan


def _find_best_fit_pattern(available: Counter, capacity: int) -> Counter:
    """Return the pattern that includes the largest piece and minimises unused capacity, preferring larger pieces."""
    max_size = max(available)
    capacity -= max_size
    remaining = available - Counter([max_size])
    candidates = [
        size
        for size in sorted(remaining)
        for _ in range(min(remaining[size], capacity // size))
    ]
    # Subset-sum bitsets: bit n of subset_sums[i] is set if a subset of the first i candidates sums to n.
    subset_sums = [1]
    for size in candidates:
        subset_sums.append(
            (subset_sums[-1] | subset_sums[-1] << size) % (2 << capacity)
        )
    pattern = Counter([max_size])
    target_sum = subset_sums[-1].bit_length() - 1
    for size, prev_sums in zip(
        reversed(candidates), reversed(subset_sums[:-1]), strict=True
    ):
        if size <= target_sum and prev_sums >> (target_sum - size) & 1:
            pattern[size] += 1
            target_sum -= size
    return pattern
