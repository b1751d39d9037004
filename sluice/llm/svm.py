"""Linear support vector machines for small samples, fitted by dual coordinate descent."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int, cost: float | np.ndarray = 1.0, epochs: int = 12, seed: int = 0) -> np.ndarray:
    """Weights of the hinge-loss model over sparse ``rows`` of (columns, values).

    ``labels`` are +1 or -1 and ``cost`` bounds each row's multiplier. The last of the
    ``width`` + 1 weights is the intercept.
    """
    weights = np.zeros(width + 1)
    alpha = np.zeros(len(rows))
    rows = [(np.append(c, width), np.append(v, 1.0)) for c, v in rows]
    norms = np.array([v @ v for _, v in rows])
    cost = np.broadcast_to(cost, len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            columns, values = rows[i]
            slack = labels[i] * (weights[columns] @ values) - 1
            step = min(max(alpha[i] - slack / norms[i], 0.0), cost[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[columns] += step * labels[i] * values
    return weights


def dense_rows(matrix: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The rows of a matrix in the form that :func:`fit_hinge` takes."""
    columns = np.arange(matrix.shape[1])
    return [(columns, row) for row in matrix]


def fit_probability(margins: np.ndarray, positive: np.ndarray, weight: np.ndarray | float = 1.0) -> tuple[float, float]:
    """(slope, offset) of the logistic curve that turns margins into probabilities.

    Targets are pulled in by one pseudo-count per class, so that separable margins keep a
    finite slope.
    """
    n1, n0 = positive.sum(), (~positive).sum()
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    weight = np.broadcast_to(weight, len(margins))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = probability(margins, *at)
        curve = x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (weight * (p - target)))
        at -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def probability(margins: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + offset, -50, 50)))
