"""A linear hinge-loss classifier fitted by dual coordinate descent.

It is used on bounded samples of labelled rows, inside one task.
"""

from __future__ import annotations

import numpy as np

Row = tuple[np.ndarray, np.ndarray]  # distinct feature numbers and their values


def fit_hinge(
    rows: list[Row],
    labels: np.ndarray,
    n_features: int,
    cost: float = 1.0,
    passes: int = 20,
    tolerance: float = 1e-3,
    seed: int = 7,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise ``|w|^2 / 2 + cost * sum(hinge losses)``.

    ``labels`` are +1 or -1.  Each class's cost is scaled by its rarity, so a
    rare class counts as much as a common one.  One dual variable per row is
    moved at a time, in a new random order on each pass, until no variable's
    projected gradient exceeds ``tolerance``.
    """
    w = np.zeros(n_features + 1)
    if not rows:
        return w[:-1], 0.0
    y = np.asarray(labels, dtype=float)
    positive = max(1, int((y > 0).sum()))
    negative = max(1, len(y) - positive)
    upper = np.where(y > 0, len(y) / (2 * positive), len(y) / (2 * negative)) * cost
    # The bias is the weight of one more feature that every row has.
    data = [(np.append(i, n_features), np.append(v, 1.0)) for i, v in rows]
    norms = np.array([float(v @ v) for _, v in data])
    alpha = np.zeros(len(y))
    order = np.arange(len(y))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        rng.shuffle(order)
        worst = 0.0
        for i in order:
            index, value = data[i]
            gradient = y[i] * float(w[index] @ value) - 1.0
            old = alpha[i]
            projected = min(gradient, 0.0) if old <= 0 else max(gradient, 0.0) if old >= upper[i] else gradient
            if projected == 0.0:
                continue
            worst = max(worst, abs(projected))
            alpha[i] = min(max(old - gradient / norms[i], 0.0), upper[i])
            w[index] += (alpha[i] - old) * y[i] * value
        if worst < tolerance:
            break
    return w[:-1], float(w[-1])


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """``a, b`` such that ``1 / (1 + exp(-(a * margin + b)))`` estimates P(label = +1).

    Newton steps on the log loss with targets drawn slightly away from 0 and 1,
    so separable samples keep finite values.
    """
    y = np.asarray(labels) > 0
    if y.all() or not y.any():
        return 1.0, 0.0
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    ab = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target))
        ab -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(ab[0], 1e-6)), float(ab[1])
