"""Linear SVM training on a bounded sample, with probability calibration for its margins.

The solver follows Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM"
(2008). Probabilities are calibrated with Platt scaling (Platt, 1999).
"""

import logging

import numpy as np

TOLERANCE, MAX_PASSES = 0.1, 200

# A row's feature indices, which must be unique, and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


def fit_hinge(
    rows: list[SparseRow], labels: np.ndarray, width: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimize half their squared norm plus `cost` times the total hinge loss."""
    weights = np.zeros(width)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [1 + float(values @ values) for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(MAX_PASSES):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = labels[i] * (weights[indices] @ values + bias) - 1
            delta = (
                min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            )
            if delta:
                max_violation = max(max_violation, abs(gradient))
                duals[i] += delta
                weights[indices] += delta * labels[i] * values
                bias += delta * labels[i]
        if max_violation < TOLERANCE:
            break
    else:
        logging.getLogger(__name__).warning(
            "the solver stopped at a slope of %.3f", max_violation
        )
    return weights, float(bias)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit `sigmoid(slope * margin + intercept)` to the labels and return the slope and intercept."""
    num_positives = (labels > 0).sum()
    num_negatives = (labels < 0).sum()
    targets = np.where(
        labels > 0, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    # A small L2 penalty keeps the Hessian invertible when all margins are equal.
    ridge = 1e-3
    for _ in range(50):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + ridge * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + ridge * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
