"""Logistic regression and probability calibration on a training set of bounded size."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BIAS_PENALTY = 0.01

# Features may use a one-byte dtype, so they are upcast only this many rows at a time.
_BATCH_ROWS = 1024


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Indicators:
    """A sparse binary matrix in COO format, storing the ``rows`` and ``columns`` of its ones."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def __getitem__(self, row_mask: np.ndarray) -> "Indicators":
        entry_mask = row_mask[self.rows]
        new_row_indices = np.cumsum(row_mask) - 1
        shape = np.count_nonzero(row_mask), self.shape[1]
        return Indicators(
            new_row_indices[self.rows[entry_mask]], self.columns[entry_mask], shape
        )

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix @ column_weights``."""
        return np.bincount(self.rows, column_weights[self.columns], self.shape[0])

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute ``row_weights @ matrix``."""
        return np.bincount(self.columns, row_weights[self.rows], self.shape[1])


Features = np.ndarray | Indicators


class Logistic(NamedTuple):
    """A linear model of the log odds that a label is 1."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: Features) -> np.ndarray:
        if isinstance(features, Indicators):
            return features.row_sums(self.weights) + self.bias
        return np.einsum("ij,j->i", features, self.weights) + self.bias

    @classmethod
    def fit(
        cls, features: Features, labels: np.ndarray, penalty: float, prior: float = 0.0
    ):
        """Fit by Newton's method, with an L2 ``penalty`` that shrinks weights toward ``prior``."""
        penalties = np.append(np.full(features.shape[1], penalty), _BIAS_PENALTY)
        priors = np.append(np.full(features.shape[1], prior), 0)
        weights = np.zeros(len(penalties))

        def compute_loss_and_logits(candidate: np.ndarray) -> tuple[float, np.ndarray]:
            logits = cls(candidate[:-1], candidate[-1])(features)
            log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
            return log_loss + penalties @ (candidate - priors) ** 2 / 2, logits

        newton_step = (
            _sparse_newton_step
            if isinstance(features, Indicators)
            else _dense_newton_step
        )
        loss, logits = compute_loss_and_logits(weights)
        for _ in range(30):
            penalty_gradient = penalties * (weights - priors)
            step = newton_step(
                features, labels, sigmoid(logits), penalties, penalty_gradient
            )
            previous_loss = loss
            while (trial := compute_loss_and_logits(weights - step))[0] > previous_loss:
                step /= 2
            weights, (loss, logits) = weights - step, trial
            if previous_loss - loss < 1e-3:
                break
        return cls(weights[:-1], weights[-1])

    def calibrated(self, features: Features, labels: np.ndarray) -> "Logistic":
        """Return the model calibrated on held-out examples by Platt scaling (Platt, 1999)."""
        n_positive = np.sum(labels == 1)
        n_negative = np.sum(labels == 0)
        smoothed_labels = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        calibrator = Logistic.fit(
            self(features)[:, None], smoothed_labels, penalty=1.0, prior=1.0
        )
        return Logistic(
            self.weights * calibrator.weights[0],
            self.bias * calibrator.weights[0] + calibrator.bias,
        )


def _dense_newton_step(
    features: np.ndarray,
    labels: np.ndarray,
    predicted: np.ndarray,
    penalties: np.ndarray,
    pull: np.ndarray,
) -> np.ndarray:
    """Compute the Newton step by a direct solve. ``pull`` is the gradient of the L2 penalty."""
    gradient, hessian = _compute_gradient_and_hessian(features, labels, predicted)
    return np.linalg.solve(hessian + np.diag(penalties), gradient + pull)


def _sparse_newton_step(
    features: Indicators,
    labels: np.ndarray,
    predicted: np.ndarray,
    penalties: np.ndarray,
    pull: np.ndarray,
) -> np.ndarray:
    """Compute the Newton step by conjugate gradients, without materializing the Hessian."""

    def transpose_matvec(row_weights: np.ndarray) -> np.ndarray:
        return np.append(features.column_sums(row_weights), row_weights.sum())

    variance = predicted * (1 - predicted)
    residual = transpose_matvec(predicted - labels) + pull
    step = np.zeros(len(residual))
    direction = residual
    error = residual @ residual
    # An inexact solve is enough: the residual carries over into the next Newton step's gradient.
    tolerance = 1e-4 * error
    while error > tolerance:
        logit_delta = features.row_sums(direction[:-1]) + direction[-1]
        hessian_product = (
            transpose_matvec(variance * logit_delta) + penalties * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error, error = error, residual @ residual
        direction = residual + error / previous_error * direction
    return step


def _compute_gradient_and_hessian(
    features: np.ndarray, labels: np.ndarray, predicted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian of the log loss, treating the bias as the last weight."""
    n_params = features.shape[1] + 1
    gradient = np.zeros(n_params)
    hessian = np.zeros((n_params, n_params))
    for start in range(0, len(features), _BATCH_ROWS):
        rows = slice(start, start + _BATCH_ROWS)
        design = np.pad(
            features[rows].astype(np.float64), [(0, 0), (0, 1)], constant_values=1
        )
        gradient += (predicted[rows] - labels[rows]) @ design
        design *= np.sqrt(predicted[rows] * (1 - predicted[rows]))[:, None]
        hessian += design.T @ design
    return gradient, hessian
