"""In-memory logistic regression on bounded data, for small classifiers and score calibration."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 50
_MAX_HALVINGS = 30
_TOLERANCE = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Logistic:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        penalty: float,
        sample_weight: np.ndarray | float = 1.0,
    ) -> "Logistic":
        """Fit with the damped Newton method, applying an L2 ``penalty`` to the coefficients.

        Rows are weighted by ``sample_weight``. A small penalty on the intercept keeps it finite
        when all labels are equal. With no rows, the model predicts a probability of 0.5.
        """
        design = np.column_stack([features, np.ones(len(features))])
        penalties = np.append(np.full(features.shape[1], penalty), 1e-3)

        def loss(theta: np.ndarray) -> float:
            logits = design @ theta
            log_loss = np.sum(
                sample_weight * (np.logaddexp(0, logits) - labels * logits)
            )
            return log_loss + penalties @ theta**2 / 2

        theta = np.zeros(len(penalties))
        for _ in range(_MAX_STEPS):
            probs = sigmoid(design @ theta)
            grad = design.T @ (sample_weight * (probs - labels)) + penalties * theta
            weighted_design = (
                design * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalties), grad
            )
            if grad @ step < _TOLERANCE:
                break
            current_loss = loss(theta)
            trials = (theta - step / 2**halvings for halvings in range(_MAX_HALVINGS))
            theta = next(
                (trial for trial in trials if loss(trial) <= current_loss), theta
            )
        return cls(theta[:-1], float(theta[-1]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features))
