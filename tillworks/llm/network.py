"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.25, 4, 81)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Network:
    """A classifier with mean-centred inputs, one ReLU hidden layer and temperature scaling."""

    centre: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row of features."""
        w1, b1, w2, b2 = self.weights
        # Unlike matmul, einsum gives the same result for a row at any position in the batch.
        hidden = np.einsum("rf,fh->rh", features - self.centre, w1) + b1
        return (np.maximum(hidden, 0) * w2).sum(axis=1) + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of features."""
        return _sigmoid(self.logits(features) / self.temperature)


def train(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = HIDDEN_UNITS
) -> Network:
    """Train on all examples, fitting the temperature on a preliminary model's holdout set.

    Unless both classes are present, return a constant model that predicts the smoothed positive
    rate, which is 0.5 if there are no examples.
    """
    if len(set(labels.tolist())) < 2:
        n_features = features.shape[1]
        odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
        weights = [np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), np.log([odds])]
        return Network(np.zeros(n_features), weights)

    holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        class_indices = np.flatnonzero(labels == label)
        holdout[class_indices[: int(len(class_indices) * _CALIBRATION_FRACTION)]] = True
    calibration_model = _fit_network(features[~holdout], labels[~holdout], hidden_units)
    temperature = fit_temperature(
        calibration_model.logits(features[holdout]), labels[holdout]
    )
    return replace(
        _fit_network(features, labels, hidden_units), temperature=temperature
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017).

    A weak prior regularises it toward 1, so a small, perfectly classified sample does not make the
    network overconfident.
    """
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - labels * scaled_logits).sum(axis=1)
    return float(_TEMPERATURES[(losses + np.log(_TEMPERATURES) ** 2).argmin()])


def _fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int
) -> Network:
    """Minimise log loss with Adam, using seeded mini-batches and linear learning rate decay."""
    rng = np.random.RandomState(0)
    feature_means = features.mean(axis=0)
    inputs = features - feature_means
    n_features = features.shape[1]
    weights = [
        rng.normal(0, 0.1 / np.sqrt(n_features), (n_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, 0.1 / np.sqrt(hidden_units), hidden_units),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.randint(len(labels), size=_BATCH_SIZE)
        gradients = _compute_gradients(
            weights, inputs[batch_indices], labels[batch_indices]
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= lr * m / (np.sqrt(v) + 1e-8)
    return Network(feature_means, weights)


def _compute_gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    grad_logits = (_sigmoid(hidden @ w2 + b2) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
    return [
        inputs.T @ grad_hidden + _WEIGHT_DECAY * w1,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + _WEIGHT_DECAY * w2,
        grad_logits.sum(keepdims=True),
    ]
