"""A small two-layer MLP for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.002
CALIBRATION_FRACTION = 0.2

_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MLPClassifier:
    """Train on pre-shuffled rows, holding out the last ``CALIBRATION_FRACTION`` to fit the temperature.

    If the training split lacks either class, the model always predicts the smoothed class prior (0.5 with no rows).
    """
    n_features = features.shape[1]
    n_train = len(labels) - int(len(labels) * CALIBRATION_FRACTION)
    rng = np.random.default_rng(seed)
    prior_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    input_weights = rng.normal(0, 1 / n_features, (n_features, HIDDEN_UNITS))
    weights = [
        input_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        prior_logit,
    ]
    if len(set(labels[:n_train])) < 2:
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), weights)

    mean = features[:n_train].mean(axis=0)
    std = features[:n_train].std(axis=0) + 1e-3
    _descend(weights, (features[:n_train] - mean) / std, labels[:n_train], rng)
    model = MLPClassifier(mean, std, weights)
    return replace(
        model,
        temperature=fit_temperature(model.logits(features[n_train:]), labels[n_train:]),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if either class is missing.

    Targets are smoothed as in Platt scaling to avoid overconfidence on a perfectly classified sample.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    if not n_positive or not n_negative:
        return 1.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _descend(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update ``weights`` in place to minimise log loss, using Adam with linear learning rate decay to 0."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_ROWS)
        hidden, logits = _forward(weights, inputs[batch])
        error = (_sigmoid(logits) - labels[batch]) / BATCH_ROWS
        hidden_error = np.outer(error, weights[2]) * (hidden > 0)
        gradients = (
            inputs[batch].T @ hidden_error + WEIGHT_DECAY * weights[0],
            hidden_error.sum(axis=0),
            hidden.T @ error + WEIGHT_DECAY * weights[2],
            error.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
