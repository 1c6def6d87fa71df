"""Non-negative positive-unlabelled (PU) learning (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).

Unlabelled rows are a mixture with a known fraction of positives, the class *prior*. The negative risk is
therefore the loss on the unlabelled rows minus the prior-weighted loss on the positives, with both
treated as negative. A flexible model can push this estimate below zero by overfitting the positives.
The non-negative estimator clips it at zero, and training then takes a gradient ascent step on that term.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Soft cap on margins in the loss, so a few high-confidence positives cannot dominate the negative risk.
_CONFIDENT_MARGIN = 5.0


class SparseRows(NamedTuple):
    """The non-zero entries of a feature matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def compute_risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return per-margin gradients of the non-negative logistic risk, or of the negated negative risk when clipped."""
    unlabelled_weight = ~is_positive / np.count_nonzero(~is_positive)
    positive_weight = prior * is_positive / np.count_nonzero(is_positive)
    negative_weight = unlabelled_weight - positive_weight
    capped_margins = _CONFIDENT_MARGIN - np.logaddexp(0, _CONFIDENT_MARGIN - margins)
    cap_gradients = sigmoid(_CONFIDENT_MARGIN - margins)
    if (negative_weight * np.logaddexp(0, capped_margins)).sum() < 0:
        return -negative_weight * sigmoid(capped_margins) * cap_gradients
    return (
        unlabelled_weight * sigmoid(capped_margins) - positive_weight
    ) * cap_gradients


def fit_linear(
    features: SparseRows,
    n_features: int,
    is_positive: np.ndarray,
    prior: float,
    shrinkage: float,
    n_steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using projected Adam with an L1 penalty of ``shrinkage``."""
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1):
        margins = (
            np.bincount(
                features.row,
                features.value * parameters[features.column],
                len(is_positive),
            )
            + parameters[-1]
        )
        margin_gradients = compute_risk_gradients(margins, is_positive, prior)
        weight_gradients = (
            np.bincount(
                features.column,
                features.value * margin_gradients[features.row],
                n_features,
            )
            + shrinkage
        )
        gradient = np.append(weight_gradients, margin_gradients.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = 0.2 * (1 - step / n_steps)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
