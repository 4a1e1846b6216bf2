"""A max-pooling classifier trained by positive-unlabelled (PU) learning, with no known negatives.

Unlabelled examples are a mixture with a positive fraction of ``prior``. The loss on negatives is
therefore estimated as the loss on unlabelled examples minus ``prior`` times the same loss on
positives. Overfitting the positives drives this estimate below zero, so it is clamped at zero, as
in Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.optimization import minimize_with_adam, sigmoid


class Examples(NamedTuple):
    """Sparse (``row``, ``feature``) pairs, with each row's positive and unlabelled sample counts."""

    row: np.ndarray
    feature: np.ndarray
    positive: np.ndarray
    unlabelled: np.ndarray


def risk_gradient(margins: np.ndarray, examples: Examples, prior: float) -> np.ndarray:
    """Return the gradient of the non-negative sigmoid-loss risk with respect to the margins."""
    positive_weights = prior * examples.positive / examples.positive.sum()
    negative_weights = (
        examples.unlabelled / examples.unlabelled.sum() - positive_weights
    )
    positive_probs = sigmoid(margins)
    sigmoid_grad = positive_probs * (1 - positive_probs)
    if negative_weights @ positive_probs < 0:
        return -negative_weights * sigmoid_grad
    return (negative_weights - positive_weights) * sigmoid_grad


def max_pool_margins(
    row_idx: np.ndarray, feature_idx: np.ndarray, weights: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return each row's maximum feature weight, using the last weight as a lower bound."""
    margins = np.full(n_rows, weights[-1])
    np.maximum.at(margins, row_idx, weights[feature_idx])
    return margins


def fit_classifier(
    examples: Examples,
    prior: float,
    initial_weights: np.ndarray,
    l2_penalty: float = 0.005,
    steps: int = 200,
) -> np.ndarray:
    """Fit the weights for ``max_pool_margins`` by minimising the non-negative risk.

    Weights are regularised towards ``initial_weights``: each unit of squared distance costs as
    much as ``l2_penalty`` false negatives.
    """
    l2_coef = l2_penalty * prior / examples.positive.sum()
    row_idx = examples.row
    feature_idx = examples.feature
    n_rows = len(examples.positive)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        margins = max_pool_margins(row_idx, feature_idx, weights, n_rows)
        margin_grad = risk_gradient(margins, examples, prior)
        is_max = weights[feature_idx] == margins[row_idx]
        weight_grad = np.bincount(
            feature_idx[is_max], margin_grad[row_idx[is_max]], len(weights) - 1
        )
        weight_grad = np.append(weight_grad, margin_grad[margins == weights[-1]].sum())
        return weight_grad + 2 * l2_coef * (weights - initial_weights)

    return minimize_with_adam(compute_gradient, initial_weights, steps, rate=0.1)
