"""Multiple-instance logistic regression, fitted to bag labels with noisy-OR pooling.

An instance with logit ``z`` adds the *hazard* ``log(1 + exp(z))`` to its bag, and a bag with total
hazard ``h`` is positive with probability ``1 - exp(-h)``.
"""

from dataclasses import dataclass

import numpy as np

from phraseloom.llm.training import sigmoid

# A weak Gaussian prior on the bias keeps it finite when the features explain every bag.
PRIOR_BIAS, PRIOR_PRECISION = -9.0, 0.1
TOLERANCE = 1e-4
STEPS_PER_TEST = 25


@dataclass(frozen=True)
class Bags:
    """Bags of instances with sparse binary features. Instances with no active feature are stored only as counts."""

    blank: np.ndarray
    bag_of_instance: np.ndarray
    instance_of_hit: np.ndarray
    feature_of_hit: np.ndarray

    @classmethod
    def from_hits(
        cls,
        bag_sizes: np.ndarray,
        bag_ids: np.ndarray,
        instance_ids: np.ndarray,
        feature_ids: np.ndarray,
    ) -> "Bags":
        """Build bags from their sizes and the (bag, instance within bag, feature) indices of each active feature."""
        instance_keys, instance_of_hit = np.unique(
            bag_ids.astype(np.int64) << 32 | instance_ids, return_inverse=True
        )
        bag_of_instance = instance_keys >> 32
        blank_counts = bag_sizes - np.bincount(
            bag_of_instance, minlength=len(bag_sizes)
        )
        return cls(blank_counts, bag_of_instance, instance_of_hit, feature_ids)


def fit_noisy_or(
    bags: Bags, is_positive: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and a bias by penalised maximum likelihood.

    ``penalties`` holds the L1 penalty of each feature, in log-likelihood per unit of weight.
    Gradient magnitudes differ widely between rare and frequent features, so the fit uses resilient propagation
    (Rprop): each parameter follows the sign of its gradient with an adaptive step size until the loss converges.
    """
    parameters = np.append(np.zeros(len(penalties)), PRIOR_BIAS / 2)
    step_sizes = np.full_like(parameters, 0.1)
    prev_signs = np.zeros_like(parameters)
    best_loss = np.inf
    while True:
        for _ in range(STEPS_PER_TEST):
            loss, gradient = _loss_and_gradient(
                parameters, bags, is_positive, penalties
            )
            sign_product = np.sign(gradient) * prev_signs
            step_sizes = np.clip(
                step_sizes
                * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
                1e-6,
                0.5,
            )
            prev_signs = np.where(sign_product < 0, 0.0, np.sign(gradient))
            parameters -= step_sizes * prev_signs
            parameters[:-1] = np.maximum(parameters[:-1], 0)
        if not loss < best_loss - TOLERANCE * (1 + loss):
            return parameters[:-1], float(parameters[-1])
        best_loss = loss


def _loss_and_gradient(
    parameters: np.ndarray, bags: Bags, is_positive: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    weights, bias = parameters[:-1], parameters[-1]
    logits = bias + np.bincount(
        bags.instance_of_hit, weights[bags.feature_of_hit], len(bags.bag_of_instance)
    )
    hazards = np.bincount(
        bags.bag_of_instance, np.logaddexp(0, logits), len(bags.blank)
    )
    hazards = np.maximum(hazards + bags.blank * np.logaddexp(0, bias), 1e-12)
    positive_probs = -np.expm1(-hazards)
    loss = np.where(is_positive, -np.log(positive_probs), hazards).sum()
    loss += penalties @ weights + PRIOR_PRECISION * (bias - PRIOR_BIAS) ** 2 / 2

    grad_hazards = np.where(is_positive, 1 - 1 / positive_probs, 1)
    grad_logits = grad_hazards[bags.bag_of_instance] * sigmoid(logits)
    grad_weights = (
        np.bincount(
            bags.feature_of_hit, grad_logits[bags.instance_of_hit], len(weights)
        )
        + penalties
    )
    grad_bias = (
        grad_logits.sum()
        + grad_hazards @ bags.blank * sigmoid(bias)
        + PRIOR_PRECISION * (bias - PRIOR_BIAS)
    )
    return loss, np.append(grad_weights, grad_bias)
