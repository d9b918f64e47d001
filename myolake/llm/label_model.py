"""Weak supervision: fit a label model to noisy votes, then a classifier, with no manual labels.

Both steps use counts of distinct ternary (-1, 0 or 1) feature vectors, which Spark aggregates over
the whole corpus. The number of vectors is bounded by the features, not by the corpus size.
"""

import numpy as np

# Prior probabilities that a labeler votes negative, abstains or votes positive (columns), given a
# negative or positive candidate (rows). This also prevents label switching.
_PRIOR_VOTE_PROBS = np.array([[0.35, 0.62, 0.03], [0.02, 0.48, 0.5]])

# The prior's weight is a fixed pseudo-count plus a fraction of the observed candidates.
_PRIOR_PSEUDO_COUNT = 20
_PRIOR_FRACTION = 0.1

_MAX_ITERATIONS = 200
_L2_PENALTY = 0.1


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the Dawid-Skene (1979) model with expectation-maximization.

    Returns vote probabilities by labeler and class, and the probability that each row is positive.
    """
    one_hot_votes = _one_hot(votes)
    prior_weight = _PRIOR_PSEUDO_COUNT + _PRIOR_FRACTION * counts.sum()
    class_priors = np.full(2, 0.5)
    reliabilities = np.tile(_PRIOR_VOTE_PROBS, (votes.shape[1], 1, 1))
    for _ in range(_MAX_ITERATIONS):
        joint = class_priors * np.einsum(
            "rlv,lcv->rlc", one_hot_votes, reliabilities
        ).prod(axis=1)
        posteriors = joint / joint.sum(axis=1, keepdims=True)
        class_priors = (counts @ posteriors + prior_weight / 2) / (
            counts.sum() + prior_weight
        )
        vote_counts = (
            np.einsum("r,rc,rlv->lcv", counts, posteriors, one_hot_votes)
            + prior_weight * _PRIOR_VOTE_PROBS
        )
        prev_reliabilities = reliabilities
        reliabilities = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        if np.allclose(prev_reliabilities, reliabilities, rtol=0, atol=1e-7):
            break
    return reliabilities, posteriors[:, 1]


def fit_classifier(
    ternary_features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft labels using damped Newton steps.

    Returns one weight per feature and value. A row is positive if the weights of its values sum
    to more than zero. Rows are weighted by log frequency so common patterns do not dominate
    rare ones.
    """
    features = _one_hot(ternary_features).reshape(len(ternary_features), -1)
    sample_weights = np.log2(1 + counts)
    weights = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (sample_weights * (soft_labels - probs)) - ridge @ weights
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-7:
            break
    return weights.reshape(-1, 3)


def _one_hot(ternary_values: np.ndarray) -> np.ndarray:
    return np.eye(3)[ternary_values + 1]
