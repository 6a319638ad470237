"""A linear-chain conditional random field (CRF) for inside/outside span tagging.

The score of a tag sequence is the sum of the feature weights of its inside tokens, plus `coupling`
for each adjacent pair of inside tokens. With two tags, this single parameter can represent any
transition matrix.
"""

from dataclasses import dataclass

import numpy as np

from marketflow.llm.fitting import minimize

FEATURE_BITS = 22

_MAX_SCORE = 40


@dataclass(frozen=True)
class Crf:
    """Sparse weights for the hashed features seen in training; unseen features have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def weight_table(self) -> np.ndarray:
        """Return a dense weight array indexed by feature hash."""
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table


def forward_backward(
    scores: np.ndarray, coupling: float, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run forward-backward on concatenated sequences whose first tokens are marked by `is_start`.

    Returns three per-token arrays: the marginal probability of the inside tag, the joint probability
    that the token and its predecessor are both inside, and the token's contribution to its
    sequence's log partition function.
    """
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition_factor = np.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE))
    forward = odds * _forward_messages(odds, transition_factor, is_start)
    backward_messages = _forward_messages(
        odds[::-1], transition_factor, np.roll(is_start, -1)[::-1]
    )[::-1]
    prev_forward = np.roll(forward, 1) * ~is_start
    backward = odds * backward_messages
    pair_odds = prev_forward * backward * transition_factor
    inside_odds = forward * backward_messages
    return (
        inside_odds / (1 + inside_odds),
        pair_odds / (1 + prev_forward + backward + pair_odds),
        np.log1p(forward),
    )


def _forward_messages(
    odds: np.ndarray, transition_factor: float, is_start: np.ndarray
) -> np.ndarray:
    """Compute the factor by which earlier tokens in a sequence scale each token's inside odds.

    The recurrence is vectorized over all tokens, then reapplied to those whose predecessor changed.
    This converges quickly to the sequential result because influence decays with distance.
    """
    has_predecessor = np.append(~is_start, False)
    messages = np.ones(len(odds))
    stale = np.flatnonzero(has_predecessor)
    while len(stale):
        belief = odds[stale - 1] * messages[stale - 1]
        updated = (1 + transition_factor * belief) / (1 + belief)
        successors = stale[np.abs(updated - messages[stale]) > 1e-9 * updated] + 1
        messages[stale] = updated
        stale = successors[has_predecessor[successors]]
    return messages


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_start: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.05,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of the tagged sequences.

    `features` has one row per feature template and one column per token. `sample_weights` is
    constant within a sequence and gives the number of sequences it represents. If no token is
    tagged as inside, the returned model predicts no spans.
    """
    if not tags.any():
        return Crf(np.empty(0, np.int32), np.empty(0, np.float32), -_MAX_SCORE, 0.0)
    unique_features, feature_indices = np.unique(features, return_inverse=True)
    feature_indices = feature_indices.reshape(features.shape)
    pair_tags = tags & np.roll(tags, 1) & ~is_start

    def sum_by_parameter(
        token_values: np.ndarray, pair_values: np.ndarray
    ) -> np.ndarray:
        feature_sums = sum(
            np.bincount(row, token_values, len(unique_features))
            for row in feature_indices
        )
        return np.append(feature_sums, [token_values.sum(), pair_values.sum()])

    # Diagonal preconditioning: scale down frequent features so they do not dominate the updates.
    scales = 1 / np.sqrt(
        1 + sum_by_parameter(sample_weights * (tags + 1e-3), sample_weights * pair_tags)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scales
        scores = weights[feature_indices].sum(axis=0) + weights[-2]
        inside_probs, pair_probs, log_partition = forward_backward(
            scores, weights[-1], is_start
        )
        gold_scores = tags * scores.clip(max=_MAX_SCORE) + pair_tags * min(
            weights[-1], _MAX_SCORE
        )
        loss = sample_weights @ (log_partition - gold_scores)
        gradient = sum_by_parameter(
            sample_weights * (inside_probs - tags),
            sample_weights * (pair_probs - pair_tags),
        )
        return (
            loss + l2_penalty / 2 * (weights @ weights),
            (gradient + l2_penalty * weights) * scales,
        )

    initial_params = np.zeros(len(scales))
    initial_params[-2] = (
        np.log((sample_weights @ tags + 0.01) / (sample_weights @ ~tags + 100))
        / scales[-2]
    )
    weights = minimize(objective, initial_params) * scales
    return Crf(
        unique_features,
        weights[:-2].astype(np.float32),
        float(weights[-2]),
        float(weights[-1]),
    )
