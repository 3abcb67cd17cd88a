"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

With two tags, each forward-backward message is a scalar, the odds of tag 1, and each step applies the map
``x -> (a x + b) / (c x + 1)``. These maps are closed under composition, so a full pass is a prefix scan with
a few array operations per recursion level, regardless of sequence length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_LOGIT = 30.0


@dataclass(frozen=True)
class TokenSequences:
    """Token sequences with sparse features in coordinate format: token ``holders[i]`` has feature ``features[i]``."""

    opens_sequence: np.ndarray
    holders: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``weights`` holds the feature weights for tag 1, then the bias, then the 1 -> 1 transition weight.

    With two tags, that single transition weight is as expressive as a full transition matrix.
    """

    weights: np.ndarray

    def marginals(self, tokens: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability that each token has tag 1, and the probability that both it and its predecessor do."""
        is_start = tokens.opens_sequence
        logits = (
            np.bincount(tokens.holders, self.weights[tokens.features], len(is_start))
            + self.weights[-2]
        )
        emission = np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT))
        transition = np.where(is_start, 1.0, np.exp(self.weights[-1]))
        forward = _scan(emission * transition, emission, np.ones(len(is_start)))
        # backward[i] is the message to token i - 1, so shift by one to align it with the forward messages.
        backward = _scan(
            (emission * transition)[::-1],
            np.ones(len(is_start)),
            emission[::-1],
            start=1.0,
        )[::-1]
        odds = forward * np.append(backward[1:], 1.0)
        unary_probs = odds / (1 + odds)
        prev_odds = transition * np.roll(forward, 1)
        return unary_probs, np.where(
            is_start, 0.0, unary_probs * prev_odds / (1 + prev_odds)
        )

    @classmethod
    def fit(
        cls,
        tokens: TokenSequences,
        tags: np.ndarray,
        sample_weights: np.ndarray,
        n_features: int,
        penalty: float,
        steps: int = 120,
    ) -> ChainCrf:
        """Maximize the L2-regularized log-likelihood of the tags using resilient propagation (Rprop).

        ``sample_weights`` gives the number of similar tokens that each token represents.
        """
        pair_tags = tags & np.roll(tags, 1) & ~tokens.opens_sequence
        weights = np.zeros(n_features + 2)
        step_sizes = np.full(n_features + 2, 0.1)
        signs = np.zeros(n_features + 2)
        for _ in range(steps):
            unary_probs, pair_probs = cls(weights).marginals(tokens)
            residuals = sample_weights * (tags - unary_probs)
            feature_gradient = np.bincount(
                tokens.features, residuals[tokens.holders], n_features
            )
            gradient = (
                np.append(
                    feature_gradient,
                    [
                        residuals.sum(),
                        (sample_weights * (pair_tags - pair_probs)).sum(),
                    ],
                )
                - penalty * weights
            )
            sign_flipped = np.sign(gradient) * signs < 0
            step_sizes = np.clip(
                step_sizes
                * np.where(sign_flipped, 0.5, np.where(signs == 0, 1.0, 1.2)),
                1e-6,
                1.0,
            )
            signs = np.where(sign_flipped, 0.0, np.sign(gradient))
            weights = weights + signs * step_sizes
        return cls(weights)


def _scan(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, start: float = 0.0
) -> np.ndarray:
    """Evaluate the recurrence ``x[i] = (a[i] x[i-1] + b[i]) / (c[i] x[i-1] + 1)`` by composing adjacent steps."""
    if len(a) <= 1:
        return (a * start + b) / (c * start + 1)
    (a1, b1, c1), (a2, b2, c2) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
        a[1::2],
        b[1::2],
        c[1::2],
    )
    scale = 1 / (c2 * b1 + 1)
    values = np.empty(len(a) + 1)
    values[0] = start
    values[2::2] = _scan(
        (a2 * a1 + b2 * c1) * scale,
        (a2 * b1 + b2) * scale,
        (c2 * a1 + c1) * scale,
        start,
    )
    values[1::2] = (a[::2] * values[:-1:2] + b[::2]) / (c[::2] * values[:-1:2] + 1)
    return values[1:]
