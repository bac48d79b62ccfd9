"""A linear-chain conditional random field with binary tags (Lafferty et al., 2001).

The score of a tag sequence is the sum of the emissions of tokens tagged 1, plus a transition weight
for each adjacent pair of 1s. With binary tags, the other three transitions only shift the emissions.
Sequences are concatenated into one array, with ``continues`` false at the start of each sequence.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_LOGIT = 60.0
MAX_ITERATIONS = 60
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-3


class Marginals(NamedTuple):
    """Per-token P(tag = 1), P(tag = 1 and previous tag = 1), and contribution to log Z."""

    single: np.ndarray
    pair: np.ndarray
    log_partition: np.ndarray


class Weights(NamedTuple):
    """CRF parameters: per-feature weights, emission bias and transition weight."""

    features: np.ndarray
    bias: float
    transition: float


def forward_backward(
    emissions: np.ndarray, transition: float, continues: np.ndarray
) -> Marginals:
    """Compute exact marginals. Messages are stored as odds of tag 1 to avoid underflow."""
    unary = np.exp(np.clip(emissions, -MAX_LOGIT, MAX_LOGIT))
    pairwise = np.where(
        continues, np.exp(np.clip(transition, -MAX_LOGIT, MAX_LOGIT)), 1.0
    )
    ones = np.ones(len(unary))
    forward = _solve_recurrence(unary * pairwise, unary, ones)
    backward = _solve_recurrence(
        (unary * np.roll(pairwise, -1))[::-1], unary[::-1], ones
    )[::-1]
    odds = forward * backward / unary
    prev_odds = pairwise * np.roll(forward, 1)
    probs = odds / (1 + odds)
    return Marginals(
        probs, continues * probs * prev_odds / (1 + prev_odds), np.log1p(forward)
    )


def fit_crf(
    features: np.ndarray,
    type_ids: np.ndarray,
    tags: np.ndarray,
    continues: np.ndarray,
    penalty: float,
) -> Weights:
    """Maximise the conditional log-likelihood of ``tags`` with an L2 ``penalty``.

    Row ``type_ids[i]`` of ``features`` holds the feature indices of token ``i``, so feature weights
    are summed once per word type rather than once per occurrence.
    """
    n_features = features.max(initial=-1) + 1
    n_pairs = np.count_nonzero(tags & np.roll(tags, 1) & continues)

    def sum_by_feature(token_values: np.ndarray) -> np.ndarray:
        type_sums = np.bincount(type_ids, token_values, len(features))
        return np.bincount(
            features.ravel(), np.repeat(type_sums, features.shape[1]), n_features
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = params[features].sum(axis=1)[type_ids] + params[-2]
        probs, pair_probs, log_partition = forward_backward(
            emissions, params[-1], continues
        )
        gold_score = (
            np.minimum(emissions[tags], MAX_LOGIT).sum()
            + min(params[-1], MAX_LOGIT) * n_pairs
        )
        residuals = probs - tags
        gradient = np.append(
            sum_by_feature(residuals), [residuals.sum(), pair_probs.sum() - n_pairs]
        )
        return (
            log_partition.sum() - gold_score + penalty * params @ params / 2,
            gradient + penalty * params,
        )

    base_rate = (tags.sum() + 0.01) / (len(tags) + 100)
    initial_params = np.append(
        np.zeros(n_features), [np.log(base_rate / (1 - base_rate)), 0]
    )
    hessian_diag = (
        np.append(sum_by_feature(tags + base_rate), [tags.sum(), n_pairs]) / 20
        + penalty
    )
    params = _minimise_lbfgs(objective, initial_params, 1 / hessian_diag)
    return Weights(params[:-2], float(params[-2]), float(params[-1]))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)`` with initial state 0.

    Two consecutive steps compose into one of the same form, so recursive halving needs only
    O(log n) vectorised operations. A per-token loop would be too slow on long texts.
    """
    if len(a) < 2:
        return b
    (a0, b0, c0), (a1, b1, c1) = (
        (a[s], b[s], c[s]) for s in (np.s_[:-1:2], np.s_[1::2])
    )
    scale = 1 / (c1 * b0 + 1)
    x = np.empty(len(a))
    x[0] = b[0]
    composed = (
        (a1 * a0 + b1 * c0) * scale,
        (a1 * b0 + b1) * scale,
        (c1 * a0 + c0) * scale,
    )
    x[1::2] = _solve_recurrence(*composed)
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search.

    ``preconditioner`` is an initial estimate of the diagonal of the inverse Hessian.
    """
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        step, alphas = gradient.copy(), []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        step *= preconditioner
        if history:
            param_delta, grad_delta = history[-1]
            step *= (
                param_delta @ grad_delta / (grad_delta @ (preconditioner * grad_delta))
            )
        else:
            step /= max(np.abs(step).max(), 1)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        if gradient @ step <= TOLERANCE * max(loss, 1):
            break
        while (trial := objective(params - step))[0] > loss - 1e-4 * gradient @ step:
            step /= 2
        history.append((-step, trial[1] - gradient))
        params, (loss, gradient) = params - step, trial
    return params
