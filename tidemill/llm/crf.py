"""A linear-chain conditional random field with two labels, bad (0) and good (1), vectorized across chains.

Chains are concatenated into one feature matrix, with their offsets in `bounds`. The emission score at each
position depends on its own features and on those of the previous and next positions.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tidemill.llm.arrays import run_bounds, segment_ids

_PREVIOUS, _OWN, _NEXT = range(3)
_MAX_ITERATIONS = 120
_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF: `weights[feature, side]` scores the good label and `transitions[a, b]` scores label `b` after `a`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        l2_penalty: float,
    ) -> ChainCrf:
        """Maximize the conditional log-likelihood minus `l2_penalty` times half the squared parameter norm."""

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[4:].reshape(-1, 3), parameters[:4].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(parameters).loss(features, labels, bounds)
            return (
                loss + l2_penalty / 2 * parameters @ parameters,
                gradient + l2_penalty * parameters,
            )

        return build_model(_minimize(objective, np.zeros(4 + 3 * features.shape[1])))

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability of the good label at each position, given its entire chain."""
        alpha, beta, log_partition = self._forward_backward(
            self.emissions(features, bounds), bounds
        )
        return np.exp(alpha[:, 1] + beta[:, 1] - log_partition)

    def emissions(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the emission scores of both labels at each position, excluding transitions."""
        context_scores = features @ self.weights
        non_initial = np.flatnonzero(_chain_offsets(bounds))
        scores = np.zeros((len(features), 2))
        scores[:, 1] = context_scores[:, _OWN]
        scores[non_initial, 1] += context_scores[non_initial - 1, _PREVIOUS]
        scores[non_initial - 1, 1] += context_scores[non_initial, _NEXT]
        return scores

    def loss(
        self, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its flattened gradient (transitions first, then weights)."""
        emissions = self.emissions(features, bounds)
        timesteps = _chain_offsets(bounds)
        alpha, beta, log_partition = self._forward_backward(emissions, bounds)
        non_initial = np.flatnonzero(timesteps)
        observed_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        ).reshape(2, 2)
        suffix_scores = (emissions + beta - log_partition[:, None])[non_initial]
        expected_counts = np.exp(
            alpha[non_initial - 1, :, None]
            + self.transitions
            + suffix_scores[:, None, :]
        ).sum(axis=0)

        residuals = np.zeros((len(features), 3))
        residuals[:, _OWN] = np.exp(alpha[:, 1] + beta[:, 1] - log_partition) - labels
        residuals[non_initial - 1, _PREVIOUS] = residuals[non_initial, _OWN]
        residuals[non_initial, _NEXT] = residuals[non_initial - 1, _OWN]
        loss = (
            log_partition[timesteps == 0].sum()
            - emissions[:, 1] @ labels
            - (observed_counts * self.transitions).sum()
        )
        return loss, np.concatenate(
            [expected_counts - observed_counts, features.T @ residuals], axis=None
        )

    def _forward_backward(
        self, emissions: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute each position's forward and backward log scores and chain log partition, batched by timestep."""
        timesteps = _chain_offsets(bounds)
        order = np.argsort(timesteps, kind="stable")
        positions_by_step = np.split(order, run_bounds(timesteps[order])[1:-1])[1:]
        alpha = emissions.copy()
        beta = np.zeros_like(emissions)
        for positions in positions_by_step:
            prev_alpha = alpha[positions - 1]
            alpha[positions] += np.logaddexp(
                prev_alpha[:, :1] + self.transitions[0],
                prev_alpha[:, 1:] + self.transitions[1],
            )
        for positions in reversed(positions_by_step):
            suffix_scores = emissions[positions] + beta[positions]
            beta[positions - 1] = np.logaddexp(
                suffix_scores[:, :1] + self.transitions[:, 0],
                suffix_scores[:, 1:] + self.transitions[:, 1],
            )
        return alpha, beta, np.logaddexp(*(alpha + beta).T)


def _chain_offsets(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based offset of each position within its chain."""
    return np.arange(bounds[-1]) - bounds[segment_ids(bounds)]


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns (value, gradient)."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(gradient) < 1e-3:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        if trial[0] >= value:
            break
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history`, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
