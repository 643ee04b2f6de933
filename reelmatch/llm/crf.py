"""A linear-chain conditional random field with two labels: 0 for bad and 1 for good."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reelmatch.llm.arrays import lengths_to_parent_indices, concat_ranges

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SequenceBatch:
    """Concatenated sequences of feature vectors, where sequence `i` has `lengths[i]` items."""

    def __init__(self, features: np.ndarray, lengths: np.ndarray):
        self.features = features
        self.owners = lengths_to_parent_indices(lengths)
        self.positions = concat_ranges(0, lengths)
        self.reversed_positions = concat_ranges(0, lengths[::-1])
        self.firsts = np.flatnonzero(self.positions == 0)
        self.followers = np.flatnonzero(self.positions)


@dataclass(frozen=True)
class ChainModel:
    """A CRF in which an item's label depends on its own features and both neighbours' features and labels.

    `parameters` holds four transition scores, a bias, and a weight for each feature of the previous,
    current and next item.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls, batch: SequenceBatch, labels: np.ndarray, penalty: float = 1.0
    ) -> "ChainModel":
        """Fit a model to the items' `labels` by maximum likelihood with an L2 `penalty`."""
        n_params = 5 + 3 * batch.features.shape[1]
        return cls(
            minimise(
                lambda parameters: cls(parameters).loss(batch, labels),
                n_params,
                penalty,
            )
        )

    @property
    def transitions(self) -> np.ndarray:
        """The transition scores, indexed by previous label (row) and next label (column)."""
        return self.parameters[:4].reshape(2, 2)

    def emissions(self, batch: SequenceBatch) -> np.ndarray:
        """Return each item's emission scores for both labels. The score of label 0 is fixed at zero."""
        as_previous, as_current, as_next = (
            self.parameters[5:].reshape(3, -1) @ batch.features.T
        )
        scores = self.parameters[4] + as_current
        scores[batch.followers] += as_previous[batch.followers - 1]
        scores[batch.followers - 1] += as_next[batch.followers]
        return np.column_stack([np.zeros(len(scores)), scores])

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        forward, backward, log_z = self._forward_backward(batch, self.emissions(batch))
        return np.exp(forward[:, 1] + backward[:, 1] - log_z)

    def loss(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of `labels` and its gradient."""
        emissions = self.emissions(batch)
        forward, backward, log_z = self._forward_backward(batch, emissions)
        prev_idx = batch.followers - 1
        next_idx = batch.followers
        suffix_scores = (emissions + backward - log_z[:, None])[next_idx]
        expected_counts = np.exp(
            forward[prev_idx, :, None] + self.transitions + suffix_scores[:, None]
        ).sum(axis=0)
        observed_counts = np.bincount(
            2 * labels[prev_idx] + labels[next_idx], minlength=4
        )
        error = np.exp(forward[:, 1] + backward[:, 1] - log_z) - labels

        errors = np.zeros((3, len(error)))
        errors[0, prev_idx], errors[1], errors[2, next_idx] = (
            error[next_idx],
            error,
            error[prev_idx],
        )
        gradient = [
            expected_counts.ravel() - observed_counts,
            [error.sum()],
            (errors @ batch.features).ravel(),
        ]
        score = emissions[:, 1] @ labels + observed_counts @ self.transitions.ravel()
        return log_z[batch.firsts].sum() - score, np.concatenate(gradient)

    def _forward_backward(
        self, batch: SequenceBatch, emissions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each item's forward and backward log-space messages and its sequence's log partition function."""

        def compute_messages(
            unary_scores: np.ndarray, transitions: np.ndarray, positions: np.ndarray
        ) -> np.ndarray:
            return _forward_log_sums(
                unary_scores.T + transitions[:, :, None] * (positions > 0), positions
            ).T

        forward = compute_messages(emissions, self.transitions, batch.positions)
        backward = (
            compute_messages(
                emissions[::-1], self.transitions.T, batch.reversed_positions
            )[::-1]
            - emissions
        )
        return forward, backward, np.logaddexp(*(forward + backward).T)


def _forward_log_sums(potentials: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each label and item, compute the log-sum-exp over all label paths that end there.

    `potentials[a, b, i]` scores label `b` for item `i` after label `a`, and must not depend on `a` for
    the first item of a sequence. This is a prefix scan: combining adjacent pairs halves every
    sequence, so the work is linear and even very long sequences need few array operations.
    """
    sums = potentials[0].copy()
    odd = np.flatnonzero(positions & 1)
    if len(odd):
        left = potentials.take(odd - 1, axis=2)
        right = potentials.take(odd, axis=2)
        pairs = np.logaddexp(left[:, :1] + right[0], left[:, 1:] + right[1])
        sums[:, odd] = _forward_log_sums(pairs, positions[odd] >> 1)
        even = np.flatnonzero((positions > 0) & (positions & 1 == 0))
        sums[:, even] = np.logaddexp(
            *(sums.take(even - 1, axis=1)[:, None] + potentials.take(even, axis=2))
        )
    return sums


def minimise(
    objective: Objective, n_params: int, penalty: float, max_iter: int = 80
) -> np.ndarray:
    """Return the point that minimises a convex `objective` plus an L2 `penalty`, using L-BFGS from the origin."""

    def penalised_objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = objective(point)
        return value + penalty / 2 * point @ point, gradient + penalty * point

    point, history = np.zeros(n_params), deque(maxlen=20)
    value, gradient = penalised_objective(point)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= 1e-5 * max(value, 1):
            break
        while (trial := penalised_objective(point + step))[
            0
        ] > value + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply `gradient` by the inverse Hessian estimated from past steps and gradient deltas (two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
