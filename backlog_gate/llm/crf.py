"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

With two labels, each forward or backward message is a scalar: the log-odds of label 1.
"""

from dataclasses import dataclass

import numpy as np

from backlog_gate.llm.batches import sizes_to_offsets, time_major_order
from backlog_gate.llm.fitting import minimize, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with labels 0 and 1.

    ``weights`` map features to label 1's emission score; ``transitions[i, j]`` scores j after i.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, given concatenated sequences and their sizes."""
        emissions = features @ self.weights
        forward, backward = self._messages(emissions, sizes)
        return sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, sizes: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights first, then transitions)."""
        emissions = features @ self.weights
        forward, backward = self._messages(emissions, sizes)
        final = sizes_to_offsets(sizes[sizes > 0])[1:] - 1
        non_final = np.delete(np.arange(len(emissions)), final)
        observed = np.bincount(
            2 * labels[non_final] + labels[non_final + 1], minlength=4
        )
        transitions = self.transitions.ravel()

        alpha = forward[non_final]
        beta = backward[non_final + 1]
        log_partition = np.logaddexp(transitions[0], alpha + transitions[2]).sum()
        log_partition += np.logaddexp(0, forward[final]).sum()
        scores = (
            np.stack([np.zeros(len(non_final)), beta, alpha, alpha + beta])
            + transitions[:, None]
        )
        scores = np.exp(scores - scores.max(axis=0))
        expected = (scores / scores.sum(axis=0)).sum(axis=1)

        errors = sigmoid(forward + backward - emissions) - labels
        gradient = np.concatenate([errors @ features, expected - observed])
        return log_partition - emissions @ labels - transitions @ observed, gradient

    def _messages(
        self, emissions: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute forward and backward messages. Both include the position's emission score."""
        backward = _pass_messages(emissions[::-1], sizes[::-1], self.transitions.T)[
            ::-1
        ]
        return _pass_messages(emissions, sizes, self.transitions), backward


def fit_crf(
    features: np.ndarray, labels: np.ndarray, sizes: np.ndarray, l2: float
) -> ChainCrf:
    """Maximize the L2-regularized conditional likelihood. Empty input gives all-zero parameters."""

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(params).loss(features, labels, sizes)
        return loss + l2 / 2 * (params @ params), gradient + l2 * params

    return build_model(minimize(objective, features.shape[1] + 4))


def _pass_messages(
    emissions: np.ndarray, sizes: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    (score_00, score_01), (score_10, score_11) = transitions
    order, step_offsets = time_major_order(sizes)
    log_odds = emissions[order]
    for prev_start, start, stop in zip(
        step_offsets, step_offsets[1:], step_offsets[2:]
    ):
        prev_log_odds = log_odds[prev_start : prev_start + stop - start]
        log_odds[start:stop] += np.logaddexp(score_01, prev_log_odds + score_11)
        log_odds[start:stop] -= np.logaddexp(score_00, prev_log_odds + score_10)
    messages = np.empty_like(log_odds)
    messages[order] = log_odds
    return messages
