"""A linear-chain conditional random field over batches of variable-length token sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from epitide.llm.batches import packed_batch_sizes, sizes_to_offsets, concat_ranges

# A token's label depends on the features of the tokens at these relative positions.
WINDOW = (-2, -1, 0, 1, 2)

_FORBIDDEN_SCORE = -1e4
_SEQUENCES_PER_BATCH = 1024


class Sequences(NamedTuple):
    """A flat token array delimited by `offsets`. Each token is a row index into `features`."""

    tokens: np.ndarray
    offsets: np.ndarray
    features: np.ndarray

    def pick(self, indices: np.ndarray) -> "Sequences":
        """Select the sequences at `indices`, keeping only the feature rows they use."""
        starts = self.offsets[indices]
        ends = self.offsets[indices + 1]
        used_rows, tokens = np.unique(
            self.tokens[concat_ranges(starts, ends)], return_inverse=True
        )
        return Sequences(
            tokens, sizes_to_offsets(ends - starts), self.features[used_rows]
        )

    def neighbours(self) -> Iterator[np.ndarray]:
        """Yield the tokens at each `WINDOW` offset, using `len(features)` as the padding index."""
        lengths = np.diff(self.offsets)
        positions = np.arange(len(self.tokens))
        starts = np.repeat(self.offsets[:-1], lengths)
        ends = np.repeat(self.offsets[1:], lengths)
        for shift in WINDOW:
            in_bounds = (positions + shift >= starts) & (positions + shift < ends)
            yield np.where(in_bounds, np.roll(self.tokens, -shift), len(self.features))

    def steps(self) -> Iterator[list[np.ndarray]]:
        """Yield the token positions at each time step for each batch, longest sequences first."""
        lengths = np.diff(self.offsets)
        order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        for batch_start in range(0, len(order), _SEQUENCES_PER_BATCH):
            batch = order[batch_start : batch_start + _SEQUENCES_PER_BATCH]
            starts = self.offsets[batch]
            yield [
                starts[:count] + step
                for step, count in enumerate(packed_batch_sizes(lengths[batch]))
            ]


class Weights(NamedTuple):
    """CRF weights: `state[window position, feature, label]` and `transition[from label, to label]`.

    Transitions from label 0 also serve as the start transitions.
    """

    state: np.ndarray
    transition: np.ndarray


def emissions(weights: Weights, sequences: Sequences) -> np.ndarray:
    """Compute the emission score of each label for each token."""
    scores = np.zeros(
        (len(sequences.tokens), len(weights.transition)), weights.state.dtype
    )
    for state, tokens in zip(weights.state, sequences.neighbours()):
        scores += np.pad(state[sequences.features].sum(axis=1), ((0, 1), (0, 0))).take(
            tokens, 0
        )
    return scores


def viterbi(weights: Weights, sequences: Sequences) -> np.ndarray:
    """Return the highest-scoring label path of each sequence, breaking ties by lowest label."""
    trellis = emissions(weights, sequences)
    labels = np.zeros(len(trellis), np.int64)
    outgoing = weights.transition[:, :, None]
    incoming = np.ascontiguousarray(weights.transition.T)
    for steps in sequences.steps():
        best_incoming = outgoing[0]
        for positions in steps:
            scores = np.add(
                trellis[positions].T, best_incoming[:, : len(positions)], order="C"
            )
            scores -= scores.max(axis=0)
            trellis[positions] = scores.T
            best_incoming = (scores[:, None, :] + outgoing).max(axis=0)
        next_labels = labels[:0]
        for positions in reversed(steps):
            scores = trellis[positions]
            scores[: len(next_labels)] += incoming[next_labels]
            labels[positions] = next_labels = scores.argmax(axis=1)
    return labels


def gradient(weights: Weights, sequences: Sequences, labels: np.ndarray) -> Weights:
    """Compute the negative log-likelihood gradient: expected minus observed feature counts."""
    scores = emissions(weights, sequences)
    exp_emission = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transition = np.exp(weights.transition)
    forward = np.zeros_like(exp_emission)
    backward = np.ones_like(exp_emission)
    scale = np.ones(len(exp_emission))
    transition_grad = np.zeros_like(exp_transition)
    for steps in sequences.steps():
        for step, positions in enumerate(steps):
            unscaled = (
                forward[positions - 1] @ exp_transition if step else exp_transition[0]
            ) * exp_emission[positions]
            scale[positions] = unscaled.sum(axis=1)
            forward[positions] = unscaled / scale[positions, None]
        for positions in reversed(steps[1:]):
            message = (
                exp_emission[positions] * backward[positions] / scale[positions, None]
            )
            backward[positions - 1] = message @ exp_transition.T
            transition_grad += forward[positions - 1].T @ message * exp_transition
            np.subtract.at(
                transition_grad, (labels[positions - 1], labels[positions]), 1
            )
        transition_grad[0] += (forward[steps[0]] * backward[steps[0]]).sum(axis=0)
        np.subtract.at(transition_grad[0], labels[steps[0]], 1)
    emission_grad = forward * backward
    emission_grad[np.arange(len(labels)), labels] -= 1
    state_grad = np.zeros_like(weights.state)
    for grad, tokens in zip(state_grad, sequences.neighbours()):
        row_grad = np.zeros((len(sequences.features) + 1, len(exp_transition)))
        np.add.at(row_grad, tokens, emission_grad)
        np.add.at(grad, sequences.features, row_grad[:-1, None])
    return Weights(state_grad, transition_grad)


def fit(
    sequences: Sequences,
    labels: np.ndarray,
    allowed: np.ndarray,
    feature_count: int,
    num_steps: int = 300,
    l2_penalty: float = 0.01,
) -> Weights:
    """Maximise the L2-regularised likelihood with AdaGrad, using only `allowed` transitions."""
    state = np.zeros((len(WINDOW), feature_count, len(allowed)))
    weights = Weights(state, np.where(allowed, 0.0, _FORBIDDEN_SCORE))
    accumulators = [np.ones_like(param) for param in weights]
    rng = np.random.default_rng(0)
    for _ in range(num_steps if len(labels) else 0):
        batch = rng.integers(len(sequences.offsets) - 1, size=48)
        batch_labels = labels[
            concat_ranges(sequences.offsets[batch], sequences.offsets[batch + 1])
        ]
        state_grad, transition_grad = gradient(
            weights, sequences.pick(batch), batch_labels
        )
        grads = state_grad + l2_penalty * state, transition_grad * allowed
        for param, grad, accumulator in zip(weights, grads, accumulators):
            accumulator += grad**2
            param -= 0.4 * grad / np.sqrt(accumulator)
    return Weights(*(param.astype(np.float32) for param in weights))
