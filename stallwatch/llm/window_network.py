"""A small neural network that predicts a masked token from its left and right context."""

from itertools import pairwise
from math import ceil, prod

import numpy as np

from stallwatch.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

CONTEXT_SIZE = 2
EMBEDDING_DIM = 16
HIDDEN_DIM = 32
BRANCHING_FACTOR = 64
VOCAB_SIZE = BRANCHING_FACTOR * BRANCHING_FACTOR
PAD_ID = VOCAB_SIZE - 1
BATCH_SIZE = 2048
MIN_STEPS = 256

# Chunk sizes that keep the working set in the CPU cache.
_UPDATE_CHUNK_SIZE = 1 << 15
_MATMUL_BLOCK_ROWS = 256

_WEIGHT_SHAPES = (
    (VOCAB_SIZE, EMBEDDING_DIM),
    (2 * CONTEXT_SIZE * EMBEDDING_DIM, HIDDEN_DIM),
    (HIDDEN_DIM, BRANCHING_FACTOR),
    (BRANCHING_FACTOR, HIDDEN_DIM, BRANCHING_FACTOR),
)
_CONTEXT_INDICES = np.delete(np.arange(2 * CONTEXT_SIZE + 1), CONTEXT_SIZE)
_EMBEDDING_PAIR_INDICES = np.arange(VOCAB_SIZE * EMBEDDING_DIM // 2).reshape(
    VOCAB_SIZE, -1
)


class WindowNetwork:
    """Context embeddings, one tanh hidden layer, and an exact two-level hierarchical softmax.

    The first level predicts one of `BRANCHING_FACTOR` token classes, the second a token within that
    class. Hidden unit 0 is constant, so its outgoing weights act as the biases. All layers are views
    of the flat `weights` array.
    """

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        layers = np.split(
            weights, lengths_to_offsets([prod(shape) for shape in _WEIGHT_SHAPES])[1:-1]
        )
        self.embeddings, self.hidden, self.classes, self.members = map(
            np.reshape, layers, _WEIGHT_SHAPES
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "WindowNetwork":
        """Create an untrained network that predicts the unigram distribution regardless of context."""
        network = cls(np.zeros(sum(map(prod, _WEIGHT_SHAPES)), np.float32))
        rng = np.random.default_rng(0)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.hidden[:] = rng.normal(
            0, len(network.hidden) ** -0.5, network.hidden.shape
        )
        counts = counts.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR) + 0.01
        network.classes[0] = np.log(counts.sum(axis=1) / counts.sum())
        network.members[:, 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(self, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return log P(token | context) for every token in a batch of texts."""
        contexts = _build_context_windows(offsets, ids).take(_CONTEXT_INDICES, axis=1)
        order = np.argsort(ids, kind="stable")
        log_probs = np.empty(len(ids))
        for start in range(0, len(ids), BATCH_SIZE):
            batch = order[start : start + BATCH_SIZE]
            *_, exp_logits, normalizers = self._forward(
                contexts.take(batch, axis=0), ids[batch]
            )
            log_probs[batch] = np.log(
                exp_logits.take(_target_indices(ids[batch])) / normalizers.astype(float)
            ).sum(0)
        return log_probs

    def train(
        self, offsets: np.ndarray, ids: np.ndarray, learning_rate: float, seed: int
    ) -> None:
        """Run one epoch of Adagrad over all tokens, in random order."""
        windows = _build_context_windows(offsets, ids)
        order = np.random.default_rng(seed).permutation(len(ids))
        batch_size = min(BATCH_SIZE, max(ceil(len(ids) / MIN_STEPS), 32))
        gradient = WindowNetwork(np.zeros_like(self.weights))
        accumulator = np.ones_like(self.weights)
        split_points = range(_UPDATE_CHUNK_SIZE, len(accumulator), _UPDATE_CHUNK_SIZE)
        chunks = list(
            zip(
                *(
                    np.split(a, split_points)
                    for a in (self.weights, gradient.weights, accumulator)
                )
            )
        )
        for start in range(0, len(ids), batch_size):
            batch = windows.take(order[start : start + batch_size], axis=0)
            batch = batch.take(
                np.argsort(batch[:, CONTEXT_SIZE], kind="stable"), axis=0
            )
            self.differentiate(
                batch.take(_CONTEXT_INDICES, axis=1), batch[:, CONTEXT_SIZE], gradient
            )
            for weights, grad, sum_squares in chunks:
                sum_squares += (step := np.square(grad))
                np.divide(grad, np.sqrt(sum_squares, out=step), out=step)
                step *= learning_rate
                weights -= step

    def differentiate(
        self, contexts: np.ndarray, targets: np.ndarray, out: "WindowNetwork"
    ):
        """Write the gradient of the summed negative log-likelihood to `out`; `targets` must be sorted."""
        inputs, hidden, class_slices, grad_logits, normalizers = self._forward(
            contexts, targets
        )
        grad_logits *= (1 / normalizers)[..., None]
        grad_logits.ravel()[_target_indices(targets)] -= 1
        out.embeddings[:] = 0
        if len(class_slices) < BRANCHING_FACTOR:
            out.members[
                sorted(
                    set(range(BRANCHING_FACTOR)) - {entry[0] for entry in class_slices}
                )
            ] = 0
        out.classes[:] = _sum_outer_products(hidden, grad_logits[0])
        grad_chunks = []
        for class_id, member_weights, class_hidden, class_grad in class_slices:
            class_hidden.T.dot(class_grad, out.members[class_id])
            grad_chunks.append(class_grad.dot(member_weights.T))
        grad_hidden = np.concatenate(grad_chunks)
        grad_hidden += _blocked_matmul(grad_logits[0], self.classes.T)
        grad_hidden *= 1 - hidden * hidden
        out.hidden[:] = _sum_outer_products(inputs, grad_hidden)
        # View float pairs as complex numbers so the scatter-add handles two values at a time.
        grad_pairs = (
            _blocked_matmul(grad_hidden, self.hidden.T).view(np.complex64).ravel()
        )
        pair_indices = _EMBEDDING_PAIR_INDICES.take(contexts, axis=0)
        np.add.at(
            out.embeddings.view(np.complex64).ravel(), pair_indices.ravel(), grad_pairs
        )

    def _forward(self, contexts: np.ndarray, targets: np.ndarray) -> tuple:
        """Return inputs, activations, per-class slices, and both levels' exp(logits) and normalizers."""
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        hidden = _blocked_matmul(inputs, self.hidden)
        np.tanh(hidden, out=hidden)
        hidden[:, 0] = 1
        scores = np.empty((2, len(targets), BRANCHING_FACTOR), np.float32)
        np.matmul(
            _split_into_blocks(hidden), self.classes, out=_split_into_blocks(scores[0])
        )
        class_offsets = np.searchsorted(
            targets, np.arange(0, VOCAB_SIZE + 1, BRANCHING_FACTOR)
        ).tolist()
        class_slices = [
            (class_id, self.members[class_id], hidden[start:end], scores[1, start:end])
            for class_id, (start, end) in enumerate(pairwise(class_offsets))
            if start < end
        ]
        for _, member_weights, class_hidden, member_scores in class_slices:
            class_hidden.dot(member_weights, member_scores)
        np.exp(scores.clip(-80, 80, out=scores), out=scores)
        return (
            inputs,
            hidden,
            class_slices,
            scores,
            scores @ np.ones(BRANCHING_FACTOR, np.float32),
        )


def _split_into_blocks(rows: np.ndarray) -> np.ndarray:
    block_size = len(rows) if len(rows) % _MATMUL_BLOCK_ROWS else _MATMUL_BLOCK_ROWS
    return rows.reshape(-1, block_size, rows.shape[1])


def _blocked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_split_into_blocks(rows) @ np.ascontiguousarray(matrix)).reshape(
        len(rows), -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_split_into_blocks(left).mT @ _split_into_blocks(right)).sum(axis=0)


def _build_context_windows(offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a window centered on each token, padded with `PAD_ID` at text boundaries."""
    starts = np.arange(len(ids)) + CONTEXT_SIZE * lengths_to_parent_indices(
        np.diff(offsets)
    )
    padded = np.full(len(ids) + CONTEXT_SIZE * len(offsets), PAD_ID, np.uint16)
    padded[starts + CONTEXT_SIZE] = ids
    return np.stack(
        [padded[shift:][starts] for shift in range(2 * CONTEXT_SIZE + 1)], axis=1
    )


def _target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the indices of each target's class and within-class entry in the flattened scores."""
    indices = np.arange(
        0, 2 * len(targets) * BRANCHING_FACTOR, BRANCHING_FACTOR
    ).reshape(2, -1)
    class_ids = targets // BRANCHING_FACTOR
    indices[0] += class_ids
    indices[1] += targets - class_ids * BRANCHING_FACTOR
    return indices
