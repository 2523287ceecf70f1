"""Streaming Viterbi segmentation of characters into vocabulary pieces, using a short window."""

from collections.abc import Iterable, Mapping
from itertools import pairwise
from math import inf

UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 19

# Trie node key that stores the id of the piece ending at that node.
_PIECE_KEY = ""

# A partially matched piece: its trie node, a bitset of the boundaries on the best path to its
# start, and that path's state.
Hypothesis = tuple[dict, int, object]

# The active hypotheses, the backpointers (piece id, length) since the last commit, and the best
# path to the latest boundary with its state.
SearchState = tuple[list[Hypothesis], list[tuple[int, int]], int, object]


class Lattice:
    """Streaming Viterbi search. Subclasses select the best piece ending at each boundary."""

    start: SearchState

    def __init__(self, pieces: Mapping[str, tuple[int, float]]):
        self.root: dict = {}
        for text, (piece_id, _) in pieces.items():
            node = self.root
            for char in text:
                node = node.setdefault(char, {})
            node[_PIECE_KEY] = piece_id
        for char, node in self.root.items():
            node.setdefault(_PIECE_KEY, ~ord(char))

    def advance(
        self, search_state: SearchState, chars: Iterable[str]
    ) -> tuple[list[int], SearchState]:
        """Consume `chars` and return the newly committed piece ids and a new search state.

        A hypothesis stays active while some piece could still start at the end of its path, so the
        number of hypotheses is bounded by the maximum piece length. Once all of them share a
        boundary, further input cannot change the ids before it, so those are committed and dropped
        from the window. An out-of-vocabulary character is encoded as `~ord(char)`.
        """
        hypotheses, backpointers, path, state = search_state
        root = self.root
        select_best = self.best
        backpointers = backpointers.copy()
        committed = []
        for char in chars:
            shared_boundaries, next_hypotheses = path, []
            for node, prev_path, prev_state in hypotheses:
                if char in node:
                    next_hypotheses.append((node[char], prev_path, prev_state))
                    shared_boundaries &= prev_path
            next_hypotheses.append(
                (root.get(char) or {_PIECE_KEY: ~ord(char)}, path, state)
            )
            hypotheses = next_hypotheses
            piece_id, path, state = select_best(hypotheses)
            end = len(backpointers) + 1
            backpointers.append((piece_id, end + 1 - path.bit_length()))
            path |= 1 << end
            if shared_boundaries > 1:
                boundary = shared_boundaries.bit_length() - 1
                committed += _backtrack(backpointers, boundary)
                del backpointers[:boundary]
                path >>= boundary
                hypotheses = [
                    (node, prev_path >> boundary, prev_state)
                    for node, prev_path, prev_state in hypotheses
                ]
        return committed, (hypotheses, backpointers, path, state)

    def finish(self, search_state: SearchState) -> list[int]:
        """Return the remaining piece ids at the end of the input."""
        _, backpointers, _, _ = search_state
        return _backtrack(backpointers, len(backpointers))

    def best(self, hypotheses: list[Hypothesis]) -> tuple[int, int, object]:
        """Return the best piece ending at this boundary, the path before it and the state after it."""
        raise NotImplementedError


class UnigramLattice(Lattice):
    """Lattice for unigram models, where the best path maximizes the sum of log-probabilities."""

    start = ([], [], 1, 0.0)

    def __init__(self, pieces: Mapping[str, tuple[int, float]]):
        super().__init__(pieces)
        self.scores = dict(pieces.values())
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY

    def best(self, hypotheses: list[Hypothesis]) -> tuple[int, int, float]:
        candidates = (
            (
                node[_PIECE_KEY],
                path,
                score + self.scores.get(node[_PIECE_KEY], self.unknown),
            )
            for node, path, score in hypotheses
            if _PIECE_KEY in node
        )
        return max(candidates, key=lambda candidate: candidate[2])


class MergeLattice(Lattice):
    """Lattice for byte-pair encoding (BPE) models, whose scores rank merges and are not additive.

    A transition between two pieces is valid ("free") only if BPE on their concatenated text yields
    the same two pieces. Exactly one path has only valid transitions, and it is the BPE tokenization
    of the whole text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
    """

    start = ([], [], 1, None)

    def __init__(self, pieces: Mapping[str, tuple[int, float]]):
        super().__init__(pieces)
        self.texts = {piece_id: text for text, (piece_id, _) in pieces.items()}
        self.scores = {text: score for text, (_, score) in pieces.items()}
        self.free: dict[tuple[int | None, int], bool] = {}
        self.histories: dict[int, list[tuple[float, str, str]]] = {}

    def best(self, hypotheses: list[Hypothesis]) -> tuple[int, int, int]:
        for node, path, prev_id in hypotheses:
            if _PIECE_KEY in node:
                piece_id = node[_PIECE_KEY]
                if (is_valid := self.free.get((prev_id, piece_id))) is None:
                    if len(self.free) >= PAIR_CACHE_SIZE:
                        self.free.clear()
                    is_valid = self.free[prev_id, piece_id] = self._is_free(
                        prev_id, piece_id
                    )
                if is_valid:
                    return piece_id, path, piece_id
        raise AssertionError("merging ends in some piece")

    def _is_free(self, prev_id: int | None, piece_id: int) -> bool:
        """Replay both pieces' merges by rank and check that no cross-boundary merge takes priority."""
        right = self._history(piece_id)
        if prev_id is None or not right:
            return bool(right)
        left = self._history(prev_id)
        left_idx = 0
        right_idx = 0
        while True:
            (left_score, _, last_symbol), (right_score, first_symbol, _) = (
                left[left_idx],
                right[right_idx],
            )
            cross_score = self.scores.get(last_symbol + first_symbol, -inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE step on a piece's text.

        The list is empty if the merges do not produce the piece.
        """
        if piece_id not in self.histories:
            symbols = list(self.texts[piece_id] if piece_id >= 0 else chr(~piece_id))
            steps = []
            while True:
                scores = [
                    self.scores.get(left + right, -inf)
                    for left, right in pairwise(symbols)
                ]
                steps.append(
                    (best_score := max(scores, default=-inf), symbols[0], symbols[-1])
                )
                if best_score == -inf:
                    break
                idx = scores.index(best_score)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            self.histories[piece_id] = steps if len(symbols) == 1 else []
        return self.histories[piece_id]


def _backtrack(backpointers: list[tuple[int, int]], boundary: int) -> list[int]:
    """Return the piece ids before `boundary` by following backpointers to the window's start."""
    piece_ids = []
    while boundary:
        piece_id, length = backpointers[boundary - 1]
        piece_ids.append(piece_id)
        boundary -= length
    return piece_ids[::-1]
