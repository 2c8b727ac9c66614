"""Segment text into SentencePiece pieces using suffix array matching.

Each piece is looked up once in the text's suffix array, which yields all its occurrences as a contiguous range.
The occurrences form lattice edges between text positions. Relaxing the edges in position order gives each
position a backpointer: the last edge on the best path to it.

For a unigram model, the best path has the highest score. BPE scores are merge ranks and cannot be meaningfully
summed. For BPE, the best path is the unique one where running BPE on each adjacent pair in isolation reproduces
that pair (Berglund and van der Merwe, 2023), so the result exactly matches standard BPE merging.
"""

from collections import defaultdict
from collections.abc import Iterable
from math import inf

import numpy as np

from tierwatch.llm.piece_model import PieceType, PieceModel
from tierwatch.llm.ragged import concat_ranges

# Sentinel ids for an out-of-vocabulary character and the start of a span. Also used as negative list indices.
UNKNOWN = -1
_START = -2
# Reserved symbols for the end of a span and for a character not in any piece. Alphabet symbols start after these.
_BREAK, _FOREIGN = 1, 2
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 500_000


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` symbols. ``symbols`` must be positive.

    Each pass packs as many ranks from the previous pass as fit into a 63-bit key, then sorts by that key.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_len = 1
    while True:
        bits_per_rank = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_len))
        keys = np.zeros(len(ranks), np.int64)
        padded = np.pad(ranks, (0, ranks_per_key * prefix_len))
        for i in range(ranks_per_key):
            keys = (
                keys << bits_per_rank
                | padded[i * prefix_len : i * prefix_len + len(ranks)]
            )
        order = np.argsort(keys)
        prefix_len = prefix_len * ranks_per_key
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0)


class Lattice:
    """Segments text using the vocabulary of a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._model = model
        ids = model.ids_of(PieceType.NORMAL)
        self._scores = {
            model.pieces[piece_id]: model.scores[piece_id] for piece_id in ids
        }
        self._alphabet = np.array(
            sorted({ord(char) for piece in self._scores for char in piece})
        )
        symbol_table = {
            code_point: _FOREIGN + 1 + i
            for i, code_point in enumerate(self._alphabet.tolist())
        }
        encoded = sorted(
            (model.pieces[piece_id].translate(symbol_table), piece_id)
            for piece_id in ids
        )
        self._depth = max(len(piece) for piece, _ in encoded)
        self._ids = np.array([piece_id for _, piece_id in encoded])
        self._lengths = np.array([len(piece) for piece, _ in encoded])
        # Suffixes starting with a piece sort in the range [piece, piece with its last symbol incremented).
        self._bounds = np.array(
            [(piece, piece[:-1] + chr(ord(piece[-1]) + 1)) for piece, _ in encoded]
        ).T.copy()
        self._stable_pairs: dict[int, bool] = {}

    def segment(
        self, code_points: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and start offsets for the spans of ``code_points`` delimited by ``ends``.

        Out-of-vocabulary characters get the id ``UNKNOWN``.
        """
        indices = np.searchsorted(self._alphabet, code_points).clip(
            max=len(self._alphabet) - 1
        )
        symbols = np.insert(
            np.where(
                self._alphabet[indices] == code_points, indices + _FOREIGN + 1, _FOREIGN
            ),
            ends,
            _BREAK,
        )
        breaks = ends + np.arange(len(ends))
        backpointers = np.full(len(symbols) + 1, UNKNOWN)
        backpointers[0] = backpointers[breaks + 1] = _START
        relax = self._relax_merges if self._model.is_bpe else self._relax_scores
        backpointers = relax(
            zip(*(column.tolist() for column in self._edges(symbols))),
            backpointers.tolist(),
        )
        lengths = [*map(len, self._model.pieces), 1, 1]
        path = []
        pos = len(symbols)
        while pos:
            path.append(pos)
            pos -= lengths[backpointers[pos]]
        path = np.array([0, *reversed(path)])
        ids = np.array(backpointers)[path[1:]]
        starts = path[:-1][ids != _START]
        return ids[ids != _START], starts - np.searchsorted(breaks, starts)

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece occurrence, sorted by end and then by descending length."""
        suffix_array = build_suffix_array(symbols, self._depth)
        padded = np.pad(symbols, (0, self._depth)).astype("<u4")
        suffixes = np.ndarray(len(symbols), f"<U{self._depth}", padded, strides=(4,))[
            suffix_array
        ]
        low, high = np.searchsorted(suffixes, self._bounds)
        starts = suffix_array[concat_ranges(low, high - low)]
        ends = starts + np.repeat(self._lengths, high - low)
        ids = np.repeat(self._ids, high - low)
        edge_order = np.argsort(ends * (self._depth + 1) - (ends - starts))
        return starts[edge_order], ends[edge_order], ids[edge_order]

    def _relax_merges(
        self, edges: Iterable[tuple[int, int, int]], backpointers: list[int]
    ) -> list[int]:
        """For each position, select the unique incoming edge that forms a stable BPE pair with the previous piece."""
        pair_cache = self._stable_pairs
        resolved_end = 0
        vocab_size = len(self._model.pieces)
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()
        for start, end, piece_id in edges:
            if end != resolved_end:
                pair_key = backpointers[start] * vocab_size + piece_id
                if (is_stable := pair_cache.get(pair_key)) is None:
                    is_stable = pair_cache[pair_key] = self._survive_merging(
                        backpointers[start], piece_id
                    )
                if is_stable:
                    backpointers[end], resolved_end = piece_id, end
        return backpointers

    def _survive_merging(self, *ids: int) -> bool:
        """Check whether BPE merging (highest score first, then leftmost) rebuilds these pieces from characters."""
        expected = [self._model.pieces[piece_id] for piece_id in ids if piece_id >= 0]
        parts = list("".join(expected))
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -inf:
                break
            merge_index = scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts == expected

    def _relax_scores(
        self, edges: Iterable[tuple[int, int, int]], backpointers: list[int]
    ) -> list[int]:
        """Run the Viterbi forward pass, penalizing unknown characters and preferring the longer piece on ties."""
        incoming_edges = defaultdict(dict)
        for start, end, piece_id in edges:
            incoming_edges[end][start] = piece_id
        scores = [*self._model.scores, min(self._scores.values()) - _UNKNOWN_PENALTY]
        best_scores = [0.0] * len(backpointers)
        for end in (
            pos for pos, piece_id in enumerate(backpointers) if piece_id != _START
        ):
            incoming_edges[end].setdefault(end - 1, UNKNOWN)
            candidates = (
                (best_scores[start] + scores[piece_id], piece_id)
                for start, piece_id in incoming_edges.pop(end).items()
            )
            best_scores[end], backpointers[end] = max(
                candidates, key=lambda candidate: candidate[0]
            )
        return backpointers
