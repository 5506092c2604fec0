"""Batched subword segmentation lattices with forward-backward computation in log space."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carestrata.llm.blocks import find_run_bounds, iter_slices
from carestrata.llm.tokens import utf8_bytes

# Initial and final log weight for the lattice of a complete word.
_LOG_PROB_ONE = np.zeros(1)


class PieceTrie:
    """An array-backed trie of distinct byte strings, for vectorized matching at many text offsets.

    A transition is a (node, byte) pair. A bitmap records which transitions exist, and a bit's rank indexes its target.
    """

    def __init__(self, pieces: Sequence[bytes]):
        children: dict[int, int] = {}
        piece_at = [-1]
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(piece_at))
                if node == len(piece_at):
                    piece_at.append(-1)
            piece_at[node] = piece_id
        transitions, targets = np.array(sorted(children.items())).T
        self.targets = targets.copy()
        self.step_bits = np.zeros(len(piece_at) << 2, np.uint64)
        np.bitwise_or.at(
            self.step_bits, transitions >> 6, 1 << (transitions & 63).astype(np.uint64)
        )
        self.steps_through = np.cumsum(np.bitwise_count(self.step_bits), dtype=np.int32)
        self.piece_at = np.array(piece_at)
        self.longest = max(map(len, pieces))

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every piece in ``data`` that ends at or before ``limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        results = [(starts[:0], starts[:0], starts[:0])]
        length = 0
        while len(starts):
            transitions = nodes << 8 | data[starts + length]
            shifted_bits = self.step_bits[transitions >> 6] >> (transitions & 63).view(
                np.uint64
            )
            active = np.flatnonzero((shifted_bits & 1).astype(bool))
            ranks = self.steps_through[transitions[active] >> 6] - np.bitwise_count(
                shifted_bits[active]
            )
            starts = starts[active]
            nodes = self.targets[ranks]
            length = length + 1
            piece_ids = self.piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            results.append(
                (starts[matched], np.full(len(matched), length), piece_ids[matched])
            )
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """A segmentation lattice with a node at each byte boundary of each word and an edge per matching piece.

    Words split into independent segments at boundaries that no piece spans, and segment probabilities multiply.
    Edges are grouped by start offset within their segment, so each recurrence step processes all segments at once
    and no two edges in a step end at the same node. The trie must contain every single-byte piece.

    A :class:`WindowedLattice` window is a single-word lattice whose paths may start anywhere in the first ``lead``
    bytes and end as soon as they reach the last ``trail`` bytes.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array, lead: int = 0, trail: int = 0):
        data, word_bounds = utf8_bytes(words)
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(word_bounds))
        edges = trie.matches(data, word_bounds[1:][byte_to_word])
        starts, lengths, piece_ids = (
            (array[edges[0] < len(data) - trail] for array in edges) if trail else edges
        )
        opened, closed = (
            np.bincount(offsets, minlength=len(data) + 1)
            for offsets in (starts + 1, starts + lengths)
        )
        is_boundary = np.cumsum(opened - closed) == 0
        is_boundary[1:-1][:lead] = is_boundary[1:-1][len(data) - trail - 1 :] = False
        bounds = np.flatnonzero(is_boundary)
        segment_ids = np.arange(len(bounds) - 1)
        edge_to_segment = np.repeat(segment_ids, np.diff(bounds))[starts]
        depths = starts - bounds[edge_to_segment]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )

        self._stretches = edge_to_segment[order]
        self._tails = starts[order] + self._stretches
        self._heads = self._tails + lengths[order]
        self._pieces = piece_ids[order]
        self._steps = find_run_bounds(depths[order])
        self._firsts = bounds[:-1] + segment_ids
        self._lasts = bounds[1:] + segment_ids
        self._n_nodes = len(data) + len(segment_ids)
        self._entries = slice(lead + 1)
        self._exits = slice(-trail - 1, None)
        self._word_of_stretch = byte_to_word[bounds[:-1]]
        self._n_words = len(words)

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log marginal probability over all segmentations."""
        alpha = self._forward(log_probs[self._pieces], _LOG_PROB_ONE)
        return np.bincount(self._word_of_stretch, alpha[self._lasts], self._n_words)

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting segmentations by their probability."""
        return self.uses_between(log_probs, word_counts, _LOG_PROB_ONE, _LOG_PROB_ONE)[
            0
        ]

    def carry_forward(
        self, log_probs: np.ndarray, entry_alpha: np.ndarray
    ) -> np.ndarray:
        """Return the forward log weights at the exit nodes, given ``entry_alpha`` at the entry nodes."""
        alpha = self._forward(log_probs[self._pieces], entry_alpha)
        return alpha[self._exits] + alpha[self._lasts[:-1]].sum()

    def uses_between(
        self,
        log_probs: np.ndarray,
        word_counts: np.ndarray,
        entry_alpha: np.ndarray,
        exit_beta: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return expected piece counts and the backward log weights at the entry nodes.

        ``entry_alpha`` holds the forward log weights at the entries and ``exit_beta`` the backward log weights at
        the exits. All three log weight arrays are defined only up to an additive constant.
        """
        weights = log_probs[self._pieces]
        alpha = self._forward(weights, entry_alpha - entry_alpha.max())
        beta = self._backward(weights, exit_beta - exit_beta.max())
        log_normalizers = alpha[self._lasts]
        log_normalizers[-1] = np.logaddexp.reduce(
            alpha[self._exits] + beta[self._exits]
        )
        posteriors = np.exp(
            alpha[self._tails]
            + weights
            + beta[self._heads]
            - log_normalizers[self._stretches]
        )
        counts = np.bincount(
            self._pieces,
            posteriors * word_counts[self._word_of_stretch][self._stretches],
            len(log_probs),
        )
        return counts, beta[self._entries]

    def _forward(self, weights: np.ndarray, entry_alpha: np.ndarray) -> np.ndarray:
        alpha = np.full(self._n_nodes, -np.inf)
        alpha[self._firsts] = 0
        alpha[self._entries] = entry_alpha
        for start, end in pairwise(self._steps):
            heads = self._heads[start:end]
            alpha[heads] = np.logaddexp(
                alpha[heads], alpha[self._tails[start:end]] + weights[start:end]
            )
        return alpha

    def _backward(self, weights: np.ndarray, exit_beta: np.ndarray) -> np.ndarray:
        beta = np.full(self._n_nodes, -np.inf)
        beta[self._lasts] = 0
        beta[self._exits] = exit_beta
        for end, start in pairwise(self._steps[::-1]):
            np.logaddexp.at(
                beta,
                self._tails[start:end],
                beta[self._heads[start:end]] + weights[start:end],
            )
        return beta


class WindowedLattice:
    """A single-word lattice that keeps only one window of about ``window_bytes`` in memory at a time.

    A lattice needs a few hundred bytes per input byte, too much for an encoded file or a book without spaces.
    Windows overlap by the maximum piece length and propagate log weights through the overlapping nodes, so every
    segmentation is counted.
    """

    def __init__(self, trie: PieceTrie, word: bytes, window_bytes: int):
        self._trie, self._word = trie, word
        self._starts = range(0, len(word), max(window_bytes, trie.longest))

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """See :meth:`Lattice.log_marginals`."""
        return self._carried(log_probs)[-1]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """See :meth:`Lattice.expected_uses`."""
        total_counts = np.zeros(len(log_probs))
        beta = _LOG_PROB_ONE
        for start, alpha in reversed(list(zip(self._starts, self._carried(log_probs)))):
            counts, beta = self._window(start).uses_between(
                log_probs, word_counts, alpha, beta
            )
            total_counts += counts
        return total_counts

    def _carried(self, log_probs: np.ndarray) -> list[np.ndarray]:
        """Return the forward log weights at each window's entry nodes, followed by the word's log marginal."""
        alphas = [_LOG_PROB_ONE]
        for start in self._starts:
            alphas.append(self._window(start).carry_forward(log_probs, alphas[-1]))
        return alphas

    def _window(self, start: int) -> Lattice:
        stride = self._starts.step
        overlap = self._trie.longest
        chunk = self._word[start : start + stride + overlap]
        lead = min(overlap, len(chunk)) if start else 0
        return Lattice(
            self._trie, pa.array([chunk]), lead, trail=max(len(chunk) - stride, 0)
        )


def iter_lattices(
    trie: PieceTrie, words: pa.Array, lattice_bytes: int
) -> Iterator[tuple[slice, Lattice | WindowedLattice]]:
    """Yield consecutive slices of ``words`` with lattices that cover at most twice ``lattice_bytes`` at a time."""
    is_long = pc.binary_length(words).to_numpy() > lattice_bytes
    for start, end in iter_slices(words, lattice_bytes):
        # A word that exceeds the slice size is always last in its slice.
        short_end = end - int(is_long[end - 1])
        if start < short_end:
            yield slice(start, short_end), Lattice(trie, words[start:short_end])
        if short_end < end:
            yield slice(short_end, end), WindowedLattice(
                trie, words[short_end].as_buffer().to_pybytes(), lattice_bytes
            )
