"""Lattices that represent every segmentation of a word into pieces of a subword vocabulary.

See Kudo, "Subword Regularization" (2018). All probabilities are in natural log space.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from locusflow.llm.batches import sizes_to_offsets, positions_within_segments

# End-of-word sentinel. It is outside the byte range, so it never occurs in a piece.
_STOP = 256


class Trie:
    """A byte trie of vocabulary pieces that supports vectorised matching at many positions."""

    def __init__(self, pieces: Sequence[bytes]):
        edges, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node * (_STOP + 1) + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._piece_at = np.full(len(edges) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Return the start offsets, end offsets and piece IDs of all matches in ``symbols``."""
        starts = ends = np.arange(len(symbols))
        nodes = np.zeros_like(starts)
        results = [(starts[:0],) * 3]
        while len(starts):
            nodes = self._edges.get_indexer(nodes * (_STOP + 1) + symbols[ends]) + 1
            has_edge = nodes > 0
            starts = starts[has_edge]
            ends = ends[has_edge] + 1
            nodes = nodes[has_edge]
            piece_ids = self._piece_at[nodes]
            is_terminal = piece_ids >= 0
            results.append(
                (starts[is_terminal], ends[is_terminal], piece_ids[is_terminal])
            )
        return [np.concatenate(column) for column in zip(*results)]


class Lattice:
    """Segmentation lattices for a batch of words. Each word is prefixed with a space.

    A position that no piece spans is a boundary in every segmentation, so a word's probability is
    the product over the *chunks* between such boundaries. All chunks are processed in one
    vectorised pass. Even for a long word, such as encoded data or a script without spaces, the
    number of steps is therefore bounded by the byte length of its longest chunk.
    """

    def __init__(self, trie: Trie, words: Sequence[bytes]):
        stop_positions = (
            sizes_to_offsets(np.fromiter(map(len, words), np.int64) + 2)[1:] - 1
        )
        padded_words = b"".join(b" %b " % word for word in words)
        symbols = np.frombuffer(padded_words, np.uint8).astype(np.int16)
        symbols[stop_positions] = _STOP
        starts, ends, piece_ids = trie.matches(symbols)

        n_opened, n_closed = (
            np.bincount(positions, minlength=len(symbols))
            for positions in (starts + 1, ends)
        )
        is_boundary = np.cumsum(n_opened - n_closed) == 0
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(symbols[boundaries] != _STOP)
        chunk_starts = boundaries[start_indices]
        self._words = np.searchsorted(stop_positions, chunk_starts)
        # Each chunk has one node before each byte, plus its own final node.
        self._sizes = boundaries[start_indices + 1] - chunk_starts + 1
        offsets = sizes_to_offsets(self._sizes)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1

        # Arcs starting at the same offset within their chunks are independent, so they share a step.
        chunk_ids = (np.cumsum(is_boundary & (symbols != _STOP)) - 1)[starts]
        depth = starts - chunk_starts[chunk_ids]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        self._starts = (self._firsts[chunk_ids] + depth)[order]
        self._ends = self._starts + (ends - starts)[order]
        self._pieces = piece_ids[order]
        self._steps = [
            slice(*span)
            for span in pairwise(sizes_to_offsets(np.bincount(depth)).tolist())
        ]

    def _sweep(self, weights: np.ndarray, forward: bool) -> np.ndarray:
        """Run the forward or backward pass and return the log-sum-exp over paths for each node.

        Forward paths run from the chunk's start to the node, backward paths from there to its end.
        """
        sources, targets = (
            (self._starts, self._ends) if forward else (self._ends, self._starts)
        )
        log_sums = np.full(self._sizes.sum(), -np.inf)
        log_sums[self._firsts if forward else self._lasts] = 0
        for step in self._steps if forward else reversed(self._steps):
            np.logaddexp.at(
                log_sums, targets[step], log_sums[sources[step]] + weights[step]
            )
        return log_sums

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        log_alpha = self._sweep(log_probabilities[self._pieces], forward=True)
        return np.bincount(self._words, log_alpha[self._lasts]).astype(
            float, copy=False
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting the words by ``word_counts``."""
        weights = log_probabilities[self._pieces]
        log_alpha = self._sweep(weights, forward=True)
        log_beta = self._sweep(weights, forward=False)
        log_alpha += np.repeat(
            np.log(word_counts)[self._words] - log_alpha[self._lasts], self._sizes
        )
        arc_counts = np.exp(log_alpha[self._starts] + weights + log_beta[self._ends])
        return np.bincount(self._pieces, arc_counts, len(log_probabilities))
