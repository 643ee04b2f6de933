"""Computes a word's marginal probability over all segmentations into a fixed subword vocabulary."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from reelmatch.llm.arrays import (
    PackedSequences,
    lengths_to_parent_indices,
    strings_to_buffers,
)
from reelmatch.llm.chunks import chunk_slices

# Input bytes per lattice. A lattice uses about 200 bytes of memory per input byte.
LATTICE_BYTES = 2**17

# Unigram log probabilities are never this low; such scores are negated BPE merge ranks.
_LEAST_LOG_PROBABILITY = -100


class PieceTrie:
    """A byte trie that finds all occurrences of all pieces, vectorised over start positions."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        prefix_to_node = {b"": -1} | {
            prefix: node for node, prefix in enumerate(prefixes)
        }
        self._steps = pd.Index(
            [256 * prefix_to_node[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1, np.int32)
        self._piece_at[[prefix_to_node[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )
        self._are_neighbours = np.zeros((256, 256), bool)
        for first, second in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self._are_neighbours[first, second] = True

    def seams(self, content: np.ndarray) -> np.ndarray:
        """Return boundary offsets: both ends of `content`, and between byte pairs that occur in no piece."""
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~self._are_neighbours[content[:-1], content[1:]]
        return np.flatnonzero(is_boundary)

    def occurrences(self, content: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start offset, stop offset and piece id of every match in the byte array `content`."""
        starts = np.arange(len(content))
        nodes = np.full(len(content), -1)
        length = 0
        matches = []
        while len(starts):
            nodes = self._steps.get_indexer(256 * nodes + content[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            matches.append(
                (
                    starts[piece_ids >= 0],
                    starts[piece_ids >= 0] + length,
                    piece_ids[piece_ids >= 0],
                )
            )
            in_bounds = starts + length < len(content)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(map(np.concatenate, zip(*matches)))


class _Lattice:
    """Segmentation lattice. Each span between `boundaries` has a node per byte offset and an edge per piece match."""

    def __init__(
        self,
        content: np.ndarray,
        boundaries: np.ndarray,
        trie: PieceTrie,
        scores: np.ndarray,
    ):
        starts, stops, self.pieces = trie.occurrences(content)
        edge_spans = lengths_to_parent_indices(np.diff(boundaries))[starts]
        span_ids = np.arange(len(boundaries) - 1)
        self._sources, self._targets, self._weights = (
            starts + edge_spans,
            stops + edge_spans,
            scores[self.pieces],
        )
        self._sweep = PackedSequences(starts - boundaries[edge_spans])
        self._last_nodes = boundaries[1:] + span_ids

        self._forward = np.full(len(content) + len(span_ids), -np.inf)
        self._forward[boundaries[:-1] + span_ids] = 0
        for edges in self._sweep:
            targets = self._targets[edges]
            incoming_scores = self._forward[self._sources[edges]] + self._weights[edges]
            self._forward[targets] = np.logaddexp(
                self._forward[targets], incoming_scores
            )

    def log_probabilities(self) -> np.ndarray:
        return self._forward[self._last_nodes]

    def edge_counts(self, span_counts: np.ndarray) -> np.ndarray:
        """Compute expected edge counts in a backward pass, splitting each span's count by forward probability."""
        edge_flow = np.exp(
            self._forward[self._sources] + self._weights - self._forward[self._targets]
        )
        node_flow = np.zeros(len(self._forward))
        node_flow[self._last_nodes] = span_counts
        for edges in reversed(self._sweep):
            edge_flow[edges] *= node_flow[self._targets[edges]]
            np.add.at(node_flow, self._sources[edges], edge_flow[edges])
        return edge_flow


@dataclass(frozen=True)
class Subwords:
    """A vocabulary of pieces with their natural-log `scores`. Words are prefixed with a space when scored."""

    trie: PieceTrie
    scores: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> "Subwords":
        """Build a vocabulary by normalising `weights`, adding missing single bytes so any word can be segmented.

        Pieces that cross a word boundary are dropped.
        """
        valid_weights = {
            piece: weight for piece, weight in weights.items() if b" " not in piece[1:]
        }
        vocab = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
            | valid_weights
        )
        mass = np.array(list(vocab.values()), float)
        return cls(PieceTrie(list(vocab)), np.log(mass / mass.sum()))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Subwords":
        """Load the pieces and scores of a SentencePiece model.

        A BPE model only provides ranks, so its pieces are weighted by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        ]
        scores = np.array(model.get_score(ids))
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        mass = np.exp(scores) if scores.min() > _LEAST_LOG_PROBABILITY else 1 / ranks
        weights = defaultdict(float)
        for piece, weight in zip(model.id_to_piece(ids), mass):
            weights[piece.replace("▁", " ").encode()] += weight
        return cls.of(weights)

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all segmentations."""
        log_probs = np.zeros(len(words))
        for word_indices, lattice in self._lattices(words):
            np.add.at(log_probs, word_indices, lattice.log_probabilities())
        return log_probs

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given `words` and their occurrence `counts`."""
        totals = np.zeros(len(self.scores))
        for word_indices, lattice in self._lattices(words):
            totals += np.bincount(
                lattice.pieces, lattice.edge_counts(counts[word_indices]), len(totals)
            )
        return totals

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, _Lattice]]:
        """Split `words` into chunks of spans and yield (word index of each span, lattice) per chunk.

        No piece crosses a span boundary, so a word's probability is the product of its spans'
        probabilities. This lets text without whitespace be processed as many short spans in parallel.
        """
        content, offsets = strings_to_buffers(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        boundaries = self.trie.seams(content)
        for chunk in chunk_slices(np.diff(boundaries), LATTICE_BYTES):
            bounds = boundaries[chunk.start : chunk.stop + 1]
            word_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
            yield word_indices, _Lattice(
                content[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                self.trie,
                self.scores,
            )
