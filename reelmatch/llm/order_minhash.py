"""Executor-side routines for `near_dedup`: sketch texts, then prefilter and verify candidate pairs.

Sketches use Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance",
2019). Texts are compared as sequences of lower-cased words.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from reelmatch.llm.alignment import banded_distances
from reelmatch.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
    splitmix64,
)
from reelmatch.llm.chunks import struct_array
from reelmatch.llm.words import Words, span_hashes

# Parity bitmap sizes are powers of two, with at least this many bits per word and `MIN_PARITY_BITS` in total.
PARITY_BITS_PER_WORD = 4
MIN_PARITY_BITS = 256

# Largest shingle size that still guarantees substantial overlap between near duplicates at the default similarity.
COUNTED_SHINGLE_WORDS = 3

MAX_RANKS_PER_BATCH = 2**18

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateRule:
    """Defines two texts as near duplicates if their edit similarity is at least `min_similarity`.

    Edit similarity is 1 - (word-level edit distance / word count of the longer text). Only the
    alignment confirms a match; every prefilter before it is a bound derived from this threshold.

    Candidates are generated from shingles of `shingle_words` words, labelled with their occurrence
    index so that repeats are distinct. A shorter text forms a single shingle. Each of the `bands`
    hashes the `picks` lowest-ranked shingles under a random permutation, in their original text
    order. With the defaults, a duplicate with randomly placed edits shares a band with probability
    0.92 at similarity 0.8, 0.995 at 0.85 and 0.99999 at 0.9. Recall is much higher for contiguous
    edits; editing exactly every fifth word changes every shingle, so such a duplicate is never found.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    picks: int = 2
    bands: int = 64

    @property
    def edit_share(self) -> float:
        """Maximum edit distance between near duplicates, as a fraction of the longer text's word count."""
        return 1 - self.min_similarity + _ROUNDING_TOLERANCE

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute a `digest` of each text's words, along with its LSH `bands`."""
        words = Words(pc.utf8_lower(texts))
        shingles, counts = _hash_shingles(words, self.shingle_words)
        seeds = splitmix64(np.arange(self.bands))
        masks = (seeds >> 32).astype(np.uint32)[:, None]
        multipliers = (seeds | 1).astype(np.uint32)[:, None]
        shingles32 = shingles.astype(np.uint32)
        selected = np.empty((len(texts), self.picks, self.bands), np.int64)
        for text_picks, (start, stop) in zip(
            selected, pairwise(lengths_to_offsets(counts).tolist())
        ):
            step = MAX_RANKS_PER_BATCH // (stop - start) + 1
            for band_slice in (
                slice(offset, offset + step) for offset in range(0, self.bands, step)
            ):
                ranks = shingles32[start:stop] ^ masks[band_slice]
                ranks *= multipliers[band_slice]
                for pick in text_picks:
                    min_indices = ranks.argmin(axis=1)
                    pick[band_slice], ranks[np.arange(len(ranks)), min_indices] = (
                        start + min_indices,
                        2**32 - 1,
                    )
        bands = seeds
        for pick in np.sort(selected, axis=1).swapaxes(0, 1):
            bands = splitmix64(bands + shingles[pick])
        digests = [
            xxhash.xxh3_128_digest(words.hashes[start:stop])
            for start, stop in pairwise(words.offsets)
        ]
        band_lists = list_array(
            bands.view(np.int64).ravel(), np.full(len(texts), self.bands)
        )
        return struct_array(digest=pa.array(digests, pa.binary()), bands=band_lists)


class PairwiseComparator:
    """Preprocesses texts for repeated pairwise comparison. Pairs are specified by text index.

    Stores each text's word count in `sizes`, and a parity bitmap with one bit flipped per word occurrence.
    """

    def __init__(self, texts: pa.Array, rule: NearDuplicateRule):
        words = Words(pc.utf8_lower(texts))
        self.sizes = words.counts
        self._rule = rule
        self._sequences = np.split(words.ids, words.offsets[1:-1])
        n_bits = 2 ** np.ceil(
            np.log2(np.maximum(PARITY_BITS_PER_WORD * self.sizes, MIN_PARITY_BITS))
        ).astype(np.int64)
        hashes = _label_occurrences(words.hashes, words.owners).view(np.int64)
        bit_indices = lengths_to_offsets(n_bits)[words.owners] + (
            hashes & (n_bits - 1)[words.owners]
        )
        self._widths = n_bits // 64
        self._starts = lengths_to_offsets(n_bits // 64)
        self._parities = np.zeros(self._starts[-1], np.uint64)
        np.bitwise_xor.at(
            self._parities.view(np.int64), bit_indices >> 6, 1 << (bit_indices & 63)
        )

    def similarity_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the edit similarity of each pair.

        Shared words cancel when the parity bitmaps are XORed, so each differing bit comes from a word
        occurrence found in only one text. The wider bitmap is XOR-folded to the width of the narrower.
        """
        hamming = np.empty(len(left), np.int64)
        width_keys = self._widths[left] << 32 | self._widths[right]
        for width_key in np.unique(width_keys):
            pairs = np.flatnonzero(width_keys == width_key)
            width = min(divmod(width_key, 2**32))
            diff_bits = self._folded(left[pairs], width) ^ self._folded(
                right[pairs], width
            )
            hamming[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        len_diff = np.abs(self.sizes[left] - self.sizes[right])
        return 1 - (np.maximum(hamming, len_diff) + len_diff) / np.maximum(
            self.sizes[left] + self.sizes[right] + len_diff, 1
        )

    def are_near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's edit distance is within the rule's threshold."""
        if not len(left):
            return np.empty(0, bool)
        limits = (
            self._rule.edit_share * np.maximum(self.sizes[left], self.sizes[right])
        ).astype(np.int64)
        return (
            banded_distances(
                *(
                    [self._sequences[i] for i in side.tolist()]
                    for side in (left, right)
                ),
                limits
            )
            >= 0
        )

    def _folded(self, texts: np.ndarray, width: int) -> np.ndarray:
        bitmaps = sliding_window_view(self._parities, self._widths[texts[0]])[
            self._starts[texts]
        ]
        return (
            bitmaps
            if bitmaps.shape[1] == width
            else np.bitwise_xor.reduce(bitmaps.reshape(len(texts), -1, width), 1)
        )


def counted_shingles(texts: pa.Array) -> pa.Array:
    """Hash each text's shingles of `COUNTED_SHINGLE_WORDS` words, giving repeats distinct hashes."""
    shingles, counts = _hash_shingles(
        Words(pc.utf8_lower(texts)), COUNTED_SHINGLE_WORDS
    )
    return list_array(shingles.view(np.int64), counts)


def _hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all occurrence-labelled shingles, and the shingle count per text."""
    counts = np.maximum(words.counts - size + 1, 1)
    text_ids = lengths_to_parent_indices(counts)
    hashes = span_hashes(
        words.hashes,
        concat_ranges(words.offsets[:-1], counts),
        np.minimum(words.counts, size)[text_ids],
    )
    return _label_occurrences(hashes, text_ids), counts


def _label_occurrences(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Mix each hash with its zero-based occurrence index within the same text."""
    order = np.argsort(hashes, kind="stable")
    occurrences = np.empty(len(hashes), np.uint64)
    occurrences[order] = concat_ranges(0, runs(hashes[order], text_ids[order])[1])
    return splitmix64(hashes + occurrences)
