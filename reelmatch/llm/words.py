"""Tokenises a chunk of texts into words, splitting on ASCII whitespace (U+0020 and U+0009 to U+000D)."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmatch.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64,
)

# Base of the rolling hash; any odd number works.
_HASH_BASE = 0x2545F4914F6CDD1D


class Words:
    """The words of `texts` in one `flat` array; text `i` has `counts[i]` words starting at `offsets[i]`."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        is_word = pc.not_equal(tokens.values, "")
        empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        token_offsets = tokens.offsets.to_numpy()
        self.flat = tokens.values.filter(is_word)
        self.counts = np.diff(
            token_offsets - np.searchsorted(empty_indices, token_offsets)
        )
        self.offsets = lengths_to_offsets(self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.flat.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The vocabulary of distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in `distinct`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across chunks."""
        vocabulary = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.ids]

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start index in `flat` of every n-gram of `size` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each span of words given by `starts` and `lengths` as a space-separated string."""
        return pc.binary_join(
            list_array(self.flat.take(concat_ranges(starts, lengths)), lengths), " "
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.float64)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a rolling hash of the word `hashes` in each span given by `starts` and `lengths`."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes) + 1, base, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_HASH_BASE)[:-1], out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts])
        * powers(pow(_HASH_BASE, -1, 2**64))[starts]
    )
