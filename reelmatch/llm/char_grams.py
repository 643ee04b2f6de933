"""Vectorize text as sparse TF-IDF vectors of hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# N-grams use about 60 bytes per character, so texts longer than this are counted block by block.
BLOCK_CHARACTERS = 2**18

_SPACE = ord(" ")

# Fibonacci hashing: an odd number near 2**32 / golden ratio spreads nearby values across the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes the character n-grams of lowercased text, of length 1 to `longest`, into `2**bits` buckets.

    Each run of ASCII digits, punctuation and whitespace collapses to one space, and the text is padded
    with a space at both ends. All other characters are preserved, so all scripts are treated alike.
    """

    longest: int = 4
    bits: int = 16

    @property
    def buckets(self) -> int:
        """The number of hash buckets, which is the vector dimension."""
        return 2**self.bits

    def counts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the non-empty bucket indices and their n-gram counts for each text."""
        for text in texts:
            code_points = np.frombuffer(
                f" {text.as_py().lower()} ".encode("utf-32-le"), "<u4"
            )
            is_word_char = ((code_points >= ord("a")) & (code_points <= ord("z"))) | (
                code_points > 127
            )
            code_points = np.where(is_word_char, code_points, _SPACE)[
                is_word_char | np.append(True, is_word_char[:-1])
            ]
            if len(code_points) <= BLOCK_CHARACTERS:
                yield np.unique(self._in_block(code_points), return_counts=True)
            else:
                blocks = (
                    self._in_block(code_points[start:])
                    for start in range(0, len(code_points), BLOCK_CHARACTERS)
                )
                totals = sum(
                    np.bincount(block, minlength=self.buckets) for block in blocks
                )
                yield np.flatnonzero(totals), totals[totals > 0]

    def vectors(
        self, texts: pa.Array, idf: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket indices and L2-normalized `sqrt(count) * idf` weights for each text.

        Unlike log scaling, the square root preserves a vector's direction when all counts double.
        """
        for buckets, counts in self.counts(texts):
            weights = np.sqrt(counts, dtype=np.float32) * idf.take(buckets)
            yield buckets, weights / (np.sqrt(np.square(weights).sum()) or 1)

    def _in_block(self, code_points: np.ndarray) -> np.ndarray:
        """Return the bucket of each n-gram that starts within the first `BLOCK_CHARACTERS` of `code_points`."""
        block = code_points[:BLOCK_CHARACTERS]
        hashes = block * _HASH_MULTIPLIER
        ngram_hashes = [hashes[block != _SPACE]]
        for offset in range(1, self.longest):
            next_chars = code_points[offset : offset + BLOCK_CHARACTERS]
            hashes = (
                (hashes ^ (hashes >> 15))[: len(next_chars)] + next_chars
            ) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes)
        return np.concatenate(ngram_hashes) >> (32 - self.bits)
