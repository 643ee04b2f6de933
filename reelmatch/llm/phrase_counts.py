"""Executor-side routines for `collocations`: extract phrases, check them against Bloom filters, and count them."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmatch.llm.arrays import (
    list_array,
    runs,
    splitmix64,
    strings_from_buffers,
    strings_to_buffers,
)
from reelmatch.llm.words import Words

# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# A chunk's partial counts for one bucket and language: newline-separated phrases and a parallel array of counts.
PARTIAL_COUNTS_SCHEMA = "bucket long, lang string, phrases string, counts array<int>"
AGGREGATED_COUNTS_SCHEMA = (
    "bucket long, lang string, phrases string, counts array<long>"
)
UNSUMMED_ROWS = 2**19

# Phrase keys pack word ids using the vocabulary size as the radix. Keys are densely re-indexed before exceeding this.
MAX_KEY = 2**63 - 1

_IS_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_BIT_PAIRS = np.array(
    [1 << first | 1 << second for first in range(64) for second in range(64)], np.uint64
)


class Phrases:
    """The phrases (word n-grams) in a chunk of texts, each identified by its size and start position."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        content, text_offsets = strings_to_buffers(pc.ascii_lower(texts))
        delimiter_offsets = np.flatnonzero(_IS_DELIMITER.take(content))
        cleaned = content.copy()
        cleaned[delimiter_offsets] = ord(" ")
        segment_offsets = np.sort(np.concatenate([text_offsets, delimiter_offsets]))
        self._words = Words(strings_from_buffers(cleaned, segment_offsets))
        self._langs = langs.dictionary_encode()
        segment_text_ids = np.searchsorted(
            text_offsets[1:-1], segment_offsets[:-1], "right"
        )
        self._lang_ids = np.repeat(
            self._langs.indices.to_numpy()[segment_text_ids], self._words.counts
        )
        self._words_left = np.repeat(
            self._words.offsets[1:], self._words.counts
        ) - np.arange(len(self._lang_ids))

    def starts(self, size: int) -> np.ndarray:
        """Return the start positions of all phrases of `size` words."""
        return np.flatnonzero(self._words_left >= size)

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash each phrase's language and words. Hashes are stable across chunks."""
        lang_names = self._langs.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lang_names), np.uint64)[
            self._lang_ids[starts]
        ]
        for offset in range(size):
            hashes = splitmix64(hashes + self._words.hashes[starts + offset])
        return hashes

    def within_border(
        self, filters: Sequence[np.ndarray], longest: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each size with the start positions of phrases that became candidates with the last Bloom filter.

        A phrase of n words is a candidate once its prefix and suffix of n - 1 words each match any of the
        `filters`. It is then either in a filter itself or on their negative border. Single words are
        candidates from the first filter onwards.
        """
        starts = self.starts(1)
        first_round = np.zeros(len(starts), np.int8)
        for size in range(1, longest + 1):
            yield size, starts[first_round == len(filters) - 1]
            if size < longest:
                first_round = np.maximum(
                    first_round,
                    find_first_matching_filter(filters, self.hashes(starts, size)),
                )
                first_round = np.maximum(first_round[:-1], first_round[1:])
                extends = (
                    (first_round < len(filters))
                    & (np.diff(starts) == 1)
                    & (self._words_left[starts[:-1]] > size)
                )
                starts = starts[:-1][extends]
                first_round = first_round[extends]

    def parcels(self, starts: np.ndarray, size: int, buckets: int) -> pa.RecordBatch:
        """Count the given phrases and hash-partition them into `PARTIAL_COUNTS_SCHEMA` rows.

        Phrases within a row are sorted by their words, so similar ones are adjacent and shuffle data compresses well.
        """
        starts, counts = self._distinct(starts, size)
        bucket_ids = bloom_slots(self.hashes(starts, size), buckets)
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        starts = starts[order]
        counts = counts[order]
        bucket_ids = bucket_ids[order]
        run_starts, run_lengths = runs(bucket_ids, self._lang_ids[starts])

        words = self._words.distinct.take(
            self._words.ids[(starts[:, None] + np.arange(size)).ravel()]
        )
        phrases = pc.binary_join(list_array(words, np.full(len(starts), size)), " ")
        return pa.record_batch(
            {
                "bucket": bucket_ids[run_starts],
                "lang": self._langs.dictionary.take(self._lang_ids[starts[run_starts]]),
                "phrases": pc.binary_join(list_array(phrases, run_lengths), "\n"),
                "counts": list_array(counts.astype(np.int32), run_lengths),
            }
        )

    def _distinct(self, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one start position and the count per distinct phrase, grouped and sorted by language and words."""
        keys = self._lang_ids[starts].astype(np.int64)
        vocab_size = len(self._words.distinct)
        for offset in range(size):
            if (int(keys.max(initial=0)) + 1) * vocab_size > MAX_KEY:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * vocab_size + self._words.ids[starts + offset]
        order = np.argsort(keys)
        run_starts, counts = runs(keys[order])
        return starts[order[run_starts]], counts


def sum_phrase_counts(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Sum partial counts into a total `count` per `lang` and `phrase`. Memory scales only with distinct phrases."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(
            ["lang", "phrase"], use_threads=False
        )
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffered = []
    for batch in batches:
        phrases = pc.split_pattern(batch["phrases"], "\n")
        langs = batch["lang"].take(pc.list_parent_indices(phrases))
        counts = batch["counts"].flatten()
        buffered.append(
            pa.table(
                {
                    "lang": langs,
                    "phrase": phrases.flatten(),
                    "count": counts.cast(pa.int64()),
                }
            )
        )
        if sum(map(len, buffered[1:])) > max(len(buffered[0]), UNSUMMED_ROWS):
            buffered = [merge_counts(buffered)]
    return merge_counts(buffered)


def rebucket_counts(
    totals: pa.Table, first_bucket: int, buckets: int
) -> pa.RecordBatch:
    """Hash-partition the output of `sum_phrase_counts` into `AGGREGATED_COUNTS_SCHEMA` rows.

    Uses `buckets` buckets numbered from `first_bucket`. The hash is salted with `first_bucket` to
    redistribute phrases that previously shared a bucket.
    """
    langs = totals["lang"].combine_chunks().dictionary_encode()
    phrases = totals["phrase"].combine_chunks()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, phrases.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    bucket_ids = bloom_slots(splitmix64(hashes + np.uint64(first_bucket)), buckets)
    lang_ids = langs.indices.to_numpy()
    order = np.lexsort((lang_ids, bucket_ids))
    run_starts, run_lengths = runs(bucket_ids[order], lang_ids[order])
    return pa.record_batch(
        {
            "bucket": first_bucket + bucket_ids[order[run_starts]],
            "lang": langs.dictionary.take(lang_ids[order[run_starts]]),
            "phrases": pc.binary_join(
                list_array(phrases.take(order), run_lengths), "\n"
            ),
            "counts": list_array(totals["count"].to_numpy()[order], run_lengths),
        }
    )


def bloom_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map each phrase hash to its slot index in a Bloom filter of `n_slots` 64-bit slots."""
    return (((hashes >> 32) * np.uint64(n_slots)) >> 32).view(np.int64)


def bloom_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the mask of up to four bits that each phrase sets in its Bloom filter slot."""
    signed = hashes.view(np.int64)
    return _BIT_PAIRS.take(signed & 4095) | _BIT_PAIRS.take((signed >> 12) & 4095)


def find_first_matching_filter(
    filters: Sequence[np.ndarray], hashes: np.ndarray
) -> np.ndarray:
    """Return the index of the first Bloom filter that matches each phrase, or `len(filters)` if none does."""
    masks = bloom_masks(hashes)
    first_match = np.zeros(len(hashes), np.int8)
    is_missing = True
    for bloom_filter in filters:
        is_missing &= (
            bloom_filter.take(bloom_slots(hashes, len(bloom_filter))) & masks != masks
        )
        first_match += is_missing
    return first_match
