"""Executor-side steps of `substring_dedup`: split texts into super-k-mers, serialise them and compare windows.

A window's minimiser is the smallest hash among its n-grams of `MINIMISER_WORDS` words, so identical windows
always share a minimiser and adjacent windows usually do. A super-k-mer is a span of text whose windows
all share a minimiser. Super-k-mer tables have the columns `words`, `doc_id`, `variant` and `start`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from reelmatch.llm.arrays import (
    lengths_to_offsets,
    runs,
    splitmix64,
    sliding_min,
    strings_from_buffers,
    strings_to_buffers,
)
from reelmatch.llm.words import Words, span_hashes

MINIMISER_WORDS = 3

_ORIGIN_COLUMNS = ("doc_id", "variant", "start")
_HEADER = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("size", "<i4")]
)
_NO_DOCUMENT = np.iinfo(np.int64).max


def extract_super_kmers(
    documents: pa.RecordBatch, window: int, hot_minimisers: np.ndarray
) -> pa.Table:
    """Split `documents` into super-k-mers, each with the partitioning `key` shared by all its windows.

    A window with a hot minimiser is keyed by the hash of all its words instead. In both cases the
    key depends only on the window's words.
    """
    words = Words(documents["text"])
    starts = words.gram_starts(window)
    ngram_size = min(MINIMISER_WORDS, window)
    ngram_hashes = span_hashes(
        words.hashes, np.arange(len(words.flat) - ngram_size + 1), ngram_size
    )
    keys = sliding_min(ngram_hashes, window - ngram_size + 1)[starts].view(np.int64)
    run_starts, run_lengths = runs(keys)
    is_hot = np.repeat(np.isin(keys[run_starts], hot_minimisers), run_lengths)
    keys[is_hot] = span_hashes(words.hashes, starts[is_hot], window).view(np.int64)

    run_starts, run_lengths = runs(keys, words.owners[starts])
    doc_indices = words.owners[starts[run_starts]]
    return pa.table(
        {
            "words": words.joined(starts[run_starts], run_lengths + window - 1),
            "doc_id": documents["doc_id"].take(doc_indices),
            "variant": documents["variant"].take(doc_indices),
            "start": (starts[run_starts] - words.offsets[doc_indices]).astype(np.int32),
            "key": keys[run_starts],
        }
    )


def deduplicate_super_kmers(super_kmers: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the super-k-mers that still need comparing, and the spans of the exact duplicates.

    A super-k-mer that also occurs in an earlier document is repeated in full. It needs no further
    comparison, because the earlier occurrence produces the same matches in other documents.
    """
    encoded = super_kmers["words"].combine_chunks().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_duplicate = _has_earlier_document(ids, super_kmers["doc_id"].to_numpy())
    duplicates = super_kmers.filter(is_duplicate)

    row_indices = np.flatnonzero(~is_duplicate)
    origins = (
        super_kmers.select(_ORIGIN_COLUMNS)
        .take(row_indices)
        .append_column("id", [ids[row_indices]])
    )
    grouped = origins.append_column("row", [row_indices]).group_by(
        [*_ORIGIN_COLUMNS, "id"], use_threads=False
    )
    deduped = super_kmers.take(grouped.aggregate([("row", "min")])["row_min"])
    return deduped, _merge_overlapping_spans(
        _build_spans(duplicates, 0, Words(duplicates["words"].combine_chunks()).counts)
    )


def find_repeated_spans(super_kmers: pa.Table, window: int) -> pa.Table:
    """Return the spans of windows that also occur in an earlier document in `super_kmers`.

    Windows are first sorted by hash to filter out those that are definitely unique. The rest are
    sorted by their words, so hash collisions cannot affect the result.
    """
    words = Words(super_kmers["words"].combine_chunks())
    starts = words.gram_starts(window)
    hashes = span_hashes(
        splitmix64(np.arange(len(words.distinct)))[words.ids], starts, window
    )
    order = np.argsort(hashes)
    _, counts = runs(hashes[order])
    starts = np.sort(starts[order[np.repeat(counts > 1, counts)]])

    ngrams = np.lib.stride_tricks.sliding_window_view(words.ids, window)[starts]
    _, ids = np.unique(
        ngrams.view(f"V{ngrams.itemsize * window}").ravel(), return_inverse=True
    )
    starts = starts[
        _has_earlier_document(
            ids, super_kmers["doc_id"].to_numpy()[words.owners[starts]]
        )
    ]

    run_starts, run_lengths = runs(
        starts - np.arange(len(starts)), words.owners[starts]
    )
    row_indices = words.owners[starts[run_starts]]
    origins = super_kmers.select(_ORIGIN_COLUMNS).take(row_indices)
    return _build_spans(
        origins,
        starts[run_starts] - words.offsets[row_indices],
        run_lengths + window - 1,
    )


def _has_earlier_document(ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(ids), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, ids, doc_ids)
    return doc_ids > min_doc_ids[ids]


def _build_spans(
    super_kmers: pa.Table, word_offsets: np.ndarray | int, lengths: np.ndarray
) -> pa.Table:
    """Build document-relative spans of `lengths` words, starting `word_offsets` words into each super-k-mer."""
    start = (super_kmers["start"].to_numpy() + word_offsets).astype(np.int32)
    spans = super_kmers.select(["doc_id", "variant"]).append_column("start", [start])
    return spans.append_column("stop", [(start + lengths).astype(np.int32)])


def _merge_overlapping_spans(spans: pa.Table) -> pa.Table:
    """Merge consecutive overlapping spans, so that a duplicated passage becomes a single row."""
    doc_id, variant, start, stop = (column.to_numpy() for column in spans.columns)
    is_new_span = (start < np.roll(start, 1)) | (start > np.roll(stop, 1))
    run_starts, _ = runs(doc_id, variant, np.cumsum(is_new_span))
    return (
        spans.select(_ORIGIN_COLUMNS)
        .take(run_starts)
        .append_column("stop", [np.maximum.reduceat(stop, run_starts)])
    )


def train_dictionary(samples: list[bytes], size: int = 2**16) -> bytes:
    """Train a zstd dictionary so that even a single super-k-mer compresses; return empty bytes on failure."""
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=6, level=1).as_bytes()
    except zstandard.ZstdError:
        return b""


class SuperKmerCodec:
    """Serialises a chunk's super-k-mers into one compressed payload per bucket, and deserialises them."""

    def __init__(self, dictionary: bytes):
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compressor = zstandard.ZstdCompressor(
            1, compression_dict, write_dict_id=False
        )
        self._decompressor = zstandard.ZstdDecompressor(compression_dict)

    def pack(self, super_kmers: pa.Table, num_buckets: int) -> pa.Table:
        """Hash-partition `super_kmers` by key and return one payload (`parcel`) per non-empty `bucket`."""
        bucket_ids = (splitmix64(super_kmers["key"].to_numpy()) % num_buckets).astype(
            np.int64
        )
        order = np.argsort(bucket_ids, kind="stable")
        ordered = super_kmers.take(order)
        content, offsets = strings_to_buffers(ordered["words"].combine_chunks())
        origins = (ordered[name].to_numpy() for name in _ORIGIN_COLUMNS)
        headers = np.asarray(np.rec.fromarrays([*origins, np.diff(offsets)], _HEADER))

        def encode_payload(start: int, count: int) -> bytes:
            stop = start + count
            parts = (
                count.to_bytes(4),
                headers[start:stop],
                content[offsets[start] : offsets[stop]],
            )
            return self._compressor.compress(b"".join(parts))

        starts, counts = runs(bucket_ids[order])
        payloads = pa.array(
            map(encode_payload, starts.tolist(), counts.tolist()), pa.binary()
        )
        return pa.table({"bucket": bucket_ids[order][starts], "parcel": payloads})

    def unpack(
        self, payloads: Iterable[bytes], target_bytes: int
    ) -> Iterator[pa.Table]:
        """Decompress `payloads` and yield their super-k-mers in tables of about `target_bytes` bytes."""
        headers, content = bytearray(), bytearray()
        for payload in map(self._decompressor.decompress, payloads):
            header_end = 4 + int.from_bytes(payload[:4]) * _HEADER.itemsize
            headers += payload[4:header_end]
            content += payload[header_end:]
            if len(content) >= target_bytes:
                yield _unpack_super_kmers(headers, content)
                headers, content = bytearray(), bytearray()
        if headers:
            yield _unpack_super_kmers(headers, content)


def _unpack_super_kmers(headers: bytearray, content: bytearray) -> pa.Table:
    fields = np.frombuffer(headers, _HEADER)
    words = strings_from_buffers(
        np.frombuffer(content, np.uint8), lengths_to_offsets(fields["size"])
    )
    return pa.table(
        {"words": words, **{name: fields[name].copy() for name in _ORIGIN_COLUMNS}}
    )
