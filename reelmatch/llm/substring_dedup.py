"""Removes passages that already occur in an earlier document, using super-k-mer partitioning.

Shuffling every window would send each word `window` times. Instead, adjacent windows that share a
minimiser are shuffled as one string, so each word is sent about three times, compressed. Identical
windows land in the same bucket, where sorting finds the exact matches.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.llm import super_kmers
from reelmatch.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    strings_from_buffers,
    strings_to_buffers,
)
from reelmatch.llm.chunks import batch_chunks, chunked_udf, release_memory, struct_array
from reelmatch.llm.columns import sanitize_text, expand_struct
from reelmatch.operators.keyed import bloom_prefilter
from reelmatch.operators.naming import unique_column_name
from reelmatch.scratch import keeps_only_result, materialize
from reelmatch.session import get_shuffle_partitions

BUCKET_BYTES = 8 * 2**20

# The sample is only used to size and balance the buckets; it does not affect the result.
SAMPLE_SHARE = 1 / 64
MIN_SAMPLED_OCCURRENCES = 4
DICTIONARY_EXCERPTS = 4096
EXCERPT_CHARS = 512

# This many hashes take 8 MB, and any remaining minimiser covers at most about a millionth of the text.
MAX_HOT_MINIMISERS = 2**20

_SPAN_SCHEMA = "doc_id long, variant int, start int, stop int"


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove repeated passages from `text` and add the word counts `n_words` and `n_removed`.

    A word is removed if it is part of `window` consecutive words that also occur in an input document
    with a smaller `doc_id`. Repeats within a document are kept, as is the whitespace between the
    remaining words. Each input row produces one output row; null text becomes an empty string.
    Rows with the same id are not deduplicated against each other, and rows with a null id are never matched.

    `bucket_bytes` is the amount of text that a task compares at once.
    """
    doc_id = F.col("doc_id").cast("long")
    variant = F.hash(sanitize_text())
    texts = documents.select(
        doc_id.alias("doc_id"), variant.alias("variant"), sanitize_text().alias("text")
    )
    spans_df = _compute_repeated_spans(
        texts.where(F.col("doc_id").isNotNull()), window, bucket_bytes
    )

    temp_columns = [
        unique_column_name(documents, f"_{name}") for name in spans_df.columns
    ]
    span_doc_id, span_variant, spans = map(F.col, temp_columns)
    # Only shuffle texts that may have spans; the Bloom filter lets the rest bypass the join.
    key = unique_column_name(documents, "_key")
    keyed = documents.withColumn(key, doc_id)
    ids = spans_df.select("doc_id")
    candidates, unmatched = (
        bloom_prefilter(keyed, key, ids, how).drop(key)
        for how in ("left_semi", "left_anti")
    )
    joined = candidates.join(
        spans_df.toDF(*temp_columns),
        (doc_id == span_doc_id) & (variant == span_variant),
        "left",
    )
    with_spans = joined.union(
        unmatched.withColumns(dict.fromkeys(temp_columns, F.lit(None)))
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a downstream filter on its result.
    remove_spans_udf = chunked_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    return expand_struct(with_spans, remove_spans_udf(sanitize_text(), spans)).drop(
        *temp_columns
    )


@keeps_only_result
def _compute_repeated_spans(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return the `spans` of each text with repeats, as a flat list of start and stop word offsets.

    `variant` is a hash of the text that distinguishes different texts with the same id.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    plan = _plan_shuffle(texts, window, bucket_bytes, num_partitions)
    return (
        texts.mapInArrow(plan.send, f"bucket long, parcel binary, {_SPAN_SCHEMA}")
        .repartitionById(num_partitions, (F.col("bucket") % num_partitions).cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(plan.receive, _SPAN_SCHEMA)
        .groupBy("doc_id", "variant")
        .agg(F.flatten(F.collect_set(F.array("start", "stop"))).alias("spans"))
    )


@dataclass(frozen=True)
class _ShufflePlan:
    """The map and reduce sides of the shuffle. Each row is a compressed payload (`parcel`) or a resolved span."""

    window: int
    buckets: int
    bucket_bytes: int
    hot_minimisers: np.ndarray
    dictionary: bytes

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = super_kmers.SuperKmerCodec(self.dictionary)
        for chunk in batch_chunks(batches):
            extracted = super_kmers.extract_super_kmers(
                chunk, self.window, self.hot_minimisers
            )
            unresolved, spans = super_kmers.deduplicate_super_kmers(extracted)
            span_buckets = (
                splitmix64(spans["doc_id"].to_numpy()) % self.buckets
            ).astype(np.int64)
            tables = [
                codec.pack(unresolved, self.buckets),
                spans.append_column("bucket", [span_buckets]),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def receive(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = super_kmers.SuperKmerCodec(self.dictionary)
        resolved_spans = []

        def iter_payloads() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                resolved_spans.append(
                    batch.drop_columns(["bucket", "parcel"]).drop_null()
                )
                packed = batch.select(["bucket", "parcel"]).drop_null()
                yield from zip(
                    packed["bucket"].to_pylist(), packed["parcel"].to_pylist()
                )

        for _, bucket_rows in groupby(iter_payloads(), itemgetter(0)):
            tables = codec.unpack(
                map(itemgetter(1), bucket_rows), 2 * self.bucket_bytes
            )
            buffered = next(tables)
            # A bucket only overflows when a passage occurs in very many chunks, so deduplicate incrementally.
            for table in tables:
                buffered, spans = super_kmers.deduplicate_super_kmers(
                    pa.concat_tables([buffered, table])
                )
                yield from spans.to_batches()
            yield from super_kmers.find_repeated_spans(
                buffered, self.window
            ).to_batches()
            yield from resolved_spans
            resolved_spans.clear()
            release_memory()
        yield from resolved_spans


def _plan_shuffle(
    texts: DataFrame, window: int, bucket_bytes: int, num_partitions: int
) -> _ShufflePlan:
    """Use a sample to estimate the bucket count and find the hot minimisers that would cause skew."""

    def compute_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_chunks(batches):
            extracted = super_kmers.extract_super_kmers(
                chunk, window, np.empty(0, np.int64)
            )
            yield from pa.table(
                {"key": extracted["key"], "size": pc.binary_length(extracted["words"])}
            ).to_batches()

    sample = texts.sample(SAMPLE_SHARE, seed=0)
    key_stats = materialize(
        sample.mapInArrow(compute_sizes, "key long, size int")
        .groupBy("key")
        .agg(F.count("*").alias("seen"), (F.sum("size") / SAMPLE_SHARE).alias("load"))
    )
    total_bytes = key_stats.agg(F.sum("load")).first()[0] or 1
    num_buckets = num_partitions * math.ceil(
        total_bytes / bucket_bytes / num_partitions
    )
    is_hot = (F.col("seen") >= MIN_SAMPLED_OCCURRENCES) & (
        F.col("load") > total_bytes / num_buckets / 4
    )
    hot_keys = (
        key_stats.where(is_hot)
        .orderBy(F.desc("load"))
        .limit(MAX_HOT_MINIMISERS)
        .select("key")
        .toArrow()
    )
    excerpts = sample.select(F.left("text", F.lit(EXCERPT_CHARS))).take(
        DICTIONARY_EXCERPTS
    )
    dictionary = super_kmers.train_dictionary(
        [excerpt.encode() for (excerpt,) in excerpts]
    )
    return _ShufflePlan(
        window, num_buckets, bucket_bytes, hot_keys["key"].to_numpy(), dictionary
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove the words in `spans` from each text, along with their trailing whitespace."""
    content, offsets = strings_to_buffers(texts)
    is_space = (content == 32) | ((content >= 9) & (content <= 13))
    can_start_word = np.concatenate([[True], is_space])
    can_start_word[offsets] = True
    word_starts = np.append(
        np.flatnonzero(can_start_word[:-1] & ~is_space), len(content)
    )
    first_word = np.searchsorted(word_starts, offsets)
    n_words = np.diff(first_word)

    span_bounds = (
        spans.flatten().to_numpy()
        + first_word[pc.list_parent_indices(spans).to_numpy()]
    )
    start_counts, stop_counts = (
        np.bincount(span_bounds[i::2], minlength=len(word_starts)) for i in (0, 1)
    )
    removed = np.flatnonzero(np.cumsum(start_counts - stop_counts))
    removed_before = np.searchsorted(removed, first_word)
    n_removed = np.diff(removed_before)

    starts = word_starts[removed]
    stops = np.minimum(word_starts[removed + 1], np.repeat(offsets[1:], n_removed))
    toggles = np.zeros(len(content) + 1, bool)
    toggles[starts] = True
    toggles[stops] ^= True
    remaining = strings_from_buffers(
        content[~np.logical_xor.accumulate(toggles[:-1])],
        offsets - lengths_to_offsets(stops - starts)[removed_before],
    )
    trimmed = pc.if_else(n_removed > 0, pc.ascii_rtrim_whitespace(remaining), remaining)
    return struct_array(text=trimmed, n_words=n_words, n_removed=n_removed)
