"""Finds the frequent phrases of a corpus with Toivonen's algorithm and ranks them as collocations.

Follows Toivonen, "Sampling Large Databases for Association Rules" (1996), with phrases as itemsets:

1. Mine a sample at a lowered support threshold to generate candidate phrases.
2. Count the candidates and their negative border in a full pass. The negative border consists of
   the phrases that are not candidates although all their subphrases are.
3. A frequent phrase in the border is one that the sample missed. Accepting it expands the border,
   and another pass counts only the newly added phrases.

The border can be quadratic in the vocabulary size, so it is never materialized: each task checks
the subphrases of the phrases it reads. Accepted phrases are sent to tasks as size-bounded Bloom
filters. A false positive only causes an extra phrase to be counted, so the result is exact
regardless of the sample or of filter saturation.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.llm.chunks import batch_chunks
from reelmatch.llm.columns import UNDETERMINED, sanitize_text
from reelmatch.llm.phrase_counts import (
    PARTIAL_COUNTS_SCHEMA,
    AGGREGATED_COUNTS_SCHEMA,
    Phrases,
    sum_phrase_counts,
    bloom_masks,
    rebucket_counts,
    find_first_matching_filter,
    bloom_slots,
)
from reelmatch.operators.costly import repartition_across_cores
from reelmatch.operators.keyed import lookup_join, top_n_per_key
from reelmatch.scratch import keeps_only_result, materialize

SAMPLE_SHARE = 1 / 32
SCORE_SCALE = 1_000_000

# The sample's threshold is `min_count` scaled by the sampling fraction and this factor, with a minimum of two.
THRESHOLD_FACTOR = 0.8

# Each pass has one Bloom filter, with this many phrases per 64-bit slot and a maximum size of 32 MB.
PHRASES_PER_SLOT = 6
MAX_SLOTS = 2**22

# Counts are aggregated in buckets, at least one per this many bytes of text and per phrase size. Phrases are hash
# partitioned, so a bucket holds at most about as many distinct phrases as that much text, at any corpus size.
BYTES_PER_BUCKET = 8 * 2**20

# Each chunk is partitioned into this many buckets regardless of corpus size, so partial-count rows grow only with
# the number of chunks. If more buckets are needed, each extra shuffle splits them at most this many ways.
FAN_OUT = 512

_MATCH_ALL_FILTER = np.array([2**64 - 1], np.uint64)


def frequent_phrases(
    documents: DataFrame,
    min_count: int = 10,
    longest: int = 3,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """Return all phrases of 1 to `longest` words that occur at least `min_count` times.

    The output columns are `lang`, `phrase`, `count` and `size`.

    ASCII letters are lowercased, and texts are split into segments at
    `phrase_counts.SEGMENT_DELIMITERS`, then into words at spaces and tabs. Phrases never span
    segments. Overlapping occurrences and those in duplicate rows all count. Each `lang` is counted
    separately, with null treated as 'und'. The empty phrase (size 0) occurs once per word. Null and
    blank texts contribute nothing, and other columns are ignored.

    Takes at most `longest` passes. `sample_share` affects only performance, never the result.
    """
    if min_count < 1 or longest < 1:
        raise ValueError("min_count and longest must be at least 1")
    lang = sanitize_text(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)))
    texts = documents.select(lang.alias("lang"), sanitize_text().alias("text"))

    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = text_bytes * longest // BYTES_PER_BUCKET + 1

    sample_min_count = max(2, math.floor(THRESHOLD_FACTOR * sample_share * min_count))
    sample = texts.sample(float(sample_share), seed=0)
    candidates = _count(
        sample,
        math.floor(buckets * sample_share) + 1,
        [_MATCH_ALL_FILTER],
        longest,
        sample_min_count,
    )
    accepted = [_build_new_phrase_filter(candidates, [], longest)]
    pass_results = []
    while not pass_results or accepted[-1].any():
        pass_results.append(_count(texts, buckets, accepted, longest, min_count))
        accepted = [
            *accepted,
            _build_new_phrase_filter(pass_results[-1], accepted, longest),
        ]
    return reduce(DataFrame.union, pass_results)


@keeps_only_result
def mine_collocations(
    documents: DataFrame,
    per_language: int = 2_000,
    min_count: int = 10,
    longest: int = 3,
    absorbed_share: Fraction = Fraction(1, 2),
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """Return the most cohesive `frequent_phrases` of each language.

    The output columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    A phrase of two or more words occurs `a` times among the language's `n` words. A split whose
    left and right parts occur `l` and `r` times scores exactly floor(`SCORE_SCALE` * a * a / (l * r)).
    The lowest-scoring split is used, with ties going to the first. A phrase is dropped if a single
    longer frequent phrase containing it accounts for at least `absorbed_share` of its count. Ranks
    start at 1 and are ordered by descending score, then descending `a`, then the phrase's bytes.
    """
    phrases = frequent_phrases(documents, min_count, longest, sample_share)
    candidates = phrases.where(F.col("size") > 1).select(
        "lang", "phrase", F.col("count").alias("a")
    )
    scored = _with_min_split_score(
        _drop_subsumed_phrases(candidates, absorbed_share), phrases
    )
    ranked = top_n_per_key(
        scored,
        ["lang"],
        [F.desc("score"), F.desc("a"), F.col("phrase")],
        per_language,
        "phrase",
    )
    totals = phrases.where(F.col("size") == 0).select("lang", F.col("count").alias("n"))
    rank = F.col("position").cast("long").alias("rank")
    return ranked.join(totals, "lang").select(
        "lang", rank, "phrase", "a", "l", "r", "n", "score"
    )


def _count(
    texts: DataFrame,
    buckets: int,
    accepted: Sequence[np.ndarray],
    longest: int,
    min_count: int,
) -> DataFrame:
    """Count the phrases made eligible by the last `accepted` filter in one pass, and return the frequent ones."""

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_chunks(batches):
            phrases = Phrases(chunk["lang"], chunk["text"])
            for size, starts in phrases.within_border(accepted, longest):
                yield phrases.parcels(starts, size, FAN_OUT)
                if size == 1:
                    yield phrases.parcels(starts, 0, FAN_OUT)

    def filter_frequent(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum_phrase_counts(parcels)
        yield from totals.filter(
            pc.greater_equal(totals["count"], min_count)
        ).to_batches()

    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(_words()))
    return materialize(
        repartition_across_cores(texts)
        .mapInArrow(count_chunks, PARTIAL_COUNTS_SCHEMA)
        .transform(_in_enough_buckets, buckets)
        .groupBy("bucket")
        .applyInArrow(filter_frequent, "lang string, phrase string, count long")
        .withColumn("size", size)
    )


def _in_enough_buckets(parcels: DataFrame, buckets: int) -> DataFrame:
    """Repartition the partial counts in `parcels` from `FAN_OUT` buckets into at least `buckets`.

    An oversized bucket is aggregated in smaller shards, identified by the `share` column. Shards are
    keyed by source partition, so they hold the same counts if a retried task chunks its input differently.
    """
    n_shards = math.ceil(buckets / FAN_OUT)
    parcels = parcels.withColumn("share", F.spark_partition_id())
    while n_shards > 1:
        fan_out = min(n_shards, FAN_OUT)
        parcels = _aggregate_and_split_buckets(
            parcels.withColumn("share", F.col("share") % n_shards), fan_out
        )
        n_shards = math.ceil(n_shards / fan_out)
    return parcels.drop("share")


def _aggregate_and_split_buckets(parcels: DataFrame, fan_out: int) -> DataFrame:
    """Sum the counts per `bucket` and `share`, and partition the totals into `fan_out` child buckets."""

    def rebucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket, shard = key
        rebucketed = rebucket_counts(
            sum_phrase_counts(batches), (bucket.as_py() + 1) * FAN_OUT, fan_out
        )
        yield rebucketed.append_column("share", pa.repeat(shard, len(rebucketed)))

    return parcels.groupBy("bucket", "share").applyInArrow(
        rebucket, f"{AGGREGATED_COUNTS_SCHEMA}, share int"
    )


def _build_new_phrase_filter(
    phrases: DataFrame, accepted: Sequence[np.ndarray], longest: int
) -> np.ndarray:
    """Build a Bloom filter of the `phrases` that can be part of a longer phrase and are not yet `accepted`."""
    subphrases = phrases.where(F.col("size").between(1, longest - 1))
    n_slots = min(subphrases.count() // PHRASES_PER_SLOT + 1, MAX_SLOTS)

    def compute_filter_bits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in batch["size"].unique().to_pylist():
                same_size = batch.filter(pc.equal(batch["size"], size))
                tokenized = Phrases(same_size["lang"], same_size["phrase"])
                hashes = tokenized.hashes(tokenized.starts(size), size)
                unseen = hashes[
                    find_first_matching_filter(accepted, hashes) == len(accepted)
                ]
                yield pa.record_batch(
                    {
                        "slot": bloom_slots(unseen, n_slots).astype("i4"),
                        "bits": bloom_masks(unseen).view("i8"),
                    }
                )

    slot_bits = (
        subphrases.mapInArrow(compute_filter_bits, "slot int, bits long")
        .groupBy("slot")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_slots, np.uint64)
    bloom_filter[slot_bits[0].to_numpy()] = slot_bits[1].to_numpy().view(np.uint64)
    return bloom_filter


def _words() -> Column:
    return F.split("phrase", " ")


def _to_decimal(count: str) -> Column:
    return F.col(count).cast("decimal(19, 0)")


def _drop_subsumed_phrases(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop a phrase if a longer phrase containing it accounts for at least `threshold` of its count.

    The most frequent containing phrase is always one with a single extra word, so only those are checked.
    """
    subphrases = F.array(
        *(
            F.array_join(F.slice(_words(), start, F.size(_words()) - 1), " ")
            for start in (1, 2)
        )
    )
    superphrase_counts = (
        candidates.where(F.size(_words()) > 2)
        .select("lang", F.explode(subphrases).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    is_below_threshold = (
        _to_decimal("longer") * threshold.denominator
        < _to_decimal("a") * threshold.numerator
    )
    joined = candidates.join(superphrase_counts, ["lang", "phrase"], "left")
    return joined.where(F.col("longer").isNull() | is_below_threshold).drop("longer")


def _with_min_split_score(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add `l`, `r` and `score` for the lowest-scoring split. The join is salted because common words skew it."""

    def split_phrase(split_at: Column) -> Column:
        left = F.slice(_words(), 1, split_at)
        right = F.slice(_words(), split_at + 1, F.size(_words()))
        return F.array(F.array_join(left, " "), F.array_join(right, " "))

    subphrases = F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(_words()) - 1), split_phrase)
    )
    parts = candidates.select("*", F.posexplode(subphrases).alias("place", "half"))
    parts = materialize(parts.withColumn("part", F.struct("lang", "half")).drop("half"))
    counts = phrases.select(
        F.struct("lang", F.col("phrase").alias("half")).alias("part"), "count"
    )
    split_counts = (
        lookup_join(parts, counts, "part", "inner", spread_by="phrase")
        .groupBy("lang", "phrase", "a")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "count")))["count"].alias(
                "counts"
            )
        )
    )

    def score_split(index: Column) -> Column:
        left = F.get("counts", index)
        right = F.get("counts", index + 1)
        score = F.call_function(
            "div",
            _to_decimal("a") * F.col("a") * SCORE_SCALE,
            left.cast("decimal(19, 0)") * right,
        )
        return F.struct(
            score.alias("score"),
            index.alias("place"),
            left.alias("l"),
            right.alias("r"),
        )

    min_split = F.array_min(
        F.transform(F.sequence(F.lit(0), F.size("counts") - 2, F.lit(2)), score_split)
    )
    return split_counts.withColumn("cut", min_split).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )
