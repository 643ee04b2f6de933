"""Set similarity join for finding similar titles without a cross join.

Two sets with Jaccard similarity t overlap by at least t times the size of either. Given a global
trigram order, their first k shared trigrams therefore lie within each set's prefix of length
size - ceil(t * size) + k. This is the prefix filter of Chaudhuri et al. (2006) as extended by Wang
et al. (2012), and it has no false negatives. Ordering by ascending frequency and joining on trigram
pairs keeps the candidate set small even when every single trigram is common. The join key also
includes a size band, so texts of very different lengths are never compared. The bitmap filter of
Sandes et al. (2020), which is also lossless, prunes nearly all false positives within the join.
The remaining candidates are verified by computing their exact similarity.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.text import character_ngrams, title_key
from reelmatch.operators.costly import with_column_evaluated_once
from reelmatch.operators.keyed import lookup_join, many_to_many_join
from reelmatch.profiles import CAPTURED_SITE, SearchProfile
from reelmatch.scratch import materialize

# Names with up to this many trigrams are joined on trigram pairs. Longer names would generate too many
# pairs, and the shortest may share only one trigram, so both are joined on single trigrams.
MAX_PAIRED_SIZE = 64
COMMON_SIGNATURE_THRESHOLD = 100


def find_similar_titles(
    requests: DataFrame,
    candidates: DataFrame,
    threshold: float = 0.7,
    profile: SearchProfile = CAPTURED_SITE,
) -> DataFrame:
    """For requested names with no exact match, find all film titles with similarity >= `threshold`."""
    films = candidates.where(F.col("media_type") == profile.media_type)
    texts = films.select(
        F.col("title").alias("text"), F.lit(True).alias("is_title")
    ).union(requests.select("movie_name", F.lit(False)))
    keys = texts.groupBy(title_key("text").alias("text")).agg(
        F.max("is_title").alias("is_title")
    )
    return find_similar_pairs(keys, "is_title", threshold).toDF(
        "name_key", "title_key", "similarity"
    )


def find_similar_pairs(
    texts: DataFrame, is_right_col: str, threshold: float
) -> DataFrame:
    """Return (`left`, `right`, `similarity`) for distinct `text`s with trigram Jaccard index >= `threshold`.

    `is_right_col` names the boolean column that marks texts on the right side of the join.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    # The filters use a slightly lower threshold so that floating-point error cannot drop a valid pair.
    filter_threshold = threshold - 1e-9
    prefixes = materialize(_with_rarest_trigrams(texts, is_right_col, filter_threshold))
    candidates = _candidate_pairs(
        prefixes.where(~F.col(is_right_col)),
        prefixes.where(is_right_col),
        filter_threshold,
    )

    trigram_sets = candidates.withColumns(
        {"a": character_ngrams("left", 3), "b": character_ngrams("right", 3)}
    )
    jaccard = F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
    scored = with_column_evaluated_once(trigram_sets, "similarity", jaccard)
    return scored.where(F.col("similarity") >= threshold).drop("a", "b")


def _candidate_pairs(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct text pairs that share a signature and could have enough trigram overlap."""
    size = F.col("size")
    min_match_size = size * threshold

    def is_pairable(trigram_count: Column) -> Column:
        return trigram_count * threshold > 1

    # A left text uses one signature type; a right text emits every type its matches might use.
    uses_pairs = is_pairable(size) & (size <= MAX_PAIRED_SIZE)
    emits_pairs = min_match_size <= MAX_PAIRED_SIZE
    emits_singles = ~is_pairable(min_match_size) | (size / threshold > MAX_PAIRED_SIZE)
    left = left.withColumn("band", _size_band(size, threshold))
    bands = F.sequence(
        _size_band(min_match_size, threshold), _size_band(size / threshold, threshold)
    )
    right = right.withColumn("band", F.explode(bands))
    joined = many_to_many_join(
        _explode_signatures(left, uses_pairs, ~uses_pairs).withColumnRenamed(
            "side", "left"
        ),
        _explode_signatures(right, emits_pairs, emits_singles).withColumnRenamed(
            "side", "right"
        ),
        "signature",
        spread_by=("left", "right"),
        cost_per_row=COMMON_SIGNATURE_THRESHOLD,
    )
    total_size = F.col("left.size") + F.col("right.size")
    required_overlap = total_size * (threshold / (1 + threshold))
    hamming_distance = F.bit_count(
        F.col("left.bitmap").bitwiseXOR(F.col("right.bitmap"))
    )
    max_overlap = F.least(
        "left.reach", "right.reach", (total_size - hamming_distance) / 2
    )
    return (
        joined.where(max_overlap >= required_overlap)
        .select(F.col("left.text").alias("left"), F.col("right.text").alias("right"))
        .distinct()
    )


def _size_band(size: Column, threshold: float) -> Column:
    """Bucket `size` into log-scale bands, sized so that a text's possible matches span two bands."""
    return F.floor(F.log(size) / (-2 * math.log(threshold)))


def _with_rarest_trigrams(
    texts: DataFrame, is_right_col: str, threshold: float
) -> DataFrame:
    """Compute each text's trigram count (`size`) and hashed prefix (`rarest`) for the k = 2 prefix filter.

    Each trigram also flips one bit of `bitmap`, so the Hamming distance between two bitmaps is at
    most the size of the symmetric difference of their trigram sets.
    """

    def flip_bit(bitmap: Column, trigram: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(trigram), 64)
        )
        return bitmap.bitwiseXOR(bit)

    trigram_sets = materialize(
        texts.select(
            "text", is_right_col, character_ngrams("text", 3).alias("trigrams")
        )
    )
    exploded = trigram_sets.select(
        "text", is_right_col, F.explode("trigrams").alias("trigram")
    )
    frequencies = exploded.groupBy("trigram").count()
    with_frequencies = lookup_join(
        exploded, frequencies, "trigram", "inner", spread_by="text"
    )
    ordered = with_frequencies.groupBy("text", is_right_col).agg(
        F.sort_array(F.collect_list(F.struct("count", "trigram")))["trigram"].alias(
            "trigrams"
        )
    )
    size = F.size("trigrams")
    prefix = F.slice("trigrams", 1, (size - F.ceil(size * threshold) + 2).cast("int"))
    return ordered.select(
        "text",
        is_right_col,
        size.alias("size"),
        F.aggregate("trigrams", F.lit(0).cast("bigint"), flip_bit).alias("bitmap"),
        F.transform(prefix, lambda trigram: F.xxhash64(trigram)).alias("rarest"),
    )


def _explode_signatures(
    texts: DataFrame, with_pairs: Column, with_singles: Column
) -> DataFrame:
    """Emit one row per `signature`: a hash of a text's `band` and one or two of its prefix trigrams.

    `reach` is an upper bound on the overlap with another text, if these are their first shared trigrams.
    """
    exploded = texts.select("*", F.posexplode("rarest").alias("place", "trigram"))
    preceding = F.when(with_pairs, F.slice("rarest", 1, F.col("place"))).otherwise(
        F.array()
    )
    paired_trigrams = F.when(with_singles, F.array_append(preceding, None)).otherwise(
        preceding
    )
    max_overlap = (
        F.col("size") - F.col("place") + F.col("partner").isNotNull().cast("int")
    )
    return exploded.withColumn("partner", F.explode(paired_trigrams)).select(
        F.xxhash64("band", "partner", "trigram").alias("signature"),
        F.struct("text", "size", "bitmap", max_overlap.alias("reach")).alias("side"),
    )
