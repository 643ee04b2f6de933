"""Per-key building blocks that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.operators.naming import unique_column_name
from reelmatch.operators.sizes import fits_one_task, estimate_max_rows
from reelmatch.session import get_rows_per_task, get_shuffle_partitions

# For each task of a shuffle, this many keys may be salted, and a key may have this many pieces.
HOT_KEYS_PER_TASK = 16
SALT_BUCKETS_PER_TASK = 16

SAMPLES_PER_SALT_BUCKET = 100
TOP_N_SALT_BUCKETS = 64

# The 64-bit words of a sieve. Only those in use are broadcast, which takes some 100 MB at most.
BLOOM_FILTER_WORDS = 2_000_000

# Up to this many keys, a sieve lets less than 0.3% of the others through.
MAX_BROADCAST_KEYS = 2_000_000


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest `order` of each key. Rows that tie must be copies.

    This is an aggregation, so every task reduces a key to one row before the shuffle. Columns are
    aggregated one by one, so that those nobody uses are not even read.
    """
    age = F.struct(*order)
    others = [name for name in rows.columns if name not in (*keys, *order)]
    picked = rows.groupBy(*keys).agg(
        F.max(age).alias("_age"), *(F.max_by(name, age).alias(name) for name in others)
    )
    return picked.select(
        *(f"_age.{name}" if name in order else name for name in rows.columns)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    row_id: str,
) -> DataFrame:
    """The first `limit` rows of each key with their `position` from 1, for few and large keys.

    The best of random pieces of a key are found first; only those meet in one task.
    """

    def first_of_each(candidates: DataFrame, *groups: Column | str) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        return candidates.withColumn("position", position).where(
            F.col("position") <= limit
        )

    piece = F.pmod(F.xxhash64(row_id), F.lit(TOP_N_SALT_BUCKETS))
    return first_of_each(first_of_each(rows, *keys, piece), *keys)


def bloom_prefilter(
    rows: DataFrame, key: str, wanted: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Narrow a long history to the keys of one batch while it is scanned, without shuffling it.

    `wanted` is a single column. It is broadcast as a Bloom filter of bounded size, in which a key
    sets two bits of one word. So the rows of some other keys get through too: 2% of them if there
    are ten million keys, and most if there are over a hundred million. With `how` as 'left_anti',
    the result is the rows that do not get through.
    """

    def word_and_bits(column: str) -> tuple[Column, Column]:
        hashed = F.xxhash64(column)
        one = F.lit(1).cast("bigint")
        first, second = (
            F.call_function("shiftleft", one, F.shiftright(hashed, by) % 64)
            for by in (52, 58)
        )
        return F.pmod(hashed, BLOOM_FILTER_WORDS), first.bitwiseOR(second)

    word, bits = word_and_bits(*wanted.columns)
    word_name = unique_column_name(rows, "_word")
    bits_name = unique_column_name(rows, "_bits")
    words = wanted.select(word.alias(word_name), bits.alias(bits_name))
    if fits_one_task(wanted):
        words = words.coalesce(1)
    words = words.groupBy(word_name).agg(F.bit_or(bits_name).alias(bits_name))
    word, bits = word_and_bits(key)
    passes = (word == F.col(word_name)) & (bits.bitwiseAND(F.col(bits_name)) == bits)
    return rows.join(F.broadcast(words), passes, how)


def fits_bloom_filter(wanted: DataFrame) -> bool:
    """Whether `wanted` is plainly small enough for a `sieve` to let hardly any other key through."""
    return estimate_max_rows(wanted) < MAX_BROADCAST_KEYS


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    sized_like: DataFrame | None = None,
    cost_per_row: int = 1,
) -> DataFrame:
    """Join `rows`, where a key may be hot, to a `lookup` that has few rows per key.

    Neither side has to be small. The rows of a hot key are salted by a hash of `spread_by`, and
    only that key's lookup rows are repeated for each salt. The list of hot keys is broadcast, at 16
    bytes a key. It holds the largest, `HOT_KEYS_PER_TASK` for each shuffle partition, so on a cluster
    of any size a key joined unsalted is a small part of what an average task reads.

    `how` is 'left', 'inner', 'left_semi' or 'left_anti'. Hot keys are sampled right away, from the
    key column; if `rows` is costly, name a cheaper table with the same hot keys as `sized_like`.
    If a row may find many partners, a higher `cost_per_row` cuts keys into smaller pieces.
    """
    hot_keys = _find_hot_keys(
        rows if sized_like is None else sized_like, key, cost_per_row
    )
    if hot_keys is None:
        return rows.join(lookup, key, how)
    rows, lookup, salt = _salt_join_sides(rows, lookup, key, hot_keys, spread_by)
    return rows.join(lookup, [key, salt], how).drop(salt)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: tuple[str, str],
    cost_per_row: int,
) -> DataFrame:
    """An inner `lookup_join` where a key may be hot on either side; it is then cut into a grid."""
    hot_left, hot_right = (
        _find_hot_keys(side, key, cost_per_row) for side in (left, right)
    )
    salts = []
    if hot_left is not None:
        left, right, salt = _salt_join_sides(left, right, key, hot_left, spread_by[0])
        salts.append(salt)
    if hot_right is not None:
        right, left, salt = _salt_join_sides(right, left, key, hot_right, spread_by[1])
        salts.append(salt)
    return left.join(right, [key, *salts]).drop(*salts)


def _salt_join_sides(
    split: DataFrame, repeated: DataFrame, key: str, hot_keys: DataFrame, spread_by: str
) -> tuple[DataFrame, DataFrame, str]:
    """Give each row of `split` one salt of its key, and each row of `repeated` all; also names that column."""
    salt, hot_key, pieces = (
        unique_column_name(split, name, repeated)
        for name in ("_salt", "_hot_key", "_pieces")
    )
    hot_keys, key_pieces = hot_keys.toDF(hot_key, pieces), F.coalesce(pieces, F.lit(1))

    def with_salt(side: DataFrame, value: Column) -> DataFrame:
        marked = side.join(
            F.broadcast(hot_keys), F.xxhash64(key) == F.col(hot_key), "left"
        )
        return marked.withColumn(salt, value).drop(hot_key, pieces)

    one_salt = F.pmod(F.xxhash64(spread_by), key_pieces)
    every_salt = F.explode(F.sequence(F.lit(0), key_pieces - 1))
    return with_salt(split, one_salt), with_salt(repeated, every_salt), salt


def _find_hot_keys(rows: DataFrame, key: str, cost_per_row: int) -> DataFrame | None:
    """The hashes of the keys too large for one task, and their `_pieces`; None if there are none.

    They are fixed here, so that both sides of a join, and a task that runs again, see the same.
    """
    if fits_one_task(rows, cost_per_row):
        return None
    rows_per_piece = get_rows_per_task(rows.sparkSession) / cost_per_row
    share = min(1.0, SAMPLES_PER_SALT_BUCKET / rows_per_piece)
    pieces = F.ceil(F.col("count") / (share * rows_per_piece))
    tasks = get_shuffle_partitions(rows.sparkSession)
    found = (
        rows.select(F.xxhash64(key).alias("_hot_key"))
        .sample(share, seed=0)
        .groupBy("_hot_key")
        .count()
        .where(pieces > 1)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(HOT_KEYS_PER_TASK * tasks)
        .select(
            "_hot_key",
            F.least(pieces, F.lit(SALT_BUCKETS_PER_TASK * tasks)).alias("_pieces"),
        )
        .toArrow()
    )
    return rows.sparkSession.createDataFrame(found) if found.num_rows else None
