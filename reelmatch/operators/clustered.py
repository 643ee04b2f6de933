"""Data skipping for tables clustered by key hash, so a small batch reads only a few Parquet pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.keyed import bloom_prefilter
from reelmatch.operators.sizes import estimate_bytes

KEY_HASH = "key_hash"

# Below this size, a full scan is faster than collecting the lookup keys.
MIN_BYTES_TO_SEEK = 64 * 2**20
MAX_SOUGHT_KEYS = 512


def with_key_hash(rows: DataFrame, key: str) -> DataFrame:
    """Add the `KEY_HASH` column used as the sort key."""
    return rows.withColumn(KEY_HASH, F.xxhash64(key))


def should_use_data_skipping(table: DataFrame) -> bool:
    """Return whether `table` is large enough to benefit from data skipping."""
    return estimate_bytes(table) >= MIN_BYTES_TO_SEEK


def prefilter_by_key_hash(
    table: DataFrame, key: str, lookup_keys: DataFrame
) -> DataFrame:
    """Prefilter a table written using `with_key_hash`, falling back to `keyed.bloom_prefilter`.

    Up to `MAX_SOUGHT_KEYS` hashes are pushed down to the Parquet scan, which skips row groups and
    pages whose min/max range contains none of them. Rows with a null hash always pass that filter.
    """
    predicate = build_pushdown_filter(
        table, KEY_HASH, lookup_keys.select(F.xxhash64(*lookup_keys.columns))
    )
    filtered = (
        bloom_prefilter(table, key, lookup_keys)
        if predicate is None
        else table.where(predicate | F.col(KEY_HASH).isNull())
    )
    return filtered.drop(KEY_HASH)


def build_pushdown_filter(
    table: DataFrame, column: str, lookup_keys: DataFrame
) -> Column | None:
    """Return a pushdown predicate for `lookup_keys`, or None if there are too many or `table` is small."""
    if not should_use_data_skipping(table):
        return None
    values = [
        value for (value,) in lookup_keys.dropna().distinct().take(MAX_SOUGHT_KEYS + 1)
    ]
    return _balanced_isin(column, values) if len(values) <= MAX_SOUGHT_KEYS else None


def _balanced_isin(column: str, values: list) -> Column:
    """Build a balanced OR tree of equalities, since Parquet uses only the min and max of a long `isin`."""
    if len(values) <= 1:
        return F.col(column).isin(values)
    return _balanced_isin(column, values[::2]) | _balanced_isin(column, values[1::2])
