"""Skew-tolerant window functions over each key's ordered rows.

A plain window sorts all rows of a key in one task. Here a hot key is range-partitioned into slices
at sampled boundaries. Windows run within slices, and the state carried over from preceding slices
(their total or last value) comes from a one-row summary per slice. Sampling only determines the
boundaries; results are always exact.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelmatch.operators.costly import with_column_evaluated_once
from reelmatch.operators.sizes import fits_one_task
from reelmatch.session import get_parallelism, get_rows_per_task

MAX_RANGE_BOUNDARIES = 8191
SAMPLES_PER_SLICE = 16


def order_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_like: DataFrame | None = None,
    is_summary: bool = False,
) -> "OrderedRows":
    """Order each key's rows by `order`, ascending. With no keys, the whole table is one sequence.

    Key and order columns must not be null. This counts the rows, and samples them if there are too
    many for one task. If `df` is expensive, pass a cheaper DataFrame with the same key and order
    columns as `sized_like`. A table without keys is distributed across all cores regardless of
    size, unless `is_summary` marks it as an aggregate of a larger one.
    """
    spark = df.sparkSession
    sizing_df = df if sized_like is None else sized_like
    min_slices = 0 if keys or is_summary else get_parallelism(spark)
    row_count = 0 if not min_slices and fits_one_task(sizing_df) else sizing_df.count()
    num_slices = min(
        max(row_count // get_rows_per_task(spark), min_slices), MAX_RANGE_BOUNDARIES
    )
    if not num_slices:
        return OrderedRows(df.withColumn("_slice", F.lit(0)), keys, order, is_cut=False)

    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1))
    sort_key = F.struct(F.xxhash64(F.lit(0), *keys).alias("_key_hash"), *order)
    slice_no = _slice_number(
        sizing_df.select(sort_key.alias("_place")).sample(fraction, seed=0)
    )
    sliced = with_column_evaluated_once(
        df.withColumn("_place", sort_key), "_slice", slice_no
    )
    return OrderedRows(sliced.drop("_place"), keys, order, is_cut=True)


def _slice_number(sample: DataFrame) -> Column:
    """Map the `_place` sort key to an ascending slice number, or -1 if its key has no range boundaries.

    Every `SAMPLES_PER_SLICE`th sampled row of a key is a boundary, so small keys get none. The boundaries,
    at most `MAX_RANGE_BOUNDARIES`, become a literal in the plan, so retried tasks see the same ones.
    """
    sort_key = F.col("_place")
    key_hash = F.col("_place._key_hash")
    sorted_samples = F.sort_array(F.collect_list(sort_key))
    key_boundaries = F.filter(
        sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    all_boundaries = F.slice(
        F.sort_array(F.flatten(F.collect_list("cuts"))), 1, MAX_RANGE_BOUNDARIES
    )
    boundaries_json, hot_key_hashes, num_boundaries = (
        sample.groupBy(key_hash)
        .agg(key_boundaries.alias("cuts"))
        .agg(
            F.to_json(all_boundaries),
            F.array_distinct(all_boundaries["_key_hash"]),
            F.size(all_boundaries),
        )
        .first()
    )
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(sample.schema["_place"].dataType)
    )

    def advance(offset: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, offset + stride - 1) <= sort_key, offset + stride
        ).otherwise(offset)

    strides = [2**power for power in range(num_boundaries.bit_length(), -1, -1)]
    binary_search = F.aggregate(F.lit(strides), F.lit(0), advance)
    return F.when(key_hash.isin(hot_key_hashes), binary_search).otherwise(-1)


@dataclass(frozen=True)
class OrderedRows:
    """The result of `order_within_keys`. Chained steps share one shuffle; `rows` returns the output."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with the columns added so far."""
        return self.sliced.drop("_slice")

    def with_previous(self, name: str, *columns: str) -> "OrderedRows":
        """Add a struct of the preceding row's `columns`; null for the key's first row."""
        value = F.struct(*columns)
        df = self._with_earlier(
            F.max_by(value, F.struct(*self.order)), F.last("_summary")
        )
        return self._adding(
            df, name, F.coalesce(F.lag(value).over(self._window()), "_earlier")
        )

    def with_latest(self, name: str, value: Column) -> "OrderedRows":
        """Add the last non-null `value` up to and including the current row (forward fill)."""
        slice_latest = F.last(value, ignorenulls=True).over(self._so_far())
        slice_agg = F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))
        df = self._with_earlier(slice_agg, F.last("_summary", ignorenulls=True))
        return self._adding(df, name, F.coalesce(slice_latest, "_earlier"))

    def with_running_sum(self, name: str, value: Column) -> "OrderedRows":
        """Add the sum of the non-null `value` up to and including the current row."""
        slice_running_sum = F.sum(value).over(self._so_far())
        df = self._with_earlier(F.sum(value), F.sum("_summary"))
        return self._adding(
            df, name, slice_running_sum + F.coalesce("_earlier", F.lit(0))
        )

    def with_position(self, name: str) -> "OrderedRows":
        """Add a 1-based row number within each key, as a bigint."""
        return self.with_running_sum(name, F.lit(1))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _so_far(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _with_earlier(self, slice_agg: Column, merge_agg: Column) -> DataFrame:
        """Add `_earlier`: `merge_agg` over the `slice_agg` results of the key's preceding slices."""
        if not self.is_cut:
            return self.sliced.withColumn("_earlier", F.lit(None))
        slice_keys = [*self.keys, "_slice"]
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # At most two slices per boundary, which bounds this window. Summaries may hold long strings, so
        # Spark decides whether to broadcast them; the rows are shuffled by these keys anyway.
        carryover = (
            self.sliced.where(F.col("_slice") >= 0)
            .groupBy(*slice_keys)
            .agg(slice_agg.alias("_summary"))
            .select(*slice_keys, merge_agg.over(preceding_window).alias("_earlier"))
        )
        return self.sliced.join(carryover, slice_keys, "left")

    def _adding(self, df: DataFrame, name: str, value: Column) -> "OrderedRows":
        return replace(self, sliced=df.withColumn(name, value).drop("_earlier"))


def with_island_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Number each key's runs of consecutive rows with equal `columns` (gaps and islands).

    Adds a 1-based `stretch_no` and a `starts_stretch` flag. Comparisons are null-safe.
    """
    is_island_start = ~F.struct(*columns).eqNullSafe(F.col("_previous"))
    return (
        order_within_keys(df, keys, order, sized_like)
        .with_previous("_previous", *columns)
        .with_running_sum("stretch_no", is_island_start.cast("int"))
        .rows.withColumn("starts_stretch", is_island_start)
        .drop("_previous")
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    row_order: tuple[Column, Column],
    version_order: tuple[Column, Column],
    name: str,
    hot_keys: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join each row to its key's latest version at or before the row's time, as the struct `name`.

    Both orders are (time, id); ties between versions are broken by highest id. Null keys never
    match. Rows and versions are unioned into one sequence per key rather than joined pairwise, so
    the cost per key is the sum of their counts, not the product.

    Detecting and slicing hot keys takes three extra passes over both sides. Pass known `hot_keys` from
    a `KeyTally` to skip those passes: these keys are salted, and all others are assumed to be small.
    """
    has_key = F.col(key).isNotNull()

    def to_events(
        side: DataFrame, order: Sequence[Column], is_row: bool, payload: Column
    ) -> DataFrame:
        event_time, event_id = order
        return side.where(has_key).select(
            F.col(key).alias("_key"),
            event_time.alias("_time"),
            F.lit(is_row).alias("_is_row"),
            event_id.alias("_id"),
            payload,
        )

    version = F.struct(*versions.drop(key).columns).alias("_version")
    events = to_events(df, row_order, True, F.col("*")).unionByName(
        to_events(versions, version_order, False, version), allowMissingColumns=True
    )
    sized_like = events if hot_keys is None else events.limit(0)
    events, keys = (
        (_with_salt(events, hot_keys), ["_key", "_salt"])
        if hot_keys
        else (events, ["_key"])
    )
    joined = (
        order_within_keys(events, keys, ["_time", "_is_row", "_id"], sized_like)
        .with_latest(name, F.col("_version"))
        .rows.where("_is_row")
        .withColumn(key, F.col("_key"))
        .select(*df.columns, name)
    )
    return joined.unionByName(df.where(~has_key), allowMissingColumns=True)


def _with_salt(events: DataFrame, hot_keys: Mapping[int, int]) -> DataFrame:
    """Assign each row one `_salt`, and replicate each version across all salts of its key."""
    buckets_by_hash = F.create_map(
        *(F.lit(number).cast("bigint") for pair in hot_keys.items() for number in pair)
    )
    num_buckets = F.coalesce(
        F.try_element_at(buckets_by_hash, F.xxhash64("_key")), F.lit(1)
    )
    row_salt = F.array(F.pmod(F.xxhash64("_id"), num_buckets))
    all_salts = F.sequence(F.lit(0), num_buckets - 1)
    return events.withColumn(
        "_salt", F.explode(F.when(F.col("_is_row"), row_salt).otherwise(all_salts))
    )
