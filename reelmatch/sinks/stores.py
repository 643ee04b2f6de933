"""Persistent tables for lookup results, current pages and the film catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.operators.extraction import get_latest_pages
from reelmatch.operators.keyed import newest
from reelmatch.operators.ordered import order_within_keys
from reelmatch.operators.results import conform_columns, filter_successful_lookups
from reelmatch.schemas import (
    FETCH_ORDER,
    INPUT_SCHEMAS,
    RESULT_FIELDS,
    string_columns_ddl,
)
from reelmatch.sinks.tables import KeyedTable, Table


def with_sequential_ids(
    rows: DataFrame, order: Sequence[str], offset: int
) -> DataFrame:
    """Add a consecutive `id` starting at `offset + 1`, sorted by `order`, which must be unique per row."""
    numbered = order_within_keys(rows, [], order).with_position("id").rows
    return numbered.withColumn("id", F.col("id") + offset)


class AutoIncrementTable(Table):
    """A table whose `id` column increases monotonically across writes."""

    def highest_id(self) -> int | None:
        """Return the maximum ID, or None if the table is empty. Scans only the latest non-empty write."""
        for folder in self._folders_newest_first():
            max_row = self._scan([folder]).select("id").orderBy(F.desc("id")).first()
            if max_row is not None:
                return max_row.id
        return None

    def last_id(self) -> int:
        """Return the last assigned ID, or 0 if the table is empty."""
        return self.highest_id() or 0


class ResultTable(AutoIncrementTable):
    """Stores every lookup result with an `id` in insertion order. Results are never deduplicated.

    Each row also records its lineage (a workbook cell or worker record), so a restarted job can
    tell what it has already stored, and whether a later retry `repaired` the row.
    """

    ORIGIN = ("run_id", "file_id", "sheet_row", "record_id")

    def __init__(self, spark: SparkSession, path: str):
        metadata_ddl = "run_id bigint, file_id bigint, sheet_row int, record_id bigint, repaired boolean"
        super().__init__(
            spark,
            path,
            f"id bigint, {string_columns_ddl(RESULT_FIELDS)}, {metadata_ddl}",
        )
        self._repairs = Table(
            spark,
            f"{path}/repairs",
            f"id bigint, {string_columns_ddl(RESULT_FIELDS[1:])}",
        )

    def read(self) -> DataFrame:
        """Return the current rows with all repairs applied."""
        rows = super().read()
        if not self._repairs.exists():
            return rows
        repairs = self._repairs.read().withColumn("repaired", F.lit(True))
        joined = rows.join(
            repairs.select("id", F.struct("*").alias("repair")), "id", "left"
        )
        repaired_columns = {
            name: F.coalesce(f"repair.{name}", name) for name in repairs.columns[1:]
        }
        return joined.withColumns(repaired_columns).drop("repair")

    def repair(self, results: DataFrame) -> None:
        """Override film fields and status without rewriting stored rows. Repair each `id` at most once."""
        self._repairs.append(results)

    def compact(self) -> None:
        """Compact the table into files sorted by ID, merging in the repairs. Query results are unchanged."""
        self.replace(self.read().orderBy("id"))
        if self._repairs.exists():
            self._repairs.replace(self._repairs.read().limit(0))

    def add(self, results: DataFrame, order: Sequence[str], label: str = "") -> None:
        """Append `results`, assigning new IDs in `order`. The input is evaluated more than once."""
        extra_columns = [
            column for column in results.columns if column in (*self.ORIGIN, *order)
        ]
        self.append(
            with_sequential_ids(
                conform_columns(results, extra_columns), order, self.last_id()
            ),
            label,
        )


class PageStore(KeyedTable):
    """Stores the latest fetch of each URL with its HTML, even if that fetch returned an error."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, INPUT_SCHEMAS["site_pages"], ["url"], FETCH_ORDER)

    def add(self, fetches: DataFrame, label: str = "") -> None:
        """Upsert a batch of fetches. A late-arriving older fetch never replaces a newer one."""
        self.merge(get_latest_pages(fetches), label)


class FilmCatalog(KeyedTable):
    """Stores the latest successful result per title key. A failed lookup never overwrites a film."""

    def __init__(self, spark: SparkSession, path: str):
        version_ddl = "emitted_at timestamp_ntz, source_id bigint"
        schema = f"title_key string, {string_columns_ddl(RESULT_FIELDS)}, {version_ddl}"
        super().__init__(
            spark, path, schema, ["title_key"], ["emitted_at", "source_id"]
        )

    def add_stored(self, results: DataFrame) -> None:
        """Upsert rows from the result table. They have no timestamp, so worker records take precedence."""
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        self._add(
            results.withColumns(
                {"emitted_at": null_timestamp, "source_id": F.col("id")}
            )
        )

    def add_records(self, records: DataFrame) -> None:
        """Upsert accepted records from remote workers."""
        self._add(records.withColumn("source_id", F.col("record_id")))

    def changes_since(self, snapshot: DataFrame) -> DataFrame:
        """Mark each title 'inserted', 'updated' or 'unchanged' relative to a `snapshot` from an earlier `read`."""
        fields = F.struct(*RESULT_FIELDS)
        change_kind = (
            F.when(F.col("before").isNull(), "inserted")
            .when(F.col("before") == fields, "unchanged")
            .otherwise("updated")
        )
        return (
            self.read()
            .join(
                snapshot.select("title_key", fields.alias("before")),
                "title_key",
                "left",
            )
            .select("title_key", *RESULT_FIELDS, change_kind.alias("change_kind"))
        )

    def _add(self, results: DataFrame) -> None:
        self.merge(newest(filter_successful_lookups(results), self.keys, self.order))
