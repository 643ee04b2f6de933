"""Parquet tables with atomic writes.

Each write goes to a new subfolder and is committed by creating an empty marker of the same name in
`_commits`. Nothing is overwritten or renamed, so an interrupted job leaves the previous version readable,
even on an object store, and each DataFrame sees a snapshot of the table as of when it was read. Only
one writer at a time is supported. Parquet files in the table's root folder count as its first write.
Commit markers are paginated, so a write reads at most two pages regardless of the history's length.
"""

from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmatch.files import UniqueFolder, HadoopPath
from reelmatch.operators.keyed import newest
from reelmatch.validation import InputError

WRITES_BETWEEN_SIZE_CHECKS = 16
MARKERS_PER_PAGE = 64


class _Write(NamedTuple):
    folder: str
    number: int
    replaces: bool
    label: str
    page: int


class Table:
    """A Parquet table stored at `path`.

    With a `schema`, the table reads as empty until the first write, and written rows are conformed
    to the schema by column name. Otherwise the schema is inferred from the files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._writes_until_size_check = 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._folders_newest_first())

    def create(self, initial_rows: DataFrame | None = None) -> Self:
        """Create the table if it does not exist, either empty or with `initial_rows`."""
        if not self.exists():
            self.append(self.read() if initial_rows is None else initial_rows)
        return self

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._scan(self.folders())

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append `rows`. For idempotent replays, skip a `label` seen in the last `MARKERS_PER_PAGE` writes."""
        self._write(rows, "append", label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the table's contents with `rows`, which may be derived from the table itself."""
        self._write(rows, "replace", label)

    def folders(self) -> list[str]:
        """Return the subfolders that hold the current rows, oldest first."""
        return list(self._folders_newest_first())[::-1]

    def is_fragmented(self) -> bool:
        """Return whether compaction is due because the deltas have grown as large as the base write.

        Call after each write. Sizes are checked less often as writes accumulate.
        """
        self._writes_until_size_check -= 1
        if self._writes_until_size_check > 0:
            return False
        base_size, *delta_sizes = (
            HadoopPath(self.spark, folder).size() for folder in self.folders()
        )
        self._writes_until_size_check = max(
            WRITES_BETWEEN_SIZE_CHECKS - 1 - len(delta_sizes), len(delta_sizes) // 4
        )
        return (
            len(delta_sizes) + 1 >= WRITES_BETWEEN_SIZE_CHECKS
            and sum(delta_sizes) >= base_size
        )

    def _folders_newest_first(self) -> Iterator[str]:
        for write in self._writes_newest_first():
            yield write.folder
            if write.replaces:
                return
        if HadoopPath(
            self.spark, root_files_glob := f"{self.path}/*.parquet"
        ).matches_any():
            yield root_files_glob

    def _writes_newest_first(self) -> Iterator[_Write]:
        def is_missing(page: int) -> bool:
            return not HadoopPath(self.spark, self._page(page)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        for page in reversed(
            range(
                bisect(range(upper_bound), False, upper_bound // 2 + 1, key=is_missing)
            )
        ):
            for name in reversed(HadoopPath(self.spark, self._page(page)).names()):
                number, kind, label = (
                    name.removeprefix("write=").rpartition("-")[0].split("-", 2)
                )
                yield _Write(
                    f"{self.path}/{name}",
                    int(number),
                    kind == "replace",
                    unquote(label),
                    page,
                )

    def _page(self, page: int) -> str:
        return f"{self.path}/_later_commits/{page}" if page else f"{self.path}/_commits"

    def _scan(self, folders: list[str]) -> DataFrame:
        if self.schema is None:
            if not folders:
                raise InputError(f"There is no table at {self.path}")
            return self.spark.read.parquet(*folders)
        if not folders:
            return self.spark.range(0).drop("id").to(self.schema.toNullable())
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, rows: DataFrame, kind: str, label: str) -> None:
        recent_writes = list(islice(self._writes_newest_first(), MARKERS_PER_PAGE))
        if label and any(write.label == label for write in recent_writes):
            return
        if self.schema is not None:
            rows = rows.to(self.schema.toNullable())
        number, page = (
            (recent_writes[0].number + 1, recent_writes[0].page)
            if recent_writes
            else (1, 0)
        )
        page += sum(write.page == page for write in recent_writes) // MARKERS_PER_PAGE
        name = f"write={number:09d}-{kind}-{quote(label, safe='')}"
        folder = UniqueFolder(self.spark, self.path, name)
        try:
            self._write_files(rows, folder.path)
            if list(islice(self._writes_newest_first(), 1)) != recent_writes[:1]:
                raise RuntimeError(f"Another job wrote to {self.path} in the meantime")
        except Exception:
            folder.discard()
            raise
        HadoopPath(self.spark, f"{self._page(page)}/{folder.name}").touch()

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)


class KeyedTable(Table):
    """A merge-on-read table that keeps the row with the greatest `order` for each key.

    A merge only appends its batch, so its cost scales with the batch size, and merges are idempotent
    and order-independent. Reads deduplicate by key. Once the appended batches have grown as large
    as the base data, the table is compacted to remove superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys, self.order = keys, order

    def merge(self, rows: DataFrame, label: str = "") -> None:
        """Upsert `rows`, which must contain at most one row per key."""
        self.append(rows, label)
        if self.is_fragmented():
            self.replace(self.read())

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded ones, so callers can filter before deduplicating."""
        return super().read()

    def read(self, **derived_columns: Column) -> DataFrame:
        """Return one row per key. `derived_columns` are computed before the shuffle to reduce its size."""
        folders = self.folders()
        rows = self._scan(folders).withColumns(derived_columns)
        return newest(rows, self.keys, self.order) if len(folders) > 1 else rows


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at `path` with `rows`, then read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
