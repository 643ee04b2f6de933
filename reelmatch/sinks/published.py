"""Expose the result table as a catalog view for SQL queries."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from reelmatch.sinks.catalog import CatalogBackingTable, CatalogView
from reelmatch.sinks.stores import ResultTable


class PublishedResults(ResultTable):
    """A `ResultTable` that exposes its committed rows, with repairs applied, as the catalog view `name`.

    The view is replaced atomically after each commit. If a job stops before that, the view
    keeps returning the previous snapshot until the next write or call to `create`.
    """

    def __init__(self, spark: SparkSession, path: str, name: str = "movies"):
        super().__init__(spark, path)
        self.name = name
        self._view = CatalogView(spark, name, path)
        self._writes, self._repair_writes = CatalogBackingTable(
            self, name
        ), CatalogBackingTable(self._repairs, name)

    def create(self, initial_rows: DataFrame | None = None) -> Self:
        """Create the table. If it already exists, only refresh its view."""
        if self.exists():
            self._publish()
        return super().create(initial_rows)

    def repair(self, results: DataFrame) -> None:
        super().repair(results)
        self._publish()

    def compact(self) -> None:
        super().compact()
        self._publish()

    def _write(self, rows: DataFrame, kind: str, label: str) -> None:
        super()._write(rows, kind, label)
        self._publish()

    def _publish(self) -> None:
        query = self._writes.query(self.folders())
        if self._repairs.exists() and not self._repairs.read().isEmpty():
            repairs_query = f"SELECT *, true AS repaired FROM ({self._repair_writes.query(self._repairs.folders())})"
            repair_columns = [*self._repairs.schema.names[1:], "repaired"]
            columns = ", ".join(
                (
                    f"coalesce(r.{name}, s.{name}) AS {name}"
                    if name in repair_columns
                    else f"s.{name}"
                )
                for name in self.schema.names
            )
            query = f"SELECT {columns} FROM ({query}) s LEFT JOIN ({repairs_query}) r ON r.id = s.id"
        self._view.define(query)
