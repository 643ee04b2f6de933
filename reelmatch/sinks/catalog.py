"""Spark catalog tables, for SQL-only clients and shuffle-free joins.

Each committed write of a `Table` is registered as a partition of an external catalog table, and queries
filter to the current range of writes. No files are copied or moved, and uncommitted writes are never
registered. The files remain the source of truth: a session with an empty catalog registers them again.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmatch.files import HadoopPath
from reelmatch.session import get_shuffle_partitions
from reelmatch.sinks.tables import KeyedTable, Table
from reelmatch.validation import InputError

_OWNER_PROPERTY = "reelmatch.path"


class CatalogBackingTable:
    """The external catalog table for `table`, named from a hash of its path.

    It is created in the database of `sibling_name`, or the current database if that name is unqualified.
    """

    def __init__(self, table: Table, sibling_name: str = "", clustering: str = ""):
        self._table, self._clustering = table, clustering
        self._location = HadoopPath(table.spark, table.path).absolute()
        database = (
            sibling_name.rpartition(".")[0] or table.spark.catalog.currentDatabase()
        )
        self._name = f"`{database}`.reelmatch_{hashlib.sha256(self._location.encode()).hexdigest()[:24]}"
        self._entered: set[str] = set()

    def query(self, folders: Sequence[str]) -> str:
        """Register `folders` as partitions and return SQL that selects their rows.

        `folders` must be one or more consecutive committed writes.
        """
        spark = self._table.spark
        columns = ", ".join(self._table.schema.names)
        if not self._entered:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name} ({self._table.schema.toNullable().toDDL()}, part STRING)"
                f" USING parquet PARTITIONED BY (part) {self._clustering} LOCATION {_sql_string_literal(self._location)}"
            )
        if new_folders := [folder for folder in folders if folder not in self._entered]:
            spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {' '.join(map(self._partition, new_folders))}"
            )
            self._entered.update(new_folders)
        return f"SELECT {columns} FROM {self._name} WHERE part BETWEEN {_partition_value(folders[0])} AND {_partition_value(folders[-1])}"

    def _partition(self, folder: str) -> str:
        location = HadoopPath(
            self._table.spark, folder.removesuffix("/*.parquet")
        ).absolute()
        return f"PARTITION (part = {_partition_value(folder)}) LOCATION {_sql_string_literal(location)}"


class CatalogView:
    """A view over the table at `path`. Raises `InputError` if `name` belongs to an unrelated table or view."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
            raise InputError(f"Not a plain table name: {name!r}")
        self._spark = spark
        self._name = name
        self._owner = HadoopPath(spark, path).absolute()
        if spark.catalog.tableExists(name):
            if (
                spark.sql(f"SHOW TBLPROPERTIES {name} ('{_OWNER_PROPERTY}')")
                .first()
                .value
                != self._owner
            ):
                raise InputError(f"The name {name} already stands for another table")

    def define(self, query: str) -> None:
        """Atomically create or update the view with `query` as its definition."""
        if self._spark.catalog.tableExists(self._name):
            self._spark.sql(f"ALTER VIEW {self._name} AS {query}")
        else:
            self._spark.sql(
                f"CREATE VIEW {self._name} TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_sql_string_literal(self._owner)}) AS {query}"
            )


class BucketedTable(KeyedTable):
    """A `KeyedTable` bucketed by `key`, so that reads and joins on the key avoid shuffling it.

    The bucket count is fixed by the first write and defaults to the session's number of shuffle
    partitions. It determines read parallelism, so size `buckets` for the table's growth.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        order: Sequence[str],
        buckets: int | None = None,
    ):
        bucket_folders = [
            name
            for name in HadoopPath(spark, path).names()
            if name.endswith("_buckets")
        ]
        self.buckets = (
            int(bucket_folders[0].removesuffix("_buckets"))
            if bucket_folders
            else buckets or get_shuffle_partitions(spark)
        )
        super().__init__(spark, f"{path}/{self.buckets}_buckets", schema, [key], order)
        self._writes = CatalogBackingTable(
            self, clustering=f"CLUSTERED BY ({key}) INTO {self.buckets} BUCKETS"
        )

    def versions_query(self) -> str:
        """Return SQL that selects all row versions in the current writes, including superseded ones."""
        return self._writes.query(self.folders())

    def _scan(self, folders: list[str]) -> DataFrame:
        return (
            self.spark.sql(self._writes.query(folders))
            if folders
            else super()._scan(folders)
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        """Write bucketed files through a staging table, since `bucketBy` requires `saveAsTable`.

        The staging table is external, so dropping it leaves the files in place.
        """
        staging_table = f"reelmatch_write_{uuid.uuid4().hex}"
        writer = df.repartition(self.buckets, *self.keys).write.bucketBy(
            self.buckets, *self.keys
        )
        writer.sortBy(*self.keys).saveAsTable(
            staging_table, "parquet", path=HadoopPath(self.spark, folder).absolute()
        )
        df.sparkSession.sql(f"DROP TABLE {staging_table}")


def create_scratch_database(spark: SparkSession, folder: str) -> str:
    """Create a uniquely named catalog database in `folder` and return its name."""
    name = f"trial_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {_sql_string_literal(HadoopPath(spark, f'{folder}/{name}').absolute())}"
    )
    return name


def _partition_value(folder: str) -> str:
    """Return the folder's write number as a SQL string literal.

    Write numbers are zero-padded to sort lexicographically. Unversioned files sort before all writes.
    """
    match = re.search(r"/write=([0-9]+)-[^/]*\Z", folder)
    return _sql_string_literal(match[1] if match else "0")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
