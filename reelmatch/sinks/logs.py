"""Append-only history that streaming jobs query in each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmatch.operators.clustered import KEY_HASH, prefilter_by_key_hash, with_key_hash
from reelmatch.sinks.tables import Table


class KeyedLog:
    """An append-only table sorted by a hash of `key`, so key lookups benefit from data skipping."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key
        self._table = Table(spark, path, StructType(list(fields)).add(KEY_HASH, "long"))

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append `rows`, and compact into one sorted run once the appended batches outgrow the previous run."""
        self._table.append(
            with_key_hash(rows, self.key).sortWithinPartitions(KEY_HASH), label
        )
        if self._table.is_fragmented():
            self._table.replace(with_key_hash(self.read(), self.key).orderBy(KEY_HASH))

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._table.read().drop(KEY_HASH)

    def of_keys(self, batch: DataFrame) -> DataFrame:
        """Return all rows whose key occurs in `batch`. The result may include false positives."""
        return prefilter_by_key_hash(
            self._table.read(), self.key, batch.select(self.key)
        )
