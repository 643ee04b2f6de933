"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmatch.scratch import materialize, temporary_tables
from reelmatch.session import (
    get_parallelism,
    default_settings,
    is_local,
    limit_listing_parallelism,
)

# Without a watermark, deduplication state grows indefinitely, so keep it off the heap in RocksDB.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Writes a stream in micro-batches to tables in `output_dir`, alongside its checkpoint.

    Spark replays a batch if the job stopped before completing it. To stay idempotent, `commit`
    labels each write with its batch, and tables skip labels they have already committed.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, output_dir: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.output_dir = output_dir

    @abstractmethod
    def commit(self, batch: DataFrame, batch_id: int, label: str) -> None:
        """Write one micro-batch. It is already materialized, so repeated reads are cheap."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output of all batches committed so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every `interval` (e.g. '1 minute'). If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(self._commit)
            .trigger(**trigger)
        )
        settings = dict(ROCKSDB_STATE_CONF)
        if is_local(self.spark):
            # State partitions are not coalesced, so the default would put 200 state stores on one machine.
            settings["spark.sql.shuffle.partitions"] = str(get_parallelism(self.spark))
        with default_settings(self.spark, settings):
            return writer.start()

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its `result`."""
        with limit_listing_parallelism(self.spark):
            self.start(interval).awaitTermination()
        return self.result()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            self.commit(materialize(batch), batch_id, f"batch{batch_id}")
