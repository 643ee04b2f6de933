"""Streaming metrics for lookups and fetches.

Both jobs are streaming aggregations that upsert their updated rows into a table. Counts increase
monotonically, so they also serve as the version column that identifies the latest row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.films import status_class
from reelmatch.sinks.tables import KeyedTable
from reelmatch.sources.records import RECORD_COLUMNS, read_payloads
from reelmatch.streaming.job import StreamJob

FIRST_ERROR_STATUS = 400
TOO_MANY_REQUESTS = 429

_PROGRESS_COLUMNS = {
    "rejected": "rejected",
    "success": "success",
    "detail_failed": "detail_failed",
    "no_match": "no_match",
    "other": "other_status",
}


class RunProgress(StreamJob):
    """Maintains per-run record counts, in total and by status, in the `progress` table."""

    output_mode = "update"

    def __init__(self, deliveries: DataFrame, output_dir: str):
        category = F.when(F.col("accepted"), status_class(F.col("status"))).otherwise(
            "rejected"
        )
        progress_df = (
            read_payloads(deliveries)
            .select(*RECORD_COLUMNS, category.alias("kind"))
            .dropDuplicates(["record_id"])
            .groupBy("run_id")
            .agg(
                F.count("*").alias("records"),
                *(
                    F.count_if(F.col("kind") == value).alias(column)
                    for value, column in _PROGRESS_COLUMNS.items()
                ),
                F.max("emitted_at").alias("last_emitted_at"),
            )
        )
        super().__init__(progress_df, output_dir)
        self.progress = KeyedTable(
            self.spark,
            f"{output_dir}/progress",
            progress_df.schema,
            ["run_id"],
            ["records"],
        )

    def commit(self, batch_df: DataFrame, batch_no: int, label: str) -> None:
        self.progress.merge(batch_df, label)

    def result(self) -> DataFrame:
        return self.progress.read()


class FetchHealth(StreamJob):
    """Maintains failed and throttled fetch counts per sliding window in the `windows` table."""

    output_mode = "update"

    def __init__(
        self,
        fetches: DataFrame,
        output_dir: str,
        length: str = "6 hours",
        slide: str = "1 hour",
    ):
        status = F.col("http_status")
        windows_df = (
            fetches.select("page_id", "fetched_at", "http_status")
            .dropDuplicates(["page_id"])
            .groupBy(
                F.window("fetched_at", length, slide)["start"].alias("window_start")
            )
            .agg(
                F.count("*").alias("fetches"),
                F.count_if(status.isNull() | (status >= FIRST_ERROR_STATUS)).alias(
                    "failed"
                ),
                F.count_if(status == TOO_MANY_REQUESTS).alias("throttled"),
            )
            .withColumn("failed_share", F.col("failed") / F.col("fetches"))
        )
        super().__init__(windows_df, output_dir)
        self.windows = KeyedTable(
            self.spark,
            f"{output_dir}/windows",
            windows_df.schema,
            ["window_start"],
            ["fetches"],
        )

    def commit(self, batch_df: DataFrame, batch_no: int, label: str) -> None:
        self.windows.merge(batch_df, label)

    def result(self) -> DataFrame:
        return self.windows.read()
