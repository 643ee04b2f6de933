"""Spark session creation and configuration helpers."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.reelmatch.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_session(app_name: str = "reelmatch") -> SparkSession:
    """Return the active session, or create one without the Spark UI. Sizing is left to `spark-submit`."""
    settings = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def set_default_conf(spark: SparkSession, key: str, value: int | str) -> None:
    """Set a config value for the rest of the session, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply `settings` for the duration of the block, skipping keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core inside the block; Spark defaults to one per path."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }
    return default_settings(spark, settings)
