"""DataFrame size estimates for choosing between equivalent query plans."""

from pyspark.sql import DataFrame

from reelmatch.session import get_rows_per_task

# Approximate minimum size of a row in a compressed table.
MIN_BYTES_PER_ROW = 8


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not scan the data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_max_rows(df: DataFrame) -> int:
    """Return an approximate upper bound on the row count, based on the estimated size in bytes."""
    return estimate_bytes(df) // MIN_BYTES_PER_ROW


def fits_one_task(df: DataFrame, cost_per_row: int = 1) -> bool:
    """Check whether `df` clearly fits in one task and need not be counted, e.g. a small micro-batch."""
    return estimate_max_rows(df) * cost_per_row < get_rows_per_task(df.sparkSession)
