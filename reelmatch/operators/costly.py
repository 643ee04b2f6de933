"""Helpers for operations that cost far more per row than Spark assumes, such as HTML parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.sizes import estimate_bytes
from reelmatch.session import get_parallelism

MIN_BYTES_PER_CORE = 2 * 2**20


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating `expression`.

    The optimizer inlines projected expressions into filters, but does not inline generator output.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition `rows` if its estimated size is too small for Spark to give every core a task."""
    if rows.isStreaming:
        return rows
    parallelism = get_parallelism(rows.sparkSession)
    return (
        rows.repartition(parallelism)
        if estimate_bytes(rows) < parallelism * MIN_BYTES_PER_CORE
        else rows
    )
