"""Arrow batching helpers that limit Python worker memory regardless of row count or row size."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from reelmatch.session import ARROW_BATCH_BYTES_KEY, set_default_conf

BATCH_BYTES = 4 * 2**20

# Python objects use many times more memory than the text they were parsed from.
MAX_BUFFER_BYTES = 2**19


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, unless the user has configured a batch size."""
    set_default_conf(spark, ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def iter_bounded_arrays(
    sized_values: Iterable[tuple[int, object]], arrow_type: pa.DataType
) -> Iterator[pa.Array]:
    """Yield the values in order as Arrow arrays, flushing whenever the buffer reaches `MAX_BUFFER_BYTES`."""
    buffer, buffered_bytes = [], 0
    for size, value in sized_values:
        buffer.append(value)
        buffered_bytes += size
        if buffered_bytes >= MAX_BUFFER_BYTES:
            yield pa.array(buffer, arrow_type)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.array(buffer, arrow_type)
