"""Split Arrow batches into size-bounded chunks for vectorized processing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelmatch.session import ARROW_BATCH_BYTES_KEY, set_default_conf

# Intermediate arrays are about 20 times the size of the input text.
CHUNK_BYTES = 4 * 2**20


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Set Spark's Arrow batch size to about one chunk, unless the user has already configured it."""
    set_default_conf(spark, ARROW_BATCH_BYTES_KEY, CHUNK_BYTES)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Spark's idle workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split items into contiguous slices whose `sizes` sum to at most `limit`, excluding each slice's last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or numeric list, or 0 for nulls."""
    if pa.types.is_list(values.type):
        return (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy()


def batch_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks that each hold up to roughly `limit` bytes of `column`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in chunk_slices(byte_sizes(batch[column]), limit)
        )
        release_memory()


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to its input columns one chunk at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        sizes = sum(byte_sizes(column).astype(np.int64) for column in columns)
        chunk_results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in chunk_slices(sizes)
        )
        result = pa.concat_arrays(list(chunk_results))
        release_memory()
        return result

    return F.arrow_udf(apply_in_chunks, return_type)


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from the equal-length arrays in `fields`."""
    return pa.record_batch(fields).to_struct_array()
