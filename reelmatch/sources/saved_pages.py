"""Read a folder of pages saved by a fetcher: `<page_id>.html` files and a JSON Lines `index`."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.files import HadoopPath, ExecutorFolder
from reelmatch.session import get_parallelism

INDEX_NAME = "index"
INDEX_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
FILES_PER_TASK = 5_000
BATCH_BYTES = 32 * 2**20


def read_saved_pages(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return one row per index entry with its `html`: null if the file is missing, '' if it is empty.

    File names come from the index, which avoids listing the folder. Each task reads the files for its
    own entries, so HTML is never shuffled, and buffers about `batch_bytes` at a time.
    A malformed index fails the job.
    """
    index = spark.read.json(f"{folder}/{INDEX_NAME}", INDEX_SCHEMA, mode="FAILFAST")
    read_html = partial(
        _read_html_batches, HadoopPath(spark, folder).uri(), batch_bytes
    )

    # Index entries are tiny compared with their files, so partition by file count rather than index size.
    num_partitions = max(index.count() // FILES_PER_TASK, get_parallelism(spark))
    pages = (
        index.repartition(num_partitions, "page_id")
        .distinct()
        .mapInArrow(read_html, f"{INDEX_SCHEMA}, html binary")
    )
    return pages.withColumn("html", F.col("html").cast("string"))


def _read_html_batches(
    uri: str, batch_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = ExecutorFolder(uri)
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for rows_read, page_id in enumerate(batch["page_id"].to_pylist(), start=1):
            buffer.append(folder.read(f"{page_id}.html"))
            buffered_bytes += len(buffer[-1] or b"")
            if buffered_bytes >= batch_bytes or rows_read == batch.num_rows:
                yield batch[rows_read - len(buffer) : rows_read].append_column(
                    "html", pa.array(buffer, pa.binary())
                )
                buffer, buffered_bytes = [], 0
