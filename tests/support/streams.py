"""Helpers for writing input files to a streaming job and injecting write failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmatch.sources.tables import read_stream
from tests.support.rows import make_arrow_table
from tests.support.stops import stop_before_write


class FileStreamSource:
    """A streaming source for one input table, backed by a directory of Parquet files."""

    def __init__(self, spark, tmp_path, name):
        self.name, self.folder = name, tmp_path / name
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), name)

    def send(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.name, rows), staging_path := self.folder / ".draft"
        )
        staging_path.rename(self.folder / f"{file_index}.parquet")


def run_with_write_failure(job, table_name):
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_before_write(
        table_name
    ):
        job.run()
