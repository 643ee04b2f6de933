"""Test multi-step workflows, including restarts. The corrupt uploads are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reelmatch.sinks.tables import Table
from reelmatch.sources import saved_pages
from tests.support.compare import collect_rows
from tests.support.rows import (
    at,
    write_files,
    table,
)


def output(spark, tmp_path, table_name, *columns):
    return Table(spark, f"{tmp_path}/out/{table_name}").read().select(*columns)


def test_saved_pages_are_read_in_size_bounded_batches(tmp_path):
    pages = {f"{n}.html": bytes([n]) * 40 for n in range(7)}
    write_files(tmp_path, pages)
    batches = list(
        saved_pages._read_html_batches(
            tmp_path.as_uri(), 100, [pa.record_batch({"page_id": range(8)})]
        )
    )
    assert [batch.num_rows for batch in batches] == [3, 3, 2]
    assert collect_rows(pa.Table.from_batches(batches)) == list(
        enumerate([*pages.values(), None])
    )
