"""Test the table, database, report workbook and text export sinks."""

import os
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from reelmatch.files import HadoopPath
from reelmatch.operators import clustered
from reelmatch.operators.results import conform_columns
from reelmatch.scratch import materialize, get_checkpoint_folder, temporary_tables
from reelmatch.sinks import tables, text
from reelmatch.sinks.logs import KeyedLog
from reelmatch.sinks.stores import FilmCatalog, PageStore, ResultTable
from reelmatch.sinks.tables import Table
from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_fetch_row, write_files, table

EDGE_CASE_STRINGS = [
    None,
    "",
    "N/A",
    " padded\t",
    "a,\"b\",'c'",
    '"',
    '""',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#1",
    "=1+1",
    "007",
    "a\nb\r\nc\rd\r",
    "\x00\x01\x85 \ufeff",
    "é🎬",
]


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).where(
        "assert_true(id < 99, 'stopped') IS NULL"
    )


def make_movie_names_df(spark, names, first_id=0):
    return table(
        spark, "record_id bigint, movie_name string", list(enumerate(names, first_id))
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    id_table = Table(spark, str(tmp_path), "id bigint")
    assert not id_table.exists() and id_table.read().isEmpty()
    id_table.append(spark.range(2))
    for write in (id_table.append, id_table.replace):
        with pytest.raises(Exception, match="stopped"):
            write(make_failing_df(spark))
    spark.range(5).write.parquet(f"{tmp_path}/write=000000002-append--nevercommitted")
    id_table.append(spark.range(2, 3))
    assert_same_rows(id_table.read(), [(0,), (1,), (2,)])


def test_write_is_rejected_after_concurrent_commit(spark, tmp_path, monkeypatch):
    id_table = Table(spark, str(tmp_path), "id bigint")
    original_write = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        id_table.append(spark.range(7, 8))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        id_table.append(spark.range(1))
    assert_same_rows(id_table.read(), [(7,)])


def test_labelled_writes_are_idempotent_and_reads_are_snapshot_isolated(
    spark, tmp_path
):
    id_table = Table(spark, str(tmp_path), "id bigint")
    for label in ("2026-01/a b", "2026-01/a b", "2026"):
        id_table.append(spark.range(1), label)
    snapshot = id_table.read()
    id_table.replace(snapshot.select((F.col("id") + 1).alias("id")))
    assert_same_rows(snapshot, [(0,), (0,)])
    assert_same_rows(id_table.read(), [(1,), (1,)])


def test_commit_with_long_history_lists_few_markers_and_skips_replays(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(10_000):
        page = batch_id // tables.MARKERS_PER_PAGE
        folder = tmp_path / (f"_later_commits/{page}" if page else "_commits")
        write_files(folder, {f"write={batch_id + 1:09d}-append-batch{batch_id}-x": b""})
    list_dir, listed_names = HadoopPath.names, []
    monkeypatch.setattr(
        HadoopPath,
        "names",
        lambda path: listed_names.extend(list_dir(path)) or list_dir(path),
    )

    id_table = Table(spark, str(tmp_path), "id bigint")
    id_table.append(spark.range(1), "batch10000")
    assert len(listed_names) <= 3 * tables.MARKERS_PER_PAGE
    for label in ("batch10000", "batch9950"):
        id_table.append(spark.range(1), label)
    assert [path.name[:15] for path in tmp_path.glob("write=*")] == ["write=000010001"]


def test_read_spans_multiple_commit_marker_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MARKERS_PER_PAGE", 2)
    id_table = Table(spark, str(tmp_path), "id bigint")
    for i in range(11):
        (id_table.replace if i == 3 else id_table.append)(spark.range(i, i + 1, 1, 1))
    assert_same_rows(id_table.read(), [(i,) for i in range(3, 11)])
    assert len(list(tmp_path.glob("_later_commits/*"))) == 5


def test_small_key_lookup_skips_most_rows_of_large_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clustered, "MIN_BYTES_TO_SEEK", 0)
    log = KeyedLog(spark, str(tmp_path), "id bigint", "id")
    log.append(spark.range(1_000_000, numPartitions=2))
    matched_df = log.of_keys(spark.range(3))
    assert sorted(row.id for row in matched_df.collect()) == [0, 1, 2]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 200_000


def test_keyed_log_reads_existing_table_without_key_hashes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(clustered, "MIN_BYTES_TO_SEEK", 0)
    Table(spark, str(tmp_path), "id bigint").append(spark.range(1))
    assert_same_rows(
        KeyedLog(spark, str(tmp_path), "id bigint", "id").of_keys(spark.range(1)),
        [(0,)],
    )


def test_ids_increment_across_appends_and_create_preserves_existing_table(
    spark, tmp_path
):
    results = ResultTable(spark, str(tmp_path)).create()
    results.add(
        make_movie_names_df(spark, "ab").orderBy(F.desc("record_id")), ["record_id"]
    )
    results.add(make_movie_names_df(spark, ""), ["record_id"])
    results.create(table(spark, "stored_movies", [{"id": 70}])).add(
        make_movie_names_df(spark, "ab"), ["record_id"]
    )
    stored = results.read().select("id", "movie_name", "status")
    assert_same_rows(stored, [(1, "a", ""), (2, "b", ""), (3, "a", ""), (4, "b", "")])


def test_result_table_appends_to_existing_parquet_directory(spark, tmp_path):
    table(spark, "stored_movies", [{"id": 70, "movie_name": "old"}]).write.parquet(
        f"{tmp_path}/movies"
    )
    results = ResultTable(spark, f"{tmp_path}/movies").create()
    results.add(make_movie_names_df(spark, "a"), ["record_id"])
    assert_same_rows(
        results.read().select("id", "movie_name"), [(70, "old"), (71, "a")]
    )


def test_page_store_handles_out_of_order_and_duplicate_batches_and_auto_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_BETWEEN_SIZE_CHECKS", 3)
    newer = [
        make_fetch_row(1, "a", None, hour=2, status=503),
        make_fetch_row(3, "b", "tie"),
    ]
    older = [
        make_fetch_row(4, "a", "late", hour=1),
        make_fetch_row(2, "b", "first"),
        make_fetch_row(5, "B", ""),
    ]
    store = PageStore(spark, str(tmp_path))
    for batch in (newer, older, newer, older):
        store.add(table(spark, "site_pages", batch))
    assert len(store.folders()) == 2
    assert_same_rows(store.read(), [*newer, older[2]])


def test_failed_or_late_records_do_not_overwrite_catalog_entries(spark, tmp_path):
    def make_records_df(*rows):
        schema = "record_id bigint, emitted_at timestamp_ntz, movie_name string, status string"
        return conform_columns(table(spark, schema, rows), ["record_id", "emitted_at"])

    catalog = FilmCatalog(spark, str(tmp_path))
    stored = [
        {"id": 900 + n, "movie_name": name, "status": "Success"}
        for n, name in enumerate("ab")
    ]
    catalog.add_stored(table(spark, "stored_movies", stored))
    snapshot = catalog.read()
    catalog.add_records(
        make_records_df((1, at(5), "A", "Success"), (2, at(5), "b", "Error: timeout"))
    )
    catalog.add_records(
        make_records_df((3, at(1), " a", "Success"), (4, at(1), "c", "Success"))
    )
    changes = catalog.changes_since(snapshot).select("movie_name", "change_kind")
    assert_same_rows(changes, [("A", "updated"), ("b", "unchanged"), ("c", "inserted")])


def test_temporary_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(1))
    with temporary_tables():
        [temp_file, *_] = materialize(spark.range(1)).inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in temp_file
    assert not os.path.exists(temp_file.removeprefix("file://"))
    assert unscoped_df.count() == 1


@pytest.mark.parametrize(
    ("write", "read"),
    [(text.write_csv, text.read_csv), (text.write_json_lines, text.read_json_lines)],
)
def test_text_exports_round_trip_losslessly(spark, tmp_path, write, read):
    rng = random.Random(4)
    texts = EDGE_CASE_STRINGS + ["long " * 300_000]
    texts += [
        "".join(rng.choices('a ,"\\\n\r\t\x00#', k=rng.randrange(5)))
        for _ in range(2000)
    ]
    rows = [(i, value, texts[i - 1]) for i, value in enumerate(texts)]
    original = table(spark, "id bigint, first string, last string", rows)
    write(original, f"{tmp_path}/export")
    assert_same_rows(read(spark, f"{tmp_path}/export", original.schema), rows)
