"""Test SQL reads of the result table's catalog view across updates and interruptions. Titles are synthetic."""

from unittest.mock import patch

import pytest
from reelmatch.sinks.catalog import CatalogView, create_scratch_database
from reelmatch.sinks.published import PublishedResults
from reelmatch.validation import InputError
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import table
from tests.support.stops import Stopped, stop_before_write

RATING_SCHEMA = "id bigint, rating string"


@pytest.fixture
def name(spark, tmp_path):
    return f"{create_scratch_database(spark, str(tmp_path))}.movies"


def test_view_returns_exactly_the_committed_rows(spark, tmp_path, name):
    def assert_view_rows(*expected):
        assert_same_rows(
            spark.newSession().sql(f"SELECT id, rating FROM {name}"), expected
        )
        assert_same_rows(spark.table(name), collect_rows(movies.read()))

    table(spark, RATING_SCHEMA, [(1, None)]).write.parquet(
        path := f"{tmp_path}/the desk's 100%"
    )
    movies = PublishedResults(spark, path, name).create(
        table(spark, RATING_SCHEMA, [(9, "ignored")])
    )
    assert_view_rows((1, None))
    with pytest.raises(Stopped), stop_before_write("the%20desk's%20100%25"):
        movies.append(table(spark, RATING_SCHEMA, [(2, "never committed")]))
    movies.append(table(spark, RATING_SCHEMA, [(2, ""), (3, "N/A")]), label="a/b c")
    assert_view_rows((1, None), (2, ""), (3, "N/A"))

    movies.repair(table(spark, RATING_SCHEMA, [(3, "R")]))
    repaired_rows = [(1, None), (2, ""), (3, "R")]
    assert_view_rows(*repaired_rows)
    with pytest.raises(Stopped), stop_before_write("repairs"):
        movies.compact()
    assert_view_rows(*repaired_rows)
    movies.compact()
    assert_view_rows(*repaired_rows)
    assert len(spark.table(name).inputFiles()) == 1

    movies.repair(table(spark, RATING_SCHEMA, [(1, "G")]))
    assert_view_rows((1, "G"), (2, ""), (3, "R"))


def test_view_is_stale_after_interrupted_publish_until_table_is_reopened(
    spark, tmp_path, name
):
    movies = PublishedResults(spark, f"{tmp_path}/movies", name).create()
    with pytest.raises(Stopped), patch.object(
        CatalogView, "define", side_effect=Stopped
    ):
        movies.append(table(spark, RATING_SCHEMA, [(1, "R")]))
    assert spark.table(name).count() == 0
    PublishedResults(spark, f"{tmp_path}/movies", name).create()
    assert spark.table(name).count() == 1


def test_rejects_conflicting_or_invalid_view_names(spark, tmp_path, name):
    PublishedResults(spark, f"{tmp_path}/first", name).create()
    spark.range(2).write.saveAsTable(f"{name}_other")
    for rejected_name in (name, f"{name}_other", "movies; DROP TABLE movies"):
        with pytest.raises(InputError, match="name"):
            PublishedResults(spark, f"{tmp_path}/second", rejected_name)
    assert spark.table(f"{name}_other").count() == 2
