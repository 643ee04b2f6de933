"""Builders for small test input tables. All titles, texts and addresses in the tests are synthetic."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmatch.schemas import INPUT_SCHEMAS
from tests.support.compare import collect_rows
from tests.support.slow_lookup import (
    CAPTURED_SEARCH_PREFIX,
    STORED_FILM_PREFIX,
    STORED_SEARCH_PREFIX,
)

BASE_TIME = datetime(2026, 3, 8)
MOVIE_TAB_HTML = '<ul><li data-filter="movie">Movies</ul>'


def at(hours):
    return BASE_TIME + timedelta(hours=hours)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, with missing fields as null. `schema` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark, schema, rows):
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def evaluate_column(spark, schema, rows, column):
    """Evaluate the `column` expression on each row and return the values in input order."""
    return [
        value for (value,) in collect_rows(table(spark, schema, rows).select(column))
    ]


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def make_request_row(request_id, movie_name, hour=0, run_id=1):
    return (request_id, run_id, at(hour), movie_name)


def make_fetch_row(page_id, url, html=None, hour=0, status=200, redirect=None):
    return (page_id, url, at(hour), status, redirect, html)


def make_capture_rows(movie_name, *results, capture_id=1, hour=0):
    """Build the rows for one search capture. Each result is (title, year) or (title, year, link, media type)."""
    rows = []
    for rank, (title, year, *rest) in enumerate(results, 1):
        link, media_type = rest or (f"film/{title}/{year}", "movie")
        url = CAPTURED_SEARCH_PREFIX + movie_name.replace(" ", "%20")
        attrs = {"releaseyear": str(year)}
        rows.append(
            (capture_id, url, at(hour), rank, media_type, title, link, attrs, None)
        )
    return rows


def make_film_detail_row(detail_id, url, hour=0, gate_ok=True, **fields):
    return dict(
        detail_id=detail_id,
        detail_url=url,
        captured_at=at(hour),
        gate_ok=gate_ok,
        **fields,
    )


def make_search_result_html(inner_html, attributes=""):
    return f'<search-page-media-row data-qa="data-row" {attributes}>{inner_html}</search-page-media-row>'


def make_search_page_html(*results):
    """Build the HTML for a valid search page from (title, year, href) results."""
    return MOVIE_TAB_HTML + "".join(
        make_search_result_html(
            f'<a slot="title" href="{href}">{title}</a>', f'releaseyear="{year}"'
        )
        for title, year, href in results
    )


def make_film_page_html(score="80%", extra_html=""):
    return f'<rt-text slot="criticsScore">{score}</rt-text>{extra_html}'


TIDE_PAGES = [
    make_fetch_row(
        1,
        STORED_SEARCH_PREFIX + "Tide",
        make_search_page_html(("Tide", 2001, "/m/tide")),
    ),
    make_fetch_row(2, STORED_FILM_PREFIX + "tide", make_film_page_html("91%")),
]
