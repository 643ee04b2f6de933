"""Tests for HTML entity decoding, which lets a task parse pages and clean text with one Python worker."""

import random
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from reelmatch.formats.markup import decode_entities
from reelmatch.functions.entities import (
    ENTITY_TABLE_TYPE,
    decode_with_entity_table,
    build_entity_table,
)
from reelmatch.operators import extraction
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    evaluate_column,
    make_fetch_row,
    make_film_page_html,
    table,
)
from tests.support.slow_lookup import STORED_FILM_PREFIX

# Synthetic HTML with double-encoded entities.
DOUBLE_ENCODED_HTML = """
    <score-board audiencescore="7&amp;#53;%"></score-board>
    <p data-qa="synopsis">Caf&amp;eacute &amp;amp;lt;&amp;nbsp; R&amp;D &amp;am<b>p;</b></p>
    <rt-text slot="metadataProp">R&amp;#44,</rt-text>
    <rt-link data-qa="item-value" href="/genres:a">Law &amp;amp</rt-link>
    <rt-link data-qa="item-value" href="/genres:b">;Sci&amp;#x2F;Fi</rt-link>
    <blockquote>&amp;hellip;</blockquote><blockquote>&amp;nbsp;</blockquote>
"""
EXPECTED_CLEANED_FIELDS = {
    "audience_score": "75%",
    "storyline": "Café &lt; R&D &",
    "rating": "R,",
    "genres": "Law &, ;Sci, Fi",
    "review_1": "…",
    "review_2": "N/A",
}


@pytest.fixture
def python_steps(capsys):
    def count_python_eval_nodes(df) -> int:
        df.explain()
        return capsys.readouterr().out.count("EvalPython")

    return count_python_eval_nodes


def test_entity_table_decoding_matches_python(spark):
    # Fragments for generating synthetic malformed entities.
    fragments = [
        *"&&&#;xX019aF ,\né🎬",
        "amp",
        "AMP",
        "not",
        "in",
        "lt",
        "150",
        "d800",
        "0000",
        "9" * 12,
        "K",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    texts += [
        "".join(f"&{name}" for name in html5),
        "".join(f"&#{code_point};" for code_point in range(20_000)),
    ]
    rows = [(text, build_entity_table([text])) for text in texts]
    schema = f"text string, entities {ENTITY_TABLE_TYPE.simpleString()}"
    assert evaluate_column(
        spark, schema, rows, decode_with_entity_table("text", F.col("entities"))
    ) == [*map(decode_entities, texts)]


def test_entity_table_buckets_stay_small_with_many_entities():
    buckets = build_entity_table(f"&#{code_point};" for code_point in range(50_000))
    assert sum(map(len, buckets)) == 50_000 and max(map(len, buckets)) < 100


def test_film_records_are_cleaned_without_a_second_python_worker(spark, python_steps):
    pages = table(
        spark,
        "site_pages",
        [
            make_fetch_row(
                1,
                f"{STORED_FILM_PREFIX}1",
                make_film_page_html("9&amp;#49;%", DOUBLE_ENCODED_HTML),
            )
        ],
    )
    records = extraction.film_records(pages)
    films = extraction.with_film(pages).select("film.*")
    for result in (records, films):
        assert python_steps(result) == 1
        assert_same_rows(
            result.select("tomatometer_score", *EXPECTED_CLEANED_FIELDS),
            [("91%", *EXPECTED_CLEANED_FIELDS.values())],
        )


def test_ungated_film_records_are_cleaned_without_a_second_python_worker(
    spark, python_steps
):
    pages = table(
        spark,
        "site_pages",
        [make_fetch_row(1, f"{STORED_FILM_PREFIX}1", DOUBLE_ENCODED_HTML)],
    )
    records = extraction.ungated_film_records(pages)
    assert python_steps(records) == 1
    assert_same_rows(
        records.select(*EXPECTED_CLEANED_FIELDS, "filled_fields"),
        [(*EXPECTED_CLEANED_FIELDS.values(), 5)],
    )


def test_custom_fields_are_cleaned_without_a_second_python_worker(spark, python_steps):
    pages = table(spark, "html string", [(DOUBLE_ENCODED_HTML,), (None,)])
    result = extraction.extract_custom_fields(pages, {"entities": ["p"]})
    assert python_steps(result) == 1
    assert_same_rows(result, [(EXPECTED_CLEANED_FIELDS["storyline"],), ("N/A",)])
