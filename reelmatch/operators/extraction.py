"""Parse stored pages into DataFrames of search results and film fields.

Each operator parses every input row, so filter the input first, usually with `get_latest_pages`.
Columns other than `html` are passed through.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.batches import limit_arrow_batches
from reelmatch.functions.films import release_year, year_from_attributes
from reelmatch.functions.pages import (
    Count,
    Every,
    Field,
    First,
    Records,
    first_found,
    first_found_position,
    may_match_selector,
    read_page,
)
from reelmatch.functions.text import (
    clean_text,
    drop_trailing_comma,
    fill_not_available,
    strip,
)
from reelmatch.functions.urls import resolve_url
from reelmatch.operators.cleaning import with_film_fields
from reelmatch.operators.costly import (
    repartition_across_cores,
    with_column_evaluated_once,
)
from reelmatch.operators.keyed import newest
from reelmatch.profiles import STORED_SITE, SiteProfile
from reelmatch.schemas import FETCH_ORDER, FILM_FIELDS, NOT_AVAILABLE


def get_latest_pages(fetches: DataFrame, prefix: str = "") -> DataFrame:
    """Return the latest fetch of each URL that starts with `prefix`, even if it is an error.

    Shuffling a page is much cheaper than parsing it, so fetches are deduplicated before parsing.
    """
    return newest(fetches.where(F.col("url").startswith(prefix)), ["url"], FETCH_ORDER)


def _may_pass_gate(profile: SiteProfile) -> Column:
    return (
        may_match_selector(F.col("html"), profile.gate) if profile.gate else F.lit(True)
    )


def get_latest_film_pages(
    fetches: DataFrame, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Return the latest fetch of every URL, with null `html` where it cannot contain the gate element."""
    return get_latest_pages(
        fetches.withColumn("html", F.when(_may_pass_gate(profile), F.col("html")))
    )


def with_parsed_fields(
    pages: DataFrame, *, with_entities: bool = False, **fields: Field
) -> DataFrame:
    """Replace `html` with a `found` struct of `fields`, parsing each page once, in small batches."""
    limit_arrow_batches(pages.sparkSession)
    parsed = read_page(F.col("html"), with_entities=with_entities, **fields)
    return with_column_evaluated_once(
        repartition_across_cores(pages), "found", parsed
    ).drop("html")


def _link_fields(selectors: Sequence[str]) -> dict[str, Field]:
    return {
        "link_texts": First(*selectors),
        "hrefs": First(*(f"{css}::attr(href)" for css in selectors)),
    }


def _link_text_and_href(record: Column) -> tuple[Column, Column]:
    """Return a record's link text and href. Both come from the same element, even if it has no href."""
    texts = record["link_texts"]
    return strip(first_found(texts)), F.get(
        record["hrefs"], first_found_position(texts) - 1
    )


def parse_search_pages(
    pages: DataFrame, profile: SiteProfile = STORED_SITE, limit: int | None = None
) -> DataFrame:
    """Add `has_tab` and the page's `results`, truncated to the first `limit` if given.

    Each result is a struct of `result_rank`, `title`, `detail_url` and `release_year`.
    """

    def build_result(record: Column, index: Column) -> Column:
        title, href = _link_text_and_href(record)
        year = release_year(
            record["attrs"], first_found(record["years"]), profile.year_attributes
        )
        return F.struct(
            (index + 1).alias("result_rank"),
            title.alias("title"),
            resolve_url(F.col("url"), href).alias("detail_url"),
            year.alias("release_year"),
        )

    year_field = First(*profile.result_year)
    results_field = Records(
        profile.result, years=year_field, **_link_fields(profile.result_link)
    )
    parsed = with_parsed_fields(
        pages, tabs=Count(profile.category_tab), rows=results_field
    )
    records = F.col("found.rows")[0]
    return parsed.withColumns(
        {
            "has_tab": F.col("found.tabs")[0] > 0,
            "results": F.transform(
                F.slice(records, 1, limit) if limit else records, build_result
            ),
        }
    ).drop("found")


def result_attributes(
    pages: DataFrame, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Return one row per search result attribute, flagging results with a year in a known attribute."""
    results = with_parsed_fields(pages, rows=Records(profile.result)).select(
        "url", F.posexplode(F.col("found.rows")[0]["attrs"]).alias("index", "attrs")
    )
    year = year_from_attributes(F.col("attrs"), profile.year_attributes)
    return results.withColumn("has_year_attr", year.isNotNull()).select(
        "url",
        (F.col("index") + 1).alias("result_rank"),
        F.explode("attrs").alias("attr_name", "attr_value"),
        "has_year_attr",
    )


def single_field_selectors(profile: SiteProfile) -> dict[str, Field]:
    """Return the fields that `with_parsed_fields` must extract before `raw_value` can be used."""
    return {
        field: First(*selectors) for field, selectors in profile.single_fields.items()
    }


def raw_value(field: str) -> Column:
    """Return the stripped value from the field's first matching selector, or null if none matches.

    The first rating selector reads one item of a list like 'R, 1h 44m', so its comma is dropped.
    """
    values = F.col("found")[field]
    value = strip(first_found(values))
    return (
        F.coalesce(drop_trailing_comma(F.get(values, 0)), value)
        if field == "rating"
        else value
    )


def raw_film_fields(pages: DataFrame, profile: SiteProfile = STORED_SITE) -> DataFrame:
    """Return four rows per page: each single-valued field's `raw_value` and matching `selector_no`."""
    fields = [
        F.struct(
            F.lit(field).alias("field_name"),
            first_found_position(F.col("found")[field]).alias("selector_no"),
            raw_value(field).alias("raw_value"),
        )
        for field in profile.single_fields
    ]
    parsed = with_parsed_fields(pages, **single_field_selectors(profile))
    return parsed.select("*", F.inline(F.array(*fields))).drop("found")


def extract_raw_details(
    pages: DataFrame, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Extract the `with_film_fields` inputs, `_entities` and `gate_passed` from each page that has HTML."""
    return _with_raw_details(pages.where(F.col("html").isNotNull()), profile)


def _with_raw_details(pages: DataFrame, profile: SiteProfile) -> DataFrame:
    parsed = with_parsed_fields(
        pages,
        with_entities=True,
        **single_field_selectors(profile),
        gates=Count(profile.gate) if profile.gate else Count(),
        genres=Every(profile.genre_link),
        primary=Every(profile.primary_review),
        fallback=Every(*profile.fallback_reviews),
    )
    return parsed.withColumns(
        {
            "gate_passed": ~F.array_contains("found.gates", 0),
            **{field: raw_value(field) for field in profile.single_fields},
            "genres": F.flatten("found.genres"),
            "primary_reviews": F.flatten("found.primary"),
            "fallback_reviews": F.flatten("found.fallback"),
            "_entities": F.col("found.entities"),
        }
    ).drop("found")


def _clean_details(raw_details: DataFrame, profile: SiteProfile) -> DataFrame:
    return with_film_fields(raw_details, profile.review_limit, F.col("_entities")).drop(
        "_entities"
    )


def _finalize_details(raw_details: DataFrame, profile: SiteProfile) -> DataFrame:
    return _clean_details(raw_details, profile).drop(
        "gate_passed", "from_primary", "from_fallback"
    )


def film_records(pages: DataFrame, profile: SiteProfile = STORED_SITE) -> DataFrame:
    """Extract the ten film fields from each page that has the gate element."""
    raw_details = extract_raw_details(pages.where(_may_pass_gate(profile)), profile)
    return _finalize_details(raw_details.where("gate_passed"), profile)


def with_film(pages: DataFrame, profile: SiteProfile = STORED_SITE) -> DataFrame:
    """Replace `html` with a `film` struct of the ten film fields, or null if the gate element is missing."""
    candidates = pages.withColumn(
        "html", F.when(_may_pass_gate(profile), F.col("html"))
    )
    raw_details = _with_raw_details(
        candidates.withColumn("has_html", F.col("html").isNotNull()), profile
    )
    film = F.when(F.col("has_html") & F.col("gate_passed"), F.struct(*FILM_FIELDS))
    return _clean_details(raw_details, profile).select(
        *pages.drop("html").columns, film.alias("film")
    )


def ungated_film_records(
    pages: DataFrame, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Extract film fields from pages that lack the gate element but have a nonzero `filled_fields` count."""
    films = _finalize_details(
        extract_raw_details(pages, profile).where(~F.col("gate_passed")), profile
    )
    filled_count = F.size(F.array_remove(F.array(*FILM_FIELDS), NOT_AVAILABLE))
    return with_column_evaluated_once(films, "filled_fields", filled_count).where(
        F.col("filled_fields") > 0
    )


def genre_links(pages: DataFrame, profile: SiteProfile = STORED_SITE) -> DataFrame:
    """Return one row per genre link, numbered in document order, with its text and unresolved href."""
    parsed = with_parsed_fields(
        pages, links=Every(profile.genre_link, f"{profile.genre_link}::attr(href)")
    )
    links = F.col("found.links")
    pairs = F.arrays_zip(links[0].alias("text"), links[1].alias("href"))
    return parsed.select("url", F.posexplode(pairs).alias("index", "link")).select(
        "url",
        (F.col("index") + 1).alias("link_no"),
        strip("link.text").alias("genre_text"),
        "link.href",
    )


def review_texts(pages: DataFrame, profile: SiteProfile = STORED_SITE) -> DataFrame:
    """Return one row per review element and matching selector; `selector_no` 0 is the primary selector."""
    parsed = with_parsed_fields(
        pages, reviews=Every(profile.primary_review, *profile.fallback_reviews)
    )
    return (
        parsed.select(
            "url", F.posexplode("found.reviews").alias("selector_no", "texts")
        )
        .select("url", "selector_no", F.posexplode("texts").alias("index", "text"))
        .select(
            "url",
            "selector_no",
            (F.col("index") + 1).alias("hit_no"),
            strip("text").alias("review_text"),
        )
    )


def with_links(pages: DataFrame) -> DataFrame:
    """Add `links`: the distinct absolute URLs that the page's `a` elements link to."""
    hrefs = F.array_distinct(F.col("found.hrefs")[0])
    links = F.transform(hrefs, lambda href: resolve_url(F.col("url"), href))
    parsed = with_parsed_fields(pages, hrefs=Every("a[href]::attr(href)"))
    return parsed.withColumn("links", F.array_distinct(F.array_compact(links))).drop(
        "found"
    )


def extract_custom_fields(
    pages: DataFrame,
    fields: Mapping[str, Sequence[str]],
    count_selectors: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract fields from any site using the film field rules, trying each field's selectors in order.

    Each entry in `count_selectors` adds a column with the number of elements matching its selector.
    """
    count_selectors = count_selectors or {}
    parsed = with_parsed_fields(
        pages,
        with_entities=True,
        counts=Count(*count_selectors.values()),
        **{f"field_{index}": First(*css) for index, css in enumerate(fields.values())},
    )
    text_cols = {
        name: fill_not_available(
            clean_text(
                first_found(F.col(f"found.field_{index}")), F.col("found.entities")
            )
        )
        for index, name in enumerate(fields)
    }
    count_cols = {
        name: F.col("found.counts")[index] for index, name in enumerate(count_selectors)
    }
    return parsed.withColumns(text_cols | count_cols).drop("found")


def extract_link_records(
    pages: DataFrame, record_selector: str, link_selectors: Sequence[str]
) -> DataFrame:
    """Return one row per `record_selector` match on any site, using the first link selector that matches."""
    parsed = with_parsed_fields(
        pages, rows=Records(record_selector, **_link_fields(link_selectors))
    )
    records = parsed.select(
        "*", F.posexplode(F.col("found.rows")[0]).alias("_index", "_record")
    )
    text, href = _link_text_and_href(F.col("_record"))
    return (
        records.withColumns(
            {"record_no": F.col("_index") + 1, "link_text": text, "href": href}
        )
        .withColumn("link_url", resolve_url(F.col("url"), F.col("href")))
        .drop("found", "_index", "_record")
    )
