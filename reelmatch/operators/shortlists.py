"""Build each search's shortlist: the first few films, which are the only ones a lookup considers.

A shortlist is an array of structs (`film_rank`, `result_rank`, `title`, `detail_url`,
`release_year`) capped at the profile's `result_limit`. Keeping one row per search, however often
it was captured, lets titles be joined to their candidates without fan-out.
Results without a title are included because they count toward the limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.functions.films import release_year
from reelmatch.functions.text import strip, title_key
from reelmatch.operators.extraction import parse_search_pages
from reelmatch.operators.keyed import newest
from reelmatch.profiles import CAPTURED_SITE, STORED_SITE, SearchProfile, SiteProfile
from reelmatch.schemas import CAPTURE_ORDER


def from_pages(pages: DataFrame, profile: SiteProfile = STORED_SITE) -> DataFrame:
    """Return the `search_url` and `shortlist` of each usable search page. Stored pages list only films."""
    usable = parse_search_pages(pages, profile, profile.result_limit).where("has_tab")
    return usable.select(
        F.col("url").alias("search_url"), _from_results().alias("shortlist")
    )


def with_shortlist(pages: DataFrame, profile: SiteProfile = STORED_SITE) -> DataFrame:
    """Replace `html` with `shortlist`, which is null unless the page is a usable search page."""
    shortlist = F.when(F.col("has_tab"), _from_results()).alias("shortlist")
    return parse_search_pages(pages, profile, profile.result_limit).select(
        *pages.drop("html").columns, shortlist
    )


def _from_results() -> Column:
    return F.transform(
        "results", lambda hit: hit.withField("film_rank", hit["result_rank"])
    )


def from_latest_captures(
    candidates: DataFrame, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """Return the timestamp, id and `shortlist` of the latest capture for each `search_url`."""
    # Keeping the latest row per rank drops duplicates and nearly all stale rows before the shuffle.
    latest_per_rank = newest(
        _to_listing_entries(candidates, profile),
        ["search_url", "result_rank"],
        CAPTURE_ORDER,
    )
    return _collect_top_films(latest_per_rank, ["search_url"], profile.result_limit)


def from_all_captures(
    candidates: DataFrame, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """Return one row per capture, including older ones, with only possible matches in its `shortlist`."""
    listings = _to_listing_entries(candidates, profile, matches_only=True).distinct()
    captures = _collect_top_films(
        listings, ["search_url", *CAPTURE_ORDER], profile.result_limit
    )
    titled_films = F.filter("shortlist", lambda film: film["title"].isNotNull())
    return captures.withColumn("shortlist", titled_films)


def filter_possible_matches(searches: DataFrame, profile: SearchProfile) -> DataFrame:
    """Filter each `shortlist` to the films that a request for its search URL could match."""
    possible_matches = F.filter(
        "shortlist", lambda film: _could_match(film["title"], profile)
    )
    return searches.withColumn("shortlist", possible_matches)


def to_minimal_listings(candidates: DataFrame, profile: SearchProfile) -> DataFrame:
    """Null out all links and years in `candidates`, and any title that no request could match.

    The result shows whether and where a title is listed, but not the best match. All rows are kept to preserve ranks.
    """
    null_cols = {
        name: F.lit(None).cast(candidates.schema[name].dataType)
        for name in ("detail_url", "attrs", "year_text")
    }
    return candidates.withColumns(
        {
            "title": F.when(_could_match(F.col("title"), profile), F.col("title")),
            **null_cols,
        }
    )


def _could_match(title: Column, profile: SearchProfile) -> Column:
    """Check whether `title` could match any request for the row's `search_url`.

    The URL contains the search term, but does not distinguish a space from a literal %20.
    """

    def normalize(text: Column) -> Column:
        return title_key(F.replace(text, F.lit("%20"), F.lit(" ")))

    search_term = F.substr("search_url", F.lit(len(profile.search_prefix) + 1))
    return normalize(title) == normalize(search_term)


def _to_listing_entries(
    candidates: DataFrame, profile: SearchProfile, matches_only: bool = False
) -> DataFrame:
    """Select each result's capture, rank and `film` struct, which is null for other media types.

    With `matches_only`, a film that no request could match keeps its rank but has all fields nulled.
    """
    fields = {
        "title": strip("title"),
        "detail_url": F.col("detail_url"),
        "year": release_year(
            F.col("attrs"), F.col("year_text"), profile.year_attributes
        ),
    }
    film = F.struct(*(value.alias(name) for name, value in fields.items()))
    if matches_only:
        placeholder = F.struct(*(F.lit(None).alias(name) for name in fields))
        film = F.when(_could_match(F.col("title"), profile), film).otherwise(
            placeholder
        )
    is_film = F.col("media_type") == profile.media_type
    return candidates.select(
        "search_url", *CAPTURE_ORDER, "result_rank", F.when(is_film, film).alias("film")
    )


def _collect_top_films(
    listings: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Collect the first `limit` films of each group's latest capture. The shortlist may be empty."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        *map(F.desc, CAPTURE_ORDER), F.col("film").isNull(), "result_rank"
    )
    capture = F.struct(*CAPTURE_ORDER)
    entry = F.struct("film_rank", "result_rank", "film", capture.alias("capture"))
    aggregated = (
        listings.withColumn("film_rank", F.row_number().over(rank_window))
        .where(F.col("film_rank") <= limit)
        .groupBy(*group_cols)
        .agg(
            F.max(capture).alias("newest"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
    )
    films = F.filter(
        "entries",
        lambda item: item["film"].isNotNull() & (item["capture"] == F.col("newest")),
    )
    return aggregated.select(
        "search_url", "newest.*", F.transform(films, _flatten_entry).alias("shortlist")
    )


def _flatten_entry(entry: Column) -> Column:
    return F.struct(
        entry["film_rank"].alias("film_rank"),
        entry["result_rank"].alias("result_rank"),
        entry["film"]["title"].alias("title"),
        entry["film"]["detail_url"].alias("detail_url"),
        entry["film"]["year"].alias("release_year"),
    )


def explode_titled_candidates(shortlists: DataFrame) -> DataFrame:
    """Explode shortlists into one row per film with a non-null title."""
    films = shortlists.select("search_url", F.inline("shortlist"))
    return films.where(F.col("title").isNotNull())


def exact_matches(shortlist: Column | str, key: Column) -> Column:
    """Return the shortlisted films whose title key is `key`, by descending release year, then result rank.

    A null shortlist gives an empty array.
    """
    matches = F.filter(shortlist, lambda film: F.lower(film["title"]) == key)
    sortable = F.transform(
        matches,
        lambda film: F.struct(
            -film["release_year"], film["result_rank"], film.alias("film")
        ),
    )
    return F.coalesce(F.sort_array(sortable)["film"], F.array())


def best_match(shortlist: Column | str, key: Column) -> Column:
    """Return the top-ranked film from `exact_matches`, or null if there is none."""
    return F.get(exact_matches(shortlist, key), 0)
