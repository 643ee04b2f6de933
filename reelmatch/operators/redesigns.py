"""Detect selector drift after site redesigns and suggest replacement selectors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.functions.films import score_value
from reelmatch.functions.pages import CandidateValues, first_found_position
from reelmatch.functions.text import drop_trailing_comma, strip
from reelmatch.operators.extraction import (
    raw_film_fields,
    raw_value,
    single_field_selectors,
    with_parsed_fields,
)
from reelmatch.operators.keyed import top_n_per_key
from reelmatch.operators.ordered import order_within_keys
from reelmatch.profiles import STORED_SITE, SiteProfile
from reelmatch.schemas import FETCH_ORDER, HTTP_OK
from reelmatch.scratch import materialize

# Scores drift between fetches, so values within this many points are treated as equal.
MAX_SCORE_DRIFT = 5


def _successful_film_fetches(fetches: DataFrame, profile: SiteProfile) -> DataFrame:
    is_film = F.col("url").startswith(profile.film_prefix)
    return fetches.where(is_film & (F.col("http_status") == HTTP_OK))


def count_selector_usage(
    fetches: DataFrame, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Count film page fetches by week, field and matching selector; `selector_no` 0 means no match."""
    fetch_date = F.col("fetched_at").cast("date")
    hits = raw_film_fields(_successful_film_fetches(fetches, profile), profile).select(
        "page_id",
        F.date_sub(fetch_date, F.weekday(fetch_date)).alias("week_start"),
        "field_name",
        F.zeroifnull("selector_no").alias("selector_no"),
        (F.col("raw_value") == "").alias("is_empty"),
    )
    weekly_total = F.sum("fetches").over(Window.partitionBy("week_start", "field_name"))
    return (
        hits.distinct()
        .groupBy("week_start", "field_name", "selector_no")
        .agg(F.count("*").alias("fetches"), F.count_if("is_empty").alias("empty_hits"))
        .withColumn("fetch_share", F.col("fetches") / weekly_total)
    )


def suggest_replacement_selectors(
    fetches: DataFrame,
    profile: SiteProfile = STORED_SITE,
    min_films: int = 2,
    min_precision: float = 0.5,
    max_per_field: int = 10,
) -> DataFrame:
    """Suggest selectors for fields that the profile's primary selector no longer matches.

    Every simple selector is tried on each affected page, and agrees if it extracts the film's
    previous value. Support is counted per film so that one frequently fetched page cannot dominate.

    Returns the top `max_per_field` by `proposal_rank`, with `films_agreeing` out of the `films_tried`
    on which the selector finds any text, their ratio `precision`, and `films_recovered`: the
    agreeing films for which none of the profile's selectors works any more.
    """
    pages = materialize(
        _probe_selectors(_successful_film_fetches(fetches, profile), profile)
    )
    probes = pages.select("page_id", "probes").dropDuplicates(["page_id"])
    moved_fields = _find_moved_fields(pages).join(probes, "page_id")
    drift = F.abs(F.col("probe.score") - F.col("earlier.score"))
    is_match = F.nvl(
        drift <= MAX_SCORE_DRIFT, F.col("probe.digest") == F.col("earlier.digest")
    )
    selector_stats = (
        moved_fields.select("*", F.explode("probes").alias("selector", "probe"))
        .where(F.col("probe").isNotNull())
        .groupBy("field_name", "selector", "url")
        .agg(
            F.max(is_match).alias("agrees"),
            F.max(is_match & F.col("is_lost")).alias("recovers"),
        )
        .groupBy("field_name", "selector")
        .agg(
            F.count_if("agrees").alias("films_agreeing"),
            F.count("*").alias("films_tried"),
            F.count_if("recovers").alias("films_recovered"),
        )
        .withColumn("precision", F.col("films_agreeing") / F.col("films_tried"))
        .where(
            (F.col("films_agreeing") >= min_films)
            & (F.col("precision") >= min_precision)
        )
    )
    # Break ties with the more specific selector, which is less likely to match something else later.
    rank_order = [
        (F.col("films_agreeing") * F.col("precision")).desc(),
        F.length("selector").desc(),
        F.asc("selector"),
    ]
    top_selectors = top_n_per_key(
        selector_stats, ["field_name"], rank_order, max_per_field, row_id="selector"
    )
    rank = F.col("position").alias("proposal_rank")
    return top_selectors.select(
        "field_name", rank, *selector_stats.drop("field_name").columns
    )


def _fingerprint(text: Column) -> Column:
    """Return a struct of the stripped text's parsed score (if any) and hash, or null if it is empty."""
    score = F.when(F.octet_length(text) <= len("100%"), score_value(text))
    digest = F.xxhash64(
        F.when(text.endswith(","), drop_trailing_comma(text)).otherwise(text)
    )
    return F.when(text != "", F.struct(score.alias("score"), digest.alias("digest")))


def _probe_selectors(fetches: DataFrame, profile: SiteProfile) -> DataFrame:
    """Fingerprint each page's profile fields (`known`) and the output of every simple selector (`probes`)."""
    parsed = with_parsed_fields(
        fetches, probes=CandidateValues("*"), **single_field_selectors(profile)
    )
    known_fields = [
        F.struct(
            F.lit(field).alias("field_name"),
            first_found_position(F.col("found")[field]).alias("selector_no"),
            _fingerprint(raw_value(field)).alias("value"),
        )
        for field in profile.single_fields
    ]
    texts = F.transform_values(F.col("found.probes")[0], lambda _, text: strip(text))
    probes = F.transform_values(texts, lambda _, text: _fingerprint(text))
    return parsed.select(
        "url",
        *FETCH_ORDER,
        F.array(*known_fields).alias("known"),
        probes.alias("probes")
    )


def _find_moved_fields(pages: DataFrame) -> DataFrame:
    """Return each page's fields that the primary selector missed, with the film's `earlier` value."""
    field_values = pages.select("url", *FETCH_ORDER, F.inline("known"))
    return (
        order_within_keys(
            field_values.distinct(),
            ["url", "field_name"],
            FETCH_ORDER,
            sized_like=field_values,
        )
        .with_latest("latest", F.col("value"))
        .with_previous("before", "latest")
        .rows.where(
            ~F.col("selector_no").eqNullSafe(1) & F.col("before.latest").isNotNull()
        )
        .select(
            "page_id",
            "url",
            "field_name",
            F.col("before.latest").alias("earlier"),
            F.col("selector_no").isNull().alias("is_lost"),
        )
    )
