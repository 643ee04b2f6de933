"""Graph analysis of pages and films: redirect chains, link depths and shared titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.text import title_key
from reelmatch.operators import graph
from reelmatch.operators.extraction import get_latest_pages, with_links
from reelmatch.operators.keyed import lookup_join
from reelmatch.operators.matching import aggregate_by_name
from reelmatch.profiles import CAPTURED_SITE, STORED_SITE, SearchProfile
from reelmatch.scratch import materialize


def resolve_redirects(fetches: DataFrame) -> DataFrame:
    """Return each redirecting URL's final URL, hop count and outcome: 'stored', 'missing' or 'loop'."""
    pages = get_latest_pages(fetches)
    redirects = pages.where(F.col("redirect_url").isNotNull()).select(
        "url", "redirect_url"
    )
    resolved = graph.chain_ends(redirects.toDF("node", "target"))
    stored_urls = pages.select(
        F.col("url").alias("target"), F.lit("stored").alias("ending")
    )
    outcome = F.when(F.col("target").isNull(), "loop").otherwise(
        F.nvl("ending", F.lit("missing"))
    )
    return lookup_join(resolved, stored_urls, "target", spread_by="node").select(
        F.col("node").alias("url"),
        F.col("target").alias("final_url"),
        F.col("hops").cast("int"),
        outcome.alias("ending"),
    )


def compute_link_depths(
    requests: DataFrame, fetches: DataFrame, profile: SearchProfile = STORED_SITE
) -> DataFrame:
    """Return each stored URL's minimum link and redirect hops from a requested search; null if unreachable."""
    pages = get_latest_pages(fetches)
    targets = F.array_compact(F.array_append("links", F.col("redirect_url")))
    edges = with_links(pages).select("url", F.explode(targets)).toDF("node", "target")
    source_nodes = aggregate_by_name(requests, profile).select(
        F.col("search_url").alias("node")
    )
    # A URL that is not stored has no outgoing edges, so no path passes through it.
    reachable = graph.depths(source_nodes, edges).toDF("url", "link_depth")
    return pages.select("url").join(reachable, "url", "left")


def title_alias_groups(
    candidates: DataFrame, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """Group films into connected components by shared title, each identified by its smallest URL."""
    listings = materialize(
        candidates.where(F.col("media_type") == profile.media_type)
        .select(
            F.col("detail_url").alias("node"), title_key("title").alias("title_key")
        )
        .where(F.col("node").isNotNull() & (F.col("title_key") != ""))
        .distinct()
    )
    # Link each film only to the smallest URL with the same title, to avoid all-pairs edges.
    representatives = listings.groupBy("title_key").agg(F.min("node").alias("target"))
    edges = materialize(
        lookup_join(listings, representatives, "title_key", "inner", spread_by="node")
    )
    is_representative = F.col("node") == F.col("target")
    films = materialize(
        edges.groupBy("node")
        .agg(F.count_if(is_representative).alias("titles"))
        .join(graph.component_roots(edges), "node", "left")
        .select("node", F.coalesce("root", "node"), "titles")
        .toDF("detail_url", "group_url", "titles")
    )
    group_counts = films.groupBy("group_url").agg(
        F.count("*").alias("group_films"), F.sum("titles").alias("group_titles")
    )
    return lookup_join(
        films, group_counts, "group_url", "inner", spread_by="detail_url"
    ).select("detail_url", "group_url", "group_films", "group_titles")
