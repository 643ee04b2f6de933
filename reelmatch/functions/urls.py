"""Column functions for building search URLs and resolving relative links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = _SCHEME + r"(?://[^/?#]*)?+"
_PARTS = rf"(?s)({_ORIGIN})([^?#]*)(.*)"


def search_url(name: Column | str, prefix: str) -> Column:
    """Build the search URL for `name`. The name is not stripped, and only U+0020 is percent-encoded."""
    return F.concat(F.lit(prefix), F.replace(name, F.lit(" "), F.lit("%20")))


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve `href` against `base` per RFC 3986, without percent-encoding.

    As in a browser, whitespace around `href` is ignored. Returns null if no absolute URL can be built.
    """
    # Transforming a single-element array evaluates each step once, however often the next step references it.
    href_array = F.array(F.btrim(href, F.lit(" \t\n\f\r")))
    url_array = F.transform(
        href_array, lambda link: F.concat(_inherited_prefix(base, link), link)
    )
    return F.transform(url_array, _remove_dot_segments)[0]


def _inherited_prefix(base: Column, link: Column) -> Column:
    """Return the prefix of `base` needed to make `link` absolute."""

    def extract_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, pattern, 0)

    base_dir = F.regexp_replace(
        extract_prefix(r"\A[^?#]*"), rf"({_ORIGIN}(?s:.*?))/?[^/]*\z", "$1/"
    )
    return (
        F.when(link.rlike(_SCHEME), "")
        .when(~base.rlike(_SCHEME), None)
        .when(link.startswith("//"), extract_prefix(_SCHEME))
        .when(link.startswith("/"), extract_prefix(_ORIGIN))
        .when(link.startswith("?"), extract_prefix(r"\A[^?#]*"))
        .when(link.startswith("#") | (link == ""), extract_prefix(r"\A[^#]*"))
        .otherwise(base_dir)
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (F.regexp_extract(url, _PARTS, group) for group in (1, 2, 3))

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(
                segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
            )
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    normalized_url = F.concat(origin, F.array_join(resolved_segments, "/"), suffix)
    return F.when(url.contains("/."), normalized_url).otherwise(url)
