"""Allows or blocks URLs using glob rules, all evaluated in a single pass over each URL."""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.llm.chunks import chunked_udf, struct_array
from reelmatch.llm.columns import ascii_lower, sanitize_text, expand_struct
from reelmatch.llm.globs import GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Assigns `verdict` to URLs whose concatenated host and path match any of `globs`."""

    verdict: str
    name: str
    globs: tuple[str, ...]

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def site_rule(verdict: str, host: str, path: str = "") -> UrlRule:
    """Build a rule matching the prefix `path` on `host` and its subdomains. `host` must be lowercase."""
    glob = f"{escape(host)}{escape(path or '/')}**"
    globs = (glob,) if path else (glob, escape(host))
    return UrlRule(verdict, host + path, (*globs, *(f"*.{glob}" for glob in globs)))


def glob_rule(verdict: str, glob: str) -> UrlRule:
    """Build a rule from a glob such as `*casino*/**` or `**.exe`; see `reelmatch.llm.globs` for the syntax."""
    return UrlRule(verdict, glob, (glob,))


def apply_url_rules(
    df: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's `host` and `path`, the highest-priority matching `rule` and its `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path excludes the query and
    fragment. Both are empty if the URL is null or has no `://`. The matching rule with the longest
    name takes precedence, and blocking rules win ties. If no rule matches, `rule` is null and the
    verdict is `default`. Rows are evaluated independently, including duplicates, without a shuffle.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    automaton = GlobAutomaton([glob for rule in sorted_rules for glob in rule.globs])
    names = pa.array(
        [rule.name for rule in sorted_rules for _ in rule.globs], pa.string()
    )
    verdicts = pa.array(
        [rule.verdict for rule in sorted_rules for _ in rule.globs], pa.string()
    )

    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        matches = automaton.first_matches(canonical_urls.to_pylist())
        glob_indices = pa.array(matches, mask=matches < 0)
        return struct_array(
            rule=names.take(glob_indices),
            verdict=verdicts.take(glob_indices).fill_null(default),
        )

    host, path = (
        F.regexp_extract(sanitize_text(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = df.withColumns({"host": ascii_lower(host), "path": path})
    return expand_struct(
        parsed_df,
        chunked_udf(match_rules, "rule string, verdict string")(
            F.concat("host", "path")
        ),
    )
