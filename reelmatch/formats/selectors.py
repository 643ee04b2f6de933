"""The subset of CSS selectors supported in extraction profiles.

tag  *  .class  #id  [name]  [name='v']  [name*='v']  [name^='v']  [name$='v']  [name~='v']
a b                  b is a descendant of a
a, b                 matches of either, in document order
a:first-text('v')    the first text node of a contains v
...::attr(name)      suffix only: extract this attribute instead of the text
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from reelmatch.formats.markup import Element, Tag

_TOKEN = re.compile(
    r"""(?P<comma>\s*,\s*) | (?P<space>\s+) | (?P<tag>[a-zA-Z][\w-]*|\*)
      | (?P<mark>[.\#])(?P<word>[\w-]+)
      | \[\s*(?P<name>[\w:-]+)\s*(?:(?P<test>[*^$~]?=)\s*(?P<value>'[^']*'|"[^"]*"|[\w-]+)\s*)?]
      | :first-text\('(?P<text>[^']+)'\)
      | (?P<unknown>.)""",
    re.VERBOSE,
)
_ATTR_SUFFIX = re.compile(r"::attr\(([\w:-]+)\)\s*\Z")
_ATTRIBUTE_OPERATORS = {
    None: lambda actual, expected: True,
    "=": operator.eq,
    "*=": operator.contains,
    "^=": str.startswith,
    "$=": str.endswith,
    "~=": lambda actual, expected: expected in actual.split(),
}
_ATTRIBUTE_SHORTHANDS = {".": ("class", "~="), "#": ("id", "=")}
_WORD = re.compile(r"[\w-]+")
_IDENTIFYING_ATTRIBUTES = {
    "id",
    "slot",
    "role",
    "itemprop",
    "data-qa",
    "data-testid",
    "data-filter",
}

# A tag can embed an entire image or script, so cache size is measured in characters plus a per-entry overhead.
TAG_CACHE_CHARS = 2**20
_CHARS_PER_ENTRY = 100


class _TagCache(dict):
    def __init__(self, read: Callable[[str], Any]):
        self._read, self._chars = read, 0

    def __missing__(self, source: str) -> Any:
        result = self[source] = self._read(source)
        self._chars += len(source) + _CHARS_PER_ENTRY
        if self._chars > TAG_CACHE_CHARS:
            self.clear()
            self._chars = 0
        return result


def tag_cache(read: Callable[[str], Any]) -> Callable[[str], Any]:
    """Memoize `read` by tag source, clearing the cache when it exceeds `TAG_CACHE_CHARS`."""
    return _TagCache(read).__getitem__


@dataclass
class _CompoundSelector:
    """The conditions on a single element in a selector chain such as `div.a span[b]`."""

    tag: str | None = None
    tests: list[tuple[str, str | None, str]] = field(default_factory=list)
    first_text: str = ""

    def fits_tag(self, tag: Tag) -> bool:
        if self.tag not in (tag.name, None, "*"):
            return False
        for name, op, expected in self.tests:
            if name not in tag.attrs or not _ATTRIBUTE_OPERATORS[op](
                tag.attrs[name], expected
            ):
                return False
        return True

    def fits_text(self, element: Element) -> bool:
        return self.first_text in (element.first_text or "")


class Selector:
    """A parsed and validated selector, with one chain per alternative and an optional attribute to extract."""

    def __init__(self, css: str):
        attr_match = _ATTR_SUFFIX.search(css)
        self.attribute = attr_match[1].lower() if attr_match else None
        self.chains = [[_CompoundSelector()]]
        for token in _TOKEN.finditer(_ATTR_SUFFIX.sub("", css).strip()):
            step = self.chains[-1][-1]
            if token["comma"]:
                self.chains.append([_CompoundSelector()])
            elif token["space"]:
                self.chains[-1].append(_CompoundSelector())
            elif token["tag"] and step == _CompoundSelector():
                step.tag = token["tag"].lower()
            elif token["mark"]:
                step.tests.append(
                    (*_ATTRIBUTE_SHORTHANDS[token["mark"]], token["word"])
                )
            elif token["name"]:
                value = token["value"] or ""
                value = value[1:-1] if value.startswith(("'", '"')) else value
                step.tests.append((token["name"].lower(), token["test"], value))
            elif token["text"]:
                step.first_text = token["text"]
            else:
                raise ValueError(f"Unsupported {token[0]!r} in selector {css!r}")
        if any(_CompoundSelector() in chain for chain in self.chains):
            raise ValueError(f"Incomplete selector {css!r}")

    def tag_names(self) -> list[str]:
        """Return the tag name each alternative selects, or '' where any tag can match."""
        return [(chain[-1].tag or "").strip("*") for chain in self.chains]


def get_candidate_selectors(tag: Tag) -> list[str]:
    """Return selectors that match `tag` by name, alone or with one class or identifying attribute."""
    if not _WORD.fullmatch(tag.name):
        return []
    qualifiers = [
        f".{name}"
        for name in tag.attrs.get("class", "").split()
        if _WORD.fullmatch(name)
    ]
    qualifiers += [
        f"[{name}='{value}']"
        for name, value in tag.attrs.items()
        if name in _IDENTIFYING_ATTRIBUTES and _WORD.fullmatch(value)
    ]
    return [tag.name + qualifier for qualifier in ("", *qualifiers)]


def _has_ancestors(
    element: Element, steps: list[_CompoundSelector], cache: dict[tuple, bool]
) -> bool:
    """Return whether the element's ancestors match `steps`. Caching keeps the total time linear at any depth."""
    remaining, visited = len(steps), []
    while (
        remaining
        and (element := element.parent).parent
        and (element, id(steps), remaining) not in cache
    ):
        visited.append((element, id(steps), remaining))
        remaining -= steps[remaining - 1].fits_tag(element.tag) and steps[
            remaining - 1
        ].fits_text(element)
    is_match = not remaining or cache.get((element, id(steps), remaining), False)
    cache.update(dict.fromkeys(visited, is_match))
    return is_match


class SelectorMatcher:
    """Matches multiple selectors in one pass. Results are cached per tag because tags repeat across a site."""

    def __init__(self, selectors: Sequence[Selector], tag_reader: Callable[[str], Tag]):
        self._count = len(selectors)
        chains = [
            (selector_index, chain[-1], chain[:-1])
            for selector_index, selector in enumerate(selectors)
            for chain in selector.chains
        ]

        @tag_cache
        def get_candidate_chains(
            source: str,
        ) -> list[tuple[int, _CompoundSelector, list[_CompoundSelector]]]:
            tag = tag_reader(source)
            return [chain for chain in chains if chain[1].fits_tag(tag)]

        self._chains_ending_in = get_candidate_chains

    def find(self, elements: list[Element]) -> list[list[Element]]:
        """Return the matching `elements` for each selector, in document order."""
        results: list[list[Element]] = [[] for _ in range(self._count)]
        ancestor_cache: dict[tuple, bool] = {}
        for element in elements:
            for selector_index, last_step, ancestor_steps in self._chains_ending_in(
                element.tag.source
            ):
                matches = results[selector_index]
                if matches and matches[-1] is element:
                    continue
                if last_step.first_text and not last_step.fits_text(element):
                    continue
                if not ancestor_steps or _has_ancestors(
                    element, ancestor_steps, ancestor_cache
                ):
                    matches.append(element)
        return results
