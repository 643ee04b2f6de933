"""Extract fields from an HTML column using CSS selectors.

The Python UDF parses each page once and returns only the raw matches. Selecting among them,
stripping and cleaning are done with native Spark expressions.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from reelmatch.formats.markup import Element, Page, Tag, read_tag
from reelmatch.formats.selectors import (
    SelectorMatcher,
    Selector,
    get_candidate_selectors,
    tag_cache,
)
from reelmatch.functions.batches import iter_bounded_arrays
from reelmatch.functions.entities import ENTITY_TABLE_TYPE, build_entity_table

TagReader = Callable[[str], Tag]
MatchReader = Callable[[Page, Selector, list[Element]], object]


def _extract_value(page: Page, selector: Selector, element: Element) -> str | None:
    return (
        element.tag.attrs.get(selector.attribute)
        if selector.attribute
        else page.text(element)
    )


class Field:
    """Base class for a field extracted from a page, as an array with one `item_type` per selector."""

    item_type: DataType

    def __init__(self, *selectors: str):
        self.selectors = [Selector(css) for css in selectors]

    def reader(self, tag_reader: TagReader) -> MatchReader:
        """Return a function that converts one selector's matches to an `item_type` value."""
        raise NotImplementedError


class First(Field):
    """The text or attribute of a selector's first match. Null if absent, '' if empty."""

    item_type = StringType()

    def reader(self, tag_reader: TagReader) -> MatchReader:
        return lambda page, selector, matches: (
            _extract_value(page, selector, matches[0]) if matches else None
        )


class Every(Field):
    """The text or attribute of every element matching a selector, in document order."""

    item_type = ArrayType(StringType())

    def reader(self, tag_reader: TagReader) -> MatchReader:
        return lambda page, selector, matches: [
            _extract_value(page, selector, match) for match in matches
        ]


class Count(Field):
    """The number of elements matching a selector."""

    item_type = IntegerType()

    def reader(self, tag_reader: TagReader) -> MatchReader:
        return lambda page, selector, matches: len(matches)


class Records(Field):
    """One struct per matching element, containing its nested `fields` and its own `attrs`."""

    def __init__(self, *selectors: str, **fields: Field):
        super().__init__(*selectors)
        self._fields = fields
        attrs_type = MapType(StringType(), StringType())
        self.item_type = ArrayType(_build_struct_type(fields).add("attrs", attrs_type))

    def reader(self, tag_reader: TagReader) -> MatchReader:
        read_nested_fields = _make_fields_reader(self._fields, tag_reader)
        return lambda page, selector, matches: [
            (*read_nested_fields(page, page.inside(match)), match.tag.attrs)
            for match in matches
        ]


class StructureSignature(Field):
    """The sorted, distinct parent-child selectors that describe the matching elements.

    Emphasis, line break and script tags are excluded because they vary with the text content.
    """

    item_type = ArrayType(StringType())
    _PART_OF_TEXT = frozenset({"b", "br", "em", "i", "script", "strong"})

    def reader(self, tag_reader: TagReader) -> MatchReader:
        get_candidates = tag_cache(
            lambda source: get_candidate_selectors(tag_reader(source))
        )

        def build_signature(
            page: Page, selector: Selector, matches: list[Element]
        ) -> list[str]:
            structural = (
                match for match in matches if match.tag.name not in self._PART_OF_TEXT
            )
            pairs = {
                (match.parent.tag.name, css)
                for match in structural
                for css in get_candidates(match.tag.source)
            }
            return sorted(map(" ".join, pairs))

        return build_signature


class CandidateValues(Field):
    """A map from each single-step candidate selector for the matching elements to its `First` value."""

    item_type = MapType(StringType(), StringType())

    def reader(self, tag_reader: TagReader) -> MatchReader:
        get_candidates = tag_cache(
            lambda source: get_candidate_selectors(tag_reader(source))
        )

        def extract_candidate_values(
            page: Page, selector: Selector, matches: list[Element]
        ) -> dict[str, str]:
            values = {}
            for match in matches:
                for css in get_candidates(match.tag.source):
                    if css not in values:
                        values[css] = page.text(match)
                        values.update(
                            (f"{css}::attr({name})", value)
                            for name, value in match.tag.attrs.items()
                        )
            return values

        return extract_candidate_values


def _build_struct_type(fields: dict[str, Field]) -> StructType:
    schema = StructType()
    for name, field in fields.items():
        schema.add(name, ArrayType(field.item_type))
    return schema


def _make_fields_reader(
    fields: dict[str, Field], tag_reader: TagReader
) -> Callable[[Page, list[Element]], tuple]:
    readers = [(field.selectors, field.reader(tag_reader)) for field in fields.values()]
    matcher = SelectorMatcher(
        [selector for selectors, _ in readers for selector in selectors], tag_reader
    )

    def read_fields(page: Page, elements: list[Element]) -> tuple:
        matches_per_selector = iter(matcher.find(elements))
        return tuple(
            [read(page, selector, next(matches_per_selector)) for selector in selectors]
            for selectors, read in readers
        )

    return read_fields


def _texts_with_ampersand(values: tuple | list) -> Iterator[str]:
    for item in values:
        if isinstance(item, (tuple, list)):
            yield from _texts_with_ampersand(item)
        elif isinstance(item, str) and "&" in item:
            yield item


def read_page(html: Column, *, with_entities: bool = False, **fields: Field) -> Column:
    """Extract `fields` from `html` into a struct. Null or malformed HTML is parsed on a best-effort basis.

    `with_entities` adds an `entities` lookup table to pass to `clean_text` for `First` and `Every` values.
    """
    schema = _build_struct_type(fields)
    if with_entities:
        schema.add("entities", ENTITY_TABLE_TYPE)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def extract_page_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tag_reader = tag_cache(read_tag)
        read_fields = _make_fields_reader(fields, tag_reader)

        def parse_page(content: bytes) -> tuple[int, tuple]:
            page = Page(content.decode(errors="replace"), tag_reader)
            row = read_fields(page, page.elements)
            return len(content), (
                (*row, build_entity_table(_texts_with_ampersand(row)))
                if with_entities
                else row
            )

        for batch in batches:
            yield from iter_bounded_arrays(
                (parse_page(content.as_py() or b"") for content in batch), arrow_type
            )

    return extract_page_fields(html.cast("binary"))


def may_match_selector(html: Column, css: str) -> Column:
    """Return a cheap prefilter that is false only if `html` has none of the tag names `css` targets."""
    return html.rlike(f"<(?i:{'|'.join(Selector(css).tag_names())})")


def first_found(values: Column) -> Column:
    """Return the first non-null value of a `First` field, even if it is an empty string."""
    return F.get(F.array_compact(values), 0)


def first_found_position(values: Column) -> Column:
    """Return the 1-based index of the selector used by `first_found`, or null if none matched."""
    position = F.array_position(
        F.transform(values, lambda value: value.isNotNull()), True
    )
    return F.nullifzero(position).cast("int")
