"""Parse an HTML page into an element tree, nested as in a browser with scripting disabled.

The parser accepts any text, runs in linear time and returns a partial tree for truncated pages.
Unlike a browser, it does not insert `html` or `body`, move misplaced content out of tables, or split
a formatting element that is closed inside a block. Links are the only unclosed inline elements
reopened in the next block. After an unclosed `svg`, `textarea` content is parsed as markup.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from html import unescape
from html.entities import html5
from typing import NamedTuple

# Element categories from the HTML standard's parsing rules.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_CONTENT = set("base link meta noscript script style template title".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form header hgroup hr li main menu nav ol p pre search section summary table"
    " ul".split()
)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_SCOPE_TAGS = set("applet button caption marquee object table td template th".split())
_ROW_GROUPS = set("tbody tfoot thead".split())
_TABLE_PARTS = _ROW_GROUPS | set("caption col colgroup td th tr".split())
_SPECIAL_TAGS = (
    _BLOCK_TAGS
    | _SCOPE_TAGS
    | _ROW_GROUPS
    | {"body", "head", "html", "noscript", "select", "tr"}
)
_ITEM_SCOPES = _SPECIAL_TAGS - {"address", "div", "p"}

# A start tag implicitly closes the nearest open element in its group, unless a scope boundary comes first.
_SIBLINGS = {
    name: (group, boundaries)
    for group, boundaries in [
        ({"li"}, _ITEM_SCOPES),
        ({"dd", "dt"}, _ITEM_SCOPES),
        ({"option"}, _SPECIAL_TAGS),
        ({"button"}, _SCOPE_TAGS),
        ({"td", "th"}, {"table"}),
        ({"tr"}, {"table"}),
        (_ROW_GROUPS, {"table"}),
    ]
    for name in group
}

# An end tag is ignored if one of these is open inside its element. Defaults to _SPECIAL_TAGS.
_END_BOUNDARIES = {
    **dict.fromkeys(_SPECIAL_TAGS | _FORMATTING_TAGS, _SCOPE_TAGS - {"button"}),
    **dict.fromkeys(_ROW_GROUPS | {"caption", "table", "td", "th", "tr"}, {"table"}),
    "li": _SCOPE_TAGS | {"ol", "ul"},
    "p": _SCOPE_TAGS,
}

_FLAGS = re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII
_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_TEXT_AND_MARKUP = re.compile(
    rf"""((?:[^<]++|<(?![a-z!?]|/.))*+)(?:\Z|<(?:
        (/?[a-z]{_TAG_REST})>               # a tag
      | /?[a-z].*                           # a tag that the end of the page cuts off
      | !--(?:-?>|.*?(?:--!?>|\Z))          # a comment
      | [^>]*+>?                            # a doctype, or junk that counts as a comment
    ))""",
    _FLAGS,
)

# Content patterns for raw text elements. After `<!--`, a script may contain complete nested scripts.
_RAW_TEXT = {
    name: re.compile(rf"(?:[^<]++|<(?!/{name}[\s/>]))*+", _FLAGS)
    for name in "iframe noembed noframes style textarea title".split()
}
_SCRIPT_END = r"</script[\s/>]"
_ESCAPED = rf"(?:(?!-->|{_SCRIPT_END}).)"
_INNER_SCRIPT = rf"<script[\s/>]{_ESCAPED}*+(?:{_SCRIPT_END})?"
_RAW_TEXT["script"] = re.compile(
    rf"(?:[^<]++|<!(?=--)(?:{_INNER_SCRIPT}|{_ESCAPED})*+|(?!{_SCRIPT_END})<)*+", _FLAGS
)

ENTITY = re.compile(r"&(?:\#0*([0-9]+)|\#x0*([0-9a-f]+)|[a-z0-9]+);?", _FLAGS)
_NAME = re.compile(r"(/?)([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&#\w+;?|&([a-zA-Z0-9]++(?:;|(?!=)))", re.ASCII)


def decode_entities(text: str) -> str:
    """Decode HTML entities in a single pass, as a browser does for text content."""
    return ENTITY.sub(_decode_entity, text)


def _decode_entity(match: re.Match) -> str:
    """Decode one entity. `unescape` alone would drop control characters and fail on very long numbers."""
    if not match.lastindex:
        return unescape(match[0])
    code_point = int(match[match.lastindex][:8], 10 if match[1] else 16)
    return unescape(f"&#{code_point};") or chr(code_point)


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value. Names must match in full, and `?a=1&copy=2` is preserved."""
    return (
        decode_entities(match[0]) if match[1] is None or match[1] in html5 else match[0]
    )


class Tag(NamedTuple):
    source: str
    name: str
    is_end: bool
    attrs: dict[str, str]


def read_tag(source: str) -> Tag:
    """Parse the text between `<` and `>`, keeping the first value of any duplicate attribute."""
    name_match = _NAME.match(source)
    attrs: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        source, name_match.end()
    ):
        value = double_quoted or single_quoted or unquoted
        if "&" in value:
            value = _ATTRIBUTE_ENTITY.sub(_decode_attribute_entity, value)
        attrs.setdefault(name.lower(), value)
    return Tag(source, name_match[2].lower(), bool(name_match[1]), attrs)


class Element:
    """An HTML element with its tag, parent and index ranges in the page's element and text lists."""

    __slots__ = (
        "tag",
        "parent",
        "first_text",
        "start",
        "end",
        "text_start",
        "text_end",
    )

    def __init__(self, tag: Tag, parent: "Element | None", start: int, text_start: int):
        self.tag, self.parent = tag, parent
        self.start, self.text_start = start, text_start
        self.first_text = self.end = self.text_end = None


class Page:
    """The elements of `html` in document order. Pass a caching `tag_reader` when parsing many pages."""

    def __init__(self, html: str, tag_reader: Callable[[str], Tag] = read_tag):
        self.elements: list[Element] = []
        self._texts: list[str] = []
        self._open = [Element(tag_reader("#document"), None, 0, 0)]
        self._open_names = ["#document"]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._interrupted_link: Tag | None = None

        html = html.replace("\r\n", "\n").replace("\r", "\n")
        position = 0
        while position < len(html):
            match = _TEXT_AND_MARKUP.match(html, position)
            (text, source), position = match.groups(), match.end()
            if text:
                self._add_text(text)
            if not source:
                continue
            tag = tag_reader(source)
            if tag.is_end:
                self._end_tag(tag.name)
                continue
            self._start_tag(tag)
            in_svg = self._depths["svg"]
            if (
                in_svg
                and source[-1] == "/"
                and self._open[-1].start == len(self.elements) - 1
            ):
                self._close()
            elif tag.name in _RAW_TEXT and (
                not in_svg or tag.name in ("script", "style")
            ):
                content_match = _RAW_TEXT[tag.name].match(html, position)
                position = content_match.end()
                if tag.name in ("title", "textarea") and content_match[0]:
                    self._add_text(content_match[0])

    def text(self, element: Element) -> str:
        """Return the text content of `element`, excluding scripts, styles and comments."""
        return "".join(self._texts[element.text_start : element.text_end])

    def inside(self, element: Element) -> list[Element]:
        """Return the descendants of `element` in document order."""
        return self.elements[element.start + 1 : element.end]

    def _add_text(self, text: str) -> None:
        if self._interrupted_link:
            self._reopen_link()
        if "&" in text:
            text = decode_entities(text)
        if "\0" in text:
            text = text.replace("\0", "")
        self._texts.append(text)
        if self._open[-1].first_text is None:
            self._open[-1].first_text = text

    def _start_tag(self, tag: Tag) -> None:
        name = tag.name
        open_names = self._open_names
        depths = self._depths
        if name in _TABLE_PARTS and not depths["table"]:
            return
        if open_names[-1] == "head" and name not in _HEAD_CONTENT:
            self._close()
        if name in _SIBLINGS:
            self._close_from(self._nearest(*_SIBLINGS[name]))
            if open_names[-1] == "table" and name in ("tr", "td", "th"):
                self._push(read_tag("tbody"))
            if open_names[-1] in _ROW_GROUPS and name in ("td", "th"):
                self._push(read_tag("tr"))
        if name in _BLOCK_TAGS:
            if depths["p"]:
                self._close_from(self._nearest(["p"], _SCOPE_TAGS))
            if name in _HEADINGS and open_names[-1] in _HEADINGS:
                self._close()
        elif name == "a" and (self._interrupted_link or depths["a"]):
            self._end_tag("a")
        elif self._interrupted_link:
            self._reopen_link()
        self._push(tag)
        if name in _VOID_TAGS:
            self._close()

    def _end_tag(self, name: str) -> None:
        if name in ("body", "html"):
            return
        if name == self._open_names[-1]:
            self._close()
            return
        depth = self._nearest(
            _HEADINGS if name in _HEADINGS else [name],
            _END_BOUNDARIES.get(name, _SPECIAL_TAGS),
        )
        if not depth and name == "p":
            self._push(read_tag("p"))
            self._close()
        elif (
            depth
            and name in _FORMATTING_TAGS
            and self._any_open_inside(depth, _SPECIAL_TAGS)
        ):
            self._close(depth)
        else:
            self._close_from(depth)
        if name == "a":
            self._interrupted_link = None

    def _nearest(self, names: Iterable[str], boundaries: set[str]) -> int:
        """Return the depth of the innermost open element in `names`, or 0 if none is in scope."""
        depth = self._innermost(names)
        return depth if depth and not self._any_open_inside(depth, boundaries) else 0

    def _innermost(self, names: Iterable[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, names) if depths], default=0
        )

    def _any_open_inside(self, depth: int, names: set[str]) -> bool:
        if len(self._open) - depth < len(names):
            return not names.isdisjoint(self._open_names[depth + 1 :])
        return self._innermost(names) > depth

    def _push(self, tag: Tag) -> None:
        element = Element(tag, self._open[-1], len(self.elements), len(self._texts))
        self.elements.append(element)
        self._depths[tag.name].append(len(self._open))
        self._open.append(element)
        self._open_names.append(tag.name)

    def _reopen_link(self) -> None:
        self._push(self._interrupted_link)
        self._interrupted_link = None

    def _close(self, depth: int = -1) -> None:
        """Close an element, leaving an unnamed placeholder on the stack until its descendants are closed."""
        element = self._open[depth]
        open_names = self._open_names
        if open_names[depth] == "template":
            del self.elements[element.start + 1 :], self._texts[element.text_start :]
        element.end, element.text_end = len(self.elements), len(self._texts)
        self._depths[open_names[depth]].pop()
        open_names[depth] = ""
        while not open_names[-1]:
            del open_names[-1], self._open[-1]

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            if self._open_names[-1] == "a":
                self._interrupted_link = self._open[-1].tag
            elif self._open_names[-1] in _SCOPE_TAGS:
                self._interrupted_link = None
            self._close()
