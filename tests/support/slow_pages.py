"""Page extraction done the plain way, on the standard library's parser, to check the real one."""

import html
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID_TAGS = {"br", "img", "link", "meta"}
PARAGRAPH_CLOSING_TAGS = {
    "p",
    "div",
    "blockquote",
    "section",
    "aside",
    "footer",
    "ul",
    "h1",
    "article",
}


@dataclass(eq=False)
class Node:
    tag: str
    attrs: dict
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.walk()

    def all(self, tag=None, cls=None, **attrs):
        return [
            node
            for node in self.walk()
            if tag in (None, node.tag)
            and (cls is None or cls in node.attrs.get("class", "").split())
            and all(node.attrs.get(k.replace("_", "-")) == v for k, v in attrs.items())
        ]

    def in_page_order(self, *groups):
        return [node for node in self.walk() if any(node in group for group in groups)]

    def content(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(c if isinstance(c, str) else c.content() for c in self.children)

    def text(self):
        return self.content().strip()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Node("", {})]

    def handle_starttag(self, tag, attrs):
        if tag in PARAGRAPH_CLOSING_TAGS:
            self.handle_endtag("p")
        if tag == "li":
            self.handle_endtag("li")
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.stack):
            while self.stack.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(text):
    builder = TreeBuilder()
    builder.feed(text or "")
    builder.close()
    return builder.stack[0]


def first(*groups):
    return next((node for group in groups for node in group), None)


def extract_attribute_year(attrs):
    texts = [
        attrs.get(name) or ""
        for name in ("releaseyear", "startyear", "endyear", "year")
    ]
    years = [int(text) for text in texts if re.fullmatch("[0-9]+", text)]
    return next((year for year in years if 1900 < year < 2**63), None)


def extract_year(attrs, text):
    return extract_attribute_year(attrs) or int(
        [*re.findall("[0-9]{4}", text or ""), 0][0]
    )


def find_result_nodes(root):
    return root.all("search-page-media-row", data_qa="data-row")


def extract_search_results(url, root):
    results = []
    for rank, row in enumerate(find_result_nodes(root), 1):
        link = first(row.all("a", slot="title"), row.all("a", data_qa="info-name"))
        spans = row.all("span")
        year = first(
            row.all("span", data_qa="info-year"),
            [span for span in spans if "year" in span.attrs.get("class", "")],
            [
                s
                for s in spans
                if "(" in next((c for c in s.children if isinstance(c, str)), "")
            ],
        )
        href = link and link.attrs.get("href")
        target = None if href is None else urljoin(url, href)
        results.append(
            (
                rank,
                link and link.text(),
                target,
                extract_year(row.attrs, year and year.text()),
            )
        )
    return results


def _find_descendants(root, outer, tag, **attrs):
    return root.in_page_order(*(node.all(tag, **attrs) for node in outer))


def _find_by_data_qa_or_class(root, name, *classes):
    return root.in_page_order(
        root.all(data_qa=name), *(root.all(cls=cls) for cls in classes)
    )


def single_fields(root):
    """(selector number, raw value) by field."""
    board = first(root.all("score-board"))

    def on_board(name):
        return (
            [Node("", {}, [board.attrs[name]])] if board and name in board.attrs else []
        )

    places = {
        "tomatometer_score": [
            root.all("rt-text", slot="criticsScore"),
            root.all(data_qa="tomatometer-score"),
            on_board("tomatometerscore"),
        ],
        "audience_score": [
            root.all("rt-text", slot="audienceScore"),
            root.all(data_qa="audience-score"),
            on_board("audiencescore"),
        ],
        "storyline": [
            root.all("rt-text", slot="content"),
            _find_descendants(
                root,
                root.all("div", "synopsis-wrap"),
                "rt-text",
                data_qa="synopsis-value",
            ),
            _find_by_data_qa_or_class(root, "synopsis", "synopsis", "plot-synopsis"),
        ],
        "rating": [
            root.all("rt-text", slot="metadataProp"),
            _find_descendants(
                root,
                root.all("div", "category-wrap", data_qa="item"),
                "rt-text",
                data_qa="item-value",
            ),
            _find_by_data_qa_or_class(root, "rating", "rating", "mpaa-rating"),
        ],
    }
    found = {
        name: next(
            ((no, hits[0].text()) for no, hits in enumerate(groups, 1) if hits),
            (None, None),
        )
        for name, groups in places.items()
    }
    if found["rating"][0] == 1:
        found["rating"] = (1, found["rating"][1].removesuffix(",").strip())
    return found


def find_genre_nodes(root):
    links = root.all("rt-link", data_qa="item-value")
    return [link for link in links if "genres:" in link.attrs.get("href", "")]


def extract_review_lists(root):
    groups = [
        _find_descendants(
            root, root.all("media-review-card-critic"), "rt-text", data_qa="review-text"
        ),
        root.all("div", data_qa="review-quote"),
        root.all("blockquote"),
        root.all(cls="the_review"),
        root.all("p", "review-quote"),
        root.all("div", "review_quote"),
        root.all("p", data_qa="review-quote"),
        root.all("div", "review-text"),
        root.all("div", "review__text"),
    ]
    return [[node.text() for node in group] for group in groups]


def has_critics_score_element(root):
    return bool(root.all("rt-text", slot="criticsScore"))


def clean(text):
    return " ".join(html.unescape(text or "").split())


def _strip_texts(texts):
    return [(text or "").strip() for text in texts or []]


def select_reviews(primary, fallback):
    own = list(filter(None, _strip_texts(primary)[:5]))
    others = [
        text
        for text in dict.fromkeys(_strip_texts(fallback))
        if text and text not in own
    ]
    return own, others[: 5 - len(own)]


def format_fields(singles, genres, primary, fallback):
    pieces = clean(", ".join(_strip_texts(genres))).split("/")
    listed = ", ".join(piece.strip() for piece in pieces).strip().strip(",")
    if listed.rstrip().endswith(","):
        listed = listed.rstrip()[:-1]
    own, others = select_reviews(primary, fallback)
    slots = (own + others + [""] * 5)[:5]
    return tuple(
        text or "N/A" for text in [*map(clean, singles), listed, *map(clean, slots)]
    )


def extract_film_fields(root):
    primary, *fallbacks = extract_review_lists(root)
    singles = [value for _, value in single_fields(root).values()]
    genres = [node.text() for node in find_genre_nodes(root)]
    return format_fields(singles, genres, primary, sum(fallbacks, []))
