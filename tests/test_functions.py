"""Edge case tests for the column functions."""

import sys

from pyspark.sql import functions as F

from reelmatch.functions import films, text, urls
from reelmatch.operators.cleaning import get_latest_details, with_film_fields
from reelmatch.profiles import CAPTURED_SITE
from reelmatch.schemas import REVIEW_FIELDS
from tests.support.compare import collect_rows
from tests.support.rows import at, evaluate_column, make_film_detail_row, table


def assert_maps(spark, column_fn, cases, data_type="string"):
    actual = evaluate_column(
        spark,
        f"value {data_type}",
        [(value,) for value in cases],
        column_fn(F.col("value")),
    )
    assert dict(zip(cases, actual)) == cases


def test_whitespace_handling_matches_python(spark):
    assert set(text.WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }
    samples = [f"{c}a{c}{c}b{c}c{c}" for c in map(chr, [*range(0x3100), 0xFEFF])]
    assert_maps(spark, text.strip, {sample: sample.strip() for sample in samples})
    assert_maps(
        spark, text.clean_text, {sample: " ".join(sample.split()) for sample in samples}
    )


def test_title_key(spark):
    names = [" TIDE\xa0", "Low  Tide", "MARÉE", "İ", "ΟΔΟΣ", "A &AMP; B", ""]
    assert_maps(
        spark,
        text.title_key,
        {name: name.strip().lower() for name in names} | {None: None},
    )


def test_clean_text(spark):
    cases = {
        None: "",
        " a&nbsp;\n b ": "a b",
        "&amp;lt;": "&lt;",
        "&apos;&amp x&#150;": "'& x–",
        "&nbsp;": "",
        "R&D": "R&D",
    }
    assert_maps(spark, text.clean_text, cases)


def test_drop_trailing_comma(spark):
    assert_maps(
        spark,
        text.drop_trailing_comma,
        {"R ,": "R", "R,,": "R,", " R,\n": "R", ",": ""},
    )


def test_utf16_length(spark):
    assert_maps(
        spark, text.utf16_length, {"": 0, "é ": 2, "a🎬": 3, "\ufeff": 1, None: None}
    )


def test_character_ngrams(spark):
    cases = {"ab": [], "aaaa": ["aaa"], "a🎬\nb": ["a🎬\n", "🎬\nb"]}
    assert_maps(spark, lambda value: text.character_ngrams(value, 3), cases)


def test_score_value(spark):
    valid = {" 83% ": 83, "100": 100, "007": 7, "0%": 0}
    invalid = ["101%", "--", "7.5/10", "83 %", "83%%", "0083", "８３", "-5", "", None]
    assert_maps(spark, films.score_value, valid | dict.fromkeys(invalid))


def test_release_year(spark):
    cases = [
        (["2019", "2001"], None, 2019),
        (["1900", "1901"], None, 1901),
        ([" 2019", "+2018", "2017\n", "2016"], None, 2016),
        (["9" * 19, "２０１９", None, "20190"], None, 20190),
        (["1895"], None, 0),
        (["1895"], "(1895)", 1895),
        ([""], "(2008 - 2013)", 2008),
        ([], "(TBA)", 0),
        (None, "No. 123456", 1234),
    ]
    attr_names = CAPTURED_SITE.year_attributes
    rows = [
        (values and dict(zip(attr_names, values)), year_text)
        for values, year_text, _ in cases
    ]
    year = films.release_year(F.col("attrs"), F.col("shown"), attr_names)
    actual = evaluate_column(
        spark, "attrs map<string,string>, shown string", rows, year
    )
    assert actual == [expected for *_, expected in cases]


def collect_formatted_fields(spark, details, *columns):
    rows = [
        make_film_detail_row(detail_id, str(detail_id), **fields)
        for detail_id, fields in enumerate(details)
    ]
    records = with_film_fields(get_latest_details(table(spark, "film_details", rows)))
    return collect_rows(records.orderBy("detail_id").select(*columns))


def test_genres_are_concatenated_before_normalization(spark):
    cases = [
        (["Drama", " Crime "], "Drama, Crime"),
        (["Drama/"], "Drama"),
        (["Sci-Fi / Fantasy"], "Sci-Fi, Fantasy"),
        (["Drama/", "Crime"], "Drama, , Crime"),
        ([None, "Drama"], " Drama"),
        (["Drama", "", ""], "Drama"),
        (["Drama", "Drama"], "Drama, Drama"),
        (["A &#47; B"], "A, B"),
        (["", ""], "N/A"),
        (["", "", ""], " "),
        (None, "N/A"),
    ]
    actual = collect_formatted_fields(
        spark, [{"genres": genres} for genres, _ in cases], "genres"
    )
    assert actual == [(expected,) for _, expected in cases]


def test_reviews_are_selected_before_cleaning(spark):
    cases = [
        (list("abcdef"), ["x"], "a|b|c|d|e", 5, 0),
        (["a", " ", "c", "d", "e", "f"], None, "a|c|d|e|N/A", 4, 0),
        (["a", "a"], [" a", "c", None, "c", "b"], "a|a|c|b|N/A", 2, 2),
        (None, list("zyxwvu"), "z|y|x|w|v", 0, 5),
        (["a b"], ["a  b"], "a b|a b|N/A|N/A|N/A", 1, 1),
        (["a", "&nbsp;", "c"], [], "a|N/A|c|N/A|N/A", 3, 0),
    ]
    details = [
        {"primary_reviews": case[0], "fallback_reviews": case[1]} for case in cases
    ]
    concatenated_reviews = F.concat_ws("|", *REVIEW_FIELDS)
    assert collect_formatted_fields(
        spark, details, concatenated_reviews, "from_primary", "from_fallback"
    ) == [c[2:] for c in cases]


def test_search_url(spark):
    cases = {
        " a b": "s=%20a%20b",
        "a%20b&c/é\t+": "s=a%20b&c/é\t+",
        "": "s=",
        None: None,
    }
    assert_maps(spark, lambda name: urls.search_url(name, "s="), cases)


def test_resolve_url_matches_rfc_3986_examples(spark):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../g": "http://a/b/g",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/../g": "http://a/g",
        "g.": "http://a/b/c/g.",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/./x": "http://a/b/c/g#s/./x",
    }
    assert_maps(
        spark, lambda href: urls.resolve_url(F.lit("http://a/b/c/d;p?q"), href), cases
    )


def test_resolve_url_edge_cases(spark):
    cases = [
        ("http://a", "g", "http://a/g"),
        ("http://a?x=/y/", "g", "http://a/g"),
        ("http://a/b#f", " /é ü\n", "http://a/é ü"),
        ("http://a/s?q=x\n", "g//h", "http://a/g//h"),
        (None, "http://x/./y", "http://x/y"),
        (None, "/g", None),
        ("no/scheme", "/g", None),
        ("http://a/", None, None),
    ]
    resolved = urls.resolve_url(F.col("base"), F.col("href"))
    actual = evaluate_column(
        spark, "base string, href string", [case[:2] for case in cases], resolved
    )
    assert actual == [case[2] for case in cases]
