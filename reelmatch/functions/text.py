"""Column functions for stripping, comparing, cleaning and measuring text."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelmatch.formats.markup import decode_entities
from reelmatch.functions.entities import decode_with_entity_table
from reelmatch.schemas import NOT_AVAILABLE

# Unicode whitespace plus the four ASCII separators, as a string and as a regex character class.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_items(texts: Column | str) -> Column:
    """Strip each array element. A null array becomes empty and a null element becomes ''."""
    return F.transform(
        F.coalesce(texts, F.array()), lambda text: F.nvl(strip(text), F.lit(""))
    )


def title_key(text: Column | str) -> Column:
    """Build the key for matching titles, normalizing only case and surrounding whitespace."""
    return F.lower(strip(text))


def drop_trailing_comma(text: Column | str) -> Column:
    """Strip `text` and remove one trailing comma: 'R ,' becomes 'R' and 'R,,' becomes 'R,'."""
    return strip(F.regexp_replace(strip(text), r",\z", ""))


@F.arrow_udf(StringType())
def _decode_entities_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and decode_entities(text) for text in texts.to_pylist()], pa.string()
    )


def clean_text(text: Column | str, entities: Column | None = None) -> Column:
    """Decode HTML entities once, collapse whitespace and strip the result. Null becomes ''.

    Only the few values containing an ampersand are sent to Python, and none if the page's `entities` are provided.
    """
    encoded = F.when(F.contains(text, F.lit("&")), F.make_valid_utf8(text))
    decoded = (
        _decode_entities_batch(encoded)
        if entities is None
        else decode_with_entity_table(encoded, entities)
    )
    return F.trim(
        F.regexp_replace(
            F.coalesce(decoded, text, F.lit("")), f"{_WHITE_SPACE_CLASS}+", " "
        )
    )


def fill_not_available(text: Column) -> Column:
    """Replace null or empty strings with 'N/A'."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(NOT_AVAILABLE))


def character_ngrams(text: Column | str, length: int) -> Column:
    """Return the distinct n-grams of `length` code points in `text`."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."))
    )


def utf16_length(text: Column | str) -> Column:
    """Count UTF-16 code units, as databases and spreadsheets do. Characters above U+FFFF count as two."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
