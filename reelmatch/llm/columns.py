"""Column helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.naming import unique_column_name

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert `text` to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a column to `df` for each field of `struct`, evaluating the struct only once."""
    temp_name = unique_column_name(df, "_fields")
    with_struct = df.withColumn(temp_name, struct)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def apply_preserving_columns(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame], *added_cols: str
) -> DataFrame:
    """Apply `operator` to `df` and drop its `added_cols`, preserving any input columns with the same names."""
    temp_names = {
        name: unique_column_name(df, f"_own_{name}")
        for name in df.columns
        if name.lower() in added_cols
    }
    result = operator(df.withColumnsRenamed(temp_names)).drop(*added_cols)
    return result.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
