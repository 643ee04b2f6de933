"""Input validation that makes a job fail fast, before it does any work."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when a job's input or configuration is invalid."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise `InputError` if `df` is missing any of `columns`."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InputError(f"Missing columns in {input_name}: {', '.join(missing)}")


def require_rows(df: DataFrame, input_name: str) -> None:
    """Raise `InputError` if `df` is empty."""
    if df.isEmpty():
        raise InputError(f"There are no {input_name}")
