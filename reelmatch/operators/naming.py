"""Collision-free names for the temporary columns that operators add to input DataFrames."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Append underscores to `name` until it matches no column in `df` or `other_dfs`, ignoring case."""
    existing_names = {
        column.lower() for table in (df, *other_dfs) for column in table.columns
    }
    while name.lower() in existing_names:
        name += "_"
    return name
