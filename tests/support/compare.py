"""Helpers for comparing results as multisets of rows, ignoring order but counting duplicates."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return float(f"{value:.9f}") if isinstance(value, float) else value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(result_df: DataFrame, expected: Iterable) -> None:
    actual_counts = Counter(map(_normalize_value, collect_rows(result_df)))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {str(unexpected[:2])[:600]};"
        f" {len(missing)} missing rows, such as {str(missing[:2])[:600]}"
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_rows(expected))


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
