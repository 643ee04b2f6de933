"""Generate a copy of the input tables with data quality issues that their data contracts allow."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from reelmatch.schemas import INPUT_SCHEMAS

_NON_NULLABLE_COLUMNS = {
    "lookup_runs": {"run_id", "started_at"},
    "request_workbooks": {"file_id", "file_path", "run_id"},
    "recipient_workbooks": {"file_id", "file_path", "run_id"},
    "movie_requests": {"request_id", "requested_at", "run_id"},
    "site_pages": {"page_id", "url", "fetched_at"},
    "search_candidates": {"capture_id", "captured_at", "result_rank", "search_url"},
    "film_details": {"detail_id", "detail_url", "captured_at"},
    "stored_movies": {"id"},
    "result_records": {"record_id", "run_id", "emitted_at"},
    "pages": {"page_id"},
}
_TABLES_ALLOWING_DUPLICATES = {
    "site_pages",
    "search_candidates",
    "film_details",
    "result_records",
}


def write_messy_copy(source_dir: str, target_dir: str) -> None:
    """Copy the inputs, nulling ~10% of nullable values, truncating timestamps to the day, adding duplicates and shuffling."""
    rng = random.Random(7)
    for table_name in INPUT_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            # Seed from the row contents, because rows with the same ID must remain exact duplicates.
            row_rng = random.Random(repr(row))
            for column, value in row.items():
                if column.endswith("_at"):
                    row[column] = value.replace(
                        hour=0, minute=0, second=0, microsecond=0
                    )
                elif (
                    column not in _NON_NULLABLE_COLUMNS[table_name]
                    and row_rng.random() < 0.1
                ):
                    row[column] = None
        if table_name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 5) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            f"{target_dir}/{table_name}.parquet",
        )
