"""End-to-end lookup task for two plain folders, without an index or a runs table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.keyed import lookup_join
from reelmatch.operators.sites import Site
from reelmatch.schemas import RESULT_FIELDS
from reelmatch.sinks.reports import report_places
from reelmatch.sinks.stores import ResultTable
from reelmatch.sinks.tables import Table
from reelmatch.workflows.lookup_task import ledger_of, run_lookup_task


def run_folder_task(
    site: Site,
    request_dir: str,
    recipient_dir: str,
    table: ResultTable,
    output_dir: str,
    started_at: datetime | None = None,
) -> DataFrame:
    """Call `run_lookup_task` and identify its rows by folder and file name instead of by id.

    Subfolders with the same relative path under `request_dir` and `recipient_dir` form one run, as do
    the two root folders. New runs are timestamped with `started_at`, which defaults to now.
    Returns each request's `run_folder`, `file_name`, `sheet_row` and stored row, the `report_file`
    that contains it (null if it is too long for a cell), and its run's `recipients`.
    """
    results_df = run_lookup_task(
        site, None, request_dir, recipient_dir, table, output_dir, started_at=started_at
    )
    ledger = ledger_of(table, request_dir)
    recipients_df = (
        Table(table.spark, f"{output_dir}/recipients")
        .read()
        .where(F.col("recipient_no") > 0)
    )
    emails = F.sort_array(F.collect_list(F.struct("recipient_no", "email")))["email"]
    recipients_by_run = recipients_df.groupBy("run_id").agg(emails.alias("recipients"))
    files_df = lookup_join(
        ledger.read(), recipients_by_run, "run_id", spread_by="file_id"
    ).drop("run_id")

    report_files_df = report_places(results_df, ledger.runs(), ["id"]).select(
        "id", F.col("file_name").alias("report_file")
    )
    joined_df = results_df.join(report_files_df, "id", "left")
    return lookup_join(
        joined_df, files_df, "file_id", "inner", spread_by="id", sized_like=results_df
    ).select(
        "run_folder",
        "file_name",
        "sheet_row",
        "id",
        *RESULT_FIELDS,
        "report_file",
        F.coalesce("recipients", F.array()).alias("recipients"),
    )
