"""Recovery workflows that resume interrupted runs and retry failed lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.enrichment import enrich
from reelmatch.operators.runs import unfinished_requests
from reelmatch.operators.sites import Site
from reelmatch.schemas import RESULT_FIELDS, STATUS_SUCCESS, string_columns_ddl
from reelmatch.scratch import materialize, temporary_tables
from reelmatch.sinks.stores import ResultTable
from reelmatch.sinks.tables import Table

_RESUMED_SCHEMA = (
    f"request_id bigint, run_id bigint, run_position bigint, {string_columns_ddl(RESULT_FIELDS)},"
    " outcome string"
)


@temporary_tables()
def resume_runs(
    runs: DataFrame, requests: DataFrame, site: Site, output_dir: str
) -> DataFrame:
    """Look up the pending requests of interrupted runs, append to `resumed_results` and return that table.

    The runs are then recorded in `finished_runs`, so later calls skip them.
    """
    spark = runs.sparkSession
    results = Table(spark, f"{output_dir}/resumed_results", _RESUMED_SCHEMA)
    finished_runs = Table(spark, f"{output_dir}/finished_runs", "run_id bigint")

    interrupted_df = runs.where(F.col("done_before_stop").isNotNull())
    interrupted_df = interrupted_df.join(finished_runs.read(), "run_id", "left_anti")
    # An unfinished run already has results if an earlier resume was interrupted between its two writes.
    pending_df = unfinished_requests(interrupted_df, requests).join(
        results.read(), "request_id", "left_anti"
    )
    results.append(enrich(materialize(pending_df), site))
    finished_runs.append(interrupted_df)
    return results.read()


@temporary_tables()
def retry_failures(table: ResultTable, site: Site) -> None:
    """Retry the unsuccessful lookups in `table` and update the rows that now succeed.

    Updated rows keep their id and name.
    """
    failed_df = (
        table.read()
        .where(~F.col("status").eqNullSafe(STATUS_SUCCESS))
        .select("id", "movie_name")
    )
    updates_df = materialize(
        enrich(failed_df, site, row_id="id").where(F.col("outcome") == "success")
    )
    if not updates_df.isEmpty():
        table.repair(updates_df)
