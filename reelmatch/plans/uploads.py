"""Jobs that validate the workbooks in the two upload tables and resolve report recipients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch import scratch
from reelmatch.sources.tables import read_table
from reelmatch.sources.workbooks import RECIPIENT_HEADER, REQUEST_HEADER, read_sheets
from reelmatch.workflows.lookup_task import address_reports


def validate_uploaded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate request and recipient workbooks before a run, reporting why any are invalid."""

    def validate_table(file_kind: str, table_name: str, header: str) -> DataFrame:
        sheets_df = read_sheets(read_table(spark, data_dir, table_name), header)
        columns = ["file_id", "run_id", "verdict", "data_rows", "filled_rows"]
        return sheets_df.select(F.lit(file_kind).alias("file_kind"), *columns)

    return validate_table("requests", "request_workbooks", REQUEST_HEADER).union(
        validate_table("recipients", "recipient_workbooks", RECIPIENT_HEADER)
    )


def resolve_report_recipients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's report recipients, preferring manually entered addresses over uploaded ones."""
    return address_reports(
        read_table(spark, data_dir, "lookup_runs"),
        read_table(spark, data_dir, "recipient_workbooks"),
        scratch.resolve_output_folder(spark, output_dir),
    )
