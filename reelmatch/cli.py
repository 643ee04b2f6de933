"""Look up film titles in stored review-site pages, then store and report the results."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators.sites import FetchedSite, RedirectedSite, Site, StoredSite
from reelmatch.plans import (
    archive,
    demand,
    extraction,
    films,
    lookups,
    matching,
    predictions,
    records,
    results,
    uploads,
)
from reelmatch.scratch import temporary_tables
from reelmatch.session import get_session
from reelmatch.sinks.database import Database
from reelmatch.sinks.extracts import ExtractedSite
from reelmatch.sinks.mail import Letter, write_messages
from reelmatch.sinks.published import PublishedResults
from reelmatch.sinks.stores import ResultTable
from reelmatch.sinks.tables import Table, publish
from reelmatch.sources.tables import read_stream, read_table
from reelmatch.sources.workbooks import INDEX_SCHEMA
from reelmatch.streaming.job import StreamJob
from reelmatch.streaming.live import LiveEnrichment
from reelmatch.streaming.lookups import (
    FilmRecordUpserts,
    RequestEnrichment,
    ResultStorage,
    WorkbookInbox,
)
from reelmatch.streaming.monitors import FetchHealth, RunProgress
from reelmatch.streaming.timelines import AwaitedPages, ScoreAlerts
from reelmatch.validation import InputError
from reelmatch.workflows.database_task import import_results, run_database_task
from reelmatch.workflows.intake import (
    ingest_requests,
    ingest_saved_pages,
    preview_uploads,
)
from reelmatch.workflows.lookup_task import (
    ledger_of,
    run_lookup_task,
    run_single_workbook,
)

_PLAN_MODULES = (
    lookups,
    matching,
    extraction,
    films,
    uploads,
    records,
    results,
    archive,
    demand,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _PLAN_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each stream name to its job class and the input tables it reads as file streams.
STREAMS: dict[str, tuple[type[StreamJob], tuple[str, ...]]] = {
    "workbook_inbox": (WorkbookInbox, ()),
    "enrich_requests": (RequestEnrichment, ("movie_requests",)),
    "enrich_from_live_pages": (LiveEnrichment, ("movie_requests", "site_pages")),
    "store_results": (ResultStorage, ("result_records",)),
    "film_record_upserts": (FilmRecordUpserts, ("site_pages",)),
    "run_progress": (RunProgress, ("result_records",)),
    "fetch_health": (FetchHealth, ("site_pages",)),
    "requests_awaiting_pages": (AwaitedPages, ("movie_requests", "site_pages")),
    "score_alerts": (ScoreAlerts, ("film_details",)),
}

_IDS_IN_NAMES_HELP = "take ids from names like <run_id>_<file_id>.xlsx"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        _print_jobs()
        return
    try:
        with temporary_tables():
            result_df = options.command(get_session(), options)
            print(f"{result_df.count()} rows; the output is in {options.output}")
    except InputError as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Describe all jobs and streams.").set_defaults(
        command=None
    )

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.add_argument(
            "--output", required=True, help="folder for what is written"
        )
        subparser.set_defaults(command=handler)
        return subparser

    workbook = add_command("workbook", _run_workbook)
    workbook.add_argument("path", help="an .xlsx file with a Movies column")
    workbook.add_argument("--data", help="folder with site_pages")
    workbook.add_argument(
        "--to", action="append", default=[], help="a recipient; may be repeated"
    )
    workbook.add_argument(
        "--recipients", help="or else an .xlsx file with an Email column"
    )

    task = add_command("task", _run_task)
    task.add_argument(
        "--data", help="folder with site_pages, and lookup_runs if ids are given"
    )
    task.add_argument("--requests", required=True, help="folder of title workbooks")
    task.add_argument("--recipients", required=True, help="folder of address workbooks")
    task.add_argument(
        "--request-index", help="JSON lines of file_path, file_id and run_id"
    )
    task.add_argument("--recipient-index", help="the same for the address workbooks")
    task.add_argument("--ids-in-names", action="store_true", help=_IDS_IN_NAMES_HELP)
    task.add_argument(
        "--started-at",
        type=datetime.fromisoformat,
        help="start of new runs in UTC; by default now",
    )
    store_group = task.add_mutually_exclusive_group(required=True)
    store_group.add_argument("--table", help="the result table; created if absent")
    store_group.add_argument("--jdbc-url", help="or else an SQL database")

    preview = add_command("preview", _run_preview)
    preview.add_argument("--requests", required=True, help="folder of title workbooks")
    preview.add_argument(
        "--table", required=True, help="the result table that the task appends to"
    )

    jdbc_import = add_command("import", _run_import)
    jdbc_import.add_argument("--jdbc-url", required=True, help="the SQL database")

    workbook.add_argument(
        "--table", required=True, help="the result table; created if absent"
    )
    for lookup in (workbook, task):
        lookup.add_argument(
            "--report-name",
            help="such as reviews.xlsx; by default the run's start time",
        )
        lookup.add_argument(
            "--follow-redirects", action="store_true", help="use moved pages too"
        )
        lookup.add_argument(
            "--extracts",
            help="answer from this output of refresh instead of from site_pages",
        )

    refresh = add_command("refresh", _run_refresh)
    refresh.add_argument(
        "--fetches",
        required=True,
        help="Parquet file or folder with new rows of site_pages",
    )
    refresh.add_argument(
        "--buckets",
        type=int,
        help="for the first refresh; by default the shuffle partitions",
    )

    for command in (workbook, task, refresh, add_command("compact", _run_compact)):
        command.add_argument(
            "--catalog-name", help="keep the table in Spark's catalog under this name"
        )

    mail = add_command("mail", _run_mail)
    mail.add_argument(
        "--sender", required=True, help="the address that the mails come from"
    )
    mail.add_argument("--subject", default=Letter.subject)

    job = add_command("job", _run_job)
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument("--data", required=True, help="folder of input tables")
    job.add_argument("--jdbc-url", help="for jobs that write to a database")

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS, metavar="NAME")
    stream.add_argument(
        "--inbox", required=True, help="workbooks, or a subfolder per input table"
    )
    stream.add_argument("--data", help="folder with site_pages, for enrich_requests")
    stream.add_argument(
        "--extracts",
        help="output of refresh, for enrich_requests or enrich_from_live_pages",
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; by default stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int)

    ingest = add_command("ingest", _run_ingest)
    ingest.add_argument("kind", choices=["workbooks", "saved_pages"])
    ingest.add_argument("--ids-in-names", action="store_true", help=_IDS_IN_NAMES_HELP)
    ingest.add_argument("--folder", required=True, help="where the files are")
    return parser


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _print_jobs() -> None:
    for name, job in JOBS.items():
        print(f"job {name}\n    {_get_doc_summary(job)}")
    for name, (job, _) in STREAMS.items():
        print(f"stream {name}\n    {_get_doc_summary(job)}")


def _load_fetched_site(spark: SparkSession, options: argparse.Namespace) -> FetchedSite:
    return (
        _load_extracted_site(spark, options)
        if options.extracts
        else StoredSite(_read_input_table(spark, options, "site_pages"))
    )


def _load_site(spark: SparkSession, options: argparse.Namespace) -> Site:
    site = _load_fetched_site(spark, options)
    return RedirectedSite(site) if options.follow_redirects else site


def _load_extracted_site(
    spark: SparkSession, options: argparse.Namespace
) -> ExtractedSite:
    site = ExtractedSite(spark, options.extracts)
    if not site.exists():
        raise InputError(f"There are no extracts at {options.extracts}")
    return site


def _read_input_table(
    spark: SparkSession, options: argparse.Namespace, table_name: str
) -> DataFrame:
    if not options.data:
        raise InputError(f"This needs --data: a folder with {table_name}")
    return read_table(spark, options.data, table_name)


def _open_result_table(
    spark: SparkSession, path: str, catalog_name: str | None
) -> ResultTable:
    return (
        PublishedResults(spark, path, catalog_name)
        if catalog_name
        else ResultTable(spark, path)
    )


def _run_workbook(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look up the titles in one workbook, store the results and write the report."""
    return run_single_workbook(
        _load_site(spark, options),
        options.path,
        _open_result_table(spark, options.table, options.catalog_name),
        options.output,
        options.to,
        options.recipients,
        options.report_name,
    )


def _run_task(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look up the titles in a folder of workbooks, store the results and write the reports."""

    def read_index(path: str | None) -> DataFrame | None:
        return spark.read.json(path, INDEX_SCHEMA, mode="FAILFAST") if path else None

    if options.table:
        task_fn = run_lookup_task
        store = _open_result_table(spark, options.table, options.catalog_name)
    else:
        task_fn = run_database_task
        store = Database(options.jdbc_url)
    has_ids = options.request_index or options.ids_in_names
    return task_fn(
        _load_site(spark, options),
        _read_input_table(spark, options, "lookup_runs") if has_ids else None,
        options.requests,
        options.recipients,
        store,
        options.output,
        report_name=options.report_name,
        request_index=read_index(options.request_index),
        recipient_index=read_index(options.recipient_index),
        ids_in_names=options.ids_in_names,
        started_at=options.started_at,
    )


def _run_preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a `preview` table of the workbooks added, changed, copied or deleted since the last task."""
    ledger = ledger_of(ResultTable(spark, options.table), options.requests)
    return publish(
        preview_uploads(spark, options.requests, ledger), f"{options.output}/preview"
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge new fetches into the extracts in the output folder, so lookups can skip HTML parsing."""
    site = ExtractedSite(
        spark, options.output, buckets=options.buckets, name=options.catalog_name
    )
    site.refresh(spark.read.parquet(options.fetches))
    return site.read()


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the files of the result table at the output path without changing its rows."""
    table = _open_result_table(spark, options.output, options.catalog_name)
    if not table.exists():
        raise InputError(f"There is no table at {options.output}")
    table.compact()
    return table.read()


def _run_import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally import new results from an SQL database into the `movies` table."""
    return import_results(
        Database(options.jdbc_url), ResultTable(spark, f"{options.output}/movies")
    )


def _run_mail(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the outbox in a task's output folder as .eml files with the reports attached."""
    template = Letter(options.sender, options.subject)
    return write_messages(
        Table(spark, f"{options.output}/outbox").read(), options.output, template
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a batch job on the input tables and write the result to a table named after the job."""
    job = JOBS[options.name]
    parameters = inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output} if "output_dir" in parameters else {}
    if "database" in parameters:
        job_kwargs["database"] = Database(options.jdbc_url)
    return publish(
        job(spark, options.data, **job_kwargs), f"{options.output}/{options.name}"
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Process files as they arrive, resuming from the last checkpoint."""
    job_class, tables = STREAMS[options.name]
    inputs = [
        read_stream(spark, f"{options.inbox}/{table}", table, options.files_per_batch)
        for table in tables
    ]
    if job_class is RequestEnrichment:
        inputs.append(_load_fetched_site(spark, options))
    if job_class is WorkbookInbox:
        job = WorkbookInbox(
            spark,
            options.inbox,
            options.output,
            options.files_per_batch,
            options.ids_in_names,
        )
    elif job_class is LiveEnrichment and options.extracts:
        job = LiveEnrichment(
            *inputs, options.output, known=_load_extracted_site(spark, options).read()
        )
    else:
        job = job_class(*inputs, options.output)
    return job.run(options.every)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of title workbooks or saved pages into a table."""
    if options.kind == "workbooks":
        return ingest_requests(
            spark, options.folder, options.output, options.ids_in_names
        )
    return ingest_saved_pages(spark, options.folder, options.output)
