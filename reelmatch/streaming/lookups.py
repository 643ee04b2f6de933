"""Streaming jobs for the lookup pipeline: upload ingestion, enrichment, result storage and film upserts."""

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators.enrichment import enrich
from reelmatch.operators.extraction import film_records
from reelmatch.operators.keyed import newest, bloom_prefilter
from reelmatch.operators.sites import PreparedSite, Site
from reelmatch.operators.tallies import materialize_counted
from reelmatch.profiles import STORED_SITE, SiteProfile
from reelmatch.schemas import (
    FETCH_ORDER,
    FILM_FIELDS,
    INPUT_SCHEMAS,
    RESULT_FIELDS,
    string_columns_ddl,
)
from reelmatch.scratch import temporary_tables
from reelmatch.sinks.extracts import ExtractedSite
from reelmatch.sinks.ledger import UploadLedger
from reelmatch.sinks.logs import KeyedLog
from reelmatch.sinks.stores import ResultTable
from reelmatch.sinks.tables import KeyedTable, Table
from reelmatch.sources import records, workbooks
from reelmatch.streaming.job import StreamJob

BATCHES_PER_CLEANUP = 64


class WorkbookInbox(StreamJob):
    """Ingests the titles of each workbook arriving in `inbox_dir` into the `requests` table.

    The `files` table records every file and its validation status. Each `file_id` is ingested once. IDs
    come from file names if `ids_in_names` is set, otherwise from the `UploadLedger` in `uploads`. Spark's
    file source skips empty, hidden and overwritten files, so the inbox is scanned for them every
    `BATCHES_PER_CLEANUP` batches and once `run` has caught up.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        files_per_batch: int | None = None,
        ids_in_names: bool = False,
    ):
        sheets = workbooks.read_sheets(
            workbooks.stream_uploads(spark, inbox_dir, files_per_batch, ids_in_names)
        )
        super().__init__(sheets, output_dir)
        self.inbox_dir = inbox_dir
        self.ids_in_names = ids_in_names
        self.ledger = UploadLedger(spark, f"{output_dir}/uploads", inbox_dir)
        self.requests = Table(
            spark, f"{output_dir}/requests", workbooks.requests_of(sheets).schema
        )
        self.files = KeyedLog(
            spark, f"{output_dir}/files", sheets.drop("cells").schema, "file_id"
        )

    def commit(self, batch: DataFrame, batch_id: int, label: str) -> None:
        sheets = self._identified(batch)
        self.requests.append(workbooks.requests_of(sheets), label)
        self.files.append(sheets, label)
        if (batch_id + 1) % BATCHES_PER_CLEANUP == 0:
            self._sweep()

    def run(self, interval: str | None = None) -> DataFrame:
        super().run(interval)
        self._sweep()
        return self.result()

    def _identified(self, sheets: DataFrame) -> DataFrame:
        sheets = self.ledger.identify(sheets)
        return workbooks.with_duplicates_rejected(
            sheets, earlier=self.files.of_keys(sheets)
        )

    @temporary_tables()
    def _sweep(self) -> None:
        """Ingest files that the stream skipped. An interrupted attempt may have already stored some requests."""
        skipped = workbooks.unstreamed_uploads(
            self.spark, self.inbox_dir, self.files.read(), self.ids_in_names
        )
        candidates, count = materialize_counted(workbooks.read_sheets(skipped))
        if count:
            processed_files = bloom_prefilter(
                self.files.read(), "file_path", candidates.select("file_path")
            )
            sheets = self._identified(
                candidates.join(processed_files, ["file_path", "digest"], "left_anti")
            )
            stored_requests = bloom_prefilter(
                self.requests.read(), "file_id", sheets.select("file_id")
            )
            self.requests.append(
                workbooks.requests_of(sheets).join(
                    stored_requests, ["file_id", "sheet_row"], "anti"
                )
            )
            self.files.append(sheets)

    def result(self) -> DataFrame:
        return self.requests.read()

    def rejected_files(self) -> DataFrame:
        """Return the files that produced no requests, with their rejection reasons."""
        return workbooks.rejected_files(self.files.read())


class RequestEnrichment(StreamJob):
    """Enriches incoming requests and appends them to the `results` table.

    An `ExtractedSite` is read in place, so each refresh is visible to subsequent batches. Any other
    site is extracted once when the job is created. Use `LiveEnrichment` to stream pages as well.
    """

    def __init__(self, requests: DataFrame, site: Site, output_dir: str):
        super().__init__(requests.select("request_id", "movie_name"), output_dir)
        self.site = site if isinstance(site, ExtractedSite) else PreparedSite(site)
        schema = (
            f"request_id bigint, {string_columns_ddl(RESULT_FIELDS)}, outcome string"
        )
        self.results = Table(self.spark, f"{output_dir}/results", schema).create()

    def commit(self, batch: DataFrame, batch_id: int, label: str) -> None:
        self.results.append(enrich(batch, self.site), label)

    def result(self) -> DataFrame:
        return self.results.read()


class ResultStorage(StreamJob):
    """Deduplicates worker records and writes each to either `results` or `rejected_payloads`.

    Records can be redelivered at any time, so the streaming state retains every record ID seen.
    """

    def __init__(self, deliveries: DataFrame, output_dir: str):
        deduplicated = deliveries.dropDuplicates(["record_id"])
        super().__init__(records.read_payloads(deduplicated), output_dir)
        self.results = ResultTable(self.spark, f"{output_dir}/results")
        self.quarantine = Table(
            self.spark,
            f"{output_dir}/rejected_payloads",
            INPUT_SCHEMAS["result_records"],
        )

    def commit(self, batch: DataFrame, batch_id: int, label: str) -> None:
        self.quarantine.append(records.rejected(batch), label)
        self.results.add(records.accepted(batch), ["record_id"], label)

    def result(self) -> DataFrame:
        return self.results.read().select("record_id", "id", "run_id", *RESULT_FIELDS)


class FilmRecordUpserts(StreamJob):
    """Upserts the record from each URL's latest usable fetch into the `films` table.

    Fetches missing the required page element are skipped, so a site outage never overwrites a film.
    """

    def __init__(
        self, fetches: DataFrame, output_dir: str, profile: SiteProfile = STORED_SITE
    ):
        films = film_records(fetches, profile).select(
            "url", "page_id", "fetched_at", *FILM_FIELDS
        )
        super().__init__(films, output_dir)
        self.films = KeyedTable(
            self.spark, f"{output_dir}/films", films.schema, ["url"], FETCH_ORDER
        )

    def commit(self, batch: DataFrame, batch_id: int, label: str) -> None:
        self.films.merge(newest(batch, ["url"], FETCH_ORDER), label)

    def result(self) -> DataFrame:
        return self.films.read()
