"""Write report emails as .eml files without sending them.

Spark may run a task twice, and sending an email is not idempotent. Tasks therefore only write files
with deterministic names. Those listed in `messages` are passed to a mail server after the job ends.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from email.message import EmailMessage
from email.policy import SMTPUTF8
from email.utils import formatdate, parseaddr
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.files import HadoopPath, ExecutorFolder
from reelmatch.functions.text import strip
from reelmatch.scratch import materialize, temporary_tables
from reelmatch.session import get_parallelism
from reelmatch.sinks.tables import publish
from reelmatch.sinks.workbook_files import REPORT_FOLDER
from reelmatch.validation import InputError

MAIL_FOLDER = "mail"

# RFC 5321 only requires mail servers to accept this many recipients per message.
RECIPIENTS_PER_MESSAGE = 100

# Match a single plain address. A comma or line break in a cell could inject recipients or headers.
_LOCAL_ATOM_PATTERN = r"[\p{L}\p{N}_%&+'-]+"
_DOMAIN_LABEL_PATTERN = r"[\p{L}\p{N}-]+"
_ADDRESS_PATTERN = rf"\A(?=.{{1,254}}\z){_LOCAL_ATOM_PATTERN}(\.{_LOCAL_ATOM_PATTERN})*@{_DOMAIN_LABEL_PATTERN}(\.{_DOMAIN_LABEL_PATTERN})*\z"

_WORKBOOK_MIME_TYPE = (
    "application",
    "vnd.openxmlformats-officedocument.spreadsheetml.sheet",
)
_MESSAGE_SCHEMA = (
    "run_id bigint, report_name string, message_file string, recipients array<string>,"
    " written boolean"
)


@dataclass(frozen=True)
class Letter:
    """Content shared by all report emails. Reports larger than `max_attachment_bytes` are undeliverable."""

    sender: str = "reelmatch@localhost"
    subject: str = "Your movie review report"
    body: str = "The report on the titles that you asked for is ready."
    max_attachment_bytes: int = 15 * 2**20

    def __post_init__(self) -> None:
        if not self.domain:
            raise InputError(f"Not a sender's address: {self.sender!r}")

    @property
    def domain(self) -> str:
        """The sender's domain."""
        return parseaddr(self.sender)[1].partition("@")[2]


@temporary_tables()
def write_messages(outbox: DataFrame, output_dir: str, letter: Letter) -> DataFrame:
    """Write the emails for `outbox` to `mail/<run_id>/`, attaching the reports in `output_dir`.

    Addresses are deduplicated per report, and long recipient lists are split across multiple emails.
    Rows with no valid address or an oversized report are written to the `undeliverable` table with
    a `reason`. Returns the `messages` table, which lists each `message_file` and its
    `recipients`.
    """
    spark = outbox.sparkSession
    deliveries = outbox.withColumn("report_name", F.substring_index("path", "/", -1))
    is_valid_email = F.nvl(strip("email").rlike(_ADDRESS_PATTERN), F.lit(False))

    # Rows are tiny compared with their emails, so Spark's size-based partitioning would create too few tasks.
    planned = _plan_messages(deliveries.where(is_valid_email)).repartition(
        get_parallelism(spark), "message_file"
    )
    write_partition = partial(_write_files, HadoopPath(spark, output_dir).uri(), letter)
    messages = materialize(planned.mapInArrow(write_partition, _MESSAGE_SCHEMA))

    join_keys = ["run_id", "report_name"]
    oversized_reports = (
        messages.where(~F.col("written")).select(*join_keys, "written").distinct()
    )
    reason = (
        F.when(is_valid_email, "report_too_large")
        .when(F.col("recipient_no") > 0, "bad_address")
        .otherwise("no_recipients")
    )
    undeliverable = deliveries.join(oversized_reports, join_keys, "left").where(
        ~is_valid_email | ~F.col("written")
    )
    columns = outbox.drop("deliverable").columns
    publish(
        undeliverable.select(*columns, reason.alias("reason")),
        f"{output_dir}/undeliverable",
    )
    return publish(messages.where("written").drop("written"), f"{output_dir}/messages")


def _plan_messages(outbox: DataFrame) -> DataFrame:
    """Return one row per email. Recipient numbers are unique per report, which bounds each recipient list."""
    message_no = F.ceil(F.col("recipient_no") / RECIPIENTS_PER_MESSAGE)
    stem = F.regexp_replace("report_name", r"\.xlsx\z", "")
    message_file = F.format_string(
        f"{MAIL_FOLDER}/%d/%s.%d.eml", "run_id", stem, message_no
    )
    recipients = F.sort_array(F.collect_list(F.struct("recipient_no", "address")))[
        "address"
    ]
    return (
        outbox.groupBy("run_id", "report_name", strip("email").alias("address"))
        .agg(F.min("recipient_no").alias("recipient_no"))
        .groupBy("run_id", "report_name", message_file.alias("message_file"))
        .agg(recipients.alias("recipients"))
    )


def _write_files(
    uri: str, letter: Letter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = ExecutorFolder(uri)

    def write_eml(
        run_id: int, report_name: str, message_file: str, recipients: list[str]
    ) -> bool:
        report_path = f"{REPORT_FOLDER}/{run_id}/{report_name}"
        if folder.size(report_path) > letter.max_attachment_bytes:
            return False
        message = _build_message_headers(letter, recipients, f"{uri}/{message_file}")
        message.set_content(letter.body)
        message.add_attachment(
            folder.read(report_path), *_WORKBOOK_MIME_TYPE, filename=report_name
        )
        with folder.create(message_file) as sink:
            sink.write(message.as_bytes())
        return True

    for batch in batches:
        yield batch.append_column(
            "written",
            pa.array([write_eml(**row) for row in batch.to_pylist()], pa.bool_()),
        )


def _build_message_headers(
    letter: Letter, recipients: list[str], message_uri: str
) -> EmailMessage:
    """Build a message with headers only. Its ID is derived from `message_uri`, so it is stable across rewrites."""
    message = EmailMessage(SMTPUTF8)
    message["From"] = letter.sender
    message["To"] = ", ".join(recipients)
    message["Subject"] = letter.subject
    message["Date"] = formatdate()
    message["Message-ID"] = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, message_uri).hex}@{letter.domain}>"
    )
    return message
