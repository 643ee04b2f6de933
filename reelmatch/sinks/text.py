"""Lossless CSV and JSON Lines exports.

CSV output follows RFC 4180. Nulls are written as empty fields and empty strings as `""`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so keep each file small enough for one task.
ROWS_PER_CSV_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files, each with a header row, to `folder`, which must not exist yet."""
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_CSV_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`."""
    # Spark also reads `""` as null unless `nullValue` is set to a distinct sentinel.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
    )
    return reader.csv(folder, schema)


def write_json_lines(rows: DataFrame, folder: str) -> None:
    """Write one JSON object per row, including null fields, to `folder`, which must not exist yet."""
    rows.write.json(folder, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by `write_json_lines`."""
    return spark.read.json(folder, schema, mode="FAILFAST")
