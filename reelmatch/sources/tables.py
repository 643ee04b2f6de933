"""Readers for input tables, stored in a single folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmatch.schemas import INPUT_SCHEMAS
from reelmatch.sources.folders import ANY_FILE_AGE
from reelmatch.validation import require_columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns declared in an input table's schema. Fails if any are missing."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    columns = StructType.fromDDL(INPUT_SCHEMAS[name]).names
    require_columns(df, columns, f"table {name}")
    return df if df.columns == columns else df.select(*columns)


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving in `folder`, using the schema of input table `name`."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(**ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
