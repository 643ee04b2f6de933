"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the lineage, can be read column by column and tells
the optimizer its true size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelmatch.files import UniqueFolder
from reelmatch.session import default_settings, is_local

# Shuffle files are not needed once a table is written, but Spark delays their cleanup by default.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_active_scope: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "open_scope", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, UniqueFolder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelmatch-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the checkpoint folder."""
    return (
        output_dir or UniqueFolder(spark, get_checkpoint_folder(spark), "output").path
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a scratch table and return a DataFrame that reads it back."""
    return _write(df, _active_scope.get())


def discard(*dfs: DataFrame) -> None:
    """Delete tables created by `materialize`. The DataFrames must not be read afterwards."""
    for df in dfs:
        _folder_by_df.pop(df).discard()


def replace_materialized(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize `df`, then discard `previous_df`, the table it was derived from."""
    materialized_df = materialize(df)
    discard(previous_df)
    return materialized_df


def keeps_only_result[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and discard its intermediate tables."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _active_scope.get()
        with temporary_tables():
            return _write(build(*args, **kwargs), outer_scope)

    return wrapper


def _write(df: DataFrame, scope: list[UniqueFolder] | None) -> DataFrame:
    spark = df.sparkSession
    folder = UniqueFolder(spark, get_checkpoint_folder(spark), "scratch")
    if scope is not None:
        scope.append(folder)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Discard the tables materialized inside the block on exit.

    Use when the final result is written elsewhere. Also works as a function decorator.
    """
    created_folders: list[UniqueFolder] = []
    token = _active_scope.set(created_folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in created_folders:
            folder.discard()
