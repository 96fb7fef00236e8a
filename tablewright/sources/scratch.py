"""Intermediate tables in the cluster's shared checkpoint folder.

Results that feed several branches are materialized there once. They survive executor loss, and
Parquet gives downstream steps column pruning and accurate sizes for join planning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.files import TemporaryFolder
from tablewright.sources.parquet import SCAN_WRITE_OPTIONS, read_table, write_table
from tablewright.sources.sizing import is_broadcastable

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the current ``scratch_scope`` or application exits."""
    folder = TemporaryFolder(spark, shared_folder(spark), label)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running jobs.

    DataFrames that read from them must not be used afterwards.
    """
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute a DataFrame once and return it with its lineage truncated."""
    return materialize_with_cleanup(df.sparkSession, lambda: df, label)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str = "step"
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any scratch tables it created."""
    path = f"{scratch_folder(spark, label)}/rows"
    with scratch_scope():
        df = build_fn()
        write_table(df, path, **SCAN_WRITE_OPTIONS)
    return read_table(spark, path, df.schema)


def materialize_if_large(df: DataFrame, label: str = "step") -> DataFrame:
    """Materialize unless broadcastable. Use for steps that are cheap to rerun on small input."""
    return df if is_broadcastable(df) else materialize(df, label)
