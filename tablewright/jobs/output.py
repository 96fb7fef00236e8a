"""Output folder management for batch runs, including resuming interrupted runs."""

from __future__ import annotations

import dataclasses
import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright import schema
from tablewright.session import run_concurrently
from tablewright.sources import files
from tablewright.sources.parquet import read_table, replace_table
from tablewright.sources.scratch import scratch_folder

# Marks a managed folder: it contains only job output, so later runs may overwrite it.
_OUTPUT_MARKER = "_tablewright_output"

# Runs alternate between two folders for the four tables. This marker points to the active one.
_PUBLISHED_MARKER = "_PUBLISHED"
_TABLE_FOLDERS = ("tables-a", "tables-b")


class ForeignFolder(Exception):
    """The output folder contains unrelated files that the job could overwrite or corrupt."""


class IncompleteLoad(Exception):
    """The four tables were not all completed by the same run."""


def new_run_id() -> str:
    """Generate a unique run id."""
    return uuid.uuid4().hex


def _run_marker_path(folder: str, name: str) -> str:
    return f"{folder}/{name}/_RUN"


@dataclass(frozen=True)
class RunOutput:
    """A folder of tables, each with a marker identifying the run that completed it.

    A run restarted with the same ``run_id`` reuses the tables it completed and rewrites the rest,
    so partial writes are never treated as valid data. Jobs add a fingerprint of their input and
    options to the marker, so changing either triggers a full rebuild, as does omitting the id.

    The folder must be new, empty or the output of an earlier run, so that a mistyped path cannot
    cause data loss.
    """

    spark: SparkSession
    folder: str
    run_id: str = field(default_factory=new_run_id)

    def __post_init__(self) -> None:
        entries = files.list_children(self.spark, self.folder)
        if entries and _OUTPUT_MARKER not in entries:
            raise ForeignFolder(
                f"{self.folder} is neither empty nor the output of an earlier run."
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> RunOutput:
        """Create an output in scratch space, for tables that are only needed for inspection."""
        return cls(spark, scratch_folder(spark, "output"))

    def for_input(self, *description: object) -> RunOutput:
        """Return a copy that only reuses tables built from the same input and options."""
        digest = hashlib.sha256(json.dumps(description).encode()).hexdigest()
        return dataclasses.replace(self, run_id=f"{self.run_id} {digest[:16]}")

    def write_once(self, name: str, write: Callable[[str], object]) -> str:
        """Overwrite a table with ``write`` unless this run already wrote it; return its path."""
        path = f"{self.folder}/{name}"
        marker_path = _run_marker_path(self.folder, name)
        last_run_id = files.read_marker(self.spark, marker_path)
        if last_run_id != self.run_id:
            files.make_folder(self.spark, f"{self.folder}/{_OUTPUT_MARKER}")
            if last_run_id:
                files.write_marker(self.spark, marker_path, "")
            write(path)
            files.write_marker(self.spark, marker_path, self.run_id)
        return path

    def replace(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Overwrite a Parquet table unless this run already wrote it, then read it back."""
        path = self.write_once(name, partial(replace_table, rows, **options))
        return read_table(self.spark, path, rows.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def kept_or_built(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read one of the four tables, first building it if this run has not completed it."""
        if self._has_finished(name):
            return read_table(self.spark, f"{self.folder}/{name}", schema.TABLES[name])
        return self.replace(name, build())

    def finished(self, name: str) -> DataFrame | None:
        """Read a Parquet table if this run has completed it; otherwise return ``None``."""
        if not self._has_finished(name):
            return None
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @contextmanager
    def publishing(self) -> Iterator[RunOutput]:
        """Yield a staging output for the four tables, and publish them atomically on success."""
        marker_path = f"{self.folder}/{_PUBLISHED_MARKER}"
        name = published = files.read_marker(self.spark, marker_path)
        if not published or not self._has_finished(f"{published}/orders"):
            name = next(
                candidate for candidate in _TABLE_FOLDERS if candidate != published
            )
        files.make_folder(self.spark, f"{self.folder}/{_OUTPUT_MARKER}")
        yield dataclasses.replace(self, folder=f"{self.folder}/{name}")
        files.write_marker(self.spark, marker_path, name)

    def _has_finished(self, name: str) -> bool:
        return (
            files.read_marker(self.spark, _run_marker_path(self.folder, name))
            == self.run_id
        )


def is_run_output(spark: SparkSession, folder: str) -> bool:
    """Check whether any run has started writing to the folder."""
    return files.exists(spark, f"{folder}/{_OUTPUT_MARKER}")


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four published tables, raising an error unless the same run completed them all."""
    if published := files.read_marker(spark, f"{folder}/{_PUBLISHED_MARKER}"):
        folder = f"{folder}/{published}"
    run_ids = {
        name: files.read_marker(spark, _run_marker_path(folder, name))
        for name in schema.TABLES
    }
    if not all(run_ids.values()) or len(set(run_ids.values())) > 1:
        raise IncompleteLoad(
            f"The tables in {folder} were last finished by these runs: {run_ids}"
        )
    return {
        name: read_table(spark, f"{folder}/{name}", table_schema)
        for name, table_schema in schema.TABLES.items()
    }
