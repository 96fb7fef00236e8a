"""Streaming jobs that ingest CSV exports from a watched directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from tablewright import schema
from tablewright.jobs.incremental import IncrementalLoad
from tablewright.operators.numbering import highest_id
from tablewright.plans import model, staging
from tablewright.schema import INTEGER, TEXT
from tablewright.session import run_concurrently
from tablewright.sources import csv_exports
from tablewright.sources.keyed_table import AppendTable
from tablewright.streaming.base import StreamJob

log = logging.getLogger(__name__)


def read_export_folder(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Return a streaming DataFrame of the lines of the CSV exports arriving in ``inbox``."""
    if hidden_files := csv_exports.find_hidden_exports(spark, inbox):
        log.warning(
            "These files are not loaded until they are renamed: %s",
            ", ".join(hidden_files),
        )
    return csv_exports.read_lines(
        spark, inbox, schema.EXPORT, spark.readStream.options(**options)
    )


class LoadExports(StreamJob):
    """Ingest each file from ``read_export_folder`` exactly once and log per-file statistics.

    Records are numbered by file name and line within a micro-batch, and the sequence continues
    across micro-batches, so the raw table can be normalized or loaded incrementally like any export.
    """

    COUNTS = ("record_count", "malformed_lines", "unloadable_records")

    @property
    def raw(self) -> AppendTable:
        """The table of raw text records, with their sequence number and source file name."""
        return self.append_table(
            "raw_orders", schema.table(*schema.RAW_ORDERS, file_name=TEXT)
        )

    @property
    def malformed(self) -> AppendTable:
        """The table of lines that could not be parsed as records."""
        return self.append_table(
            "malformed_lines", schema.table(file_name=TEXT, line_text=TEXT)
        )

    @property
    def log(self) -> AppendTable:
        """The load log, with counts and the ``row_seq`` range per file and micro-batch."""
        stat_columns = dict.fromkeys([*self.COUNTS, "first_seq", "last_seq"], INTEGER)
        return self.append_table(
            "load_log", schema.table(file_name=TEXT, **stat_columns)
        )

    def write(self, batch: DataFrame, step: int) -> None:
        self._load(batch, step)

    def _load(self, batch: DataFrame, step: int) -> DataFrame:
        with self.stored(csv_exports.with_scan_positions(batch)) as input_lines:
            last_seq = highest_id(self.log.read(step), "last_seq")
            numbered = csv_exports.number_records(input_lines, schema.EXPORT, last_seq)
            records, malformed = run_concurrently(
                self.spark,
                lambda: self.raw.append(numbered, step),
                lambda: self.malformed.append(
                    csv_exports.malformed_lines(input_lines), step
                ),
            )
        cleaned = staging.standardize(records, ["file_name"])
        flagged = cleaned.select(
            "file_name", "row_seq", staging.is_unloadable().alias("unloadable")
        )
        lines = flagged.unionByName(
            malformed.select("file_name"), allowMissingColumns=True
        )
        file_stats = lines.groupBy("file_name").agg(
            count("unloadable").alias("record_count"),
            count_if(col("unloadable").isNull()).alias("malformed_lines"),
            count_if("unloadable").alias("unloadable_records"),
            F.min("row_seq").alias("first_seq"),
            F.max("row_seq").alias("last_seq"),
        )
        self.log.append(file_stats, step)
        return records

    def result(self) -> DataFrame:
        """Return the load counts with one row per file, even if it spanned several micro-batches."""
        return (
            self.log.read()
            .groupBy("file_name")
            .agg(*[F.sum(c).alias(c) for c in self.COUNTS])
        )


class ExportsToTables(LoadExports):
    """Ingest exports and update the four normalized tables, with one delivery per micro-batch."""

    _WITHDRAWAL = "withdrawal of "

    @property
    def load(self) -> IncrementalLoad:
        """The incremental load that maintains the four normalized tables and their quarantine."""
        return IncrementalLoad(self.spark, self.folder, one_sequence=True)

    def write(self, batch: DataFrame, step: int) -> None:
        self.load.apply(self._load(batch, step), f"micro-batch {step}")

    def withdraw(self, file_name: str) -> bool:
        """Roll back a file while the stream is stopped. Return False if it was already withdrawn.

        The tables then reflect only the remaining files, and surviving keys keep their ids.
        """
        entries = self.log.read().filter(col("file_name") == file_name).collect()
        if not entries:
            raise FileNotFoundError(
                f"No file {file_name} has been loaded into {self.folder}."
            )
        seq_ranges = [
            (entry.first_seq, entry.last_seq) for entry in entries if entry.record_count
        ]
        return self.load.withdraw(
            self.raw.read(), seq_ranges, self._WITHDRAWAL + file_name
        )

    def records(self) -> DataFrame:
        """Return the raw records, excluding those from withdrawn files."""
        return self.load.not_withdrawn(self.raw.read())

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines, excluding those from withdrawn files."""
        withdrawal_id = concat(lit(self._WITHDRAWAL), "file_name")
        applied_ids = [entry.delivery_id for entry in self.load.ledger()]
        return self.malformed.read().filter(~withdrawal_id.isin(applied_ids))

    def result(self) -> DataFrame:
        """Return the denormalized orders, each with its source ``row_seq`` and file name."""
        source_rows = self.load.staged().select(
            "order_id", col("row_seq.row").alias("row_seq")
        )
        lineage = source_rows.join(
            self.records().select("row_seq", "file_name"), "row_seq"
        )
        return model.denormalize(self.load.tables()).join(lineage, "order_id")
