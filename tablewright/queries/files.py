"""Queries that ingest folders of CSV exports and export tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from tablewright import schema
from tablewright.jobs import csv_files
from tablewright.jobs.output import RunOutput
from tablewright.operators.labelled import union_all
from tablewright.plans import model
from tablewright.sources import csv_exports
from tablewright.sources.data_folder import (
    STORED_PREFIX,
    read_input,
    read_stored_tables,
)
from tablewright.sources.scratch import materialize_if_large, scratch_folder


def _restore_exports(spark: SparkSession, data_dir: str) -> str:
    folder = scratch_folder(spark, "exports")
    csv_exports.restore_files(read_input(spark, data_dir, "export_lines"), folder)
    return folder


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports as string columns, preserving blanks and whitespace."""
    lines = csv_exports.read_lines(
        spark, _restore_exports(spark, data_dir), schema.EXPORT
    )
    return csv_exports.records(lines, schema.EXPORT)


def arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each CSV record an arrival sequence number, which distinguishes identical rows."""
    folder = _restore_exports(spark, data_dir)
    lines = csv_exports.read_lines_in_order(spark, folder, schema.EXPORT)
    numbered = csv_exports.number_records(lines, schema.EXPORT)
    return numbered.select("row_seq", "file_name", "order_id")


def load_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports into a raw table, quarantining malformed lines."""
    return csv_files.load_exports(
        _restore_exports(spark, data_dir), RunOutput.temporary(spark)
    )


def normalize_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full CSV-to-CSV pipeline and denormalize the exported tables."""
    folder = scratch_folder(spark, "output")
    csv_files.normalize_folder(spark, _restore_exports(spark, data_dir), folder)
    exported = csv_files.read_exported_tables(spark, folder)
    return model.denormalize(
        {name: materialize_if_large(df) for name, df in exported.items()}
    )


def audit_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on CSV files and report the line outcomes for each file."""
    folder = scratch_folder(spark, "output")
    return csv_files.normalize_folder(spark, _restore_exports(spark, data_dir), folder)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored customers as CSV and read the files back with the declared schema."""
    path = f"{scratch_folder(spark, 'output')}/customers"
    csv_exports.write_csv(read_input(spark, data_dir, "stored_customers"), path)
    return csv_exports.read_csv(spark, path, schema.CUSTOMERS)


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four stored tables as CSV and return each record as an array of strings."""
    output = RunOutput.temporary(spark)
    csv_files.export_tables(read_stored_tables(spark, data_dir), output)

    def read_exported_records(name: str) -> DataFrame:
        string_schema = schema.table(
            **dict.fromkeys(schema.TABLES[name].names, schema.TEXT)
        )
        records = csv_exports.read_csv(
            spark, f"{output.folder}/{name}", string_schema
        ).fillna("")
        table_name = lit(STORED_PREFIX + name).alias("table_name")
        return records.select(table_name, array(*records.columns).alias("fields"))

    return union_all(map(read_exported_records, schema.TABLES))
