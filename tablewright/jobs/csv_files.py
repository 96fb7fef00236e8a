"""Jobs that read or write folders of CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright import schema
from tablewright.jobs import normalize
from tablewright.jobs.output import RunOutput, new_run_id
from tablewright.operators.constraints import Tables
from tablewright.plans import audit, dirtying, repairs
from tablewright.session import run_concurrently
from tablewright.sources import csv_exports
from tablewright.sources.data_folder import read_raw_orders
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.sizing import describe_input


def load_exports(input_folder: str, output: RunOutput) -> DataFrame:
    """Overwrite ``raw_orders`` with the records from a folder of exports, and return it.

    Invalid lines are written to ``malformed_lines`` with their source file name.
    """
    with scratch_scope():
        lines = csv_exports.read_lines_in_order(
            output.spark, input_folder, schema.EXPORT
        )
        tables = {
            "raw_orders": csv_exports.number_records(lines, schema.EXPORT),
            "malformed_lines": csv_exports.malformed_lines(lines),
        }
        return output.replace_all(tables)["raw_orders"]


def export_tables(tables: Tables, output: RunOutput) -> None:
    """Export each table to its own CSV folder, overwriting any previous export."""

    def export_table(name: str) -> None:
        output.write_once(name, partial(csv_exports.write_csv, tables[name]))

    run_concurrently(output.spark, *[partial(export_table, name) for name in tables])


def read_exported_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four tables from ``export_tables`` with their schemas. Empty strings become null."""
    return {
        name: csv_exports.read_csv(spark, f"{folder}/{name}", table_schema)
        for name, table_schema in schema.TABLES.items()
    }


def normalize_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_id: str | None = None,
    keep_lines: bool = False,
    corrections_path: str | None = None,
) -> DataFrame:
    """Run the end-to-end CSV normalization job, with the same options as ``normalize.run``.

    Input files are treated as one export, ordered by file name. The four CSV exports are
    overwritten only after validation, alongside the usual outputs of the Parquet job. Returns the
    persisted audit table, which has one row per file and a total row for the folder.
    """
    file_names = csv_exports.export_names(spark, input_folder)
    output = RunOutput(spark, output_folder, run_id or new_run_id())
    output = output.for_input(describe_input(file_names))
    raw = load_exports(input_folder, output)
    if corrections_path:
        raw = repairs.apply_corrections(raw, read_raw_orders(spark, corrections_path))
    result = normalize.load(raw, output, keep_lines)

    stage_outputs = {
        "malformed_lines": spark.read.parquet(f"{output_folder}/malformed_lines"),
        "raw_rows": result.cleaned,
        "quarantined_rows": result.quarantine,
        "after_business_key": result.sales,
        "after_order_id": result.lines,
    }
    _, report = run_concurrently(
        spark,
        lambda: export_tables(result.tables, result.output),
        lambda: result.output.replace(
            "audit",
            audit.file_audit(file_names, stage_outputs, result.lines, result.tables),
        ),
    )
    return report


def make_dirty_export(tables: Tables, output_folder: str, seed: int = 42) -> DataFrame:
    """Write the tables as one dirty CSV export in arrival order, and return the labelled rows."""
    output = RunOutput(tables["orders"].sparkSession, output_folder)
    dirty_df = dirtying.generate_dirty_export(tables, seed)
    sorted_df = dirty_df.orderBy("row_seq").select(*schema.EXPORT_FIELDS)
    export_tables({"export": sorted_df}, output)
    return dirty_df
