"""Queries that deduplicate the export and split it into the four normalized tables."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import normalize
from tablewright.jobs.output import RunOutput, read_tables
from tablewright.operators.numbering import number_rows
from tablewright.plans import model, repairs, staging
from tablewright.queries.reviews import suggest_repairs
from tablewright.sources.data_folder import input_path, read_export, read_input
from tablewright.sources.scratch import materialize, scratch_folder


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and denormalize the four output tables to one row per order."""
    folder = scratch_folder(spark, "output")
    normalize.run(spark, input_path(data_dir, "raw_orders"), folder)
    return model.denormalize(read_tables(spark, folder))


def normalize_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline keeping all order lines, and denormalize to one row per item."""
    folder = scratch_folder(spark, "output")
    normalize.run(spark, input_path(data_dir, "raw_orders"), folder, keep_lines=True)
    return model.denormalize(read_tables(spark, folder))


def reload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all suggested repairs, run the full pipeline and return the denormalized output."""
    corrections = materialize(suggest_repairs(spark, data_dir))
    output = RunOutput.temporary(spark)
    normalize.normalize(
        repairs.apply_corrections(read_export(spark, data_dir), corrections), output
    )
    return model.denormalize(read_tables(spark, output.folder))


class _StopAfterDimensionsOutput(RunOutput):
    """An output that writes customers and products, then interrupts the run at later tables."""

    def replace(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        if name in ("orders", "order_items", "audit"):
            raise InterruptedError(f"Stopped before writing {name}.")
        return super().replace(name, rows, **options)


def normalize_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the pipeline between table writes, restart it and denormalize the output."""
    output = _StopAfterDimensionsOutput.temporary(spark)
    with suppress(InterruptedError):
        normalize.normalize(read_export(spark, data_dir), output)
    normalize.run(
        spark, input_path(data_dir, "raw_orders"), output.folder, output.run_id
    )
    return model.denormalize(read_tables(spark, output.folder))


def normalize_or_refuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline in strict mode (no quarantine) and report violations that block the load."""
    return normalize.normalize_or_refuse(
        read_export(spark, data_dir), RunOutput.temporary(spark)
    )


def apply_sale_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, using review labels to restore repeat purchases and drop duplicates."""
    raw = read_export(spark, data_dir)
    pairs = read_input(spark, data_dir, "reviewed_pairs")
    return normalize.normalize_with_verdicts(raw, pairs, RunOutput.temporary(spark))


def run_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and report row counts per stage and key output table metrics."""
    return normalize.run(
        spark, input_path(data_dir, "raw_orders"), scratch_folder(spark, "output")
    )


def rebuild_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each staging table, from cleaned export to one row per order, and return the last."""
    stages = normalize.rebuild_staging(
        read_export(spark, data_dir), RunOutput.temporary(spark)
    )
    return stages.staged


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned, loadable rows to a staging table and return that table."""
    loadable = staging.loadable(staging.standardize(read_export(spark, data_dir)))
    return RunOutput.temporary(spark).replace("loadable", loadable)


def dedup_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales by business key, keeping the earliest row regardless of order id."""
    return staging.extract_sales(read_export(spark, data_dir))


def dedup_most_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most complete row per order id after the first deduplication pass."""
    return staging.second_pass(dedup_business_key(spark, data_dir))


def dedup_keep_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one line per order and product, preserving multi-line orders."""
    return staging.number_order_lines(
        staging.second_pass_by_line(dedup_business_key(spark, data_dir))
    )


def latest_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each customer's staged row with the highest order id."""
    return model.latest_orders(staging.stage(read_export(spark, data_dir)))


def most_frequent_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's most frequent name, category and price, and how often it occurs."""
    return model.most_frequent_product_variants(
        model.count_product_variants(staging.stage(read_export(spark, data_dir)))
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the staged orders in arrival order, starting at 1."""
    orders = staging.stage(read_export(spark, data_dir)).select("row_seq", "order_id")
    return number_rows(orders, "surrogate_id", ["row_seq"])


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer table: one record per identity, taken from its latest order."""
    return model.build_customers(staging.stage(read_export(spark, data_dir)))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product table: one record per product key, using its most frequent variant."""
    return model.build_products(staging.stage(read_export(spark, data_dir)))


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order headers, each linked to its customer by surrogate key."""
    staged = materialize(
        staging.stage(read_export(spark, data_dir)).select(*model.ORDER_SOURCE_COLUMNS)
    )
    return model.build_orders(staged, model.build_customers(staged), stored=True)


def build_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order lines, each linked to its product and keeping the price paid."""
    staged = materialize(
        staging.stage(read_export(spark, data_dir)).select(*model.ITEM_SOURCE_COLUMNS)
    )
    return model.build_order_items(staged, model.build_products(staged), stored=True)
