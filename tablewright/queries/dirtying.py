"""Queries that inject realistic defects into existing data to test a cleaning job at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.noise import TEXT_TRANSFORMS
from tablewright.jobs import csv_files
from tablewright.operators.constraints import Tables
from tablewright.plans import dirtying, model
from tablewright.sources.data_folder import read_input, read_stored_tables
from tablewright.sources.scratch import materialize, scratch_folder
from tablewright.sources.sizing import repartition_for_parallelism


def _read_tables(spark: SparkSession, data_dir: str) -> Tables:
    tables = model.drop_replayed_orders(read_stored_tables(spark, data_dir))
    return {
        **tables,
        "order_items": repartition_for_parallelism(
            tables["order_items"], "order_item_id"
        ),
    }


def flatten_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the four stored tables into the twelve-column export."""
    return dirtying.flatten(_read_tables(spark, data_dir))


def vary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add deterministic case, padding and double-space noise to a flat export's text fields."""
    return dirtying.inject_text_noise(flatten_export(spark, data_dir)).select(
        "order_item_id", *TEXT_TRANSFORMS
    )


def vary_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored phone numbers in the mixed formats of a dirty export."""
    return dirtying.vary_phone_formats(read_input(spark, data_dir, "stored_customers"))


def vary_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored dates in four formats and flag those that cleaning would not recover."""
    orders = read_input(spark, data_dir, "stored_orders")
    return dirtying.vary_date_formats(
        orders.select("order_id", "order_date").distinct()
    )


def inject_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject exact duplicates of 8% of the rows in a flat export."""
    export = materialize(flatten_export(spark, data_dir))
    return dirtying.label_originals(export).union(dirtying.make_resent_copies(export))


def inject_rekeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject duplicates of 4% of the rows in a flat export, each with a new order id."""
    export = materialize(flatten_export(spark, data_dir))
    orders = read_input(spark, data_dir, "stored_orders")
    return dirtying.label_originals(export).union(
        dirtying.make_rekeyed_copies(export, orders)
    )


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject both re-sent and re-keyed duplicates into a flat export."""
    orders = read_input(spark, data_dir, "stored_orders")
    return dirtying.inject_duplicates(flatten_export(spark, data_dir), orders)


def inject_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank out phones, emails and quantities independently per row, so duplicates can differ."""
    return dirtying.inject_missing(read_input(spark, data_dir, "raw_orders"))


def permute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permute the export deterministically to test a result's sensitivity to arrival order."""
    return dirtying.permute(read_input(spark, data_dir, "raw_orders"))


def make_dirty_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a dirty CSV export with every defect type from the stored tables."""
    return csv_files.make_dirty_export(
        _read_tables(spark, data_dir), scratch_folder(spark, "output")
    )


def dirty_and_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject known duplicates, run both passes, and count duplicates removed and orders lost."""
    return dirtying.evaluate_deduplication(_read_tables(spark, data_dir))
