"""Streaming jobs run over the archived feed in two batches, with a restart in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import upserts
from tablewright.plans import model, staging
from tablewright.sources.data_folder import (
    read_export,
    read_feed_archive,
    read_input,
    read_stored_tables,
)
from tablewright.sources.scratch import materialize, scratch_folder
from tablewright.streaming.backfill import backfill_exports, backfill_feed
from tablewright.streaming.base import StreamJob
from tablewright.streaming.cleaning import CleanOrders, LinkDimensions
from tablewright.streaming.duplicates import BestOrderVersion, DropCopies, RekeyedAlerts
from tablewright.streaming.exports import ExportsToTables, LoadExports
from tablewright.streaming.tables import CustomerUpsert, DailyRevenue, QualityMonitor


def _run_on_feed(
    spark: SparkSession, data_dir: str, job: type[StreamJob], *lookups: DataFrame
) -> DataFrame:
    feed = read_feed_archive(spark, data_dir)
    return backfill_feed(job(spark, scratch_folder(spark, "stream"), *lookups), feed)


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the live feed into a staging table, quarantining invalid rows."""
    return _run_on_feed(spark, data_dir, CleanOrders)


def stream_dedup_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop re-sent and re-keyed duplicates from the live feed, however late they arrive."""
    return _run_on_feed(spark, data_dir, DropCopies)


def stream_best_order_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the most complete version of each order as re-sent rows arrive."""
    return _run_on_feed(spark, data_dir, BestOrderVersion)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the live feed, keeping their surrogate keys stable."""
    return _run_on_feed(spark, data_dir, CustomerUpsert)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue by day and category from the live feed, excluding duplicates."""
    return _run_on_feed(spark, data_dir, DailyRevenue)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track missing contacts, unparseable dates, invalid rows and late arrivals per hour."""
    return _run_on_feed(spark, data_dir, QualityMonitor)


def stream_rekeyed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a sale is re-sent under a different order id within a day."""
    return _run_on_feed(spark, data_dir, RekeyedAlerts)


def stream_link_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming order lines to stored customers and products, holding back unmatched lines."""
    customers = read_input(spark, data_dir, "stored_customers")
    products = read_input(spark, data_dir, "stored_products")
    return _run_on_feed(spark, data_dir, LinkDimensions, customers, products)


def release_held_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export's customers and then its products, releasing held lines after each."""
    warehouse = upserts.Warehouse.temporary(
        spark, read_stored_tables(spark, data_dir), "customers", "products"
    )
    folder = scratch_folder(spark, "stream")

    def create_link_job() -> LinkDimensions:
        dimensions = warehouse.read()
        return LinkDimensions(
            spark, folder, dimensions["customers"], dimensions["products"]
        )

    backfill_feed(create_link_job(), read_feed_archive(spark, data_dir))
    staged = materialize(
        staging.stage(read_export(spark, data_dir)).select(
            *model.DIMENSION_SOURCE_COLUMNS
        )
    )
    for upsert in (upserts.upsert_customers, upserts.upsert_products):
        upsert(warehouse, staged)
        create_link_job().release()
    return create_link_job().status()


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder for CSV exports, load each file exactly once, and return the load log."""
    job = LoadExports(spark, scratch_folder(spark, "stream"))
    return backfill_exports(job, read_input(spark, data_dir, "export_lines"))


def stream_csv_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV exports from a watched folder into the four tables and denormalize the result."""
    job = ExportsToTables(spark, scratch_folder(spark, "stream"))
    return backfill_exports(job, read_input(spark, data_dir, "export_lines"))


def withdraw_export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV exports into the four tables, then roll back the earliest file."""
    job = ExportsToTables(spark, scratch_folder(spark, "stream"))
    backfill_exports(job, read_input(spark, data_dir, "export_lines"), deliveries=1)
    if earliest := job.log.read().filter("first_seq = 1").first():
        job.withdraw(earliest.file_name)
    return job.result()
