"""Record linkage queries for duplicate customers, sales and products that exact keys miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import maintenance
from tablewright.jobs.upserts import Warehouse
from tablewright.plans import linking, staging
from tablewright.sources.data_folder import read_export, read_input, read_stored_tables


def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster identities linked directly or transitively by shared phone numbers."""
    return linking.link_identities(staging.stage(read_export(spark, data_dir)))


def golden_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers split by missing or changed emails, keeping their latest known attributes."""
    return linking.build_golden_records(staging.stage(read_export(spark, data_dir)))


def merge_stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate stored customers and reassign their orders to the surviving record."""
    warehouse = Warehouse.temporary(
        spark, read_stored_tables(spark, data_dir), "customers", "orders"
    )
    return maintenance.merge_duplicate_customers(warehouse)


def duplicate_order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each sale's rows using both deduplication rules to detect double counting."""
    cleaned = staging.standardize(read_export(spark, data_dir))
    return linking.duplicate_clusters(staging.loadable(cleaned))


def product_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled product keys to their most frequent spelling."""
    return linking.product_typo_clusters(staging.stage(read_export(spark, data_dir)))


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match stored customers by name within the same location."""
    return linking.similar_names(read_input(spark, data_dir, "stored_customers"))
