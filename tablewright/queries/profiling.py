"""Queries that profile the export's data quality and the effects of cleaning and normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import profiling
from tablewright.plans import audit, changes, design, lineage, staging
from tablewright.schema import EXPORT_FIELDS
from tablewright.sources.data_folder import read_export, read_input, read_stored_tables
from tablewright.sources.scratch import materialize


def exact_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates beyond the first occurrence, with and without the order id."""
    raw = read_input(spark, data_dir, "raw_orders")
    return profiling.count_exact_duplicates(raw, EXPORT_FIELDS, "order_id")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and N/A values in each field of the export."""
    return profiling.missing_profile(
        read_input(spark, data_dir, "raw_orders"), EXPORT_FIELDS
    )


def format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of ids, phones, numbers and dates to detect unknown formats early."""
    fields = ("order_id", "phone", "unit_price", "quantity", "order_date")
    return profiling.profile_formats(read_export(spark, data_dir), fields, "row_seq")


def spelling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct emails, phones, products and statuses before and after staging."""
    raw = read_export(spark, data_dir)
    return audit.cardinality_profile(raw, staging.stage(raw))


def approx_spelling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every field before and after cleaning, in one pass."""
    return audit.approx_spelling_profile(read_export(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: emails, phones, products and order ids in at least 1% of export rows."""
    keys = ("clean_email", "clean_phone", "product_key", "order_id")
    return profiling.heavy_hitters(
        staging.standardize(read_export(spark, data_dir)), keys, 0.01
    )


def dedup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows, quarantined rows and rows remaining after each deduplication pass."""
    raw = read_export(spark, data_dir)
    ranking_columns = ("order_id", *staging.ARRIVAL_ORDER, *staging.PREFERRED_FIELDS)
    sales = materialize(staging.extract_sales(raw).select(*ranking_columns))
    return audit.dedup_funnel(
        raw, staging.quarantine(raw), sales, staging.second_pass(sales)
    )


def identity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and orders by identity key type: email, phone or name only."""
    return audit.identity_breakdown(staging.stage(read_export(spark, data_dir)))


def cell_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many stored cells normalization saves compared with the flat export."""
    raw = read_export(spark, data_dir)
    return audit.compare_cell_counts(raw, staging.stage(raw))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order ids still duplicated after the first pass, with their conflicting fields."""
    return audit.key_conflicts(staging.extract_sales(read_export(spark, data_dir)))


def join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that would be lost by joining on product name or email instead of keys."""
    return audit.join_loss(staging.stage(read_export(spark, data_dir)))


def overwritten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders whose attributes are overwritten by another order's during normalization."""
    return audit.overwritten_details(staging.stage(read_export(spark, data_dir)))


def update_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and products with conflicting attributes across lines."""
    return audit.update_anomalies(staging.standardize(read_export(spark, data_dir)))


def lossy_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each value that cleaning silently discards, truncates or replaces with a default."""
    return audit.lossy_cleaning(read_export(spark, data_dir))


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every raw row to its outcome and its surviving order in the normalized tables."""
    return lineage.row_lineage(read_export(spark, data_dir))


def order_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every order id in the export to its surviving order in the normalized tables."""
    return lineage.order_id_crosswalk(read_export(spark, data_dir))


def arrival_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that would change if the arrival order were reversed."""
    return changes.arrival_order_impact(read_export(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and clean revenue by accounting for the rows removed at each step."""
    return lineage.revenue_reconciliation(read_export(spark, data_dir))


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of functional dependencies between export columns."""
    return design.dependency_strengths(
        staging.standardize(read_export(spark, data_dir))
    )


def propose_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a lossless decomposition from the export's keys and approximate dependencies."""
    return design.normal_form_proposal(
        staging.standardize(read_export(spark, data_dir))
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the four stored tables."""
    return audit.table_counts(read_stored_tables(spark, data_dir))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct emails among the stored customers."""
    return audit.count_distinct_emails(read_input(spark, data_dir, "stored_customers"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct statuses of the stored orders."""
    return audit.distinct_statuses(read_input(spark, data_dir, "stored_orders"))


def sentinel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored orders with the sentinel value for an unparseable date."""
    return audit.count_sentinel_dates(read_input(spark, data_dir, "stored_orders"))
