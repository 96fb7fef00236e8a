"""Business reports built from the stored tables or directly from the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.constraints import Tables
from tablewright.plans import model, reports, staging
from tablewright.sources.data_folder import read_export, read_input, read_stored_tables


def _read_tables(spark: SparkSession, data_dir: str) -> Tables:
    return model.drop_replayed_orders(read_stored_tables(spark, data_dir))


def export_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by product category directly from the raw export."""
    return reports.staged_revenue_by_category(
        staging.stage(read_export(spark, data_dir))
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and line count per product category from the stored tables."""
    return reports.revenue_by_category(_read_tables(spark, data_dir))


def revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total revenue and the amount the category report omits due to unmatched products."""
    return reports.revenue_total(_read_tables(spark, data_dir))


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four stored tables and return the first five order lines."""
    return reports.order_details(_read_tables(spark, data_dir))


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and revenue by month and status, with subtotals."""
    return reports.monthly_revenue_rollup(_read_tables(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each category, with their revenue share."""
    return reports.top_products_per_category(_read_tables(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spending and purchase dates."""
    return reports.customer_order_summary(_read_tables(spark, data_dir))


def price_paid_against_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price paid on each line with the list price as of the order date."""
    price_changes = read_input(spark, data_dir, "price_changes")
    return reports.price_paid_against_list(_read_tables(spark, data_dir), price_changes)


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line value quantiles per category for setting outlier thresholds."""
    return reports.line_value_quantiles(_read_tables(spark, data_dir))
