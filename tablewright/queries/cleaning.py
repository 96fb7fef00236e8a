"""Queries that standardize the export's fields, all together or one rule at a time.

The single-rule queries return a crosswalk of each distinct raw value, its cleaned value and its
row count. Reviewers use the crosswalk to sign off on a rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.functions import dates, text
from tablewright.jobs.normalize import write_quarantine
from tablewright.jobs.output import RunOutput
from tablewright.operators.profiling import build_crosswalk
from tablewright.plans import staging
from tablewright.sources.data_folder import read_export, read_input


def standardize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all twelve fields of the export, dropping no rows."""
    return staging.standardize(read_export(spark, data_dir))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's price and quantity leniently, without failing on malformed values."""
    cleaned = standardize_orders(spark, data_dir)
    return cleaned.select("row_seq", "clean_unit_price", "clean_quantity")


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date and detect its format; unparseable dates load as the sentinel date."""
    cleaned = staging.standardize(read_export(spark, data_dir), ["order_date"])
    date = col("clean_order_date")
    date_format = when(date.isNotNull(), dates.detect_date_format(col("order_date")))
    return cleaned.select(
        "row_seq",
        date_format.alias("layout"),
        date,
        dates.fill_sentinel(date).alias("load_date"),
    )


def quarantine_unloadable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that would violate a target table constraint, with rejection reasons."""
    return write_quarantine(
        read_input(spark, data_dir, "raw_orders"), RunOutput.temporary(spark)
    )


def identity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's customer identity key from its email, falling back to phone, then name."""
    keyed = staging.with_identity_key(standardize_orders(spark, data_dir))
    return keyed.select("row_seq", "identity_key")


def _build_field_crosswalk(
    spark: SparkSession, data_dir: str, cleaned: str
) -> DataFrame:
    source_field, _ = staging.CLEANING_RULES[cleaned]
    raw = read_input(spark, data_dir, "raw_orders")
    return build_crosswalk(raw, source_field, staging.cleaned_column(cleaned))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how city names are trimmed, preserving case."""
    return _build_field_crosswalk(spark, data_dir, "clean_city")


def clean_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how emails are trimmed and lowercased, and which are treated as missing."""
    return _build_field_crosswalk(spark, data_dir, "clean_email")


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how phone numbers are normalized to ten digits, and which are rejected."""
    return _build_field_crosswalk(spark, data_dir, "clean_phone")


def clean_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how state codes are trimmed and uppercased."""
    return _build_field_crosswalk(spark, data_dir, "clean_state")


def squeeze_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how product names are trimmed and their double spaces collapsed."""
    return _build_field_crosswalk(spark, data_dir, "raw_product_name")


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the match key for each spelling of a product name."""
    return _build_field_crosswalk(spark, data_dir, "product_key")


def clean_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how categories are trimmed and converted to sentence case."""
    return _build_field_crosswalk(spark, data_dir, "clean_category")


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the amount parsed from each raw price string."""
    return _build_field_crosswalk(spark, data_dir, "clean_unit_price")


def clean_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the number parsed from each raw quantity string."""
    return _build_field_crosswalk(spark, data_dir, "clean_quantity")


def clean_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the date parsed from each raw date string."""
    return _build_field_crosswalk(spark, data_dir, "clean_order_date")


def map_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which of the four allowed statuses each raw value maps to."""
    return _build_field_crosswalk(spark, data_dir, "clean_status")


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each customer name would appear in the customers table."""
    full_name = text.sentence_case(staging.cleaned_column("raw_name"))
    return build_crosswalk(
        read_input(spark, data_dir, "raw_orders"), "customer_name", full_name
    )


def fill_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw date as loaded into the orders table, using the sentinel if unparseable."""
    load_date = dates.fill_sentinel(staging.cleaned_column("clean_order_date"))
    return build_crosswalk(
        read_input(spark, data_dir, "raw_orders"), "order_date", load_date
    )
