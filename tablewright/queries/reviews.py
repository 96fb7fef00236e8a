"""Manual review queries for records the fixed rules may have wrongly merged, split or parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import queues
from tablewright.jobs.output import RunOutput
from tablewright.plans import lineage, model, repairs, review, staging
from tablewright.sources.data_folder import read_export
from tablewright.sources.scratch import materialize


def dead_letter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route orders with unparseable dates to a dead-letter table, each with a failure reason."""
    raw = read_export(spark, data_dir)
    return queues.queue_unreadable_dates(raw, RunOutput.temporary(spark)).drop(
        "original"
    )


def name_only_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue customers identified only by name, since people sharing a name may have been merged."""
    staged = staging.stage(read_export(spark, data_dir))
    return queues.queue_name_only_customers(staged, RunOutput.temporary(spark))


def over_merge_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales deduplicated across different order ids, which may have been repeat purchases."""
    cleaned = staging.standardize(read_export(spark, data_dir))
    return review.over_merged_sales(staging.loadable(cleaned))


def split_customer_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers split into two identities because some of their orders had no email."""
    return review.split_customers(staging.stage(read_export(spark, data_dir)))


def ambiguous_date_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how monthly revenue would shift if ambiguous dates had day and month swapped."""
    return review.ambiguous_date_impact(read_export(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines priced far from their product's median, e.g. due to a missing decimal point."""
    return review.price_outliers(staging.stage(read_export(spark, data_dir)))


def suggest_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing names, categories and prices for quarantined rows, based on other rows."""
    raw = read_export(spark, data_dir)
    staged = staging.stage_materialized_sales(staging.extract_materialized_sales(raw))
    return repairs.suggest_repairs(materialize(staging.quarantine(raw)), staged)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of kept, removed and quarantined rows for manual review."""
    return lineage.review_sample(read_export(spark, data_dir))
