"""Jobs that write dead-letter and manual review tables for records the rules cannot resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.jobs.output import RunOutput
from tablewright.plans import repairs, review, staging
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize, scratch_scope


def queue_unreadable_dates(raw: DataFrame, output: RunOutput) -> DataFrame:
    """Overwrite and return the dead-letter table of orders with unparseable dates."""
    return output.replace("dead_letter_dates", review.unparseable_dates(raw))


def queue_name_only_customers(staged: DataFrame, output: RunOutput) -> DataFrame:
    """Overwrite and return the review table of customers identified only by name."""
    return output.replace("name_only_review", review.name_only_customers(staged))


def queue_all(raw: DataFrame, output: RunOutput) -> None:
    """Overwrite all dead-letter, review, outlier and suggested repair tables for an export."""
    with scratch_scope():
        cleaned = materialize(staging.standardize_keeping_rejects(raw), "cleaned")
        loadable = staging.loadable(cleaned.drop("original"))
        staged = materialize(
            staging.stage_sales(staging.first_pass(loadable)), "staged"
        )
        review_tables = {
            "over_merge_review": review.over_merged_sales(loadable),
            "split_customer_review": review.split_customers(staged),
            "price_outliers": review.price_outliers(staged),
            "suggested_repairs": repairs.suggest_repairs(
                staging.extract_quarantine(cleaned), staged
            ),
        }
        run_concurrently(
            output.spark,
            lambda: queue_unreadable_dates(raw, output),
            lambda: queue_name_only_customers(staged, output),
            lambda: output.replace_all(review_tables),
        )
