"""Streaming jobs that incrementally maintain the customer, revenue and data quality tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
    window,
)

from tablewright import schema
from tablewright.functions.dates import fill_sentinel
from tablewright.operators import merge
from tablewright.operators.lookup import semi_join_keys
from tablewright.plans import changes, model, staging
from tablewright.schema import AMOUNT, DATE, INTEGER, TEXT, TIMESTAMP
from tablewright.session import run_concurrently
from tablewright.sources.keyed_table import KeyedTable
from tablewright.sources.scratch import materialize
from tablewright.streaming.base import StreamJob
from tablewright.streaming.duplicates import new_sales, get_new_sales

LATE_ARRIVAL_THRESHOLD = datetime.timedelta(hours=1)


class CustomerUpsert(StreamJob):
    """Upsert one customer per identity key, from its highest order id. Customer ids are stable."""

    @property
    def customers(self) -> KeyedTable:
        """The customer table."""
        return self.keyed_table(
            "customers", schema.CUSTOMERS, ["customer_id"], "identity_key"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_rows = staging.with_identity_key(
            staging.loadable(staging.standardize(stream))
        )
        latest = max_by(
            struct(*model.CUSTOMER_SOURCE_COLUMNS), struct("order_id", "row_seq")
        )
        latest_records = valid_rows.groupBy("identity_key").agg(latest.alias("latest"))
        return model.to_customer_records(latest_records.select("latest.*"))

    def write(self, batch: DataFrame, step: int) -> None:
        keys = ["identity_key"]
        max_id = self.customers.highest_id(step)
        with self.stored(batch) as records:
            existing = semi_join_keys(self.customers.near(records, step), records, keys)
            upserts = merge.compute_upserts_with_ids(
                existing, records, keys, ["row_seq"], max_id
            )
            self.customers.merge(upserts, step)

    def result(self) -> DataFrame:
        return self.customers.read()


class DailyRevenue(StreamJob):
    """Maintain revenue by day and category, matching the result of staging the full feed in batch.

    The feed must arrive in ``row_seq`` order. When a higher-ranked version supersedes an order's
    row, the old row is retracted, and any (day, category) group left empty is deleted.
    """

    GROUP = ("order_date", "category")

    @property
    def staged(self) -> KeyedTable:
        """The staging table, holding the current row for each order."""
        columns = schema.table(*schema.CLEANED, identity_key=TEXT)
        return self.keyed_table("staged", columns, ["order_id"], "order_id")

    @property
    def revenue(self) -> KeyedTable:
        """The revenue table."""
        columns = schema.table(
            order_date=DATE, category=TEXT, revenue=AMOUNT, line_items=INTEGER
        )
        return self.keyed_table("revenue", columns, self.GROUP)

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_new_sales(stream)

    def write(self, batch: DataFrame, step: int) -> None:
        with self.stored(new_sales(batch)) as sales:
            changelog = materialize(
                changes.displacements(self.staged.near(sales, step), sales), "moves"
            )
            run_concurrently(
                self.spark,
                lambda: self.staged.merge(changes.entering(changelog), step),
                lambda: self.revenue.merge(self._new_totals(changelog, step), step),
            )

    def _new_totals(self, changelog: DataFrame, step: int) -> DataFrame:
        deltas = changelog.select(
            fill_sentinel(col("clean_order_date")).alias("order_date"),
            col("clean_category").alias("category"),
            (col("sign") * staging.sale_value()).cast(AMOUNT).alias("revenue"),
            col("sign").alias("line_items"),
        )
        merge_action = when(col("line_items") > 0, merge.UPDATED).otherwise(
            merge.DELETED
        )
        return (
            semi_join_keys(self.revenue.read(step), deltas, self.GROUP)
            .unionByName(deltas)
            .groupBy(*self.GROUP)
            .agg(
                F.sum("revenue").alias("revenue"),
                F.sum("line_items").alias("line_items"),
            )
            .withColumn("merge_action", merge_action)
        )

    def result(self) -> DataFrame:
        return self.revenue.read()


class QualityMonitor(StreamJob):
    """Count data quality issues per hourly ``sent_at`` window, falling back to ``received_at``."""

    COUNTS = (
        "row_count",
        "no_email",
        "no_phone",
        "no_date",
        "unloadable_rows",
        "late_rows",
    )

    @property
    def hours(self) -> KeyedTable:
        """The table of hourly data quality counts."""
        columns = schema.table(
            window_start=TIMESTAMP, **dict.fromkeys(self.COUNTS, INTEGER)
        )
        return self.keyed_table("hourly_quality", columns, ["window_start"])

    def transform(self, stream: DataFrame) -> DataFrame:
        delay = col("received_at") - col("sent_at")
        return (
            staging.standardize(stream, ["sent_at", "received_at"])
            .groupBy(window(coalesce("sent_at", "received_at"), "1 hour"))
            .agg(
                count("*").alias("row_count"),
                count_if(col("clean_email").isNull()).alias("no_email"),
                count_if(col("clean_phone").isNull()).alias("no_phone"),
                count_if(col("clean_order_date").isNull()).alias("no_date"),
                count_if(staging.is_unloadable()).alias("unloadable_rows"),
                count_if(delay > lit(LATE_ARRIVAL_THRESHOLD)).alias("late_rows"),
            )
            .select(col("window.start").alias("window_start"), *self.COUNTS)
        )

    def write(self, batch: DataFrame, step: int) -> None:
        self.hours.merge(batch, step)

    def result(self) -> DataFrame:
        return self.hours.read()
