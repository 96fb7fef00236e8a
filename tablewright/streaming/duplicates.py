"""Stateful streaming jobs that detect and remove duplicates.

State is held in streaming aggregations. Unlike custom state functions, they use map-side partial
aggregation, so a sale that is re-sent a million times reaches the state store as one row per task.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, xxhash64

from tablewright import schema
from tablewright.functions.dates import epoch_micros
from tablewright.operators.lookup import semi_join_keys
from tablewright.operators.rivals import find_earliest_match
from tablewright.plans import staging
from tablewright.schema import INTEGER
from tablewright.sources.keyed_table import AppendTable, KeyedTable
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.streaming.base import StreamJob


def get_new_sales(feed_df: DataFrame) -> DataFrame:
    """Union the feed's valid rows with a running row count for each sale.

    The only state is one count per business key. Pass each output micro-batch to ``new_sales``.
    """
    valid_df = staging.loadable(staging.standardize(feed_df))
    keyed_df = valid_df.select(
        *staging.business_key(), struct(*valid_df.columns).alias("row")
    )
    counts_df = keyed_df.groupBy(*staging.SALE_KEY_SCHEMA.names).agg(
        count("*").alias("rows_so_far")
    )
    return keyed_df.unionByName(counts_df, allowMissingColumns=True)


def new_sales(batch_df: DataFrame) -> DataFrame:
    """Return the earliest row of each sale first seen in this micro-batch."""
    is_new = count("row") == F.max("rows_so_far")
    return (
        batch_df.groupBy(
            xxhash64(*staging.SALE_KEY_SCHEMA.names), *staging.SALE_KEY_SCHEMA.names
        )
        .agg(F.min("row").alias("earliest"), is_new.alias("is_new"))
        .filter("is_new")
        .select("earliest.*")
    )


class DropCopies(StreamJob):
    """Write the first row of each sale once and drop duplicates, however late they arrive."""

    @property
    def sales(self) -> AppendTable:
        """The deduplicated sales."""
        return self.append_table("sales", schema.CLEANED)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_new_sales(stream_df)

    def write(self, batch_df: DataFrame, step: int) -> None:
        self.sales.append(new_sales(batch_df), step)

    def result(self) -> DataFrame:
        return self.sales.read()


class BestOrderVersion(StreamJob):
    """Upsert the most complete row for each order id, along with its version count."""

    @property
    def orders(self) -> KeyedTable:
        """The most complete version of each order so far."""
        table_schema = schema.table(*schema.CLEANED, version_count=INTEGER)
        return self.keyed_table("orders", table_schema, ["order_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = staging.loadable(staging.standardize(stream_df))
        best_version = max_by(struct(*valid_df.columns), staging.version_rank())
        return (
            valid_df.groupBy("order_id")
            .agg(best_version.alias("best"), count("*").alias("version_count"))
            .select("best.*", "version_count")
        )

    def write(self, batch_df: DataFrame, step: int) -> None:
        self.orders.merge(batch_df, step)

    def result(self) -> DataFrame:
        return self.orders.read()


@dataclass(frozen=True)
class RekeyedAlerts(StreamJob):
    """Alert on rows that duplicate an earlier sale sent within ``tolerance`` under another order id.

    The feed must arrive in ``row_seq`` order. Earlier rows are stored in a history table, which
    each micro-batch filters to the time range and sale keys that it could match.
    """

    tolerance: datetime.timedelta = datetime.timedelta(hours=24)

    @property
    def sightings(self) -> AppendTable:
        """The history of sale keys, with the order id and send time of each occurrence."""
        table_schema = schema.table(
            sale=staging.SALE_KEY_SCHEMA,
            sent=INTEGER,
            order_id=INTEGER,
            row_seq=INTEGER,
        )
        return self.append_table("sightings", table_schema)

    @property
    def alerts(self) -> AppendTable:
        """The suspected duplicates, each with its earliest matching row."""
        columns = ("row_seq", "order_id", "earlier_seq", "earlier_order_id")
        return self.append_table(
            "alerts", schema.table(**dict.fromkeys(columns, INTEGER))
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = staging.loadable(
            staging.standardize(stream_df.dropna(subset="sent_at"), ["sent_at"])
        )
        sent_micros = epoch_micros(col("sent_at")).alias("sent")
        return valid_df.select(staging.sale(), sent_micros, "order_id", "row_seq")

    def write(self, batch_df: DataFrame, step: int) -> None:
        incoming_df = self.sightings.append(batch_df, step)
        min_sent, max_sent = incoming_df.agg(F.min("sent"), F.max("sent")).first()
        if min_sent is None:
            return
        tolerance_micros = self.tolerance // datetime.timedelta(microseconds=1)
        history_df = self.sightings.read(step).filter(
            col("sent").between(
                min_sent - tolerance_micros, max_sent + tolerance_micros
            )
        )
        has_multiple_ids = (F.min("order_id") != F.max("order_id")).alias("contested")
        with scratch_scope():
            combined_df = semi_join_keys(history_df, incoming_df, ["sale"]).unionByName(
                incoming_df
            )
            conflicts_df = (
                combined_df.groupBy("sale").agg(has_multiple_ids).filter("contested")
            )
            events_df = materialize(
                semi_join_keys(combined_df, conflicts_df, ["sale"]), "events"
            )
            candidates_df = semi_join_keys(incoming_df, events_df, ["sale"])
            matches_df = find_earliest_match(
                candidates_df,
                events_df,
                "sale",
                "sent",
                "order_id",
                "row_seq",
                tolerance_micros,
            )
            alerts_df = matches_df.select("row_seq", "order_id", "rival.*")
            self.alerts.append(alerts_df.toDF(*self.alerts.schema.names), step)

    def result(self) -> DataFrame:
        return self.alerts.read()
