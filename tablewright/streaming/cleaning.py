"""Streaming jobs that process each row independently: cleaning and dimension lookups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, IntegerType

from tablewright import schema
from tablewright.operators.lookup import semi_join_keys, anti_join_keys
from tablewright.operators.skew import skew_join
from tablewright.plans import model, staging
from tablewright.schema import INTEGER, TEXT, TIMESTAMP
from tablewright.session import run_concurrently
from tablewright.sources.keyed_table import AppendTable
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.streaming.base import StreamJob


class CleanOrders(StreamJob):
    """Clean the feed into a staging table and quarantine invalid rows in their raw form."""

    @property
    def cleaned(self) -> AppendTable:
        """The staging table of valid, standardized rows."""
        return self.append_table(
            "staging", schema.table(*schema.CLEANED, sent_at=TIMESTAMP)
        )

    @property
    def quarantine(self) -> AppendTable:
        """The raw invalid rows, with their rejection reasons."""
        return self.append_table(
            "quarantine", schema.table(*schema.ORDER_FEED, reasons=TEXT)
        )

    def write(self, batch_df: DataFrame, step: int) -> None:
        valid_df = staging.loadable(staging.standardize(batch_df, ["sent_at"]))
        run_concurrently(
            self.spark,
            lambda: self.cleaned.append(valid_df, step),
            lambda: self.quarantine.append(staging.quarantine(batch_df), step),
        )

    def result(self) -> DataFrame:
        """Return all rows so far, standardized; ``reasons`` is null except on quarantined rows."""
        quarantined_df = staging.standardize(
            self.quarantine.read(), ["sent_at", "reasons"]
        )
        return self.cleaned.read().unionByName(quarantined_df, allowMissingColumns=True)


@dataclass(frozen=True)
class LinkDimensions(StreamJob):
    """Look up customer and product ids for streamed order lines; hold unmatched lines for retry."""

    customers: DataFrame
    products: DataFrame

    LINES = schema.table(
        row_seq=INTEGER,
        order_id=INTEGER,
        identity_key=TEXT,
        product_key=TEXT,
        customer_id=INTEGER,
        product_id=INTEGER,
    )

    @property
    def linked(self) -> AppendTable:
        """The cleaned lines that matched both dimensions on arrival."""
        return self._lines("linked")

    @property
    def held(self) -> AppendTable:
        """The cleaned lines whose customer or product was unmatched on arrival."""
        return self._lines("held")

    @property
    def released(self) -> AppendTable:
        """The held lines that later matched both dimensions, with their release number."""
        return self._lines("released", release_no=IntegerType())

    def _lines(self, name: str, **extra_fields: DataType) -> AppendTable:
        detail_fields = [
            field for field in schema.CLEANED if field.name not in self.LINES.names
        ]
        return self.append_table(
            name, schema.table(*self.LINES, *detail_fields, **extra_fields)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return staging.with_identity_key(
            staging.loadable(staging.standardize(stream_df))
        )

    def _with_ids(self, lines_df: DataFrame) -> DataFrame:
        """Join both dimension ids onto materialized lines; ``found`` is true if both matched."""
        joined_df = lines_df
        for join_key, dim_df in (
            ("identity_key", self.customers),
            ("product_key", self.products),
        ):
            ids_df = model.min_id_per_key(
                semi_join_keys(dim_df, lines_df, [join_key]), join_key
            )
            joined_df = skew_join(joined_df, ids_df, join_key, "left", probe=lines_df)
        is_matched = col("customer_id").isNotNull() & col("product_id").isNotNull()
        return joined_df.withColumn("found", is_matched)

    def write(self, batch_df: DataFrame, step: int) -> None:
        with self.stored(batch_df) as incoming_df:
            lines_df = materialize(self._with_ids(incoming_df), "lines")
            run_concurrently(
                self.spark,
                lambda: self.linked.append(lines_df.filter("found"), step),
                lambda: self.held.append(lines_df.filter("not found"), step),
            )

    def waiting(self) -> DataFrame:
        """Return the pending lines: those held and not yet released."""
        return anti_join_keys(self.held.read(), self.released.read(), ["row_seq"])

    def releasable(self) -> DataFrame:
        """Return the pending lines that now match both dimensions, with their ids."""
        pending_df = self.waiting().drop("customer_id", "product_id")
        return (
            self._with_ids(pending_df).filter("found").select(*self.linked.schema.names)
        )

    def release(self) -> DataFrame:
        """Append releasable lines to ``released`` and return them. No line is released twice."""
        step = self.released.next_step()
        with scratch_scope():
            return self.released.append(
                self.releasable().withColumn("release_no", lit(step + 1)), step
            )

    def all_linked(self) -> DataFrame:
        """Return all linked lines; ``release_no`` is null for those that matched on arrival."""
        return self.linked.read().unionByName(
            self.released.read(), allowMissingColumns=True
        )

    def status(self) -> DataFrame:
        """Return ``result`` with each line's ``release_no`` and ids from the current dimensions."""
        lines_df = self._with_ids(self._all_lines().drop("customer_id", "product_id"))
        return lines_df.select(*self.LINES.names, "linked", "release_no")

    def _all_lines(self) -> DataFrame:
        pending_df = self.waiting().withColumn("linked", lit(False))
        linked_df = self.all_linked().withColumn("linked", lit(True))
        return linked_df.unionByName(pending_df, allowMissingColumns=True)

    def result(self) -> DataFrame:
        """Return the keys, ids and ``linked`` flag of every line processed so far."""
        return self._all_lines().select(*self.LINES.names, "linked")
