"""Apply correction logs to dimension tables and track dimension history."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, when

from tablewright import schema
from tablewright.functions.text import nullify_empty
from tablewright.operators.running import Running, with_running_aggregates
from tablewright.operators.survivors import keep_latest
from tablewright.plans import staging
from tablewright.sources.scratch import materialize_if_large

FIXABLE_FIELDS = ("phone", "city", "state")


def apply_contact_fixes(customers: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the latest valid fix to each customer field and add a ``fields_changed`` count.

    Fixes use the same cleaning rules as the export, and are ignored if the cleaned value is empty
    or the timestamp is null. The identity key is unchanged, so orders stay linked to their customer.
    """
    latest_exprs = []
    for field in FIXABLE_FIELDS:
        _, clean = staging.CLEANING_RULES[schema.CLEANED_COLUMN[field]]
        value = when(col("field_name") == field, nullify_empty(clean(col("new_value"))))
        fix = when(
            value.isNotNull(), struct("fixed_at", "fix_id", value.alias("value"))
        )
        latest_exprs.append(F.max(fix)["value"].alias(f"new_{field}"))
    latest_fixes = (
        fixes.dropna(subset="fixed_at").groupBy("customer_id").agg(*latest_exprs)
    )

    updates = {field: coalesce(f"new_{field}", field) for field in FIXABLE_FIELDS}
    change_count = sum(
        (~value.eqNullSafe(col(field))).cast("int") for field, value in updates.items()
    )
    return (
        customers.join(latest_fixes, "customer_id", "left")
        .withColumns({**updates, "fields_changed": change_count})
        .select(*customers.columns, "fields_changed")
    )


def valid_price_changes(changes: DataFrame) -> DataFrame:
    """Return the price changes that have a product id, an effective date and a positive price."""
    return changes.dropna(subset=["product_id", "effective_date"]).filter(
        col("new_price") > 0
    )


def apply_price_changes(
    products: DataFrame, changes: DataFrame, day: datetime.date
) -> DataFrame:
    """Return products with their list price as of ``day``, the old price and the change applied."""
    effective_changes = valid_price_changes(changes).filter(
        col("effective_date") <= lit(day)
    )
    latest_changes = keep_latest(
        effective_changes, ["product_id"], ["effective_date", "change_id"]
    )
    prices = {
        "old_price": col("unit_price"),
        "unit_price": coalesce("new_price", "unit_price"),
    }
    return (
        products.join(latest_changes, "product_id", "left")
        .withColumns(prices)
        .select(*products.columns, "old_price", "change_id", "effective_date")
    )


def address_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history for each customer, sequenced by order id.

    Each row covers a run of consecutive orders with the same city and state.
    """
    address = struct(
        lower("clean_city").alias("city"), col("clean_state").alias("state")
    )
    orders = staged.filter(
        (col("clean_city") != "") & (col("clean_state") != "")
    ).select("identity_key", "order_id", address.alias("place"))
    address_changes = with_running_aggregates(
        materialize_if_large(orders),
        ["identity_key"],
        ["order_id"],
        previous=Running("max", struct("order_id", "place"), "before"),
        later_orders=Running("sum", lit(1), "after"),
    ).filter(~col("previous.place").eqNullSafe(col("place")))
    remaining = coalesce("later_orders", lit(0)) + 1
    versions = with_running_aggregates(
        materialize_if_large(
            address_changes.select(*orders.columns, remaining.alias("remaining"))
        ),
        ["identity_key"],
        ["order_id"],
        version_no=Running("sum", lit(1), "through"),
        next=Running("min", struct("order_id", "remaining"), "after"),
    )
    return versions.select(
        "identity_key",
        "version_no",
        "place.*",
        col("order_id").alias("from_order_id"),
        col("next.order_id").alias("until_order_id"),
        col("next").isNull().alias("is_current"),
        (col("remaining") - coalesce("next.remaining", lit(0))).alias("order_count"),
    )
