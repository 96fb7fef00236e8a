"""Warehouse maintenance jobs: applying corrections and merging duplicate customers.

Each job is idempotent and merges only the rows that it changes.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewright.jobs.upserts import Warehouse
from tablewright.operators.merge import DELETED
from tablewright.plans import corrections, linking
from tablewright.sources.scratch import materialize_with_cleanup


def fix_contacts(warehouse: Warehouse, fixes: DataFrame) -> DataFrame:
    """Apply a log of fixes to the customer table, and return it with ``fields_changed``."""
    table = warehouse.table("customers")
    apply_fixes = partial(corrections.apply_contact_fixes, table.read(), fixes)
    corrected = materialize_with_cleanup(warehouse.spark, apply_fixes, "customers")
    table.merge(corrected.filter(col("fields_changed") > 0), table.next_step())
    return corrected


def update_prices(
    warehouse: Warehouse, price_changes: DataFrame, day: datetime.date
) -> DataFrame:
    """Update the product table to the list prices as of ``day``, and return each price's lineage.

    Order items are not modified, so they keep the prices that were paid.
    """
    table = warehouse.table("products")
    reprice = partial(corrections.apply_price_changes, table.read(), price_changes, day)
    repriced = materialize_with_cleanup(warehouse.spark, reprice, "products")
    is_unchanged = col("unit_price").eqNullSafe(col("old_price"))
    table.merge(repriced.filter(~is_unchanged), table.next_step())
    return repriced.select(
        "product_id", "old_price", "unit_price", "change_id", "effective_date"
    )


def merge_duplicate_customers(warehouse: Warehouse) -> DataFrame:
    """Reassign duplicate customers' orders to the surviving record, then delete the duplicates.

    Orders are updated first, so a failure between the two merges leaves no orphaned orders and is
    safe to retry. Returns each record's survivor and the number of orders reassigned from it.
    """
    customer_table = warehouse.table("customers")
    order_table = warehouse.table("orders")
    customers = customer_table.read()
    orders = order_table.read()
    select_survivors = partial(linking.surviving_customers, customers)
    survivors = materialize_with_cleanup(warehouse.spark, select_survivors, "survivors")

    order_table.merge(
        linking.reassign_orders(orders, survivors), order_table.next_step()
    )
    duplicates = customers.join(
        linking.superseded_customers(survivors), "customer_id", "left_semi"
    )
    deletes = duplicates.withColumn("merge_action", lit(DELETED))
    customer_table.merge(deletes, customer_table.next_step())
    return linking.with_reassigned_order_counts(survivors, orders)
