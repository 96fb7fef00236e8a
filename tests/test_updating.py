"""Test merges, incremental loads and corrections for stable IDs, idempotency and restarts."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from tablewright import schema
from tablewright.jobs import maintenance, queues, upserts
from tablewright.jobs.output import RunOutput
from tablewright.plans import corrections, model, staging
from tablewright.sources.data_folder import read_export, read_input, read_stored_tables
from tablewright.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_export_df,
    create_df,
)


def test_export_upsert_is_idempotent(spark, tmp_path, awkward_data):
    warehouse = upserts.Warehouse(spark, str(tmp_path))
    staged = materialize(staging.stage(read_export(spark, awkward_data)))
    snapshots = []
    for _ in range(2):
        warehouse.start_from(
            model.drop_replayed_orders(read_stored_tables(spark, awkward_data))
        )
        upserts.upsert_all(warehouse, staged)
        snapshots.append(
            {name: to_multiset(table) for name, table in warehouse.read().items()}
        )
    assert snapshots[0] == snapshots[1]
    assert upserts.upsert_customers(warehouse, staged).isEmpty()


def test_checked_merge_reports_duplicate_email_as_added_only_once(spark, tmp_path):
    initial_tables = {
        name: create_df(spark, [], columns) for name, columns in schema.TABLES.items()
    }
    existing_customer = (1, "Ana", "ana@example.com", None, None, None, "ana")
    initial_tables["customers"] = create_df(
        spark, [existing_customer], schema.CUSTOMERS
    )
    merge = partial(upserts.merge_export, raw=create_export_df(spark, {}))
    for status in ("added", "remaining"):
        report = upserts.checked(
            upserts.Warehouse(spark, str(tmp_path)), merge, initial_tables
        )
        assert_same_rows(report, [("customers", "unique", "email", 2, status)])


def test_contact_fixes_and_price_changes_are_idempotent(spark, awkward_data):
    stored = read_stored_tables(spark, awkward_data)
    as_of_date = date(2025, 1, 1)
    fixes = read_input(spark, awkward_data, "contact_fixes")
    price_changes = read_input(spark, awkward_data, "price_changes")
    warehouse = upserts.Warehouse.temporary(spark, stored, "customers", "products")
    fixed = maintenance.fix_contacts(warehouse, fixes)
    maintenance.update_prices(warehouse, price_changes, as_of_date)

    customers = warehouse.table("customers").read()
    products = warehouse.table("products").read()
    assert_same_rows(customers, fixed.drop("fields_changed"))
    assert to_multiset(customers) != to_multiset(stored["customers"]) and to_multiset(
        products
    ) != to_multiset(stored["products"])
    assert (
        corrections.apply_contact_fixes(customers, fixes)
        .filter("fields_changed > 0")
        .isEmpty()
    )
    for version in (stored["products"], products):
        repriced = corrections.apply_price_changes(version, price_changes, as_of_date)
        assert_same_rows(repriced.select(products.columns), products)


@pytest.mark.usefixtures("either_size")
def test_customer_merge_preserves_orders_and_creates_no_orphans(spark, awkward_data):
    def find_orphan_orders(tables):
        return tables["orders"].join(tables["customers"], "customer_id", "left_anti")

    before = model.drop_replayed_orders(read_stored_tables(spark, awkward_data))
    warehouse = upserts.Warehouse.temporary(spark, before, "customers", "orders")
    merged = maintenance.merge_duplicate_customers(warehouse)
    after = warehouse.read()

    assert_same_rows(
        after["customers"].select("customer_id"),
        merged.select("surviving_id").distinct(),
    )
    assert_same_rows(
        after["orders"].drop("customer_id"), before["orders"].drop("customer_id")
    )
    assert_same_rows(find_orphan_orders(after), find_orphan_orders(before))
    partially_merged = {"orders": after["orders"], "customers": before["customers"]}
    assert_same_rows(find_orphan_orders(partially_merged), find_orphan_orders(before))


def test_dead_letter_table_preserves_raw_fields(spark, tmp_path):
    raw = create_export_df(spark, {"order_date": " 2/30/2024", "city": " austin"})
    queues.queue_unreadable_dates(raw, RunOutput(spark, str(tmp_path)))
    dead_letters = spark.read.parquet(f"{tmp_path}/dead_letter_dates").filter(
        "reason = 'impossible'"
    )
    assert_same_rows(dead_letters.select("row_seq", "original.*"), raw)
