"""Upsert an export into existing tables, keeping existing ids stable.

Each upsert returns the inserted and updated rows with their ``merge_action``. Upserts are
idempotent, so a run that failed between two tables can simply be rerun. Parent tables are merged
first, so no merged row is ever an orphan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright import schema
from tablewright.operators import constraints, merge
from tablewright.operators.constraints import Tables
from tablewright.operators.lookup import should_use_bloom_filter, prefilter_by_keys
from tablewright.plans import model, staging
from tablewright.session import run_concurrently
from tablewright.sources.keyed_table import AppendTable, KeyedTable
from tablewright.sources.parquet import conform_to_schema
from tablewright.sources.scratch import materialize, scratch_folder, scratch_scope

# The key column used to match staged rows to existing rows in each table.
LOOKUP_KEYS = {
    "customers": "identity_key",
    "products": "product_key",
    "orders": "order_id",
    "order_items": "order_id",
}


@dataclass(frozen=True)
class Warehouse:
    """The four normalized tables in a folder, exposed as merge targets."""

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession, tables: Tables, *names: str) -> Warehouse:
        """Create a warehouse in scratch space, initialized with the tables listed in ``names``."""
        warehouse = cls(spark, scratch_folder(spark, "warehouse"))
        deduplicated = model.drop_replayed_orders(tables)
        warehouse.start_from({name: deduplicated[name] for name in names})
        return warehouse

    def table(self, name: str) -> KeyedTable:
        """Return the named table, using its first column as the primary key."""
        table_schema = schema.TABLES[name]
        path = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark, path, table_schema, table_schema.names[:1], LOOKUP_KEYS[name]
        )

    def exists(self) -> bool:
        """Return whether any of the tables has been written."""
        return any(self.table(name).exists() for name in schema.TABLES)

    def read(self, before: int | None = None) -> dict[str, DataFrame]:
        """Read the current snapshot of all four tables, or the snapshot before a given step."""
        return {name: self.table(name).read(before) for name in schema.TABLES}

    def start_from(self, tables: Tables) -> None:
        """Run the initial load of the given tables, skipping any that were already written."""
        new_names = [name for name in tables if self.table(name).next_step() == 0]
        conformed = {
            name: conform_to_schema(tables[name], schema.TABLES[name])
            for name in new_names
        }
        run_concurrently(
            self.spark,
            *[partial(self.table(n).merge, conformed[n], step=0) for n in new_names],
        )


def _upsert_with_ids(
    table: KeyedTable, records: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    records = materialize(records, "records") if table.has_ranges() else records
    changes = merge.compute_upserts_with_ids(
        table.near(records), records, keys, [order_by], table.highest_id()
    )
    return table.merge(changes, table.next_step())


@scratch_scope()
def upsert_customers(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert customers by identity key. Staged values, including nulls, overwrite existing ones."""
    records = model.customer_records(staged)
    return _upsert_with_ids(
        warehouse.table("customers"), records, ["identity_key"], "row_seq"
    )


@scratch_scope()
def upsert_products(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert products from the staged rows by product key."""
    records = model.product_records(staged)
    return _upsert_with_ids(
        warehouse.table("products"), records, ["product_key"], "product_key"
    )


def _lookup_ids(staged: DataFrame, dimension: KeyedTable, key: str) -> DataFrame:
    dimension_df = dimension.near(staged)
    if should_use_bloom_filter(dimension_df):
        dimension_df = prefilter_by_keys(dimension_df, staged, [key])
    return model.min_id_per_key(dimension_df, key)


@scratch_scope()
def upsert_orders(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert customers, then orders by order id. ``staged`` should be materialized."""
    upsert_customers(warehouse, staged)
    customers = _lookup_ids(staged, warehouse.table("customers"), "identity_key")
    table = warehouse.table("orders")
    changes = merge.compute_upserts(
        table.near(staged), model.build_orders(staged, customers), ["order_id"]
    )
    return table.merge(changes, table.next_step())


@scratch_scope()
def upsert_order_items(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert products, then items by order and product id. Other items keep their prices."""
    upsert_products(warehouse, staged)
    products = _lookup_ids(staged, warehouse.table("products"), "product_key")
    records = model.link_products(model.order_lines(staged), products)
    merge_keys = ["order_id", "product_id"]
    return _upsert_with_ids(
        warehouse.table("order_items"), records, merge_keys, "row_seq"
    )


def upsert_all(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert materialized staged rows into all four tables."""
    tasks = [
        partial(upsert, warehouse, staged)
        for upsert in (upsert_orders, upsert_order_items)
    ]
    run_concurrently(warehouse.spark, *tasks)


@scratch_scope()
def merge_export(warehouse: Warehouse, raw: DataFrame) -> None:
    """Stage an export and merge it into all four tables."""
    staged = staging.stage_materialized_sales(staging.extract_materialized_sales(raw))
    upsert_all(warehouse, materialize(staged, "staged"))


@scratch_scope()
def checked(
    warehouse: Warehouse,
    change: Callable[[Warehouse], object],
    start: Tables | None = None,
) -> DataFrame:
    """Apply ``change`` and record the rows that violate constraints before it, after it or both.

    Violations do not block or alter the change. A new warehouse is first initialized from the
    ``start`` tables, which serve as the baseline. Each report is appended to the ``violations``
    table as one step.
    """
    baseline = start if start and not warehouse.exists() else warehouse.read()

    def apply_change() -> None:
        if start:
            warehouse.start_from(model.drop_replayed_orders(start))
        change(warehouse)

    before, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            constraints.find_violating_rows(baseline, model.CONSTRAINTS), "violations"
        ),
        apply_change,
    )
    after = constraints.find_violating_rows(warehouse.read(), model.CONSTRAINTS)
    report = constraints.diff_violations(before, after)
    violations_table = AppendTable(
        warehouse.spark, f"{warehouse.folder}/violations", report.schema
    )
    return violations_table.append(report, violations_table.next_step())
