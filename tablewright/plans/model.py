"""Normalize staged rows into four tables in third normal form, and denormalize them again.

Customer and product attributes are stored once, so each can be updated in one place. Order items
also store the unit price, because the price paid must not change when the list price does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lower, when, xxhash64

from tablewright import schema
from tablewright.functions.dates import fill_sentinel
from tablewright.functions.text import sentence_case
from tablewright.operators import survivors
from tablewright.operators.constraints import (
    Domain,
    ForeignKey,
    NotNull,
    Positive,
    Tables,
    Unique,
)
from tablewright.operators.lookup import semi_join_keys
from tablewright.operators.numbering import number_rows
from tablewright.operators.positions import can_use_bitmap_index, filter_by_positions
from tablewright.operators.skew import detect_hot_keys, skew_join
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize
from tablewright.sources.sizing import is_broadcastable

OPTIONAL_COLUMNS = ("email", "phone", "city", "state")

CONSTRAINTS = (
    *[
        NotNull(table, column)
        for table, table_schema in schema.TABLES.items()
        for column in table_schema.names
        if column not in OPTIONAL_COLUMNS
    ],
    Domain("orders", "status", schema.STATUSES),
    Positive("order_items", "quantity"),
    *[
        Unique(table, table_schema.names[0])
        for table, table_schema in schema.TABLES.items()
    ],
    Unique("customers", "email"),
    Unique("customers", "identity_key"),
    Unique("products", "product_key"),
    ForeignKey("orders", "customer_id", parent="customers"),
    ForeignKey("order_items", "order_id", parent="orders"),
    ForeignKey("order_items", "product_id", parent="products"),
)

# Staged columns required by each branch of the normalization.
CUSTOMER_SOURCE_COLUMNS = (
    "row_seq",
    "order_id",
    "identity_key",
    "raw_name",
    "clean_email",
    "clean_phone",
    "clean_city",
    "clean_state",
)
ORDER_SOURCE_COLUMNS = (*CUSTOMER_SOURCE_COLUMNS, "clean_order_date", "clean_status")
PRODUCT_VARIANT_COLUMNS = ("raw_product_name", "clean_category", "clean_unit_price")
DIMENSION_SOURCE_COLUMNS = (
    *CUSTOMER_SOURCE_COLUMNS,
    "product_key",
    *PRODUCT_VARIANT_COLUMNS,
)
ITEM_SOURCE_COLUMNS = (
    "row_seq",
    "order_id",
    "product_key",
    *PRODUCT_VARIANT_COLUMNS,
    "clean_quantity",
)


def to_customer_records(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each staged row's customer attributes, ``row_seq`` and ``extra_columns``."""
    return staged.select(
        "row_seq",
        *extra_columns,
        sentence_case(col("raw_name")).alias("full_name"),
        col("clean_email").alias("email"),
        col("clean_phone").alias("phone"),
        col("clean_city").alias("city"),
        col("clean_state").alias("state"),
        "identity_key",
    )


def latest_orders(staged: DataFrame) -> DataFrame:
    """Return the staged row with the highest order id per identity key, regardless of date."""
    return survivors.keep_latest(staged, ["identity_key"], ["order_id"])


def customer_records(staged: DataFrame) -> DataFrame:
    """Return one record per identity key from its latest order, without a surrogate id."""
    return to_customer_records(latest_orders(staged))


def build_customers(staged: DataFrame, stored: bool = False) -> DataFrame:
    """Build the customers table, assigning ids in the arrival order of the source rows.

    Set ``stored`` for materialized input. The latest rows are then selected by bitmap index where
    possible, which avoids shuffling names and addresses.
    """
    use_bitmap = stored and can_use_bitmap_index(staged, "row_seq")
    if use_bitmap:
        records = to_customer_records(
            filter_by_positions(staged, latest_orders(staged), "row_seq")
        )
    else:
        records = customer_records(staged)
    return number_rows(records, "customer_id", ["row_seq"], stored=use_bitmap).drop(
        "row_seq"
    )


def _compress_product_keys(df: DataFrame, name_column: str) -> DataFrame:
    """Null out product keys that equal the lowercased name, halving the text to shuffle.

    Other keys are wrapped in an array to distinguish a null key from an omitted one.
    """
    is_derivable = col("product_key").eqNullSafe(lower(name_column))
    return df.withColumn("product_key", when(~is_derivable, array("product_key")))


def _decompress_product_keys(df: DataFrame, name_column: str) -> DataFrame:
    """Restore the product keys compressed by ``_compress_product_keys``."""
    key = col("product_key")
    return df.withColumn(
        "product_key", when(key.isNull(), lower(name_column)).otherwise(key[0])
    )


def count_product_variants(staged: DataFrame) -> DataFrame:
    """Count each combination of name, category and price per product key."""
    compressed = _compress_product_keys(staged, "raw_product_name")
    variants = survivors.count_variants(
        compressed, ["product_key"], PRODUCT_VARIANT_COLUMNS
    )
    return _decompress_product_keys(variants, "raw_product_name")


def most_frequent_product_variants(variants: DataFrame) -> DataFrame:
    """Return the most frequent variant for each product key."""
    return survivors.keep_most_frequent(
        variants, ["product_key"], PRODUCT_VARIANT_COLUMNS
    )


def to_product_records(variants: DataFrame) -> DataFrame:
    """Return one record per product key from its most frequent variant, without a surrogate id."""
    return most_frequent_product_variants(variants).select(
        col("raw_product_name").alias("product_name"),
        col("clean_category").alias("category"),
        col("clean_unit_price").alias("unit_price"),
        "product_key",
    )


def product_records(staged: DataFrame) -> DataFrame:
    """Return one record per product key in the staged rows, without a surrogate id."""
    return to_product_records(count_product_variants(staged))


def build_products(staged: DataFrame) -> DataFrame:
    """Build the products table, assigning ids in product key order."""
    return number_rows(product_records(staged), "product_id", ["product_key"])


def order_headers(staged: DataFrame) -> DataFrame:
    """Select each staged row's order attributes, referencing the customer by identity key."""
    return staged.select(
        "order_id",
        "identity_key",
        fill_sentinel(col("clean_order_date")).alias("order_date"),
        col("clean_status").alias("status"),
    )


def _lookup_surrogate_ids(
    df: DataFrame, id_lookup: DataFrame, join_key: str, complete: bool
) -> DataFrame:
    """Replace each row's natural key with its surrogate id.

    Set ``complete`` if ``id_lookup`` contains every key in ``df``. A lookup too large to broadcast
    is then joined on the key's hash to reduce shuffle size, unless its keys have a hash collision.
    """
    if complete and not is_broadcastable(id_lookup):
        key_hash = when(col(join_key).isNotNull(), xxhash64(join_key))
        if id_lookup.groupBy(key_hash).count().filter(col("count") > 1).isEmpty():
            df, id_lookup = (
                side.withColumn("_hash", key_hash).drop(join_key)
                for side in (df, id_lookup)
            )
            join_key = "_hash"
    return skew_join(df, id_lookup, join_key).drop(join_key)


def build_orders(
    staged: DataFrame, customers: DataFrame, stored: bool = False
) -> DataFrame:
    """Build the orders table. ``customers`` must have one row per identity key.

    Set ``stored`` if ``staged`` is materialized and ``customers`` was built from it. This allows
    joining on hashed keys.
    """
    id_lookup = customers.select("identity_key", "customer_id")
    return _lookup_surrogate_ids(
        order_headers(staged), id_lookup, "identity_key", stored
    ).select(schema.ORDERS.names)


def order_lines(staged: DataFrame) -> DataFrame:
    """Select each staged row's line item, with its product key and the price paid."""
    return staged.select(
        "row_seq",
        "order_id",
        "product_key",
        col("clean_quantity").alias("quantity"),
        col("clean_unit_price").alias("unit_price"),
    )


def link_products(
    lines: DataFrame, products: DataFrame, complete: bool = False
) -> DataFrame:
    """Replace each line's product key with its id. ``products`` must have one row per product key.

    Set ``complete`` if ``products`` covers every line and is safe to scan twice.
    """
    return _lookup_surrogate_ids(
        lines, products.select("product_key", "product_id"), "product_key", complete
    )


def build_order_items(
    staged: DataFrame, products: DataFrame, stored: bool = False
) -> DataFrame:
    """Build the order items table, assigning ids in arrival order.

    Set ``stored`` if ``staged`` is materialized and ``products`` was built from it. The join then
    drops no rows, so ids are assigned before it, within the existing partitions.
    """
    lines = order_lines(staged)
    if stored:
        lines = number_rows(lines, "order_item_id", ["row_seq"], stored=True).drop(
            "row_seq"
        )
        items = link_products(lines, products, complete=True)
    else:
        items = number_rows(
            link_products(lines, products), "order_item_id", ["row_seq"]
        )
    return items.select(schema.ORDER_ITEMS.names)


def split(
    staged: DataFrame,
    lines: DataFrame,
    checkpoint: Callable[[str, Callable[[], DataFrame]], DataFrame],
) -> dict[str, DataFrame]:
    """Build all four tables from materialized rows. Products and items come from ``lines``.

    ``checkpoint`` takes a table name and a builder function, and returns the persisted table.
    Orders and items look up their foreign keys in the persisted customers and products.
    """

    def build_customers_and_orders() -> tuple[DataFrame, DataFrame]:
        customers = checkpoint(
            "customers", lambda: build_customers(staged, stored=True)
        )
        return customers, checkpoint(
            "orders", lambda: build_orders(staged, customers, stored=True)
        )

    def build_products_and_items() -> tuple[DataFrame, DataFrame]:
        products = checkpoint("products", lambda: build_products(lines))
        items = checkpoint(
            "order_items", lambda: build_order_items(lines, products, stored=True)
        )
        return products, items

    (customers, orders), (products, items) = run_concurrently(
        staged.sparkSession, build_customers_and_orders, build_products_and_items
    )
    return {
        "customers": customers,
        "products": products,
        "orders": orders,
        "order_items": items,
    }


def min_id_per_key(dimension: DataFrame, natural_key: str) -> DataFrame:
    """Return the lowest id per natural key, so duplicate keys cannot cause join fan-out."""
    id_column = dimension.columns[0]
    return dimension.groupBy(natural_key).agg(F.min(id_column).alias(id_column))


def denormalize(tables: Tables) -> DataFrame:
    """Inner join each item to its order, customer and product. Primary keys must be unique.

    Items and orders are joined first, while both are narrow, and string columns are added as late
    as possible. Customer attributes are thus shuffled at most once, rather than again per order.
    """
    items = tables["order_items"]
    orders = tables["orders"]
    customers = tables["customers"]
    products = tables["products"].withColumnRenamed("unit_price", "list_price")
    lines = skew_join(items, orders, "order_id")
    # A customer with few orders can still be a hot key if one of those orders has many items.
    customer_probe = (
        lines
        if not is_broadcastable(customers) and detect_hot_keys(items, ["order_id"])
        else orders
    )
    if is_broadcastable(products):
        lines = skew_join(lines, customers, "customer_id", probe=customer_probe)
        lines = skew_join(lines, products, "product_id")
    else:
        lines = skew_join(
            lines,
            _compress_product_keys(products, "product_name"),
            "product_id",
            probe=items,
        )
        lines = skew_join(lines, customers, "customer_id", probe=customer_probe)
        lines = _decompress_product_keys(lines, "product_name")
    return lines.select(
        "order_id",
        "order_date",
        "status",
        *schema.CUSTOMERS.names,
        *products.columns,
        "order_item_id",
        "quantity",
        "unit_price",
    )


def subset_tables_by_items(items: DataFrame, tables: Tables) -> dict[str, DataFrame]:
    """Filter the four tables to the materialized ``items`` and the rows they reference."""
    orders = materialize(
        semi_join_keys(tables["orders"], items, ["order_id"]), "orders"
    )
    return {
        "customers": materialize(
            semi_join_keys(tables["customers"], orders, ["customer_id"])
        ),
        "products": materialize(
            semi_join_keys(tables["products"], items, ["product_id"])
        ),
        "orders": orders,
        "order_items": items,
    }


def drop_replayed_orders(tables: Tables) -> dict[str, DataFrame]:
    """Return the tables without the duplicate orders written by a replayed load.

    The duplicates are identical in every column. Deduplicating by order id lets a later join on
    that id avoid another shuffle.
    """
    return {**tables, "orders": tables["orders"].dropDuplicates(["order_id"])}
