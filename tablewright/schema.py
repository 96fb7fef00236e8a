"""Schemas for the flat export, its cleaned form and the four normalized tables."""

from __future__ import annotations

import datetime

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(18, 2)
AMOUNT = DecimalType(38, 2)

# Valid order statuses, and the default for unrecognized values.
STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
DEFAULT_STATUS = "Pending"

# An order id has at most eighteen digits.
ID_LIMIT = 10**18

# Placeholder for unparseable dates in the orders table.
SENTINEL_DATE = datetime.date(1900, 1, 1)

# Maps each export field, in file order, to the cleaned column used for matching.
CLEANED_COLUMN = {
    "order_id": "order_id",
    "customer_name": "raw_name",
    "email": "clean_email",
    "phone": "clean_phone",
    "city": "clean_city",
    "state": "clean_state",
    "product_name": "product_key",
    "category": "clean_category",
    "unit_price": "clean_unit_price",
    "quantity": "clean_quantity",
    "order_date": "clean_order_date",
    "status": "clean_status",
}
EXPORT_FIELDS = tuple(CLEANED_COLUMN)


def table(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields``, followed by nullable columns of the given types."""
    return StructType(
        [*fields, *[StructField(name, dtype) for name, dtype in columns.items()]]
    )


_EXPORT_COLUMNS = dict.fromkeys(EXPORT_FIELDS, TEXT)

EXPORT = table(**_EXPORT_COLUMNS)
RAW_ORDERS = table(row_seq=INTEGER, **_EXPORT_COLUMNS)
ORDER_FEED = table(
    row_seq=INTEGER, received_at=TIMESTAMP, sent_at=TIMESTAMP, **_EXPORT_COLUMNS
)
QUARANTINE = table(row_seq=INTEGER, reasons=TEXT, **_EXPORT_COLUMNS)
EXPORT_LINES = table(file_name=TEXT, line_no=INTEGER, line_text=TEXT)

CLEANED = table(
    row_seq=INTEGER,
    order_id=INTEGER,
    raw_name=TEXT,
    clean_email=TEXT,
    clean_phone=TEXT,
    clean_city=TEXT,
    clean_state=TEXT,
    raw_product_name=TEXT,
    product_key=TEXT,
    clean_category=TEXT,
    clean_unit_price=PRICE,
    clean_quantity=INTEGER,
    clean_order_date=DATE,
    clean_status=TEXT,
)

CUSTOMERS = table(
    customer_id=INTEGER,
    full_name=TEXT,
    email=TEXT,
    phone=TEXT,
    city=TEXT,
    state=TEXT,
    identity_key=TEXT,
)
PRODUCTS = table(
    product_id=INTEGER,
    product_name=TEXT,
    category=TEXT,
    unit_price=PRICE,
    product_key=TEXT,
)
ORDERS = table(order_id=INTEGER, customer_id=INTEGER, order_date=DATE, status=TEXT)
ORDER_ITEMS = table(
    order_item_id=INTEGER,
    order_id=INTEGER,
    product_id=INTEGER,
    quantity=INTEGER,
    unit_price=PRICE,
)

# The normalized tables, parents before children. The first column of each is its primary key.
TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

CONTACT_FIXES = table(
    fix_id=INTEGER,
    customer_id=INTEGER,
    field_name=TEXT,
    new_value=TEXT,
    fixed_at=TIMESTAMP,
)
PRICE_CHANGES = table(
    change_id=INTEGER, product_id=INTEGER, new_price=PRICE, effective_date=DATE
)
REVIEWED_PAIRS = table(
    pair_id=INTEGER,
    left_seq=INTEGER,
    right_seq=INTEGER,
    same_customer=IntegerType(),
    same_sale=IntegerType(),
)
