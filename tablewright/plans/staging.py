"""Clean, validate and deduplicate the raw export into one row per order.

    raw -> cleaned -> loadable -> one row per sale -> one row per order id -> staged
               \\-> quarantine

Only ``row_seq`` defines arrival order, so results do not depend on file layout or partitioning.
It must be unique and can be any orderable type, such as a struct of delivery and position.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from tablewright import schema
from tablewright.functions import amounts, contacts, dates, text
from tablewright.operators import survivors
from tablewright.operators.lookup import resolve_duplicates
from tablewright.operators.running import Running, with_running_aggregates
from tablewright.sources.scratch import materialize_if_large

ARRIVAL_ORDER = ("row_seq",)

SALE_KEY_SCHEMA = schema.table(
    buyer=schema.TEXT,
    product_key=schema.TEXT,
    clean_order_date=schema.DATE,
    clean_quantity=schema.INTEGER,
)

# Fields used to rank versions of an order by completeness, highest priority first.
PREFERRED_FIELDS = ("clean_email", "clean_phone")


def clean_status(status: Column) -> Column:
    """Normalize a status to an allowed value; unknown values and nulls default to pending."""
    return text.map_vocabulary(status, schema.STATUSES, schema.DEFAULT_STATUS)


# Maps each cleaned column to its source field in the export and its cleaning function.
CLEANING_RULES = {
    "order_id": ("order_id", amounts.clean_id),
    "raw_name": ("customer_name", text.trim_text),
    "clean_email": ("email", contacts.clean_email),
    "clean_phone": ("phone", contacts.clean_phone),
    "clean_city": ("city", text.trim_text),
    "clean_state": ("state", text.clean_code),
    "raw_product_name": ("product_name", text.squeeze_spaces),
    "product_key": ("product_name", text.match_key),
    "clean_category": ("category", text.clean_category),
    "clean_unit_price": ("unit_price", amounts.clean_price),
    "clean_quantity": ("quantity", amounts.clean_quantity),
    "clean_order_date": ("order_date", dates.clean_date),
    "clean_status": ("status", clean_status),
}


@cache
def cleaned_column(name: str) -> Column:
    """Return the expression that derives the named ``CLEANING_RULES`` column from a raw row."""
    source_field, rule = CLEANING_RULES[name]
    return rule(col(source_field)).alias(name)


def standardize(
    raw: DataFrame, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Clean all twelve fields in one projection, keeping every row and any ``extra_columns``."""
    return raw.select("row_seq", *map(cleaned_column, CLEANING_RULES), *extra_columns)


def rejection_conditions() -> dict[str, Column]:
    """Return, per field, the condition under which a cleaned row violates a target constraint."""
    return {
        "order_id": col("order_id").isNull(),
        "customer_name": col("raw_name").isNull(),
        "product_name": col("raw_product_name").isNull(),
        "category": col("clean_category").isNull(),
        "unit_price": col("clean_unit_price").isNull(),
        "quantity": coalesce("clean_quantity", lit(0)) < 1,
    }


@cache
def is_unloadable() -> Column:
    """Return a predicate that is true when a cleaned row fails any validation rule."""
    return reduce(operator.or_, rejection_conditions().values())


def loadable(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned rows that pass every validation rule."""
    # Use explode to avoid predicate pushdown: a filter would be pushed below the cleaning
    # projection and parse every id and amount twice.
    emit_if_valid = explode(when(~is_unloadable(), array(lit(True))))
    return cleaned.withColumn("_sound", emit_if_valid).drop("_sound")


def reasons() -> Column:
    """Return the comma-separated names of the validation rules that a cleaned row fails."""
    return text.join_matching_names(rejection_conditions()).alias("reasons")


def standardize_keeping_rejects(raw: DataFrame) -> DataFrame:
    """Apply ``standardize``, preserving the raw fields of rejected rows in ``original``.

    Once materialized, the result feeds both ``loadable`` and ``extract_quarantine`` without
    rescanning the export. The raw fields use one array, because a struct would be stored as twelve
    mostly null columns. Extra columns, such as a file name, are passed through.
    """
    extra_columns = raw.drop(*schema.RAW_ORDERS.names).columns
    cleaned = standardize(
        raw, [*extra_columns, array(*schema.EXPORT_FIELDS).alias("original")]
    )
    return cleaned.withColumn("original", when(is_unloadable(), col("original")))


def extract_quarantine(cleaned: DataFrame) -> DataFrame:
    """Extract the ``quarantine`` rows from the output of ``standardize_keeping_rejects``."""
    raw_fields = [
        col("original")[index].alias(name)
        for index, name in enumerate(schema.EXPORT_FIELDS)
    ]
    extra_columns = cleaned.drop(*schema.CLEANED.names, "original").columns
    rejected = cleaned.filter(col("original").isNotNull())
    return rejected.select("row_seq", reasons(), *raw_fields, *extra_columns)


def quarantine(raw: DataFrame) -> DataFrame:
    """Return the rejected raw rows unchanged, with the failed validation rules in ``reasons``."""
    original = struct(*raw.drop("row_seq").columns).alias("original")
    rejected = standardize(raw, [original]).filter(is_unloadable())
    return rejected.select("row_seq", reasons(), "original.*")


def business_key() -> list[Column]:
    """Return the columns that identify a sale, regardless of order id.

    Unlike the identity key, the buyer never falls back to the phone, and names are case-sensitive.
    """
    return [
        coalesce("clean_email", "raw_name").alias("buyer"),
        *map(col, SALE_KEY_SCHEMA.names[1:]),
    ]


@cache
def sale() -> Column:
    """Return the business key as a struct, so keys with null fields still match in joins."""
    return struct(*business_key()).alias("sale")


@cache
def sale_value() -> Column:
    """Return a cleaned row's line amount: quantity times unit price."""
    return amounts.line_amount("clean_quantity", "clean_unit_price")


@cache
def version_rank() -> Column:
    """Return the completeness rank used by ``second_pass``, which keeps the highest."""
    return survivors.completeness_rank(PREFERRED_FIELDS, ARRIVAL_ORDER)


def first_pass(cleaned: DataFrame) -> DataFrame:
    """Keep the earliest row per business key, dropping re-sent and re-keyed duplicates."""
    # Sorting by a hash first avoids most comparisons of the long strings in the key.
    hashed = cleaned.withColumn("_hash", xxhash64(*business_key()))
    return survivors.keep_first(hashed, ["_hash", *business_key()], ARRIVAL_ORDER).drop(
        "_hash"
    )


def second_pass(sales: DataFrame) -> DataFrame:
    """Keep the most complete row per order id, dropping duplicates whose fields differ."""
    return survivors.keep_most_complete(
        sales, ["order_id"], PREFERRED_FIELDS, ARRIVAL_ORDER
    )


def second_pass_by_line(sales: DataFrame) -> DataFrame:
    """Deduplicate multi-line orders, keeping the most complete row per order and product."""
    line_key = ["order_id", "product_key"]
    return survivors.keep_most_complete(
        sales, line_key, PREFERRED_FIELDS, ARRIVAL_ORDER
    )


def number_order_lines(lines: DataFrame) -> DataFrame:
    """Return the line items from ``second_pass_by_line``, numbered per order in ``line_no``."""
    lines = lines.select(
        "order_id", "product_key", "row_seq", "clean_quantity", "clean_unit_price"
    )
    numbered = with_running_aggregates(
        materialize_if_large(lines),
        ["order_id"],
        ["row_seq"],
        line_no=Running("sum", lit(1), "through"),
    )
    return numbered.select("order_id", "product_key", "line_no", *lines.columns[2:])


def with_identity_key(cleaned: DataFrame) -> DataFrame:
    """Add the customer identity key. It is derived per row, with no record linkage across rows."""
    key = contacts.identity_key(col("clean_email"), col("clean_phone"), col("raw_name"))
    return cleaned.withColumn("identity_key", key)


def extract_sales(
    raw: DataFrame, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Clean an export, drop invalid rows and deduplicate by business key."""
    return first_pass(loadable(standardize(raw, extra_columns)))


def stage_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate the output of ``first_pass`` by order id and add the identity key."""
    return with_identity_key(second_pass(sales))


def stage(raw: DataFrame, extra_columns: Sequence[Column | str] = ()) -> DataFrame:
    """Stage an export as one cleaned, valid row per order, with a customer identity key."""
    return stage_sales(extract_sales(raw, extra_columns))


def first_pass_materialized(cleaned: DataFrame) -> DataFrame:
    """Like ``first_pass`` for materialized rows, shuffling only those with duplicate keys."""
    return resolve_duplicates(cleaned, business_key(), first_pass, "row_seq")


def stage_materialized_sales(sales: DataFrame) -> DataFrame:
    """Like ``stage_sales`` for materialized sales, shuffling only those with duplicate keys."""
    return with_identity_key(resolve_duplicates(sales, ["order_id"], second_pass))


def extract_materialized_sales(raw: DataFrame) -> DataFrame:
    """Like ``extract_sales``, but materialize a large cleaned export to avoid a full shuffle."""
    return first_pass_materialized(
        materialize_if_large(loadable(standardize(raw)), "loadable")
    )


def second_pass_by_line_materialized(sales: DataFrame) -> DataFrame:
    """Like ``second_pass_by_line`` for materialized sales, shuffling only duplicated lines."""
    return resolve_duplicates(sales, ["order_id", "product_key"], second_pass_by_line)
