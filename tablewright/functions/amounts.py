"""Numeric parsing and exact monetary arithmetic. Malformed text never raises an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, trim, when

from tablewright.schema import AMOUNT, ID_LIMIT, INTEGER, PRICE, TEXT

# Accepted formats for quantities and prices.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _extract_prefix(text: Column, pattern: str) -> Column:
    return regexp_extract(text, rf"\A\s*+({pattern})", 1)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire trimmed text matches the numeric ``pattern``."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def clean_id(text: Column) -> Column:
    """Parse an optionally padded id of 1 to 18 digits; return null for anything else."""
    value = text.try_cast(INTEGER)
    # Fast path: most ids round-trip through a cast, which is cheaper to check than a regex.
    is_canonical = (value.cast(TEXT) == text) & value.between(0, ID_LIMIT - 1)
    return when(is_canonical | is_full_match(text, "[0-9]{1,18}"), value)


def clean_price(text: Column) -> Column:
    """Parse the longest numeric prefix, rounded to cents; 0 if there is none, null on overflow.

    Parsing is lenient and does not support thousands separators or currency symbols:
    ``'12abc'`` is 12.00, ``'1,299.00'`` is 1.00, ``'$5'`` is 0.00.
    """
    prefix = _extract_prefix(text, DECIMAL_PATTERN)
    # Exponents like 1e-999999999 hang or crash decimal arithmetic, so anything but a plain
    # number is range-checked as a double first.
    magnitude = F.abs(coalesce(prefix.try_cast("double"), lit(0.0)))
    return (
        when(text.isNull() | text.rlike(r"\A[0-9]++\.?[0-9]*+\z"), text.try_cast(PRICE))
        .when(magnitude < 0.001, lit(0).cast(PRICE))
        .when(magnitude < 1e17, prefix.try_cast(PRICE))
    )


def clean_quantity(text: Column, default: int = 1) -> Column:
    """Parse the integer prefix; ``default`` if blank, 0 if there is no prefix, null on overflow."""
    prefix = _extract_prefix(text, INTEGER_PATTERN)
    return (
        when(text.rlike(r"\A[0-9]++\z"), text.try_cast(INTEGER))
        .when(trim(text) == "", default)
        .when(prefix == "", 0)
        .otherwise(prefix.try_cast(INTEGER))
    )


def line_amount(
    quantity_col: str = "quantity", price_col: str = "unit_price"
) -> Column:
    """Multiply quantity by price exactly; return null if either is null."""
    return (col(quantity_col) * col(price_col)).cast(AMOUNT)


def sum_amounts(amount: Column | str) -> Column:
    """Sum monetary amounts exactly; return 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast(AMOUNT)


def total_count(count: Column | str) -> Column:
    """Sum partial counts; return 0 for empty or all-null input."""
    return coalesce(F.sum(count), lit(0))
