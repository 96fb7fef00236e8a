"""Standardization of customer identity fields."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lower,
    octet_length,
    regexp_replace,
    substring,
    trim,
    when,
)

# Case-insensitive placeholders that exports use for a missing email.
EMAIL_PLACEHOLDERS = ("", "n/a")


def clean_email(
    text: Column, null_tokens: Sequence[str] = EMAIL_PLACEHOLDERS
) -> Column:
    """Trim and lowercase an email; ``null_tokens`` become null. The syntax is not validated."""
    email = lower(trim(text))
    return when(reduce(operator.and_, [email != token for token in null_tokens]), email)


def clean_phone(text: Column) -> Column:
    """Normalize a phone number to ten ASCII digits, dropping a leading country code 1.

    Returns null for any other number of digits.
    """
    digits = regexp_replace(text, "[^0-9]+", "")
    digit_count = octet_length(digits)
    is_valid = (digit_count == 10) | ((digit_count == 11) & digits.startswith("1"))
    return when(is_valid, substring(digits, -10, 10))


def nullify_placeholder_phone(phone: Column) -> Column:
    """Replace a cleaned phone number with null if it consists of one repeated digit."""
    return when(~phone.isin([digit * 10 for digit in "0123456789"]), phone)


def identity_key(email: Column, phone: Column, name: Column) -> Column:
    """Return a cleaned row's first non-null identifier: email, phone, then lowercased name."""
    return coalesce(email, phone, lower(name))
