"""Parsing of dates in mixed formats."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    lit,
    make_date,
    regexp_replace,
    substring,
    when,
    year,
)

from tablewright.schema import DATE, SENTINEL_DATE, TIMESTAMP

# Accepted formats, as name -> (field order, regex). Slash-separated dates are month-first;
# hyphen-separated dates that end in the year are day-first.
DATE_FORMATS = {
    "ymd": ("ymd", r"(\d{4})-(\d\d?)-(\d\d?)"),
    "mdy": ("mdy", r"(\d\d?)/(\d\d?)/(\d{4})"),
    "dmy": ("dmy", r"(\d\d?)-(\d\d?)-(\d{4})"),
    "mdy_short": ("mdy", r"(\d\d?)/(\d\d?)/(\d\d)"),
}

# Two-digit years at or above the pivot map to 19xx, lower ones to 20xx.
CENTURY_PIVOT = "69"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A\s*+(?:{pattern})\s*+\z"


def _normalize_to_ymd(text: Column) -> Column:
    """Reorder the date fields as year-month-day, or return ``--`` if no format matches.

    A single regex tries all formats; the capture groups of non-matching formats are empty.
    """
    combined_pattern = "|".join(pattern for _, pattern in DATE_FORMATS.values())
    groups = list(
        enumerate("".join(fields for fields, _ in DATE_FORMATS.values()), start=1)
    )
    parts = [
        "".join(f"${n}" for n, field in groups if field == target) for target in "ymd"
    ]
    return regexp_replace(
        text, rf"{_anchor_pattern(combined_pattern)}|\A(?s:.*)", "-".join(parts)
    )


def detect_date_format(text: Column) -> Column:
    """Return the name of the matching format, without checking that the date is valid."""
    matches = {
        name: text.rlike(_anchor_pattern(pattern))
        for name, (_, pattern) in DATE_FORMATS.items()
    }
    return coalesce(*[when(is_match, name) for name, is_match in matches.items()])


def clean_date(text: Column) -> Column:
    """Parse a date in one of ``DATE_FORMATS``, ignoring surrounding whitespace.

    Returns null for unrecognized formats, year 0000 and invalid calendar dates. Day and month are
    never swapped to make a date valid.
    """
    ymd = _normalize_to_ymd(text)
    century = (
        when(substring(ymd, 3, 1) != "-", "")
        .when(ymd >= CENTURY_PIVOT, "19")
        .otherwise("20")
    )
    has_year = ~ymd.startswith("-") & ~ymd.startswith("0000")
    return when(has_year, concat(century, ymd).try_cast(DATE))


def fill_sentinel(date: Column, sentinel: datetime.date = SENTINEL_DATE) -> Column:
    """Replace a null date with the sentinel, so that its order can be retained."""
    return coalesce(date, lit(sentinel))


def nullify_sentinel(date: Column, sentinel: datetime.date = SENTINEL_DATE) -> Column:
    """Replace the sentinel date with null."""
    return when(date != lit(sentinel), date)


def swap_day_and_month(date: Column) -> Column:
    """Swap day and month; return null if the result would be invalid or unchanged."""
    day, month = dayofmonth(date), F.month(date)
    return when((day <= 12) & (day != month), make_date(year(date), day, month))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds, ignoring the session time zone."""
    elapsed = timestamp - lit("1970-01-01").cast(TIMESTAMP)
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("long")
