"""Strict CSV quoting for single lines of text.

Spark's CSV reader silently repairs broken quoting, and with CRLF line endings its writer alters
line breaks inside values. These expressions do neither: a line is a valid record or is malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# A field is either fully double-quoted, with inner quotes escaped by doubling, or has no quotes.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _quote(value: Column) -> Column:
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(value, lit("")))


def is_valid_record(line: Column, num_fields: int) -> Column:
    """Check that the line has exactly ``num_fields`` correctly quoted, comma-separated fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z")


def split_record(line: Column) -> Column:
    """Split a record into unquoted fields, preserving padding. Empty fields are empty strings."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def join_record(values: Sequence[Column]) -> Column:
    """Serialize values as one CSV record, quoting as needed. Nulls become empty fields."""
    return concat_ws(",", *[_quote(value.cast("string")) for value in values])
