"""Free-text standardization. Unless noted, trimming removes only U+0020 and nulls propagate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring,
    trim,
    try_element_at,
    unhex,
    upper,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def trim_text(text: Column) -> Column:
    """Strip leading and trailing spaces, preserving case."""
    return trim(text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace, including tabs and line endings."""
    return btrim(text, lit(ASCII_WHITESPACE))


def clean_code(text: Column) -> Column:
    """Trim and uppercase a code such as a state abbreviation."""
    return upper(trim(text))


def squeeze_spaces(text: Column) -> Column:
    """Trim, then collapse double spaces in a single pass, so three or four spaces become two."""
    return replace(trim(text), lit("  "), lit(" "))


def match_key(text: Column) -> Column:
    """Build a key for matching names by applying ``squeeze_spaces`` and lowercasing."""
    return lower(squeeze_spaces(text))


def sentence_case(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, including later words."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def clean_category(text: Column) -> Column:
    """Trim and sentence-case a category: ``' ART SUPPLIES'`` becomes ``'Art supplies'``."""
    return sentence_case(trim(text))


def map_vocabulary(
    text: Column, vocabulary: Sequence[str], default: str | None = None
) -> Column:
    """Map trimmed text to its canonical term in ``vocabulary``, ignoring case.

    Null and unmatched values map to ``default``.
    """
    lookup = create_map(
        *[lit(item) for term in vocabulary for item in (term.lower(), term)]
    )
    return coalesce(try_element_at(lookup, lower(trim(text))), lit(default))


def nullify_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def row_hash(columns: Sequence[Column]) -> Column:
    """Return the 32-byte SHA-256 digest of string columns, distinguishing null from empty."""
    lengths = [coalesce(octet_length(column), lit(-1)) for column in columns]
    return unhex(sha2(concat_ws(",", *lengths, *columns), 256))


def shape(text: Column) -> Column:
    """Return a format mask: ``9`` for each ASCII digit, ``a`` for each run of ASCII letters."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "a"), "[0-8]", "9")


def character_ngrams(text: Column, size: int) -> Column:
    """Extract the distinct n-grams of ``size`` code points in a single pass over the text."""
    ngram_pattern = rf"(?s)(?=(.{{{size}}}))."
    return array_distinct(regexp_extract_all(text, lit(ngram_pattern), 1))
