"""The reverse of cleaning: respelling clean values the way dirty exports do.

A *selector* is an integer column whose remainder picks the variant. Chance comes from hashing a
row's key with a seed, never from ``rand``, so a retried task produces the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    elt,
    format_string,
    lit,
    lower,
    pmod,
    regexp_replace,
    replace,
    substring,
    translate,
    upper,
    when,
    xxhash64,
)

from tablewright.functions.text import sentence_case

TextTransform = Callable[[Column], Column]

# The layouts of a ten-digit phone, as formats of its groups of 3, 3 and 4 digits.
PHONE_FORMATS = ("(%s) %s-%s", "%s-%s-%s", "%s.%s.%s", "%s%s%s", "+1%s%s%s", "")

# The layouts of a date.
DATE_OUTPUT_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "dd-MM-yyyy", "M/d/yy")

_PROBABILITY_BUCKETS = 1_000_000


def unchanged(text: Column) -> Column:
    """The text as it is."""
    return text


def pad_with(before: str = "", after: str = "") -> TextTransform:
    """A respelling that puts the given padding around the text."""
    return lambda text: concat(lit(before), text, lit(after))


def double_first_space(text: Column) -> Column:
    """The text with its first space, if any, doubled."""
    return regexp_replace(text, r"\A([^ ]*+) ", "$1  ")


# The spellings in which each text field turns up.
TEXT_TRANSFORMS: dict[str, Sequence[TextTransform]] = {
    "customer_name": (unchanged, upper, pad_with(" ", " "), lower),
    "email": (unchanged, upper, sentence_case),
    "city": (unchanged, lower, pad_with(after=" ")),
    "state": (unchanged, lower, unchanged),
    "product_name": (unchanged, lower, double_first_space),
    "category": (unchanged, lower, unchanged),
    "status": (unchanged, lower, upper),
}
EMAIL_PADDINGS = (unchanged, pad_with(before=" "), pad_with(after=" "))


def seeded_hash(seed: int, purpose: str, *key: Column | str) -> Column:
    """A repeatable pseudo-random 64-bit number per key, independent across seeds and purposes."""
    return xxhash64(lit(f"{seed}:{purpose}"), *key)


def is_sampled(share: float, number: Column) -> Column:
    """True for about ``share`` of the numbers that ``draw`` gives."""
    return pmod(number, lit(_PROBABILITY_BUCKETS)) < round(share * _PROBABILITY_BUCKETS)


def pick(selector: Column, variants: Sequence[Column]) -> Column:
    """The text variant at the selector's non-negative remainder."""
    return elt((pmod(selector, lit(len(variants))) + 1).cast("int"), *variants)


def vary_text(
    text: Column, selector: Column, spellings: Sequence[TextTransform]
) -> Column:
    """The text in the selected one of ``spellings``."""
    return pick(selector, [respell(text) for respell in spellings])


def vary_phone(phone: Column, selector: Column) -> Column:
    """A ten-digit phone in the selected layout. Others stay as they are; null becomes empty."""
    groups = [
        substring(phone, start, length) for start, length in ((1, 3), (4, 3), (7, 4))
    ]
    laid_out = pick(
        selector, [format_string(layout, *groups) for layout in PHONE_FORMATS]
    )
    return when(phone.rlike(r"\A[0-9]{10}\z"), laid_out).otherwise(
        coalesce(phone, lit(""))
    )


def strip_phone(phone: Column) -> Column:
    """A phone without hyphens, parentheses and spaces, and then without ``+1``. Dots stay."""
    return replace(translate(phone, "-() ", ""), lit("+1"), lit(""))


def vary_date(date: Column, selector: Column) -> Column:
    """A date in the selected layout; null becomes empty."""
    laid_out = pick(
        selector, [date_format(date, layout) for layout in DATE_OUTPUT_FORMATS]
    )
    return coalesce(laid_out, lit(""))


def permute_position(position: Column, seed: int) -> Column:
    """Map unique 64-bit positions to other unique ones, in an order unrelated to theirs.

    For a single 8-byte value xxHash64 only multiplies by odd constants, rotates, adds and
    xor-shifts. Each step can be undone, so no two positions collide and no shuffle is needed.
    """
    return seeded_hash(seed, "arrival", position.cast("bigint"))
