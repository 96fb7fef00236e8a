"""Field-level comparisons between pairs of export rows, for record linkage.

A comparison assigns each pair an agreement level. All conditions are symmetric, so swapping the
two rows never changes a score. Missing values get their own level, so they never drop a pair.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    least,
    length,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring,
    substring_index,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tablewright.functions.contacts import nullify_placeholder_phone
from tablewright.functions.text import nullify_empty
from tablewright.operators.lookup import semi_join_keys
from tablewright.operators.skew import skew_join
from tablewright.plans import staging
from tablewright.schema import EXPORT_FIELDS
from tablewright.sources.scratch import materialize

# Each comparison is an ordered list of conditions. A pair's level is the index of the first true
# condition, or the number of conditions if none is true.
Comparisons = Mapping[str, Sequence[Column]]

# The cleaned columns that describe a sale.
SALE_FIELDS = (
    "product_key",
    "clean_unit_price",
    "clean_quantity",
    "clean_order_date",
    "clean_status",
)

# Hold out one in every N examples for the test split.
HOLD_OUT_EVERY = 5

# Noise to strip from names before matching: generational suffixes, quoted nicknames, and accented
# Latin letters, which appear in more than one Unicode normalization form.
_NAME_NOISE = r'\b(?:jr|sr)\b|"[^"]*"|[a-z]\p{M}+|[\p{IsLatin}&&[^a-z]]'
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Fast path: most names contain no noise, and this check is much cheaper than searching for it.
_PLAIN_NAME = r"\A[a-z0-9]{3,}+(?: [a-z0-9]{3,}+){0,4}+\z"

# The fields that identify a person.
CONTACT_KEYS = (
    "name",
    "given_name",
    "family_name",
    "initial",
    "email",
    "mailbox_number",
    "phone",
    "city",
    "state",
)


def with_contact_keys(cleaned: DataFrame) -> DataFrame:
    """Add the ``CONTACT_KEYS`` columns to cleaned rows, using null for unknown values."""

    def remove_whitespace(text: Column) -> Column:
        return regexp_replace(text, r"[\s\h]+", "")

    lower_name = lower("raw_name")
    clean_name = regexp_replace(
        regexp_replace(lower_name, _NAME_NOISE, ""), _NON_WORD_PATTERN, " "
    )
    # Use a separate projection so each regex runs once per row, however many keys depend on it.
    normalized = cleaned.withColumns(
        {
            "name": when(lower_name.rlike(_PLAIN_NAME), lower_name).otherwise(
                trim(clean_name)
            ),
            "email": remove_whitespace(col("clean_email")),
            "city": remove_whitespace(lower("clean_city")),
            "state": remove_whitespace(col("clean_state")),
        }
    ).withColumn(
        "mailbox_number", regexp_extract("email", r"(?<![0-9])([0-9]{5,}+)@", 1)
    )
    name = nullify_empty(col("name"))
    return normalized.withColumns(
        {
            **{
                key: nullify_empty(col(key))
                for key in ("name", "mailbox_number", "city", "state")
            },
            "given_name": substring_index(name, " ", 1),
            "family_name": substring_index(name, " ", -1),
            "initial": substring(name, 1, 1),
            "email": when(col("email").contains("@"), col("email")),
            "phone": nullify_placeholder_phone(col("clean_phone")),
        }
    )


def join_pair_rows(pairs: DataFrame, raw: DataFrame) -> DataFrame:
    """Inner join each pair to its two rows, adding them as ``left`` and ``right`` structs."""
    row_seqs = pairs.select(explode(array("left_seq", "right_seq")).alias("row_seq"))
    raw_hashes = array(*[xxhash64(field) for field in EXPORT_FIELDS[1:]]).alias(
        "verbatim"
    )
    cleaned = staging.standardize(
        semi_join_keys(raw, row_seqs, ["row_seq"]), [raw_hashes]
    )
    # Cleaning and deriving keys in one stage would generate code too large for the JVM to compile.
    rows = with_contact_keys(materialize(cleaned, "paired"))
    row_struct = struct(*CONTACT_KEYS, "order_id", *SALE_FIELDS, "verbatim")
    joined = pairs
    for side in ("left", "right"):
        side_df = rows.select(
            col("row_seq").alias(f"{side}_seq"), row_struct.alias(side)
        )
        joined = skew_join(joined, side_df, f"{side}_seq", probe=pairs)
    return joined


def _pair_values(field: str) -> tuple[Column, Column]:
    return col("left")[field], col("right")[field]


def field_equals(field: str) -> Column:
    """Check that both values of ``field`` are non-null and equal."""
    return operator.eq(*_pair_values(field))


def field_differs(field: str) -> Column:
    """Check that both values of ``field`` are non-null and different."""
    return operator.ne(*_pair_values(field))


def within_edit_distance(field: str, max_distance: int = 2) -> Column:
    """Check that both values are non-null and within ``max_distance`` Levenshtein edits."""
    return levenshtein(*_pair_values(field), max_distance) >= 0


def contact_comparisons() -> Comparisons:
    """Return the comparisons for matching people, with the strongest agreement level first."""
    matches_by_initial = field_equals("initial") & (
        least(*map(length, _pair_values("given_name"))) == 1
    )
    return {
        "name": [
            field_equals("name"),
            within_edit_distance("name")
            | (matches_by_initial & within_edit_distance("family_name")),
            within_edit_distance("given_name", 1),
            field_differs("name"),
        ],
        "email": [
            field_equals("email"),
            within_edit_distance("email") | field_equals("mailbox_number"),
            field_differs("email"),
        ],
        "phone": [field_equals("phone"), field_differs("phone")],
        "place": [
            within_edit_distance("city", 1),
            field_differs("city"),
            field_equals("state"),
            field_differs("state"),
        ],
    }


def sale_comparisons() -> Comparisons:
    """Return the comparisons for detecting duplicate sales.

    A duplicate preserves even the case and padding of the original and gets a nearby order id.
    A repeat purchase is entered from scratch.
    """
    id_gap = F.abs(operator.sub(*_pair_values("order_id")))
    mismatch_count = size(
        F.filter(zip_with(*_pair_values("verbatim"), lambda a, b: a != b), lambda x: x)
    )
    return {
        **contact_comparisons(),
        **{field: [field_equals(field), field_differs(field)] for field in SALE_FIELDS},
        "order_id": [
            *[id_gap <= gap for gap in (0, 1, 2, 5, 20, 100)],
            id_gap.isNotNull(),
        ],
        "retyped_fields": [
            mismatch_count <= threshold for threshold in (0, 1, 2, 3, 5, 7)
        ],
    }


def comparison_levels(comparisons: Comparisons) -> list[Column]:
    """Return one integer column per comparison, holding each pair's agreement level."""

    def first_matching_level(conditions: Sequence[Column]) -> Column:
        branches = [
            when(condition, level) for level, condition in enumerate(conditions)
        ]
        return coalesce(*branches, lit(len(conditions)))

    return [
        first_matching_level(conditions).alias(name)
        for name, conditions in comparisons.items()
    ]


def match_probability(prior: float, weights: Mapping[str, Sequence[float]]) -> Column:
    """Compute the match probability from the prior log odds and per-level log-odds weights."""
    terms = [
        lit([float(w) for w in level_weights])[col(name)]
        for name, level_weights in weights.items()
    ]
    return 1 / (1 + exp(-reduce(operator.add, terms, lit(float(prior)))))


def assign_split(is_labelled: Column, example_id: Column) -> Column:
    """Assign each example to the ``train``, ``test`` or ``unlabelled`` split."""
    is_holdout = example_id % HOLD_OUT_EVERY == 0
    return (
        when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
