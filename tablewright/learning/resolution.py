"""Entity resolution over a full export, using match rules learned from labelled pairs.

A rule matches rows that are equal on all of its keys, such as phone and given name. Because rules
are equality conditions, they are applied with a group-by, which finds every match in the export
without generating all pairs or capping block sizes. Each contact in a block is compared with the
block's most complete contact, and is not linked to it if their other fields conflict.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    max_by,
    posexplode,
    struct,
    when,
)

from tablewright.learning.comparisons import (
    CONTACT_KEYS,
    within_edit_distance,
    field_differs,
    field_equals,
    assign_split,
    join_pair_rows,
    with_contact_keys,
)
from tablewright.operators.components import with_clusters
from tablewright.operators.skew import skew_join
from tablewright.plans import staging
from tablewright.sources.scratch import materialize

Rule = tuple[str, ...]

# The cleaned columns that identify the customer on an order.
CONTACT_FIELDS = ("raw_name", "clean_email", "clean_phone", "clean_city", "clean_state")

# Labelled pairs are biased towards similar records, so they cannot show that unrelated people share
# a city or first name. Every rule must therefore include one of these highly selective key sets.
BLOCKING_KEYS = (
    ("email",),
    ("phone",),
    ("mailbox_number", "family_name"),
    ("name", "city", "state"),
)

# Used when no rule can be learned from the labels.
FALLBACK_RULE = ("email",)


def _candidate_rules(keys: Sequence[str], max_keys: int) -> list[Rule]:
    """List candidate rules longest first, so that ties go to the stricter rule."""
    return [
        rule
        for size in range(max_keys, 0, -1)
        for rule in combinations(keys, size)
        if any(set(blocking_key) <= set(rule) for blocking_key in BLOCKING_KEYS)
    ]


def learn_rules(
    raw: DataFrame, pairs: DataFrame, min_precision: float = 0.9, max_keys: int = 3
) -> list[Rule]:
    """Greedily select rules, each covering the most matches that earlier rules missed.

    A rule must reach ``min_precision`` on the ``train`` pairs it newly covers, with a pseudocount
    of 0.5 false positives to reject rules with low support. Only one count per agreement pattern
    is collected to the driver.
    """
    label = col("same_customer")
    train_pairs = pairs.filter(
        assign_split(label.isin(0, 1), col("pair_id")) == "train"
    )
    matching_keys = array_compact(
        array(*[when(field_equals(key), key) for key in CONTACT_KEYS])
    )
    uncovered = (
        join_pair_rows(train_pairs, raw)
        .groupBy(matching_keys.alias("keys"))
        .agg(count_if(label == 1).alias("matches"), count("*").alias("pairs"))
        .collect()
    )

    def compute_gain(rule: Rule) -> float:
        covered = [
            pattern for pattern in uncovered if set(rule) <= set(pattern["keys"])
        ]
        match_count = sum(p.matches for p in covered)
        pair_count = sum(p.pairs for p in covered)
        false_positive_cost = min_precision / (1 - min_precision)
        return match_count - false_positive_cost * (pair_count - match_count + 0.5)

    candidates = _candidate_rules(CONTACT_KEYS, max_keys)
    rules = []
    while compute_gain(best := max(candidates, key=compute_gain)) > 0:
        rules.append(best)
        uncovered = [
            pattern for pattern in uncovered if not set(best) <= set(pattern["keys"])
        ]
    return rules or [FALLBACK_RULE]


def _signature(rule: Rule) -> Column:
    """Concatenate the rule's keys, or return null if any is null. Keys never contain newlines."""
    return concat(*[concat(col(key), lit("\n")) for key in rule])


def _has_conflicting_fields() -> Column:
    """Check whether two contacts matched by a rule conflict on their other fields.

    This catches people with the same name but different emails and phones, and people who only
    share a placeholder value.
    """
    email_differs = ~within_edit_distance("email") & ~coalesce(
        field_equals("mailbox_number"), lit(False)
    )
    name_differs = ~(
        within_edit_distance("given_name", 1)
        | within_edit_distance("family_name", 1)
        | within_edit_distance("name")
    )
    phone_or_city_differs = coalesce(
        field_differs("phone"), ~within_edit_distance("city", 1), lit(True)
    )
    return coalesce(
        (email_differs & field_differs("phone"))
        | (name_differs & phone_or_city_differs),
        lit(False),
    )


def _candidate_edges(contact_signatures: DataFrame) -> DataFrame:
    """Return ``(src, dst, disputed)`` edges to the most complete contact for each signature."""
    exploded = contact_signatures.select(
        "*", posexplode("signatures").alias("rule", "signature")
    ).dropna(subset="signature")
    not_null_flags = [
        col("keys")[key].isNotNull().alias(key) for key in ("email", "phone", "name")
    ]
    rank_key = struct(*not_null_flags, "rows", bitwise_not("node"))
    representatives = (
        exploded.groupBy("signature", "rule")
        .agg(
            max_by(struct("node", "keys"), rank_key).alias("hub"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    return (
        skew_join(
            exploded.select("node", "keys", "signature", "rule"),
            representatives,
            ["signature", "rule"],
        )
        .select("node", "keys", "hub.*")
        .toDF("src", "left", "dst", "right")
        .filter(col("src") != col("dst"))
        .select("src", "dst", _has_conflicting_fields().alias("disputed"))
        .distinct()
    )


def resolve_people(raw: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Assign each raw row to a person by applying the match rules transitively.

    ``person_id`` is the person's minimum ``row_seq`` and ``person_rows`` is their row count.
    ``identity_key`` is the fixed-rule key, included for comparison. A row that no rule applies to
    forms a singleton cluster. ``disputed`` flags both sides of a rejected match for manual review.
    """
    cleaned = staging.with_identity_key(staging.standardize(raw))
    contact = struct(*[lower(name).alias(name) for name in CONTACT_FIELDS]).alias(
        "contact"
    )
    rows = materialize(cleaned.select("row_seq", "identity_key", contact), "contacts")

    # Deduplicate contacts so that rules are evaluated once per contact rather than once per row.
    contacts = rows.groupBy("contact").agg(
        F.min("row_seq").alias("node"), count("*").alias("rows")
    )
    keyed_contacts = with_contact_keys(contacts.select("*", "contact.*"))
    signatures = array(*map(_signature, rules)).alias("signatures")
    keys = struct(*CONTACT_KEYS).alias("keys")
    contact_signatures = materialize(
        keyed_contacts.select(*contacts.columns, keys, signatures), "signatures"
    )

    edges = materialize(_candidate_edges(contact_signatures), "claims")
    disputed_nodes = edges.filter("disputed").select(
        explode(array("src", "dst")).alias("node"), "disputed"
    )
    matchable = contact_signatures.filter(array_max("signatures").isNotNull()).select(
        contacts.columns
    )
    people = with_clusters(
        matchable.join(disputed_nodes.distinct(), "node", "left"),
        "node",
        edges.filter(~col("disputed")).drop("disputed"),
        person_id=F.min("node"),
        person_rows=F.sum("rows"),
    )
    return skew_join(rows, people, "contact", "left").select(
        "row_seq",
        coalesce("person_id", "row_seq").alias("person_id"),
        coalesce("person_rows", lit(1)).alias("person_rows"),
        "identity_key",
        col("disputed").isNotNull().alias("disputed"),
    )
