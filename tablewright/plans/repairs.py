"""Repair quarantined rows so they can be loaded.

A customer's name can be looked up by email or phone, and a product's category and most frequent
price by its name. Rows missing only these fields can therefore be imputed from other rows. Order
ids, products and quantities cannot be inferred and require manual correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, split, struct, when

from tablewright import schema
from tablewright.functions.text import join_matching_names
from tablewright.operators.constraints import NotNull, Unique, enforce_constraints
from tablewright.operators.lookup import semi_join_keys, anti_join_keys, split_by_keys
from tablewright.operators.skew import skew_join
from tablewright.plans import model, staging
from tablewright.sources.scratch import materialize

# Maps each repairable export field to the customer or product column it is imputed from.
REPAIR_SOURCE_COLUMNS = {
    "customer_name": "full_name",
    "category": "category",
    "unit_price": "unit_price",
}


def suggest_repairs(quarantine: DataFrame, staged: DataFrame) -> DataFrame:
    """Impute missing fields in quarantined rows from the materialized ``staged`` rows.

    Only fully repaired rows are returned, as raw rows with the imputed fields listed in
    ``repaired_fields``. Fields that passed validation are never changed.
    """
    is_repairable = forall(
        split("reasons", ","), lambda field: field.isin(*REPAIR_SOURCE_COLUMNS)
    )
    original = struct(*schema.EXPORT_FIELDS).alias("original")
    cleaned = staging.standardize(quarantine.filter(is_repairable), [original])
    incomplete = materialize(staging.with_identity_key(cleaned), "lacking")

    enriched = incomplete
    dimension_builders = {
        "identity_key": model.customer_records,
        "product_key": model.product_records,
    }
    for join_key, build_records in dimension_builders.items():
        candidates, _ = split_by_keys(staged, incomplete, [join_key])
        records = build_records(candidates).drop("row_seq")
        enriched = skew_join(enriched, records, join_key, "left", probe=incomplete)

    is_invalid = {
        field: staging.rejection_conditions()[field] for field in REPAIR_SOURCE_COLUMNS
    }
    values = {field: col("original")[field] for field in schema.EXPORT_FIELDS}
    for field, source_column in REPAIR_SOURCE_COLUMNS.items():
        imputed = col(source_column).cast(schema.TEXT)
        values[field] = when(is_invalid[field], imputed).otherwise(values[field])
    return enriched.select(
        "row_seq",
        join_matching_names(is_invalid).alias("repaired_fields"),
        *[value.alias(field) for field, value in values.items()],
    ).dropna(subset=list(REPAIR_SOURCE_COLUMNS))


def apply_corrections(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace export rows with the materialized ``corrections``, matching on ``row_seq``.

    A corrected row keeps its arrival position, so it is deduplicated as if it had arrived valid.
    Corrections with no matching ``row_seq`` belong to another export and are ignored. Multiple
    corrections for the same row raise ``ConstraintViolation``.
    """
    corrections = corrections.select(schema.RAW_ORDERS.names)
    key_constraints = [
        NotNull("corrections", "row_seq"),
        Unique("corrections", "row_seq"),
    ]
    enforce_constraints({"corrections": corrections}, key_constraints)
    matched = semi_join_keys(raw.drop(*schema.EXPORT_FIELDS), corrections, ["row_seq"])
    unchanged = anti_join_keys(raw, corrections, ["row_seq"])
    return unchanged.unionByName(corrections.join(matched, "row_seq"))
