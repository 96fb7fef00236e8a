"""Override order deduplication with reviewers' verdicts on row pairs.

The business key merges some genuine repeat purchases and misses some duplicates. A non-match
verdict restores the order that was dropped as a duplicate of the other, and a match verdict removes
the later of the two orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, when

from tablewright.operators.labelled import explode_structs, make_struct
from tablewright.operators.lookup import semi_join_keys, split_by_keys
from tablewright.operators.skew import skew_join
from tablewright.plans import staging
from tablewright.sources.scratch import materialize

KEPT = "kept"
RESTORED = "restored"
REMOVED = "removed"


def order_verdicts(loadable: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the latest ``same_sale`` per ``order_id`` and ``other_id``, in both directions."""
    reviewed_pairs = pairs.filter(col("same_sale").isin(0, 1))
    order_pairs = reviewed_pairs
    for side in ("left", "right"):
        id_lookup = loadable.select("row_seq", "order_id").toDF(
            f"{side}_seq", f"{side}_id"
        )
        order_pairs = skew_join(
            order_pairs, id_lookup, f"{side}_seq", probe=reviewed_pairs
        )
    left, right = col("left_id"), col("right_id")
    symmetric_pairs = [
        make_struct(order_id=left, other_id=right),
        make_struct(order_id=right, other_id=left),
    ]
    return (
        order_pairs.filter(left != right)
        .select("pair_id", "same_sale", explode_structs(symmetric_pairs))
        .groupBy("order_id", "other_id")
        .agg(
            max_by("same_sale", "pair_id").alias("same_sale"),
            F.max("pair_id").alias("pair_id"),
        )
    )


def _restore_false_duplicates(
    loadable: DataFrame, sales: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return the most complete row of each order that was incorrectly dropped as a duplicate.

    An order qualifies if it has no rows left in ``sales`` and one of its rows was merged into an
    order that reviewers marked as a different sale.
    """
    non_matches = verdicts.filter(col("same_sale") == 0).drop("same_sale")
    retained_ids, _ = split_by_keys(sales.select("order_id"), non_matches, ["order_id"])
    dropped_ids = skew_join(
        non_matches, retained_ids.distinct(), "order_id", "left_anti"
    )
    dropped_ids = materialize(dropped_ids.select("order_id"), "vanished")
    dropped_rows = semi_join_keys(
        split_by_keys(loadable, dropped_ids, ["order_id"])[0], dropped_ids, ["order_id"]
    )
    dropped_rows = materialize(dropped_rows.select("*", staging.sale()), "lost")
    retained_sales = sales.select(staging.sale(), col("order_id").alias("other_id"))
    merged_pairs = skew_join(
        dropped_rows, split_by_keys(retained_sales, dropped_rows, ["sale"])[0], "sale"
    )
    false_duplicates = materialize(
        skew_join(merged_pairs, non_matches, ["order_id", "other_id"]), "wronged"
    )
    latest_pair_ids = false_duplicates.groupBy("order_id").agg(
        F.max("pair_id").alias("pair_id")
    )
    return staging.stage_sales(false_duplicates.select(loadable.columns)).join(
        latest_pair_ids, "order_id"
    )


def apply_order_verdicts(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return staged and restored rows, each with its ``action`` and the verdict's ``pair_id``."""
    loadable = materialize(staging.loadable(staging.standardize(raw)), "loadable")
    sales = materialize(staging.first_pass_materialized(loadable), "sales")
    verdicts = materialize(order_verdicts(loadable, pairs), "verdicts")
    restored = materialize(
        _restore_false_duplicates(loadable, sales, verdicts), "restored"
    )
    candidates = staging.stage_materialized_sales(sales).unionByName(
        restored, allowMissingColumns=True
    )

    matches = duplicate_pairs = verdicts.filter(col("same_sale") == 1)
    for id_column, seq_column in (("order_id", "row_seq"), ("other_id", "other_seq")):
        seq_lookup = candidates.select("order_id", "row_seq").toDF(
            id_column, seq_column
        )
        duplicate_pairs = skew_join(
            duplicate_pairs, seq_lookup, id_column, probe=matches
        )
    later_duplicates = duplicate_pairs.filter(col("other_seq") < col("row_seq"))
    removals = later_duplicates.groupBy("order_id").agg(
        F.max("pair_id").alias("removed_by")
    )
    removals = materialize(removals, "removals")
    removal_candidates, unaffected = split_by_keys(candidates, removals, ["order_id"])
    annotated = removal_candidates.join(removals, "order_id", "left")
    annotated = annotated.unionByName(unaffected, allowMissingColumns=True)
    action = (
        when(col("removed_by").isNotNull(), REMOVED)
        .when(col("pair_id").isNotNull(), RESTORED)
        .otherwise(KEPT)
    )
    action_columns = {"action": action, "pair_id": coalesce("removed_by", "pair_id")}
    return annotated.withColumns(action_columns).drop("removed_by")


def order_actions(resolved_orders: DataFrame) -> DataFrame:
    """Return the action and amount for each order from ``apply_order_verdicts``."""
    amount = staging.sale_value().alias("amount")
    return resolved_orders.select(
        "order_id",
        "action",
        "row_seq",
        "identity_key",
        "product_key",
        amount,
        "pair_id",
    )
