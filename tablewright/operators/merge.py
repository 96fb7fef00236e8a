"""Working out what new data changes in a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tablewright.operators.lookup import is_worth_filtering, narrowed_to_keys
from tablewright.operators.numbering import fill_ids, highest_id
from tablewright.operators.survivors import keep_first
from tablewright.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def is_kept() -> Column:
    """Whether a row with a ``merge_action`` is in the table after the merge."""
    return col("merge_action") != DELETED


def _packed(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], name: str
) -> DataFrame:
    return df.select(*keys, struct(*values).alias(name))


def _action(old: Column, new: Column) -> Column:
    return (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(old != new, UPDATED)
        .alias("merge_action")
    )


def _narrowed(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Both sides of a merge, with a large target thinned out to what the source could match."""
    if not is_worth_filtering(target):
        return target, source
    source = materialize(source, "source")
    return narrowed_to_keys(target, source, keys), source


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys on which two versions of a table differ, each with its ``merge_action``.

    Keys are unique in both versions. Null counts as a value.
    """
    values = [name for name in new.columns if name not in keys]
    both = _packed(old, keys, values, "old").join(
        _packed(new, keys, values, "new"), list(keys), "full"
    )
    return both.select(*keys, _action(col("old"), col("new"))).dropna(
        subset="merge_action"
    )


def upserts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source rows that would insert or update a row of the target, with ``merge_action``.

    Keys are unique on both sides.
    """
    target, source = _narrowed(target, source, keys)
    values = [name for name in target.columns if name not in keys]
    action = _action(col("old"), struct(*values))
    compared = source.join(_packed(target, keys, values, "old"), list(keys), "left")
    return compared.select(*target.columns, action).dropna(subset="merge_action")


def upserts_with_ids(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    after: int | None = None,
) -> DataFrame:
    """Like ``upserts``, for a target whose first column is a surrogate id that the source lacks.

    A matched row keeps its id; of target rows that share a key, only the lowest id is matched.
    New rows are numbered in ``order``, from ``after`` or else from the target's highest id.
    """
    row_id = target.columns[0]
    last_id = highest_id(target, row_id) if after is None else after
    target, source = _narrowed(target, source, keys)
    values = [name for name in target.columns[1:] if name not in keys]
    old = keep_first(target, keys, [row_id]).select(
        *keys, row_id, struct(*values).alias("old")
    )
    changed = (
        source.join(old, list(keys), "left")
        .select(row_id, *source.columns, _action(col("old"), struct(*values)))
        .dropna(subset="merge_action")
    )
    return fill_ids(changed, row_id, order, last_id).select(
        *target.columns, "merge_action"
    )


def replacements(
    known: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    after: int,
) -> DataFrame:
    """The edits that replace the ``known`` rows of a table by ``records``, with ``merge_action``.

    Keys are unique on both sides. A record gets the surrogate id in the first column of its known
    row, or else a new one, counted in ``order`` from ``after``. Other known rows are deleted.
    """
    row_id = known.columns[0]
    action = when(col(row_id).isNull(), INSERTED).when(col("_remains"), UPDATED)
    edits = (
        records.withColumn("_remains", lit(True))
        .join(known.select(row_id, *keys), list(keys), "full")
        .select(
            row_id, *records.columns, action.otherwise(DELETED).alias("merge_action")
        )
    )
    return fill_ids(edits, row_id, order, after)
