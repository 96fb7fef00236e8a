"""Generate a dirty export from clean tables, to test a cleaning job at production scale.

Each step injects one kind of defect into the rows matching a condition. By default, rows are
selected by id modulo a constant, so results can be verified by hand; ``generate_dirty_export``
uses seeded random sampling instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    lit,
    pmod,
    struct,
    when,
)

from tablewright import schema
from tablewright.functions import noise
from tablewright.functions.dates import clean_date
from tablewright.operators.constraints import Tables
from tablewright.operators.labelled import make_struct, summarize, union_all
from tablewright.operators.numbering import highest_id, number_rows
from tablewright.operators.survivors import keep_first
from tablewright.plans import lineage, model, staging
from tablewright.sources.scratch import materialize

ORIGINAL, RESEND, REKEYED = COPY_KINDS = ("original", "resend", "rekeyed")

# Fractions of rows duplicated with the same order id and with a new order id, respectively.
RESEND_FRACTION = 0.08
REKEYED_FRACTION = 0.04

# Maps each field to its missing-value placeholder and the fraction of rows affected.
MISSING_VALUE_SPECS = {
    "phone": ("", 0.03),
    "email": ("N/A", 0.02),
    "quantity": ("", 0.015),
}


def _remainder(column: str, modulus: int) -> Column:
    return pmod(col(column), lit(modulus))


def flatten(tables: Tables) -> DataFrame:
    """Return each item's id and its twelve export fields as strings. Nulls become empty strings."""
    lines = model.denormalize(tables).withColumnRenamed("full_name", "customer_name")
    fields = [col(name).cast("string") for name in schema.EXPORT_FIELDS]
    return lines.select("order_item_id", *fields).fillna("")


def inject_text_noise(flat: DataFrame, seed: int | None = None) -> DataFrame:
    """Add case, padding and double-space noise, chosen by item id or a seeded hash per field."""

    def make_selector(salt: str, default: Column) -> Column:
        return (
            default if seed is None else noise.seeded_hash(seed, salt, "order_item_id")
        )

    noisy_cols = {
        field: noise.vary_text(
            col(field), make_selector(field, col("order_item_id")), transforms
        )
        for field, transforms in noise.TEXT_TRANSFORMS.items()
    }
    # Change the padding every twelve ids so it is combined with every name and email variant.
    padding = make_selector(
        "email padding", floor(_remainder("order_item_id", 36) / 12)
    )
    noisy_cols["email"] = noise.vary_text(
        noisy_cols["email"], padding, noise.EMAIL_PADDINGS
    )
    return flat.withColumns(noisy_cols)


def randomize_formats(flat: DataFrame, seed: int) -> DataFrame:
    """Rewrite phones and dates in formats sampled uniformly using ``seed``."""

    def make_selector(salt: str) -> Column:
        return noise.seeded_hash(seed, salt, "order_item_id")

    phone = noise.vary_phone(col("phone"), make_selector("phone"))
    date = noise.vary_date(
        col("order_date").try_cast("date"), make_selector("order_date")
    )
    return flat.withColumns({"phone": phone, "order_date": date})


def vary_phone_formats(customers: DataFrame) -> DataFrame:
    """Return each phone in a format chosen by customer id, with and without punctuation."""
    varied = noise.vary_phone(col("phone"), col("customer_id")).alias("varied_phone")
    stripped = noise.strip_phone(col("varied_phone"))
    return customers.select("customer_id", varied).withColumn(
        "stripped_phone", stripped
    )


def vary_date_formats(orders: DataFrame) -> DataFrame:
    """Return each date in a format chosen by order id, and whether parsing round-trips it."""
    varied = orders.withColumn(
        "varied_date", noise.vary_date(orders.order_date, orders.order_id)
    )
    round_trips = coalesce(
        clean_date(col("varied_date")) == col("order_date"), lit(False)
    )
    return varied.select("order_id", "varied_date", round_trips.alias("round_trips"))


def find_free_id_range_start(orders: DataFrame, id_count: int) -> int:
    """Return the start of a range of ``id_count`` consecutive, valid, unused order ids.

    Ids are split into blocks of that size, and the highest free block after a used one is chosen.
    This block is above all existing ids unless there is no room below the id limit.
    """
    block_size = max(id_count, 1)
    used_blocks = orders.select(
        expr(f"order_id div {block_size}").alias("block")
    ).distinct()
    free_block = (
        used_blocks.select(col("block") + 1)
        .union(orders.sparkSession.range(1, 2, numPartitions=1))
        .toDF("block")
        .filter(col("block").between(1, schema.ID_LIMIT // block_size - 1))
        .join(used_blocks, "block", "left_anti")
        .agg(F.max("block"))
        .first()[0]
    )
    if free_block is None:
        raise ValueError(f"No {id_count} consecutive order ids are free.")
    return free_block * block_size


def make_resent_copies(flat: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return exact duplicates of the rows matching ``condition`` (2 in 25 by default)."""
    condition = _remainder("order_item_id", 25) < 2 if condition is None else condition
    return _label_copy_kind(flat.filter(condition), RESEND, col("order_id"))


def make_rekeyed_copies(
    flat: DataFrame, orders: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Duplicate the rows matching ``condition`` (25 in 625 by default) with unused order ids.

    New ids start after the highest id in ``orders``, unless that risks exceeding the id limit.
    """
    copies = flat.filter(
        _remainder("order_item_id", 625) < 25 if condition is None else condition
    )
    in_range = orders.filter(col("order_id").between(0, schema.ID_LIMIT))
    start_id = highest_id(in_range, "order_id") + 1
    if start_id > schema.ID_LIMIT // 2:
        start_id = find_free_id_range_start(in_range, copies.count())
    numbered = number_rows(copies, "fresh_id", ["order_item_id"], after=start_id - 1)
    return _label_copy_kind(numbered, REKEYED, col("fresh_id").cast("string"))


def label_originals(flat: DataFrame) -> DataFrame:
    """Label rows as originals, using the same schema as their copies."""
    return _label_copy_kind(flat, ORIGINAL, col("order_id"))


def _label_copy_kind(df: DataFrame, kind: str, order_id: Column) -> DataFrame:
    return df.select(
        "order_item_id",
        lit(kind).alias("copy_kind"),
        col("order_id").alias("source_order_id"),
        order_id.alias("order_id"),
        *schema.EXPORT_FIELDS[1:],
    )


def inject_duplicates(
    flat: DataFrame,
    orders: DataFrame,
    resend: Column | None = None,
    rekey: Column | None = None,
) -> DataFrame:
    """Union the original rows with their re-sent and re-keyed copies, labelled by ``copy_kind``."""
    flat = materialize(flat, "flat")
    return union_all(
        [
            label_originals(flat),
            make_resent_copies(flat, resend),
            make_rekeyed_copies(flat, orders, rekey),
        ]
    )


def inject_missing(
    df: DataFrame, conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Replace each field with its ``MISSING_VALUE_SPECS`` placeholder where its condition holds.

    The default conditions select rows by ``row_seq``.
    """
    if conditions is None:
        conditions = {
            "phone": _remainder("row_seq", 100) < 3,
            "email": _remainder("row_seq", 101) < 2,
            "quantity": _remainder("row_seq", 199) < 3,
        }
    updates = {
        f: when(cond, MISSING_VALUE_SPECS[f][0]).otherwise(col(f))
        for f, cond in conditions.items()
    }
    return df.withColumns(updates)


def permute(raw: DataFrame, seed: int = 42) -> DataFrame:
    """Assign each row a unique, pseudorandom ``new_seq`` unrelated to its arrival order."""
    new_seq = noise.permute_position(col("row_seq"), seed).alias("new_seq")
    return raw.select("row_seq", new_seq, *schema.EXPORT_FIELDS)


def _with_shuffled_row_seq(df: DataFrame, items: DataFrame, seed: int) -> DataFrame:
    """Add a unique ``row_seq``, sorting only if an item id is too large to shift by two bits."""
    item_id = col("order_item_id")
    position = item_id * 4 + array_position(lit(list(COPY_KINDS)), col("copy_kind"))
    if items.filter(~item_id.between(-(2**60), 2**60)).isEmpty():
        numbered = df.withColumn("position", position)
    else:
        numbered = number_rows(df, "position", [item_id, "copy_kind"])
    return numbered.select(
        noise.permute_position(col("position"), seed).alias("row_seq"), *df.columns
    )


def generate_dirty_export(tables: Tables, seed: int = 42) -> DataFrame:
    """Generate a seeded export with every defect type and a random arrival order in ``row_seq``.

    Missing values are injected after duplication, so copies of the same sale can differ.
    """
    row_key = ("order_item_id", "copy_kind")
    duplicated = inject_duplicates(
        randomize_formats(inject_text_noise(flatten(tables), seed), seed),
        tables["orders"],
        resend=noise.is_sampled(
            RESEND_FRACTION, noise.seeded_hash(seed, RESEND, "order_item_id")
        ),
        rekey=noise.is_sampled(
            REKEYED_FRACTION, noise.seeded_hash(seed, REKEYED, "order_item_id")
        ),
    )
    missing_conditions = {
        field: noise.is_sampled(
            fraction, noise.seeded_hash(seed, f"missing {field}", *row_key)
        )
        for field, (_, fraction) in MISSING_VALUE_SPECS.items()
    }
    dirty = inject_missing(duplicated, missing_conditions).drop("source_order_id")
    return _with_shuffled_row_seq(dirty, tables["order_items"], seed)


def evaluate_deduplication(tables: Tables) -> DataFrame:
    """Inject near-duplicates of orders' first lines, deduplicate, and count outcomes by copy kind."""
    first_lines = keep_first(flatten(tables), ["order_id"], ["order_item_id"])
    is_copy = col("copy_kind") != ORIGINAL
    dirty = inject_missing(
        inject_duplicates(inject_text_noise(first_lines), tables["orders"]),
        {
            "email": is_copy & (_remainder("order_item_id", 7) == 0),
            "quantity": is_copy & (_remainder("order_item_id", 11) == 0),
        },
    )
    copy_rank = array_position(lit(list(COPY_KINDS)), col("copy_kind")).alias("turn")
    raw = dirty.withColumn("row_seq", struct("order_item_id", copy_rank))

    def count_outcomes(kind: str) -> Column:
        is_kind = col("copy_kind") == kind
        counts = {
            f"{outcome}_rows": count_if(is_kind & (col("fate") == outcome))
            for outcome in lineage.ROW_OUTCOMES
        }
        return make_struct(copy_kind=kind, planted_rows=count_if(is_kind), **counts)

    traced = lineage.trace_lineage(
        staging.standardize(raw, ["copy_kind"]), ["copy_kind"]
    )
    return summarize(traced, map(count_outcomes, COPY_KINDS))
