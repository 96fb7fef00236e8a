"""Tests that large tables normalize and denormalize correctly without shuffling string columns."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tablewright import schema
from tablewright.operators import positions
from tablewright.operators.numbering import number_rows
from tablewright.plans import model, staging
from tablewright.sources import parquet
from tablewright.sources.scratch import materialize
from tests.support import assert_same_rows, create_export_df, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")

BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 10**12, 2**63 - 1]


def get_shuffle_columns(df: DataFrame, capsys) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_position_filtering_and_row_numbering_avoid_shuffles(spark, capsys):
    row_positions = sorted({*BOUNDARY_VALUES, *range(128, 200)})
    df = materialize(
        create_df(spark, [(pos,) for pos in reversed(row_positions)], "place long")
    )
    filtered_df = positions.filter_by_positions(df, df.filter("place % 3 = 0"), "place")
    numbered_df = number_rows(df, "id", ["place"], after=10, stored=True)
    assert (
        get_shuffle_columns(filtered_df, capsys)
        == get_shuffle_columns(numbered_df, capsys)
        == []
    )
    assert_same_rows(filtered_df, [(pos,) for pos in row_positions if pos % 3 == 0])
    assert_same_rows(numbered_df, enumerate(row_positions, 11))


@pytest.mark.parametrize(
    ("places", "kind"),
    [
        ([1, 2, 2], "long"),
        ([None, 1, 2], "long"),
        ([0, 64, 128], "long"),
        (["a", "b"], "string"),
    ],
    ids=["repeated", "null", "far_apart", "text"],
)
def test_row_numbering_falls_back_to_sort_without_bitmap_index(
    spark, monkeypatch, places, kind
):
    monkeypatch.setattr(positions, "_MAX_BITMAPS", 2)
    df = create_df(spark, [(pos,) for pos in reversed(places)], f"place {kind}")
    assert not positions.can_use_bitmap_index(df, "place")
    assert_same_rows(
        number_rows(df, "id", ["place"], stored=True), enumerate(places, 1)
    )


def test_duplicate_sales_with_same_row_seq_are_deduplicated(spark):
    raw_df = create_export_df(
        spark, {}, {"row_seq": 1}, {"order_id": "2", "quantity": "2"}
    )
    assert_same_rows(
        staging.extract_materialized_sales(raw_df).select("row_seq"), [(1,), (3,)]
    )


def test_link_products_joins_on_string_key_when_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key: length(key).cast("long"))
    products = create_df(
        spark, [("cup", 1), ("pot", 2)], "product_key string, product_id long"
    )
    order_lines = create_df(
        spark, [(7, "pot"), (8, "cup")], "order_id long, product_key string"
    )
    assert_same_rows(
        model.link_products(order_lines, products, complete=True), [(7, 2), (8, 1)]
    )


def test_denormalize_preserves_product_keys_and_salts_skewed_orders(spark, capsys):
    names_and_keys = [
        ("Pot", "pot"),
        ("Cup", "mug"),
        ("Pan", None),
        (None, "lid"),
        (None, None),
    ]
    rows = {
        "customers": [{"customer_id": 1}],
        "products": [
            {"product_id": n, "product_name": name, "product_key": key}
            for n, (name, key) in enumerate(names_and_keys)
        ],
        "orders": [{"order_id": 1, "customer_id": 1}],
        "order_items": [
            {"order_item_id": n, "order_id": 1, "product_id": n % 5} for n in range(50)
        ],
    }
    result_df = model.denormalize(
        {name: create_df(spark, rows[name], schema.TABLES[name]) for name in rows}
    )
    assert any(
        {"email", "_salt"} <= columns
        for columns in get_shuffle_columns(result_df, capsys)
    )
    assert_same_rows(
        result_df.select("product_name", "product_key"), names_and_keys * 10
    )
