"""Tests for defect injection: defect rates, unique new IDs and deterministic output."""

from __future__ import annotations

import csv
import math
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from tablewright.jobs import csv_files
from tablewright.plans import dirtying, model, staging
from tablewright.queries import dirtying as queries
from tablewright.schema import EXPORT_FIELDS
from tablewright.sources.data_folder import read_export, read_input, read_stored_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    create_df,
    get_sample_data_dir,
)


def assert_count_close(count: int, expected: float) -> None:
    assert abs(count - expected) <= 3 + 4 * math.sqrt(expected)


@pytest.mark.usefixtures("either_size")
def test_rekeyed_duplicates_differ_only_by_new_order_id(spark, awkward_data):
    injected_df = queries.inject_duplicates(spark, awkward_data)
    assert_matches_sql(
        injected_df.where("copy_kind != 'rekeyed'"), "inject_resends", awkward_data
    )
    assert_same_rows(
        injected_df.where("copy_kind != 'resend'"),
        queries.inject_rekeyed(spark, awkward_data),
    )

    rekeyed_df = injected_df.where("copy_kind = 'rekeyed'")
    source_df = injected_df.where(
        "copy_kind = 'original' and pmod(order_item_id, 625) < 25"
    )
    assert_same_rows(
        rekeyed_df.drop("copy_kind", "order_id"),
        source_df.drop("copy_kind", "order_id"),
    )
    new_ids = [int(row.order_id) for row in rekeyed_df.collect()]
    existing_ids = {
        row.order_id
        for row in read_input(spark, awkward_data, "stored_orders").collect()
    }
    assert len(set(new_ids) - existing_ids) == len(new_ids) > 0
    assert all(0 < order_id < 10**18 for order_id in new_ids)


@pytest.mark.parametrize(
    "taken", [[], [-9, 2**62], [10**18 - 1], [*range(40), 10**18 - 6]]
)
def test_free_id_range_avoids_existing_ids(spark, taken):
    start = dirtying.find_free_id_range_start(
        create_df(spark, [(n,) for n in taken], "order_id long"), 5
    )
    assert 0 < start <= 10**18 - 5 and not set(range(start, start + 5)) & set(taken)


@pytest.fixture(scope="module")
def clean_tables(spark):
    return model.drop_replayed_orders(
        read_stored_tables(spark, get_sample_data_dir("sf0.01"))
    )


def test_dirty_export_has_expected_defect_rates(clean_tables, tmp_path):
    dirty_rows = sorted(
        csv_files.make_dirty_export(clean_tables, str(tmp_path)).collect()
    )
    source_by_id = {
        row.order_item_id: row for row in dirtying.flatten(clean_tables).collect()
    }

    kind_counts = Counter(row.copy_kind for row in dirty_rows)
    assert kind_counts["original"] == len(source_by_id)
    assert_count_close(kind_counts["resend"], 0.08 * len(source_by_id))
    assert_count_close(kind_counts["rekeyed"], 0.04 * len(source_by_id))
    assert_count_close(
        sum(row.email == "N/A" for row in dirty_rows), 0.02 * len(dirty_rows)
    )
    phones = [row.phone for row in dirty_rows if source_by_id[row.order_item_id].phone]
    for char in "(.+":
        assert_count_close(
            sum(char in phone for phone in phones), 0.97 / 6 * len(phones)
        )
    for field, blank_rate in (("quantity", 0.015), ("phone", 1 - 0.97 * 5 / 6)):
        values = [
            row[field] for row in dirty_rows if source_by_id[row.order_item_id][field]
        ]
        assert_count_close(values.count(""), blank_rate * len(values))
    assert all(
        None not in row and row.unit_price == source_by_id[row.order_item_id].unit_price
        for row in dirty_rows
    )

    csv_rows = []
    for part in sorted(tmp_path.glob("export/part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)
    assert csv_rows == [
        {field: row[field] for field in EXPORT_FIELDS} for row in dirty_rows
    ]


def test_dirty_values_are_format_variants_of_source_values(spark, awkward_data):
    def normalize_text(text):
        return text.replace(" ", "").lower()

    def get_date_variants(iso_date):
        year, month, day = iso_date.split("-")
        month_first = f"{int(month)}/{int(day)}/"
        return (
            iso_date,
            f"{day}-{month}-{year}",
            month_first + year,
            month_first + year[2:],
        )

    source_by_id = {
        row.order_item_id: row
        for row in queries.flatten_export(spark, awkward_data).collect()
    }
    dirty_rows = queries.make_dirty_export(spark, awkward_data).collect()
    assert len({row.row_seq for row in dirty_rows}) == len(dirty_rows)
    assert sorted(
        row.order_item_id for row in dirty_rows if row.copy_kind == "original"
    ) == sorted(source_by_id)
    for row in dirty_rows:
        source = source_by_id[row.order_item_id]
        for field in (
            "customer_name",
            "city",
            "state",
            "product_name",
            "category",
            "status",
        ):
            assert normalize_text(row[field]) == normalize_text(source[field])
        assert normalize_text(row.email) in ("n/a", normalize_text(source.email))
        digits = "".join(filter(str.isdigit, row.phone))
        assert row.phone in ("", source.phone) or digits[-10:] == source.phone
        assert (
            row.quantity in ("", source.quantity)
            and row.unit_price == source.unit_price
        )
        assert row.order_date in (
            get_date_variants(source.order_date) if source.order_date else [""]
        )
        assert (row.order_id == source.order_id) == (row.copy_kind != "rekeyed")


def test_row_seq_is_unique_for_extreme_item_ids(clean_tables):
    hashed_items_df = clean_tables["order_items"].withColumn(
        "order_item_id", xxhash64("order_item_id")
    )
    dirty_df = dirtying.generate_dirty_export(
        {**clean_tables, "order_items": hashed_items_df}
    )
    assert max(to_multiset(dirty_df.select("row_seq")).values()) == 1


def test_new_seq_is_unique_for_duplicate_rows_and_extreme_row_seq(spark, awkward_data):
    permuted_df = queries.permute_rows(spark, awkward_data)
    assert_same_rows(permuted_df.drop("new_seq"), read_export(spark, awkward_data))
    assert (
        permuted_df.select("new_seq").dropna().distinct().count() == permuted_df.count()
    )


def test_dirty_export_depends_on_seed_but_not_partitioning(clean_tables):
    repartitioned = {name: df.repartition(5) for name, df in clean_tables.items()}
    baseline = to_multiset(dirtying.generate_dirty_export(clean_tables, 42))
    assert baseline == to_multiset(dirtying.generate_dirty_export(repartitioned, 42))
    assert baseline != to_multiset(dirtying.generate_dirty_export(repartitioned, 7))


def test_standardize_removes_text_and_format_noise(clean_tables):
    flat_df = dirtying.flatten(clean_tables).where("order_date != '1900-01-01'")
    noisy_df = dirtying.randomize_formats(
        dirtying.inject_text_noise(flat_df, seed=1), seed=1
    )
    expected_df, actual_df = (
        staging.standardize(df.withColumnRenamed("order_item_id", "row_seq")).drop(
            "raw_name", "raw_product_name", "clean_city", "clean_phone"
        )
        for df in (flat_df, noisy_df)
    )
    assert to_multiset(flat_df) != to_multiset(noisy_df)
    assert_same_rows(actual_df, expected_df)


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds(spark):
    raw_df = read_export(spark, get_sample_data_dir("sf0.01"))
    permuted_df = queries.permute_rows(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(permuted_df.drop("new_seq"), raw_df)
    assert_same_rows(permuted_df, dirtying.permute(raw_df.repartition(3)))

    other_seed_df = dirtying.permute(raw_df, seed=7).selectExpr(
        "row_seq", "new_seq as other_seq"
    )
    orderings = (
        permuted_df.select("row_seq", "new_seq")
        .join(other_seed_df, "row_seq")
        .toPandas()
    )
    assert orderings.new_seq.is_unique
    assert (
        orderings.rank().corr().new_seq.drop("new_seq").abs()
        < 4 / math.sqrt(len(orderings))
    ).all()
