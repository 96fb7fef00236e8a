"""Test approximate queries, sampling and schema proposals against exact results."""

from __future__ import annotations

import itertools
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tablewright import schema
from tablewright.plans import lineage, staging
from tablewright.queries import linking, profiling, reports, reviews
from tablewright.sources.data_folder import read_export, read_input, read_stored_tables
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_data):
    return get_sample_data_dir("sf0.01") if request.param == "sample" else awkward_data


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    raw_df = read_export(spark, data_dir)
    raw_rows = raw_df.collect()
    clean_rows = staging.standardize(raw_df).collect()
    estimates = profiling.approx_spelling_profile(spark, data_dir).collect()
    assert [row.field_name for row in estimates] == list(schema.EXPORT_FIELDS)
    for field, non_null_count, raw_distinct, clean_distinct in estimates:
        raw_values = [row[field] for row in raw_rows if row[field] is not None]
        clean_values = {row[schema.CLEANED_COLUMN[field]] for row in clean_rows} - {
            None
        }
        assert non_null_count == len(raw_values)
        assert raw_distinct == pytest.approx(len(set(raw_values)), rel=0.03)
        assert clean_distinct == pytest.approx(len(clean_values), rel=0.03)


def test_heavy_hitters_are_keys_in_at_least_one_percent_of_rows(spark, data_dir):
    rows = staging.standardize(read_export(spark, data_dir)).collect()
    expected = [
        (column, str(value), count)
        for column in ("clean_email", "clean_phone", "product_key", "order_id")
        for value, count in Counter(row[column] for row in rows).items()
        if value is not None and count * 100 >= len(rows)
    ]
    assert_same_rows(profiling.approx_heavy_keys(spark, data_dir), expected)


def test_line_value_quantiles_are_within_rank_error_bound(spark, data_dir):
    tables = read_stored_tables(spark, data_dir)
    category_by_product = dict(
        tables["products"].select("product_id", "category").collect()
    )
    cents_by_category = defaultdict(list)
    for item in (
        tables["order_items"].dropna(subset=["quantity", "unit_price"]).collect()
    ):
        if item.product_id in category_by_product:
            cents_by_category[category_by_product[item.product_id]].append(
                item.quantity * int(item.unit_price * 100)
            )

    actual = reports.approx_line_value_quantiles(spark, data_dir).collect()
    assert {row.category: row.line_items for row in actual} == {
        c: len(v) for c, v in cents_by_category.items()
    }
    for row in actual:
        cents = sorted(cents_by_category[row.category])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            value = int(f"{estimate:f}".replace(".", ""))
            ranks = range(bisect_left(cents, value) + 1, bisect_right(cents, value) + 1)
            assert any(
                abs(rank - quantile * len(cents)) <= 0.002 * len(cents) + 1
                for rank in ranks
            )


def test_similar_names_match_exact_trigram_jaccard(spark, data_dir):
    customers_by_location = defaultdict(list)
    for row in sorted(read_input(spark, data_dir, "stored_customers").collect()):
        if row.city and row.state and len(name := (row.full_name or "").lower()) >= 3:
            trigrams = {name[i : i + 3] for i in range(len(name) - 2)}
            customers_by_location[row.city.lower(), row.state.lower()].append(
                (row.customer_id, trigrams)
            )
    expected = {
        (left, right, len(a & b) / len(a | b))
        for customers in customers_by_location.values()
        for (left, a), (right, b) in itertools.combinations(customers, 2)
        if len(a & b) / len(a | b) >= 0.6
    }
    actual = set(map(tuple, linking.similar_customer_names(spark, data_dir).collect()))
    assert actual == expected != set()


def test_review_sample_is_stratified_and_deterministic(spark, data_dir):
    raw_df = read_export(spark, data_dir)
    sample_df = reviews.review_sample(spark, data_dir)
    assert_same_rows(sample_df, lineage.review_sample(raw_df.repartition(5)))
    assert sample_df.drop("fate", "fate_rows").exceptAll(raw_df).isEmpty()

    seqs_by_outcome = defaultdict(list)
    for row in sorted(lineage.row_lineage(raw_df).collect()):
        seqs_by_outcome[row.fate].append(row.row_seq)
    rows = sample_df.collect()
    for outcome, stratum in seqs_by_outcome.items():
        sampled = {
            row.row_seq
            for row in rows
            if (row.fate, row.fate_rows) == (outcome, len(stratum))
        }
        assert sampled <= set(stratum) and len(sampled) == min(50, len(stratum))
        assert (
            len(stratum) < 200
            or 10 <= len(sampled & set(stratum[: len(stratum) // 2])) <= 40
        )


def test_proposed_schema_has_customer_product_and_order_tables(spark):
    proposal = profiling.propose_normal_form(
        spark, get_sample_data_dir("sf0.01")
    ).collect()
    tables = {row.key_columns: set(row.other_columns.split(",")) for row in proposal}
    assert tables["email"] >= {"customer_name", "city"}
    assert tables["product_name"] == {"category"}
    assert tables["order_id"] >= {"email", "order_date"}
    assert tables["order_id,product_name"] >= {"quantity"}
