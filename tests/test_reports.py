"""Test reports and profiles on synthetic edge cases that would break a naive implementation."""

from __future__ import annotations

import pytest

from tablewright import schema
from tablewright.functions.noise import permute_position
from tablewright.operators.profiling import count_exact_duplicates
from tablewright.plans import audit, lineage, staging
from tests.support import assert_same_rows, create_export_df, create_df


def test_exact_duplicate_count_respects_column_boundaries_and_nulls(spark):
    pairs = [
        ("a,", "b"),
        ("a", ",b"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", ""),
        (None, None),
    ]
    rows_with_duplicate = [("1", *pair) for pair in [*pairs, pairs[-1]]]
    df = create_df(spark, rows_with_duplicate, "id string, x string, y string")
    assert_same_rows(count_exact_duplicates(df, df.columns, "id"), [(8, 1, 1)])


def test_crosswalk_maps_rekeyed_id_to_surviving_order(spark):
    raw = create_export_df(
        spark,
        {},
        {"order_id": "02", "quantity": "0"},
        {"order_id": "2"},
        {"order_id": "3", "category": None},
        {"order_id": "x"},
    )
    expected = [(1, "loaded", 1, 1), (2, "merged", 1, 2), (3, "quarantined", None, 1)]
    assert_same_rows(lineage.order_id_crosswalk(raw), expected)


def test_reports_details_overwritten_by_latest_order(spark):
    raw = create_export_df(
        spark, {}, {"order_id": "2", "quantity": "2", "phone": "", "city": "austin"}
    )
    report = audit.overwritten_details(staging.stage(raw))
    counts_by_field = {field: tuple(counts) for field, *counts in report.collect()}
    assert counts_by_field["phone"] == (2, 1, 0, 1, 0)
    assert counts_by_field["city"] == (2, 1, 1, 0, 0)
