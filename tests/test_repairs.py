"""Tests for repairing quarantined rows and loading corrections. All test data is synthetic."""

from __future__ import annotations

import pytest

from tablewright import schema
from tablewright.operators.constraints import ConstraintViolation
from tablewright.plans import repairs, staging
from tablewright.sources.data_folder import read_export
from tablewright.sources.scratch import materialize
from tests.support import VALID_ROW, assert_same_rows, create_export_df, create_df


def get_repair_suggestions(raw):
    quarantine = materialize(staging.quarantine(raw))
    staged = materialize(staging.stage(raw))
    return materialize(repairs.suggest_repairs(quarantine, staged))


def corrections(spark, *row_seqs):
    return create_df(
        spark, [{**VALID_ROW, "row_seq": seq} for seq in row_seqs], schema.RAW_ORDERS
    )


def test_repairs_impute_only_values_found_in_other_rows(spark):
    raw = create_export_df(
        spark,
        {},
        {"customer_name": None, "category": None, "unit_price": " 9"},
        {"unit_price": "4e30", "category": ""},
        {"category": None, "product_name": "Ink Pen"},
        {"customer_name": None, "email": "", "phone": ""},
        {"category": None, "quantity": "0"},
    )
    columns = ["row_seq", "repaired_fields", "customer_name", "category", "unit_price"]
    assert_same_rows(
        get_repair_suggestions(raw).select(columns),
        [
            (2, "customer_name,category", "Ana ruiz", "Kitchen", " 9"),
            (3, "unit_price", "Ana Ruiz", "", "12.50"),
        ],
    )


def test_repaired_rows_are_no_longer_quarantined(spark, awkward_data):
    raw = read_export(spark, awkward_data)
    repaired = get_repair_suggestions(raw)
    corrected = repairs.apply_corrections(raw, repaired)
    assert not repaired.isEmpty()
    assert_same_rows(corrected.select("row_seq"), raw.select("row_seq"))
    unrepaired = staging.quarantine(raw).join(repaired, "row_seq", "left_anti")
    assert_same_rows(staging.quarantine(corrected), unrepaired)


@pytest.mark.usefixtures("either_size")
def test_corrected_row_keeps_precedence_over_later_duplicate(spark):
    raw = create_export_df(spark, {"order_id": "x"}, {"order_id": "2"})
    corrected = repairs.apply_corrections(raw, corrections(spark, 1, -5))
    assert_same_rows(staging.stage(corrected).select("row_seq", "order_id"), [(1, 1)])


@pytest.mark.parametrize("positions", [(1, 1), (None,)])
def test_corrections_require_unique_non_null_row_seq(spark, positions):
    with pytest.raises(ConstraintViolation, match="corrections.row_seq"):
        repairs.apply_corrections(
            create_export_df(spark, {}), corrections(spark, *positions)
        )
