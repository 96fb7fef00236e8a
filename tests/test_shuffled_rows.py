"""Check that jobs on large tables shuffle only candidate duplicates and compress their output."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tablewright.jobs import upserts
from tablewright.plans import staging
from tablewright.queries import catalog
from tablewright.sources.data_folder import read_export
from tests.support import VALID_ROW, spy_on_row_counts, write_data_folder

pytestmark = pytest.mark.usefixtures("as_if_large")

QUERIES = catalog()
NUM_ORDERS = 400


@pytest.fixture(scope="module")
def few_copies(tmp_path_factory):
    """Synthetic orders by distinct customers, plus a duplicate, near-duplicate and invalid row."""
    rows = [
        {"order_id": str(n), "email": f"user{n}@example.com"} for n in range(NUM_ORDERS)
    ]
    rows += [rows[0], {**rows[1], "quantity": "2"}, {**rows[2], "category": None}]
    raw = [{**VALID_ROW, **row, "row_seq": seq} for seq, row in enumerate(rows)]
    return write_data_folder(tmp_path_factory.mktemp("few-copies"), raw_orders=raw)


def assert_small_row_counts(*row_counts: list[int]) -> None:
    assert all(
        counts and max(counts) < NUM_ORDERS / 10 for counts in row_counts
    ), row_counts


@pytest.fixture
def passes(monkeypatch):
    return [
        spy_on_row_counts(monkeypatch, staging, name)
        for name in ("first_pass", "second_pass")
    ]


def test_merge_ranks_only_candidate_duplicates_and_writes_zstd(
    spark, few_copies, passes, tmp_path
):
    warehouse = upserts.Warehouse(spark, str(tmp_path))
    upserts.merge_export(warehouse, read_export(spark, few_copies))
    assert warehouse.table("orders").read().count() == NUM_ORDERS
    assert_small_row_counts(*passes)
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


def test_staging_ranks_only_candidate_duplicates(spark, few_copies, passes):
    assert QUERIES["rebuild_staging"](spark, few_copies).count() == NUM_ORDERS
    assert_small_row_counts(*passes)


def test_apply_sale_verdicts_ranks_only_candidate_duplicates(spark, few_copies, passes):
    assert QUERIES["apply_sale_verdicts"](spark, few_copies).count() == NUM_ORDERS
    assert_small_row_counts(*passes)


def test_suggest_repairs_ranks_only_candidate_duplicates(spark, few_copies, passes):
    repairs = QUERIES["suggest_repairs"](spark, few_copies).collect()
    assert [(row.order_id, row.category) for row in repairs] == [("2", "Kitchen")]
    assert_small_row_counts(*passes)


def test_normalize_order_lines_ranks_only_candidate_duplicates(
    spark, few_copies, monkeypatch
):
    row_counts = spy_on_row_counts(monkeypatch, staging, "second_pass_by_line")
    assert QUERIES["normalize_order_lines"](spark, few_copies).count() == NUM_ORDERS
    assert_small_row_counts(row_counts)


def test_restart_skips_dedup_for_completed_stages(spark, few_copies, passes):
    assert QUERIES["normalize_after_stop"](spark, few_copies).count() == NUM_ORDERS
    assert [len(calls) for calls in passes] == [1, 1]
    assert_small_row_counts(*passes)


def test_full_job_ranks_only_candidate_duplicates_and_keeps_latest(
    spark, few_copies, passes
):
    orders = QUERIES["normalize_orders"](spark, few_copies).select(
        "order_id", "quantity"
    )
    assert sorted(orders.collect()) == [
        (n, 2 if n == 1 else 1) for n in range(NUM_ORDERS)
    ]
    assert_small_row_counts(*passes)
