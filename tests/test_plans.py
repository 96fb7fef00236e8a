"""Check physical plan properties that running on small inputs would not reveal."""

from __future__ import annotations

import re

import pytest

from tablewright.queries import catalog
from tests.support import get_sample_data_dir, settings

# The JVM does not JIT-compile larger methods, which makes a stage about three times slower.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def explain(spark, capsys):
    def get_plan(name: str, mode: str = "formatted") -> str:
        catalog()[name](spark, get_sample_data_dir("sf0.001")).explain(mode)
        return capsys.readouterr().out

    return get_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["standardize_orders", "lossy_cleaning_report", "permute_rows"]
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(explain, name):
    plan = explain(name)
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_scans_prune_unused_columns(explain):
    read_schema = "ReadSchema: struct<row_seq:bigint,unit_price:string,quantity:string>"
    assert read_schema in explain("parse_amounts")
    assert "city" not in explain("export_revenue_by_category")


def test_each_dedup_pass_drops_duplicates_before_a_single_shuffle(explain):
    plan = explain("dedup_most_complete")
    assert count_shuffles(plan) == plan.count("row_number(), 1, Partial") == 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["flatten_export", "build_orders", "price_paid_against_list"]
)
def test_nothing_is_broadcast_without_a_size_check(explain, name):
    assert not re.search("Broadcast|Cartesian", explain(name))


@pytest.mark.parametrize("name", ["standardize_orders", "dedup_most_complete"])
def test_cleaning_codegen_stays_under_jit_limit(spark, explain, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(name, "codegen"))
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT_BYTES
