"""Tests that key constraints are validated without a full-table sort."""

from __future__ import annotations

import pytest

from tablewright.operators import constraints
from tests.support import assert_same_rows, create_df


@pytest.mark.usefixtures("as_if_large")
def test_orphan_key_check_uses_single_materialized_aggregation(spark, capsys):
    tables = {
        "parents": create_df(spark, [(1,), (1,), (2,), (None,)], "key long"),
        "children": create_df(
            spark, [(10, 1), (11, 3), (12, 3), (13, None)], "id long, key long"
        ),
    }
    foreign_keys = [constraints.ForeignKey("children", "key", parent="parents")]
    orphans_df = constraints.find_orphan_keys(tables, foreign_keys)
    orphans_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert_same_rows(orphans_df, [("children", "key", 3, 2)])

    violations_df = constraints.find_violating_rows(tables, foreign_keys)
    violations_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert_same_rows(violations_df.select("row_id"), [(11,), (12,)])
