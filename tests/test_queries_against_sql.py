"""Check that each catalog query with reference SQL returns the same columns and rows as DuckDB."""

from __future__ import annotations

import pytest

from tablewright.queries import catalog, sql
from tests.support import assert_matches_sql, get_sample_data_dir

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.exists(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    data_dir = get_sample_data_dir("sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(spark, awkward_data, name):
    assert_matches_sql(QUERIES[name](spark, awkward_data), name, awkward_data)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_data, name):
    result = QUERIES[name](spark, empty_data)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, name, empty_data)
    else:
        expected_row_counts = {"approx_spelling_profile": 12, "propose_normal_form": 1}
        assert len(result.collect()) == expected_row_counts.get(name, 0)
