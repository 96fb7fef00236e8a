"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright import schema
from tablewright.queries import sql
from tablewright.sources.data_folder import INPUT_TABLES, input_path

# Forces small inputs through the large-scale code paths: no broadcast joins, salted and split hot
# keys, graph contraction, Bloom filters and range-partitioned tables.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tablewright.hotKeyRows": "8",
    "spark.tablewright.edgesPerTask": "12",
    "spark.tablewright.bloomFilterBytes": "0",
    "spark.tablewright.keyRangeBytes": "0",
}

# Maps each surrogate key column to its natural key column.
SURROGATE_TO_NATURAL_KEY = {
    "customer_id": "identity_key",
    "product_id": "product_key",
    "order_item_id": "order_id",
}

# An export row that passes validation. All people and products in the tests are fictional.
VALID_ROW = {
    "order_id": "1",
    "customer_name": "Ana Ruiz",
    "email": "ana@example.com",
    "phone": "2125550101",
    "city": "Austin",
    "state": "TX",
    "product_name": "Tea Pot",
    "category": "Kitchen",
    "unit_price": "12.50",
    "quantity": "1",
    "order_date": "2024-03-04",
    "status": "Shipped",
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def spy_on_row_counts(monkeypatch, target: object, name: str) -> list[int]:
    """Patch a function and return a list that records its first argument's row count per call."""
    original, row_counts = getattr(target, name), []

    def spy(df: DataFrame, *args, **kwargs):
        row_counts.append(df.count())
        return original(df, *args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return row_counts


def _create_arrow_table(
    rows: Iterable[tuple | dict], row_schema: StructType
) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(row_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(row_schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], row_schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    row_schema = (
        StructType.fromDDL(row_schema) if isinstance(row_schema, str) else row_schema
    )
    return spark.createDataFrame(_create_arrow_table(rows, row_schema), row_schema)


def create_export_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create an export with one row per override, in order, using ``VALID_ROW`` for defaults."""
    rows = [
        {"row_seq": seq, **VALID_ROW, **override}
        for seq, override in enumerate(overrides, 1)
    ]
    return create_df(spark, rows, schema.RAW_ORDERS)


def write_data_folder(folder, **tables: Iterable[tuple | dict]) -> str:
    """Write the input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name, row_schema in INPUT_TABLES.items():
        pq.write_table(
            _create_arrow_table(tables.get(name, []), row_schema),
            input_path(folder, name),
        )
    return str(folder)


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(
        map(_to_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, reporting a few unexpected and missing rows."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's DuckDB queries against a data directory."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{input_path(data_dir, table)}'")
        return conn.sql(sql.render_statement(query_name)).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the named DuckDB query."""
    expected = run_sql(query_name, data_dir)
    actual_schema = to_arrow_schema(actual_df.schema.toNullable())
    assert list(zip(actual_schema.names, actual_schema.types)) == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual_df, [tuple(row.values()) for row in expected.to_pylist()])


def assert_matches_full_rebuild(
    orders_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the denormalized orders match the named query, ignoring surrogate key values.

    Each surrogate key in ``SURROGATE_TO_NATURAL_KEY`` must map one-to-one to its natural key.
    """
    expected = (
        run_sql(query_name, data_dir)
        .drop_columns(list(SURROGATE_TO_NATURAL_KEY))
        .to_pylist()
    )
    assert_same_rows(
        orders_df.drop(*SURROGATE_TO_NATURAL_KEY),
        [tuple(row.values()) for row in expected],
    )
    rows = orders_df.collect()
    for surrogate_key, natural_key in SURROGATE_TO_NATURAL_KEY.items():
        pairs = {(row[surrogate_key], row[natural_key]) for row in rows}
        assert (
            len(pairs)
            == len({i for i, _ in pairs} - {None})
            == len({k for _, k in pairs})
        )
