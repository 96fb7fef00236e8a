"""Read a shop's input tables from a data folder, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright import schema
from tablewright.sources.parquet import read_table
from tablewright.sources.sizing import repartition_for_parallelism

STORED_PREFIX = "stored_"

INPUT_TABLES = {
    "raw_orders": schema.RAW_ORDERS,
    "order_feed": schema.ORDER_FEED,
    "export_lines": schema.EXPORT_LINES,
    "contact_fixes": schema.CONTACT_FIXES,
    "price_changes": schema.PRICE_CHANGES,
    "reviewed_pairs": schema.REVIEWED_PAIRS,
    **{
        STORED_PREFIX + name: table_schema
        for name, table_schema in schema.TABLES.items()
    },
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES`` with its declared schema."""
    return read_table(spark, input_path(data_dir, name), INPUT_TABLES[name])


def read_raw_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw flat export from ``path``, partitioned for parallel cleaning."""
    return repartition_for_parallelism(
        read_table(spark, path, schema.RAW_ORDERS), "row_seq"
    )


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data folder's raw flat export using ``read_raw_orders``."""
    return read_raw_orders(spark, input_path(data_dir, "raw_orders"))


def read_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data folder's archive of the live feed, partitioned for parallel cleaning."""
    return repartition_for_parallelism(
        read_input(spark, data_dir, "order_feed"), "row_seq"
    )


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four normalized tables written by earlier loads. They may violate any constraint."""
    return {
        name: read_input(spark, data_dir, STORED_PREFIX + name)
        for name in schema.TABLES
    }
