"""Plain Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

# For tables only read by full scans, dictionary encoding and statistics cost more than they save.
SCAN_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

# Size also matters if such a table is long-lived, and dictionaries shrink low-cardinality columns.
STORAGE_WRITE_OPTIONS = {**SCAN_WRITE_OPTIONS, "parquet.enable.dictionary": "true"}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, avoiding file reads for schema inference."""
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in schema.toNullable()
    ]
    return spark.range(1).select(*null_cols).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


def write_table(df: DataFrame, path: str, mode: str = "error", **options: str) -> None:
    """Write a table with Zstandard, which compresses text far better than Spark's default codec."""
    df.write.options(**{"compression": "zstd", **options}).mode(mode).parquet(path)


def replace_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Idempotently overwrite the table at ``path`` and return the stored rows."""
    write_table(df, path, "overwrite", **options)
    return read_table(df.sparkSession, path, df.schema)
