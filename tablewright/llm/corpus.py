"""Corpus table schemas and the normalized document view shared by all text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, struct, to_json
from pyspark.sql.types import StructType

from tablewright.operators.lookup import bloom_anti_join
from tablewright.operators.survivors import keep_first
from tablewright.sources.data_folder import input_path
from tablewright.sources.parquet import read_table
from tablewright.sources.sizing import repartition_for_parallelism

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of ``TABLES`` from ``<name>.parquet`` in ``data_dir``."""
    df = read_table(spark, input_path(data_dir, name), StructType.fromDDL(TABLES[name]))
    return repartition_for_parallelism(df, df.columns[0])


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Keep one row per non-null id, choosing the greatest ``order_col`` value.

    Only the ids are shuffled unless duplicates are found.
    """
    df = df.filter(col(id_col).isNotNull())
    if not df.groupBy(id_col).count().filter(col("count") > 1).count():
        return df
    packed = df.select(id_col, order_col, struct("*").alias("row"))
    return keep_first(packed, [id_col], [desc(order_col), to_json("row")]).select(
        "row.*"
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping all columns of the row that ``select_texts`` uses."""
    return deduplicate_by_id(docs, "doc_id", "text")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id`` against a materialized table, shuffling few of the retained rows."""
    rejected_ids = rejected.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    return bloom_anti_join(docs, rejected_ids, ["doc_id"])


def select_texts(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, text)`` row per document, with no nulls.

    Other columns are dropped to avoid name collisions. Null texts become empty strings, and rows
    with a null id are dropped. Rows that share an id are deduplicated by keeping the
    lexicographically greatest text.
    """
    text = coalesce("text", lit("")).alias("text")
    return deduplicate_documents(docs.select(col("doc_id").cast("long"), text))
