"""DataFrame size estimates from optimizer statistics, available without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.sources import files

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 2**19

# Tables above this size have enough row groups, so their files are not worth listing.
_MAX_REPARTITION_BYTES = 2**30


def estimated_bytes(df: DataFrame) -> int:
    """Return the size shown by ``explain("cost")``: exact for files, overestimated after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's inputs, which joins do not inflate."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def describe_input(df: DataFrame) -> list:
    """Return the input files (or the plan's semantic hash if there are none) and the input size."""
    return [sorted(df.inputFiles()) or df.semanticHash(), input_bytes(df)]


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the DataFrame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_for_parallelism(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a Parquet table that has too few row groups to use half the cores.

    Each row group is read by one task. A table with enough of them is returned without a shuffle.
    """
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if num_tasks <= 2 or size_bytes > _MAX_REPARTITION_BYTES:
        return df
    num_row_groups = 0
    for path in df.inputFiles():
        num_row_groups += files.count_row_groups(spark, path)
        if 2 * num_row_groups >= num_tasks:
            return df
    return df.repartition(num_tasks, id_col)
