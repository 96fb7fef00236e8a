"""Running the steps of a corpus job: Python on the executors, and results in the shared folder."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.session import shuffle_partitions
from tablewright.sources import files
from tablewright.sources.parquet import read_table
from tablewright.sources.scratch import scratch_folder, scratch_scope, shared_folder

Batches = Iterable[pa.RecordBatch]

_PACKAGE = "tablewright"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_supplied: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _ship_library(spark: SparkSession) -> None:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = f"{files.TemporaryFolder(spark, shared_folder(spark), 'code').path}/{_PACKAGE}-tasks.zip"
    files.write_bytes(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)


def prepare_workers(spark: SparkSession) -> None:
    """Let the executors import this library, even if it is installed only where the job starts.

    Unless the session has its own limit, they also get smaller Arrow batches than Spark's 64 MB,
    of which each task holds several copies outside the heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    # Spark refuses a second file of one name, so jobs that start together must take turns.
    with _ship_lock:
        if spark.sparkContext not in _supplied:
            _ship_library(spark)
            _supplied.add(spark.sparkContext)


@contextmanager
def one_heap() -> Iterator[None]:
    """Let Arrow and NumPy reuse each other's memory during a task, and hand it back at the end."""
    before = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.system_memory_pool().release_unused()
        pa.set_memory_pool(before)


def map_batches(
    df: DataFrame,
    function: Callable[..., Iterable[dict]],
    columns: str | StructType,
    *arguments,
) -> DataFrame:
    """Apply ``function(batches, *arguments)`` to the Arrow batches of each partition.

    It yields dicts of NumPy or Arrow arrays, which are cast to the declared ``columns``.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    fields = to_arrow_schema(schema)

    def as_field(values, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    def run(batches: Batches) -> Batches:
        with one_heap():
            for result in function(batches, *arguments):
                yield pa.record_batch(
                    [as_field(result[f.name], f) for f in fields], schema=fields
                )

    run.__name__ = function.__name__
    return df.mapInArrow(run, schema)


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """The rows of each value of an integer key side by side, as ``whole_groups`` needs them."""
    return df.repartition(
        shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)
    return read_table(spark, path, df.schema)


def checkpoint_step(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step to the shared checkpoint folder, and free the shuffle files that led to it."""
    return _write(df, f"{scratch_folder(df.sparkSession, purpose)}/rows")


def checkpoint_result(
    spark: SparkSession, purpose: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``store`` for what ``build`` returns. What it stored on the way is removed."""
    path = f"{scratch_folder(spark, purpose)}/rows"
    with scratch_scope():
        return _write(build(), path)
