"""Storage layout and startup logic shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright import schema
from tablewright.sources.keyed_table import AppendTable, KeyedTable
from tablewright.sources.parquet import SCAN_WRITE_OPTIONS, read_table
from tablewright.sources.scratch import scratch_folder, scratch_scope

# Without a watermark, state outgrows the heap, so use RocksDB unless the session overrides it.
# A query reads these settings once, at startup.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_feed(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream the order feed from Parquet files arriving in ``inbox`` or its subfolders."""
    reader = spark.readStream.schema(schema.ORDER_FEED).options(**options)
    return reader.parquet(inbox, recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoint in ``folder``."""

    spark: SparkSession
    folder: str

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    def write(self, batch_df: DataFrame, step: int) -> None:
        """Apply the output of one micro-batch to the job's tables."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the job's output so far."""
        raise NotImplementedError

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Start or resume the job, process all available data, and stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def append_table(self, name: str, table_schema: StructType) -> AppendTable:
        """Return an append-only table in the job's folder."""
        return AppendTable(self.spark, f"{self.folder}/{name}", table_schema)

    def keyed_table(
        self,
        name: str,
        table_schema: StructType,
        keys: Sequence[str],
        lookup: str | None = None,
    ) -> KeyedTable:
        """Return a keyed table for upserts in the job's folder."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", table_schema, keys, lookup
        )

    @contextmanager
    def stored(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a micro-batch for a ``write`` that reads it several times.

        It is read back with a known size in the job's own session, where adaptive query execution
        is not disabled. Scratch tables created inside the block are deleted on exit.
        """
        with scratch_scope():
            path = f"{scratch_folder(self.spark, 'batch')}/rows"
            batch_df.write.options(**SCAN_WRITE_OPTIONS).parquet(path)
            yield read_table(self.spark, path, batch_df.schema)
