"""Pack small integer records into binary blocks to reduce shuffle overhead.

Spark's per-row serialization and sort cost far outweighs the few bytes in each record, so all
records in a batch that hash to the same bucket are shuffled as a single row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tablewright.llm import arrays
from tablewright.llm.steps import Batches, map_batches
from tablewright.session import shuffle_partitions
from tablewright.sources.sizing import estimated_bytes

BLOCK_SCHEMA = "bucket int, records binary"

# Target corpus bytes per bucket. A task must hold an entire bucket in memory.
_BYTES_PER_BUCKET = 2**21

# Bytes of records to buffer before packing, so blocks stay large even with many buckets.
_PACKED_BYTES = 2**25


def bucket_count(texts: DataFrame, size_bytes: int | None = None) -> int:
    """Return the smallest multiple of the shuffle partition count that keeps buckets small.

    Every task emits a block per bucket, so extra buckets multiply the number of shuffled rows.
    Pass ``size_bytes`` if the text size is known more accurately than the file-based estimate.
    """
    n_tasks = shuffle_partitions(texts.sparkSession)
    size_bytes = estimated_bytes(texts) if size_bytes is None else size_bytes
    return min(
        n_tasks * max(math.ceil(size_bytes / (n_tasks * _BYTES_PER_BUCKET)), 1),
        2**31 - 1,
    )


def pack(n_buckets: int, keys: np.ndarray, *values: np.ndarray) -> dict:
    """Pack 64-bit integer columns into ``BLOCK_SCHEMA`` rows, bucketed by the hash of the key."""
    bucket_ids = arrays.mix64(keys.view(np.uint64), 1) % np.uint64(n_buckets)
    bucket_ids = bucket_ids.astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    records = (
        np.column_stack([keys, *values]).astype("<i8", copy=False).take(order, axis=0)
    )
    offsets = np.append(starts, len(records)) * records.shape[1] * records.itemsize
    payloads = arrays.binary_array(records.ravel().view(np.uint8), offsets)
    return {"bucket": bucket_ids[starts], "records": payloads}


def pack_all(n_buckets: int, chunks: Iterable[Sequence[np.ndarray]]) -> Iterator[dict]:
    """Buffer chunks of columns and ``pack`` them together so that they share blocks."""
    buffer, buffered_bytes = [], 0

    def flush() -> dict:
        columns = [np.concatenate(column) for column in zip(*buffer)]
        buffer.clear()
        return pack(n_buckets, *columns)

    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += sum(column.nbytes for column in chunk)
        if buffered_bytes >= _PACKED_BYTES:
            yield flush()
            buffered_bytes = 0
    if buffered_bytes:
        yield flush()


def partition_by_bucket(blocks: DataFrame) -> DataFrame:
    """Assign buckets to partitions round-robin and sort each partition by bucket."""
    partitioned = blocks.repartitionById(
        shuffle_partitions(blocks.sparkSession), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket")


def unpack(batches: Batches, n_columns: int) -> Iterator[np.ndarray]:
    """Unpack blocks grouped by bucket into columns, a few complete buckets at a time."""
    for batch in arrays.rebatch_by_group(batches, "bucket"):
        yield arrays.flat_bytes(batch["records"])[0].view("<i8").reshape(
            -1, n_columns
        ).T


def _list_spans(batches: Batches) -> Iterator[dict]:
    for doc_ids, spans in unpack(batches, 2):
        order = np.argsort(doc_ids)
        unique_ids, counts = np.unique(doc_ids[order], return_counts=True)
        span_lists = arrays.list_array(
            spans[order], arrays.segment_ids(counts), len(counts)
        )
        yield {"doc_id": unique_ids, "spans": span_lists}


def spans_by_document(blocks: DataFrame) -> DataFrame:
    """Collect packed records into ``spans`` per ``doc_id``, encoded as ``length << 32 | start``."""
    schema = "doc_id bigint, spans array<bigint>"
    return map_batches(partition_by_bucket(blocks), _list_spans, schema)
