"""Test that block packing round-trips records and co-locates equal keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import anchors, blocks
from tests.support import settings

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-2, 2)


@given(
    st.lists(st.tuples(LONGS, LONGS)), st.sampled_from([1, 7, 256, 70_000, 2**31 - 1])
)
def test_records_round_trip_with_each_key_in_one_bucket(records, num_buckets):
    packed = pa.table(
        blocks.pack(num_buckets, *np.array(records, np.int64).reshape(-1, 2).T)
    )
    groups = list(blocks.unpack(packed.to_batches(1), 2))
    assert sorted(tuple(row) for group in groups for row in group.T.tolist()) == sorted(
        records
    )
    assert sum(len(set(keys)) for keys, _ in groups) == len(dict(records))


def test_task_emits_one_block_per_partition_regardless_of_duplicate_count(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        num_buckets = blocks.bucket_count(spark.range(10))
    ids = np.arange(40_000)
    input_batches = pa.table(
        blocks.pack(num_buckets, ids % 500, ids + 1, ids)
    ).to_batches(1)
    output = pa.concat_tables(
        map(pa.table, anchors._recurring_records(input_batches, num_buckets))
    )
    assert len(output) == 50
    doc_ids, _ = np.hstack(list(blocks.unpack(output.to_batches(), 2)))
    assert sorted(doc_ids) == list(ids)
