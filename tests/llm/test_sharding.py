"""Shards are balanced, ordered and contiguous for any distribution of keys and sizes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tablewright.llm import queries
from tablewright.llm.sharding import assign_shards, write_shards
from tests.support import assert_same_rows, create_df, get_sample_data_dir

INPUT_SCHEMA = "place string, row long, size long, shard string"


def collect_validated_shards(spark, rows, num_shards: int) -> list[list[tuple]]:
    """Return each shard's rows in slot order, asserting that none are missing or out of order."""
    df = create_df(
        spark, [(*row, "replaced") for row in rows], INPUT_SCHEMA
    ).repartition(3)
    actual = assign_shards(
        df, num_shards, col("place"), col("row"), col("size")
    ).collect()
    assert_same_rows([row[:3] for row in actual], rows)
    shards = [[] for _ in range(num_shards)]
    for row in sorted(actual, key=lambda row: row[3:]):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row[:3])
    sort_keys = [
        (key is not None, key or "", row or -1)
        for shard in shards
        for key, row, _ in shard
    ]
    assert sort_keys == sorted(sort_keys)
    return shards


def test_only_hot_key_is_split_across_shards(spark):
    rng = random.Random(7)
    keys = [
        'a "hot" ké\\y' if i % 3 == 0 else f"{rng.randrange(2_000):x}"
        for i in range(12_000)
    ]
    rows = [
        (key, row_id, int(rng.lognormvariate(5, 1)))
        for row_id, key in enumerate(keys, 1)
    ]
    shards = collect_validated_shards(spark, rows, 8)

    sizes = [sum(size for *_, size in shard) for shard in shards]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.04)
    shards_by_key = defaultdict(set)
    for shard_id, shard in enumerate(shards):
        for key, *_ in shard:
            shards_by_key[key].add(shard_id)
    assert [key for key in shards_by_key if len(shards_by_key[key]) > 1] == [keys[0]]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("only", 1, 5)],
        [
            (None, None, None),
            (None, 1, -4),
            ("", 2, 0),
            *[("same", 3, 7)] * 50,
            ("x" * 50_000, 4, 10**12),
        ],
    ],
)
def test_assigns_slots_to_edge_case_rows(spark, rows):
    collect_validated_shards(spark, rows, 3)


def test_writes_balanced_shards_without_python_udfs(spark, tmp_path, capsys):
    sharded_df = queries.balanced_shards(spark, get_sample_data_dir("sf0.1"))
    sharded_df.explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "Arrow" not in plan
    write_shards(sharded_df, f"{tmp_path}/shards")
    sizes = dict(
        spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").sum("size").collect()
    )
    assert sizes == pytest.approx(
        dict.fromkeys(range(8), sum(sizes.values()) / 8), rel=0.03
    )
