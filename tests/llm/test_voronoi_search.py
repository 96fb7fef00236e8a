"""Test vector search against a brute-force inner product search."""

from __future__ import annotations

import math
import random

import pytest

from tablewright.llm.voronoi_search import group_by_pivots, quantize, top_inner_products
from tests.llm.support import SMALL_BATCH_CONFIG
from tests.support import assert_same_rows, create_df, settings


def create_quantized_vectors(spark, rows):
    df = create_df(
        spark,
        [(*row, "extra") for row in rows],
        "key long, values array<double>, vector string",
    )
    return quantize(df, "key", "values", scale=4)


def find_neighbours_brute_force(rows, k):
    vectors = {key: [math.floor(4 * x) for x in values] for key, values in rows}
    expected = []
    for query in (key for key in vectors if key % 5 == 0):
        scores = {
            key: sum(a * b for a, b in zip(vectors[query], vec))
            for key, vec in vectors.items()
        }
        top_k = [
            key
            for _, key in sorted((-scores[key], key) for key in scores if key != query)
        ][:k]
        expected += [
            (query, rank, key, scores[key]) for rank, key in enumerate(top_k, 1)
        ]
    return expected


def generate_clustered_vectors(count: int) -> list[tuple]:
    rng = random.Random(3)
    centroids = [[rng.choice([-30, 30]) for _ in range(12)] for _ in range(16)]
    return [
        (key, [x + rng.gauss(0, 1) for x in rng.choice(centroids)])
        for key in range(count)
    ]


def test_top_k_handles_ties_duplicates_and_edge_case_vectors(spark):
    rng = random.Random(4)
    rows = [
        (key, [rng.gauss(0, 1) * (1 + key % 3) for _ in range(3)])
        for key in range(-50, 350)
    ]
    rows += [(key, [2.0, -1.0, 3.0]) for key in range(400, 600)]
    rows += [(600, [0.0] * 3), (605, []), (610, [5.0]), (615, [1.0] * 5)]
    invalid_rows = [
        (700, None),
        (705, [1.0, None]),
        (710, [math.nan]),
        (715, [-math.inf]),
        (720, [1e30]),
    ]
    with settings(spark, SMALL_BATCH_CONFIG):
        vectors_df = create_quantized_vectors(
            spark, [*rows, *rows[:9], *invalid_rows, (None, [9.0] * 3)]
        )
        actual_df = top_inner_products(
            vectors_df.filter("id % 5 = 0"), vectors_df, 4, 16, 50
        )
        assert_same_rows(actual_df, find_neighbours_brute_force(rows, 4))


def test_cluster_pruning_preserves_exact_results(spark):
    rows = generate_clustered_vectors(900)
    vectors_df = create_quantized_vectors(spark, rows)
    queries_df, replicated_df, _ = group_by_pivots(
        vectors_df.filter("id % 5 = 0"), vectors_df, 3, group_size=15
    )
    assert (
        replicated_df.count()
        < queries_df.select("group").distinct().count() * len(rows) / 4
    )
    assert_same_rows(
        top_inner_products(queries_df.drop("group"), vectors_df, 3, 15),
        find_neighbours_brute_force(rows, 3),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, [1.0])],
        [(0, [2.0**28 + 0.25] * 2), (1, [2.0**28, 0.25]), (2, [2.0**28, 0.5])],
    ],
)
def test_returns_all_candidates_with_exact_scores_when_fewer_than_k(spark, rows):
    vectors_df = create_quantized_vectors(spark, rows)
    assert_same_rows(
        top_inner_products(vectors_df.filter("id % 5 = 0"), vectors_df, 5),
        find_neighbours_brute_force(rows, 5),
    )
