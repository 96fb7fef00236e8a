"""Exact top-k inner product search, using a k-nearest-neighbour join over Voronoi cells.

Adding one dimension projects all candidates onto a sphere, where a higher inner product means a
shorter distance (Bachrach et al., 2014). The join then follows Lu, Shen, Chen and Ooi ("Efficient
processing of k nearest neighbor joins using MapReduce", 2012):

1. Assign each candidate and query to the cell of its nearest pivot. Summarize each cell by its
   radius and the candidates closest to its pivot.
2. Use those candidates to bound each query's search radius, and group neighbouring query cells.
   The bounds determine which cells a group needs and the minimum pivot distance within each.
3. Replicate only the qualifying candidates to each group, and score them in tiles of bounded size.

Pivots come from a bounded sample and affect only pruning, not the results. Pruning works well for
clustered vectors. For uniformly distributed high-dimensional ones, every group reads them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewright.llm import arrays
from tablewright.llm.corpus import deduplicate_by_id
from tablewright.llm.steps import Batches, cluster_by_key, map_batches, checkpoint_step
from tablewright.operators.labelled import typed_literal
from tablewright.operators.survivors import top_per_group
from tablewright.sources.parquet import empty_table

# Limits the cell summaries collected to the driver. Its square limits the broadcast bounds table.
MAX_PIVOTS = 1024

_SAMPLES_PER_PIVOT = 8
_PIVOT_ROUNDS = 4

# Maximum rows per in-memory distance matrix against all pivots or central candidates.
_CHUNK_ROWS = 512

# Well above the floating-point error of a distance on the unit sphere.
_TOLERANCE = 1e-6

_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(
    vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256
) -> DataFrame:
    """Return ``(id, vector)`` rows with each component quantized to ``floor(scale * x)``.

    Drops vectors that are null, contain a null or non-finite value, or have a norm large enough
    for their scores to overflow 64 bits. Ids are handled as in ``deduplicate_by_id``.
    """
    scaled = transform("vector", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    df = vectors.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    valid_df = deduplicate_by_id(df, "id", "vector").filter(
        squared_norm_bound < 2.0**63
    )
    return valid_df.select("id", transform(scaled, lambda x: floor(x)).alias("vector"))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values, row_idx = arrays.flat_list(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.bincount(row_idx, minlength=len(vectors))[:, None]] = (
        values
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return np.sqrt(np.maximum(squared_norm_sums - 2 * left @ right.T, 0))


def _chunk_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(offset, _CHUNK_ROWS)
            for offset in range(0, len(batch), _CHUNK_ROWS)
        )


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors onto the unit sphere using an extra dimension, and holds the pivots."""

    width: int
    longest: float
    pivots: np.ndarray | None = None

    def points(self, vectors: pa.Array, are_queries: bool = False) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1).astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        if are_queries:
            return points / np.maximum(norms, 1)[:, None]
        points[:, -1] = np.sqrt(np.maximum(self.longest**2 - norms**2, 0))
        return points / self.longest

    def with_pivots(self, candidates: DataFrame, num_pivots: int) -> _SphereProjection:
        sample = candidates.orderBy(xxhash64("id")).limit(
            num_pivots * _SAMPLES_PER_PIVOT
        )
        points = self.points(sample.toArrow()["vector"].combine_chunks())
        pivots = points[:num_pivots]
        for _ in range(_PIVOT_ROUNDS):
            cells = _pairwise_distances(points, pivots).argmin(axis=1)
            pivots = np.array(
                [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
            )
        return replace(self, pivots=pivots)

    def in_cells(self, df: DataFrame, are_queries: bool) -> DataFrame:
        schema = "id bigint, vector array<bigint>, cell int, distance double"
        return checkpoint_step(
            map_batches(df, _nearest_pivots, schema, self, are_queries), "cells"
        )


def _nearest_pivots(
    batches: Batches, sphere: _SphereProjection, are_queries: bool
) -> Iterator[dict]:
    for batch in _chunk_batches(batches):
        distances = _pairwise_distances(
            sphere.points(batch["vector"], are_queries), sphere.pivots
        )
        cells = distances.argmin(axis=1)
        min_dists = distances.min(axis=1)
        yield {
            "id": batch["id"],
            "vector": batch["vector"],
            "cell": cells,
            "distance": min_dists,
        }


def _group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, group_size: int
) -> np.ndarray:
    """Greedily group the largest unassigned cell with its nearest, up to ``group_size`` queries."""
    pivot_dists = _pairwise_distances(pivots, pivots)
    groups = np.full(len(pivots), -1)
    np.fill_diagonal(pivot_dists, -1)
    for seed in np.argsort(-query_counts):
        if groups[seed] < 0:
            unassigned = np.flatnonzero(groups < 0)
            unassigned = unassigned[np.argsort(pivot_dists[seed, unassigned])]
            num_cells = np.searchsorted(
                np.cumsum(query_counts[unassigned]), group_size, "right"
            )
            groups[unassigned[: max(num_cells, 1)]] = groups.max() + 1
    return groups


def _needed_cells(
    batches: Batches,
    sphere: _SphereProjection,
    groups: np.ndarray,
    radii: np.ndarray,
    central: np.ndarray,
    k: int,
) -> Iterator[dict]:
    """Yield a lower bound on the pivot distance of any top-k candidate, per group and cell."""
    pivot_dists = _pairwise_distances(sphere.pivots, sphere.pivots)
    bounds = np.full((groups.max() + 1, len(radii)), np.inf)
    for batch in _chunk_batches(batches):
        points = sphere.points(batch["vector"], are_queries=True)
        cells = batch["cell"].to_numpy()
        # The nearest k + 1 may include the query itself. Pad with 2, the maximum possible distance.
        central_dists = np.pad(
            _pairwise_distances(points, central),
            ((0, 0), (0, k + 1)),
            constant_values=2,
        )
        search_radius = np.partition(central_dists, k, axis=1)[:, [k]] + _TOLERANCE
        to_pivots = _pairwise_distances(points, sphere.pivots)
        to_own_pivot = batch["distance"].to_numpy()[:, None]
        is_pruned = (
            to_pivots**2 - to_own_pivot**2
            > 2 * pivot_dists[cells] * search_radius + _TOLERANCE
        )
        np.minimum.at(
            bounds,
            groups[cells],
            np.where(is_pruned, np.inf, to_pivots - search_radius),
        )
    group_ids, cells = np.nonzero(bounds <= radii)
    yield {"group": group_ids, "cell": cells, "bound": bounds[group_ids, cells]}


def _top_k_in_tile(tile: pa.RecordBatch, width: int, k: int) -> dict:
    is_query = np.asarray(tile["is_query"])
    ids = tile["id"].to_numpy()
    vectors = _to_matrix(tile["vector"], width)
    # Floating-point multiplication is much faster, and exact as long as all sums stay below 2**53.
    if width * float(np.abs(vectors).max(initial=0)) ** 2 < 2**53:
        vectors = vectors.astype(np.float64)
    scores = vectors[is_query] @ vectors[~is_query].T
    is_top_score = np.ones(scores.shape, bool)
    if scores.shape[1] > k:
        is_top_score = scores >= np.partition(scores, -k - 1, axis=1)[:, [-k - 1]]
    rows, columns = np.nonzero(
        is_top_score & (ids[is_query][:, None] != ids[~is_query])
    )
    vec_ids = ids[~is_query][columns]
    scores = scores[rows, columns].astype(np.int64)
    top_k = np.lexsort([vec_ids, -scores, rows])[
        arrays.concat_ranges(0, np.bincount(rows)) < k
    ]
    return {
        "query_id": ids[is_query][rows[top_k]],
        "vec_id": vec_ids[top_k],
        "score": scores[top_k],
    }


def _solve_tiles(batches: Batches, width: int, k: int) -> Iterator[dict]:
    for batch in arrays.rebatch_by_group(batches, "tile"):
        _, offsets, sizes = np.unique(
            batch["tile"].to_numpy(), return_index=True, return_counts=True
        )
        for offset, size in zip(offsets.tolist(), sizes.tolist()):
            yield _top_k_in_tile(batch.slice(offset, size), width, k)


def group_by_pivots(
    queries: DataFrame, candidates: DataFrame, k: int, group_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return queries with their ``group``, the candidates each group needs and the vector width."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
    )
    max_width = F.max(F.size("vector"))
    count, width, max_norm = candidates.agg(
        F.count("*"), max_width, sqrt(F.max(squared_norm))
    ).first()
    sphere = _SphereProjection(
        max(width, queries.agg(max_width).first()[0]), max(max_norm, 1.0)
    )
    sphere = sphere.with_pivots(candidates, min(math.isqrt(count), MAX_PIVOTS))
    queries = sphere.in_cells(queries, True)
    candidates = sphere.in_cells(candidates, False)

    def aggregate_by_cell(
        df: DataFrame, agg_expr: Column, default: float
    ) -> np.ndarray:
        value_by_cell = dict(df.groupBy("cell").agg(agg_expr).collect())
        return np.array(
            [value_by_cell.get(cell, default) for cell in range(len(sphere.pivots))]
        )

    radii = aggregate_by_cell(candidates, F.max("distance"), -math.inf)
    central_rows = top_per_group(
        candidates, ["cell"], ["distance", "id"], k + 1, "place"
    ).toArrow()
    central = sphere.points(central_rows["vector"].combine_chunks())
    groups = _group_cells(
        sphere.pivots, aggregate_by_cell(queries, F.count("*"), 0), group_size
    )

    schema = "group int, cell int, bound double"
    partial_bounds = map_batches(
        queries, _needed_cells, schema, sphere, groups, radii, central, k
    )
    bounds = checkpoint_step(
        partial_bounds.groupBy("group", "cell").agg(F.min("bound").alias("bound")),
        "bounds",
    )
    replicas = candidates.join(broadcast(bounds), "cell").filter(
        col("distance") >= col("bound")
    )
    group = typed_literal(groups.tolist(), "array<int>")[col("cell")].alias("group")
    output_cols = ["id", "vector"]
    return (
        queries.select(*output_cols, group),
        replicas.select(*output_cols, "group"),
        sphere.width,
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_tile: int = 512,
    candidates_per_tile: int = 4096,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query.

    Both inputs must come from ``quantize``. Each output row has the ``query_id``, a 1-based
    ``rank``, the candidate's ``vec_id`` and the ``score``. Ties are broken by lowest id, and
    self-matches (same id) are excluded. If there are fewer than ``k`` candidates, all are returned.
    If either input is empty, so is the result. Shorter vectors are zero-padded.
    """
    if queries.isEmpty() or candidates.isEmpty():
        scores = empty_table(queries.sparkSession, StructType.fromDDL(_SCORE_SCHEMA))
    else:
        queries, replicas, width = group_by_pivots(
            queries, candidates, k, queries_per_tile
        )
        tiles = _build_tiles(queries, replicas, queries_per_tile, candidates_per_tile)
        scores = map_batches(
            cluster_by_key(tiles, "tile"), _solve_tiles, _SCORE_SCHEMA, width, k
        )
    ranked = top_per_group(scores, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _build_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    queries_per_tile: int,
    candidates_per_tile: int,
) -> DataFrame:
    """Split each group into query and candidate blocks, with one ``tile`` per pair of blocks."""

    def count_blocks(df: DataFrame, block_size: int) -> Column:
        counts = dict(df.groupBy("group").count().collect())
        block_counts = [
            math.ceil(counts.get(group, 1) / block_size) for group in range(MAX_PIVOTS)
        ]
        return typed_literal(block_counts, "array<bigint>")[col("group")]

    def assign_tiles(
        df: DataFrame, num_blocks: Column, num_other_blocks: Column, is_query: bool
    ) -> DataFrame:
        block = pmod(xxhash64("id"), num_blocks)
        tile = (
            xxhash64("group", block, "met")
            if is_query
            else xxhash64("group", "met", block)
        )
        return df.withColumn(
            "met", explode(sequence(lit(0), num_other_blocks - 1))
        ).select(tile.alias("tile"), lit(is_query).alias("is_query"), "id", "vector")

    query_blocks = count_blocks(queries, queries_per_tile)
    candidate_blocks = count_blocks(candidates, candidates_per_tile)
    return assign_tiles(queries, query_blocks, candidate_blocks, True).union(
        assign_tiles(candidates, candidate_blocks, query_blocks, False)
    )
