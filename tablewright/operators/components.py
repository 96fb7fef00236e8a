"""Connected components for clustering records that are transitively linked by shared values.

Records that share a value are linked to the one with the lowest id rather than pairwise, so the
edge count is linear in the number of records. The graph is then reduced by randomized contraction
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): every node merges
into its lowest-ranked neighbour. Each iteration removes a constant fraction of the nodes, so even
a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tablewright.operators.skew import skew_join, with_group_totals
from tablewright.session import get_setting
from tablewright.sources.scratch import materialize, materialize_with_cleanup


def star_edges(df: DataFrame, node: str, join_keys: Sequence[str]) -> DataFrame:
    """Build ``(src, dst)`` edges from each node to the lowest node with the same ``join_keys``.

    List the highest-cardinality column first, since the join sorts by it.
    """
    df = df.select(node, *join_keys).dropna()
    hubs = (
        df.groupBy(*join_keys)
        .agg(F.min(node).alias("dst"), F.max(node).alias("_highest"))
        .where(col("dst") != col("_highest"))
        .drop("_highest")
    )
    return (
        skew_join(df, hubs, join_keys)
        .where(col(node) != col("dst"))
        .select(col(node).alias("src"), "dst")
        .distinct()
    )


def _choose_merges(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-ranked of itself and its neighbours."""

    def rank_node(node: str) -> Column:
        # The first iteration ranks nodes by id, which contracts each star into its hub in one pass.
        rank = xxhash64(lit(step), node) if step else lit(0)
        return struct(rank.alias("rank"), col(node).alias("node"))

    min_endpoint = least(rank_node("src"), rank_node("dst"))
    endpoints = edges.select(
        explode(array("src", "dst")).alias("node"), min_endpoint.alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def _relabel(df: DataFrame, columns: Sequence[str], merges: DataFrame) -> DataFrame:
    """Replace node ids in ``columns`` of a materialized table with their merge targets, if any."""
    joined = df
    for column in columns:
        joined = skew_join(
            joined, merges.toDF(column, f"_new_{column}"), column, "left", probe=df
        )
    relabelled = joined.withColumns({c: coalesce(f"_new_{c}", c) for c in columns})
    return relabelled.select(*df.columns)


def _contract(edges: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        _relabel(edges, ["src", "dst"], merges)
        .where(col("src") != col("dst"))
        .select(greatest("src", "dst").alias("src"), least("src", "dst").alias("dst"))
        .distinct()
    )


def _solve_locally(edges: DataFrame) -> DataFrame:
    """Compute the components in a single task. The caller must check that the graph fits."""

    def find_components(batches):
        frames = list(batches)
        if not frames:
            return
        graph = pd.concat(frames)
        codes, nodes = pd.factorize(pd.concat([graph["src"], graph["dst"]]))
        src, dst = np.split(codes, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            low, high = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    return edges.repartition(1).mapInPandas(
        find_components, edges.toDF("node", "component").schema
    )


def _label_components(edges: DataFrame) -> DataFrame:
    max_edges_per_task = get_setting(edges.sparkSession, "edgesPerTask")
    merge_history = []
    for step in itertools.count():
        edges = materialize(edges, "edges")
        if edges.count() <= max_edges_per_task:
            break
        merge_history.append(materialize(_choose_merges(edges, step), "merges"))
        edges = _contract(edges, merge_history[-1])

    labels = _solve_locally(edges)
    for merges in reversed(merge_history):
        labels = _relabel(merges, ["component"], materialize(labels, "components"))
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(src, dst)`` edges with a representative of its ``component``.

    Intermediate results stay in the shared checkpoint directory until the labels are materialized.
    Contraction stops once at most ``spark.tablewright.edgesPerTask`` edges remain.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _label_components(edges), "components"
    )


def with_clusters(
    nodes: DataFrame, node: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add a ``cluster`` column and any per-cluster aggregates. Isolated nodes form singletons.

    ``nodes`` must have one row per node.
    """
    labels = connected_components(edges).toDF(node, "cluster")
    clustered = nodes.join(labels, node, "left").withColumn(
        "cluster", coalesce("cluster", node)
    )
    if not aggregates:
        return clustered
    return with_group_totals(
        materialize(clustered, "clusters"), "cluster", **aggregates
    )
