"""Group near-duplicate documents using SetSketch locality-sensitive hashing (LSH) on word shingles.

Documents with identical shingle sets are deduplicated first. The rest share an LSH bucket whenever
a band of their registers matches. Each bucket's most central member is its hub, and buckets with
the same hub merge into one candidate group (a "circle"), so a cluster that collides in twenty bands
is processed once. Candidate pairs are filtered by estimated Jaccard similarity, then verified on
their full shingle sets, in two passes:

1. Compare each member with its hub. This connects most of a cluster at a cost linear in its size.
2. Compare members that are still in different components pairwise, in tiles of bounded size.
   Oversized groups are first pruned of members with too many unique shingles to match any other,
   such as documents that only share a long footer.

Pairs stay local to their tile; only edges that merge two components are emitted. Bucket sizes are
not capped, so an edge is missed only if no band matches or the estimate wrongly rejects it. The
bands are derived from the threshold to keep the false negative rate below one in a million, even
for pairs exactly at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tablewright.llm import arrays, setsketch
from tablewright.llm.corpus import select_texts
from tablewright.llm.steps import (
    Batches,
    cluster_by_key,
    map_batches,
    checkpoint_step,
    checkpoint_result,
)
from tablewright.operators.components import connected_components
from tablewright.operators.labelled import explode_structs, make_struct
from tablewright.operators.lookup import apply_bloom_filter
from tablewright.operators.skew import skew_join, with_group_totals

# Log-likelihood ratio cutoff: skip verifying a pair if its sketches are e**16 times more likely
# under a similarity below the threshold than above it.
_EVIDENCE_THRESHOLD = 16.0

_PAIR_BATCH_SIZE = 20_000

# Maximum probability that a pair at the similarity threshold has no matching band.
_MISS_PROBABILITY = 5e-7

# The minimum keeps estimates accurate. Bands are narrowed to avoid exceeding the maximum.
_MIN_REGISTERS = 160
_MAX_REGISTERS = 400


@dataclass(frozen=True)
class Similarity:
    """Similarity criteria and tuning parameters for near-duplicate detection.

    ``tile_size`` and ``crowded_pairs`` only affect how work is distributed, never the result.
    """

    percent: int = 75
    shingle_words: int = 5
    tile_size: int = 256
    crowded_pairs: int = 2**22

    def __post_init__(self) -> None:
        if not 1 <= self.percent <= 100:
            raise ValueError(
                f"The similarity must be from 1 to 100 percent, not {self.percent}."
            )

    def _bands_of(self, band_width: int) -> int:
        p_mismatch = max(1 - (self.percent / 100) ** band_width, _MISS_PROBABILITY)
        return math.ceil(
            max(math.log(_MISS_PROBABILITY, p_mismatch), _MIN_REGISTERS / band_width)
        )

    @property
    def band_registers(self) -> int:
        """Number of registers per band. Wider bands produce fewer false positives."""
        return next(
            (n for n in (4, 3, 2) if n * self._bands_of(n) <= _MAX_REGISTERS), 1
        )

    @property
    def bands(self) -> int:
        """Number of bands required for the threshold, e.g. 40 bands of four registers at 75%."""
        return self._bands_of(self.band_registers)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = arrays.Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = arrays.window_hashes(hashes, width)
    return [
        (
            np.unique(shingles[start : end - width + 1], return_counts=True)[0]
            if end - start >= width
            else arrays.window_hashes(hashes[start:end], end - start)
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def _sketch_texts(batches: Batches, rule: Similarity) -> Iterator[dict]:
    for batch in arrays.slice_batches(batches):
        sets = shingle_sets(batch["text"], rule.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        registers = setsketch.sketch(
            np.concatenate(sets),
            arrays.segment_ids(sizes),
            len(sets),
            rule.bands * rule.band_registers,
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "registers": [row.tobytes() for row in registers],
        }


def _candidate_pairs(batch: pa.RecordBatch, rule: Similarity) -> Iterator[np.ndarray]:
    """Yield the (left, right) row index pairs within each tile that pass the sketch filter."""
    tiles, components, sizes, is_left, is_right = (
        np.asarray(batch[name])
        for name in ("tile", "component", "n_shingles", "is_left", "is_right")
    )
    registers = arrays.flat_bytes(batch["registers"])[0].view(setsketch.REGISTER_DTYPE)
    registers = registers.reshape(len(batch), -1)
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    starts = np.searchsorted(tiles[right_rows], tiles[left_rows])
    counts = np.searchsorted(tiles[right_rows], tiles[left_rows], "right") - starts
    for begin, end in arrays.chunk_ranges(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(left_rows[begin:end], counts[begin:end])
        right = right_rows[arrays.concat_ranges(starts[begin:end], counts[begin:end])]
        min_size, max_size = np.sort([sizes[left], sizes[right]], axis=0)
        is_candidate = (components[left] != components[right]) & (
            ~is_left[right] | (left < right)
        )
        is_candidate &= 100 * min_size >= rule.percent * max_size
        left = left[is_candidate]
        right = right[is_candidate]

        estimates, evidence = setsketch.estimate_jaccard(
            registers[left],
            registers[right],
            sizes[left],
            sizes[right],
            rule.percent / 100,
        )
        is_likely = evidence < _EVIDENCE_THRESHOLD
        yield np.column_stack([left, right])[is_likely][
            np.argsort(-estimates[is_likely])
        ]


def _members_with_likely_partners(
    batches: Batches, rule: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_group(batches, "tile"):
        has_candidate = np.zeros(len(batch), bool)
        for pairs in _candidate_pairs(batch, rule):
            has_candidate[pairs] = True
        yield batch.filter(has_candidate)


def _verified_links(batches: Batches, rule: Similarity) -> Iterator[dict]:
    """Verify pairs by exact Jaccard similarity, using union-find to skip connected pairs."""
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component, component)) != component:
            parents[component] = parents.get(parent, parent)
            component = parent
        return component

    for batch in arrays.rebatch_by_group(
        arrays.slice_batches(batches, 4 * arrays.SLICE_BYTES), "tile"
    ):
        parents.clear()
        doc_ids = batch["doc_id"].to_numpy()
        components = batch["component"].to_pylist()
        sets, edges = [], []
        for chunk in arrays.slice_batches([batch]):
            sets += shingle_sets(chunk["text"], rule.shingle_words)
        for left, right in chain.from_iterable(
            p.tolist() for p in _candidate_pairs(batch, rule)
        ):
            roots = find_root(components[left]), find_root(components[right])
            if roots[0] == roots[1]:
                continue
            n_shared = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            if 100 * n_shared >= rule.percent * (
                len(sets[left]) + len(sets[right]) - n_shared
            ):
                parents[max(roots)] = min(roots)
                edges.append((left, right))
        src, dst = doc_ids[np.array(edges, np.int64).reshape(-1, 2).T]
        yield {"src": src, "dst": dst}


def _list_shingles(batches: Batches, rule: Similarity) -> Iterator[dict]:
    for batch in arrays.slice_batches(batches):
        sets = shingle_sets(batch["text"], rule.shingle_words)
        rows = arrays.segment_ids(np.array([len(shingles) for shingles in sets]))
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "shingle": np.concatenate(sets).view(np.int64),
        }


@dataclass(frozen=True)
class _SimilaritySearch:
    """Similarity search over the checkpointed ``sketches`` of distinct shingle sets."""

    texts: DataFrame
    sketches: DataFrame
    rule: Similarity

    def components(self) -> DataFrame:
        """Return the connected ``component`` label of each ``doc_id`` with at least one edge."""
        groups = self._circles()
        hub_edges = self._links(self._tiles_around_hubs(groups))
        components = connected_components(hub_edges).toDF("doc_id", "component")

        labelled = groups.join(components, "doc_id", "left").select(
            "hub", "doc_id", coalesce("component", "doc_id").alias("component")
        )
        pending = self._in_divided_circles(labelled)
        n_pairs = F.col("outsiders").cast("double") * (
            F.col("outsiders") + F.col("insiders")
        )
        is_oversized = n_pairs > self.rule.crowded_pairs
        if pending.filter(is_oversized).count():
            candidates = self._without_loners(pending.filter(is_oversized)).select(
                labelled.columns
            )
            pending = self._in_divided_circles(
                pending.filter(~is_oversized).select(labelled.columns).union(candidates)
            )
        if (
            not pending.count()
            or not (edges := self._links(self._tiles_across(pending))).count()
        ):
            return components
        return connected_components(hub_edges.union(edges)).toDF("doc_id", "component")

    def _circles(self) -> DataFrame:
        """Pair each ``doc_id`` with the ``hub`` of each of its buckets, excluding self-pairs.

        The hub is the member with the most collisions across all bands, since a text collides more
        often the closer it is to its cluster's original.
        """
        band_bytes = self.rule.band_registers * setsketch.REGISTER_DTYPE.itemsize
        band_values = substring("registers", F.col("band") * band_bytes + 1, band_bytes)
        banded = self.sketches.withColumn(
            "band", explode(sequence(lit(0), lit(self.rule.bands - 1)))
        ).select(xxhash64("band", band_values).alias("bucket"), "doc_id")
        buckets = checkpoint_step(
            banded.groupBy("bucket").count().filter(F.col("count") > 1), "buckets"
        )
        collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("doc_id"))
        members = checkpoint_step(
            skew_join(banded, buckets, "bucket").withColumn("company", collisions),
            "seats",
        )
        hub = F.max(struct("company", "doc_id"))["doc_id"].alias("hub")
        with_hubs = skew_join(
            members,
            checkpoint_step(members.groupBy("bucket").agg(hub), "hubs"),
            "bucket",
        )
        return checkpoint_step(
            with_hubs.filter("doc_id != hub").select("hub", "doc_id").distinct(),
            "circles",
        )

    def _blocks(self, count_col: str) -> Column:
        return ceil(F.col(count_col) / self.rule.tile_size)

    def _tiles_around_hubs(self, groups: DataFrame) -> DataFrame:
        """Build tiles that pair each hub with each block of its candidate group."""
        sizes = checkpoint_step(groups.groupBy("hub").count(), "hubs")
        tile = xxhash64("hub", pmod(xxhash64("doc_id"), self._blocks("count"))).alias(
            "tile"
        )
        sides = [
            make_struct(doc_id=F.col(col), is_left=col == "hub")
            for col in ("hub", "doc_id")
        ]
        members = (
            skew_join(groups, sizes, "hub")
            .select(tile, explode_structs(sides))
            .distinct()
        )
        return members.withColumns(
            {"is_right": ~F.col("is_left"), "component": F.col("doc_id")}
        )

    def _in_divided_circles(self, members: DataFrame) -> DataFrame:
        """Return the members of candidate groups that span multiple components.

        ``insiders`` and ``outsiders`` count the members in and outside the ``largest`` component.
        """
        members = checkpoint_step(members, "circles")
        group_stats = (
            members.groupBy("hub", "component")
            .count()
            .groupBy("hub")
            .agg(
                F.max(struct("count", "component"))["component"].alias("largest"),
                F.max("count").alias("insiders"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
            )
        )
        split_groups = checkpoint_step(
            group_stats.filter(F.col("outsiders") > 0), "hubs"
        )
        return checkpoint_step(skew_join(members, split_groups, "hub"), "circles")

    def _tiles_across(self, members: DataFrame) -> DataFrame:
        """Build tiles for pairwise comparison across a candidate group's components.

        Each block outside the largest component is paired with itself, each later such block, and
        each block of the largest component.
        """
        in_largest = F.col("component") == F.col("largest")
        n_outer = self._blocks("outsiders")
        n_inner = self._blocks("insiders")
        doc_hash = xxhash64("doc_id")
        block = when(in_largest, n_outer + pmod(doc_hash, n_inner)).otherwise(
            pmod(doc_hash, n_outer)
        )
        paired_blocks = sequence(
            lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        )
        return members.withColumn("met", explode(paired_blocks)).select(
            xxhash64("hub", least(block, "met"), greatest(block, "met")).alias("tile"),
            "doc_id",
            "component",
            (block <= F.col("met")).alias("is_left"),
            (block >= F.col("met")).alias("is_right"),
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune documents with too many unshared shingles to reach the similarity threshold."""
        texts = apply_bloom_filter(self.texts, members, ["doc_id"]).join(
            members, "doc_id", "left_semi"
        )
        unshared = (
            map_batches(
                texts, _list_shingles, "doc_id bigint, shingle bigint", self.rule
            )
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
            .groupBy("doc_id")
            .agg(count_if(F.col("holders") == 1).alias("unshared"))
        )
        with_sizes = members.join(
            self.sketches.select("doc_id", "n_shingles"), "doc_id"
        )
        stats = checkpoint_step(
            with_sizes.join(unshared, "doc_id", "left").fillna(0, "unshared"),
            "unshared",
        )
        min_unshared = checkpoint_step(
            stats.groupBy("hub").agg(F.min("unshared").alias("fewest")), "hubs"
        )
        max_intersection = F.col("n_shingles") - F.col("unshared")
        min_union = F.col("n_shingles") + F.col("fewest")
        can_match = 100 * max_intersection >= self.rule.percent * min_union
        return skew_join(stats, min_unshared, "hub").filter(can_match)

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return verified ``(src, dst)`` edges, joining in text only for likely matches."""
        members = cluster_by_key(
            tiles.join(self.sketches.drop("digest"), "doc_id"), "tile"
        )
        candidates = map_batches(
            members, _members_with_likely_partners, members.schema, self.rule
        )
        candidates = checkpoint_step(candidates, "members")
        with_texts = apply_bloom_filter(self.texts, candidates, ["doc_id"]).join(
            candidates, "doc_id"
        )
        schema = "src bigint, dst bigint"
        edges = map_batches(
            cluster_by_key(with_texts, "tile"), _verified_links, schema, self.rule
        )
        return checkpoint_step(edges, "links")


def near_duplicate_groups(
    docs: DataFrame, rule: Similarity = Similarity()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Text is split on ASCII whitespace and only A-Z is lowercased. Two documents match if the Jaccard
    similarity of their shingle sets is at least ``rule.percent`` percent. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the lowest id in the group) and ``kept`` (true for the
    document with that id).

    Documents are normalized by ``select_texts``. A text shorter than the shingle width is treated
    as one shingle. A text without words has no shingles and matches nothing, not even another such
    text. Empty input returns no rows.
    """
    texts = select_texts(docs)

    def assign_groups() -> DataFrame:
        schema = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
        sketches = checkpoint_step(
            map_batches(texts, _sketch_texts, schema, rule), "sketches"
        )
        aggs = [first(name).alias(name) for name in ("n_shingles", "registers")]
        by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
        deduped = checkpoint_step(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *aggs), "different-sets"
        )

        components = _SimilaritySearch(texts, deduped, rule).components()
        min_ids = with_group_totals(components, "component", lowest=F.min("doc_id"))
        digest_labels = deduped.join(min_ids, "doc_id", "left").select(
            "digest", coalesce("lowest", "doc_id").alias("lowest")
        )
        component_id = coalesce("lowest", "doc_id")
        return skew_join(
            sketches.drop("registers"), digest_labels, "digest", "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )

    return checkpoint_result(docs.sparkSession, "near-duplicates", assign_groups)
