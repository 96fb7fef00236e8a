"""Remove byte substrings that already occur in an earlier document, using sharded suffix arrays.

A corpus-wide suffix array would sort every byte, although few belong to a long repeat. Instead, the
corpus is split into runs of windows that share an anchor, and only runs with a recurring anchor are
kept. Identical windows have identical anchors, so runs can be sharded by anchor and each shard's
suffix array still finds every occurrence in the corpus. A repeat is maximal within its runs, and
fragments of a longer repeat are merged by matching their occurrences.

To avoid skew, an anchor with more runs than ``spark.tablewright.hotKeyRows`` is not sent to a
single task. Its runs are deduplicated first, and if too many remain, they are exploded into single
windows and sharded by window hash. Both paths cover the same bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewright.llm import arrays, blocks
from tablewright.llm.anchors import byte_runs, max_run_length, recurring_regions
from tablewright.llm.corpus import select_texts, deduplicate_documents
from tablewright.llm.steps import (
    Batches,
    cluster_by_key,
    map_batches,
    checkpoint_step,
    checkpoint_result,
)
from tablewright.llm.suffix_array import maximal_repeats
from tablewright.operators.skew import skew_join
from tablewright.session import get_setting
from tablewright.sources.parquet import empty_table

# Expected number of sampled rows for an anchor at the ``hotKeyRows`` threshold.
_HOT_ANCHOR_SAMPLE_HITS = 100

# Hot anchors are identified by hash slot, which bounds the data sent to each task. An anchor that
# collides with a hot one is also treated as hot, which does not change the result.
_HOT_ANCHOR_SLOTS = 2**22

# Approximate number of runs per suffix array.
_SHARD_RUNS = 10_000

# A row represents ``copies`` identical runs. ``shift`` is its byte offset in the row it came from.
_RUN_SCHEMA = (
    "doc_id bigint, copies bigint, shift int, start int, anchor bigint, content binary"
)
_REPEAT_KEY = ("first_doc_id", "first_start", "length", "occurrences")
_OCCURRENCE_SCHEMA = (
    "doc_id bigint, start int, shift int, "
    "first_doc_id bigint, first_start int, length int, occurrences bigint"
)
_CLEANED_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def _content_int64_count(min_length: int) -> int:
    return (max_run_length(min_length) + 7) // 8


def _run_records(
    batches: Batches, min_length: int, slots: np.ndarray, in_slots: bool
) -> Iterator[tuple]:
    """Yield anchor, document ID, span and padded bytes for runs inside or outside ``slots``."""
    slot_mask = np.full(_HOT_ANCHOR_SLOTS, not in_slots)
    slot_mask[slots] = in_slots
    width = 8 * _content_int64_count(min_length)
    for batch in arrays.slice_batches(batches, arrays.SLICE_BYTES // 4):
        data, offsets = arrays.flat_bytes(batch["text"])
        byte_windows = sliding_window_view(np.pad(data, (0, width)), width)
        runs = byte_runs(batch["text"], min_length)
        selected = np.flatnonzero(slot_mask[runs.anchors % _HOT_ANCHOR_SLOTS])
        for start, end in arrays.chunk_ranges(
            np.full(len(selected), width), 4 * arrays.SLICE_BYTES
        ):
            rows, starts, ends, anchors = (
                column[selected[start:end]] for column in runs
            )
            content = byte_windows[starts]
            content *= np.arange(width) < (ends - starts)[:, None]
            positions = batch["start"].to_numpy()[rows] + starts - offsets[rows]
            spans = (ends - starts) << 32 | positions
            yield anchors, batch["doc_id"].to_numpy()[rows], spans, content.view("<i8")


def _to_run_columns(records: np.ndarray) -> dict:
    """Convert a matrix of ``_run_records`` output, one row per run, to ``_RUN_SCHEMA`` columns."""
    lengths, starts = np.divmod(records[:, 2], 2**32)
    padded = records[:, 3:].view(np.uint8)
    content = padded[np.arange(padded.shape[1]) < lengths[:, None]]
    return {
        "doc_id": records[:, 1],
        "copies": np.ones_like(starts),
        "shift": np.zeros_like(starts),
        "start": starts,
        "anchor": records[:, 0],
        "content": arrays.binary_array(content, arrays.lengths_to_offsets(lengths)),
    }


def _cut_crowded_runs(
    batches: Batches, min_length: int, crowds: np.ndarray
) -> Iterator[dict]:
    for columns in _run_records(batches, min_length, crowds, in_slots=True):
        yield _to_run_columns(np.column_stack(columns))


def _pack_runs(
    batches: Batches, min_length: int, crowds: np.ndarray, buckets: int
) -> Iterator[dict]:
    return blocks.pack_all(
        buckets, _run_records(batches, min_length, crowds, in_slots=False)
    )


def _unpack_runs(batches: Batches, min_length: int) -> Batches:
    for columns in blocks.unpack(batches, 3 + _content_int64_count(min_length)):
        order = np.argsort(columns[0])
        for start in range(0, len(order), _SHARD_RUNS):
            yield pa.record_batch(
                _to_run_columns(columns.T[order[start : start + _SHARD_RUNS]])
            )


def _scan_shards(batches: Batches, min_length: int) -> Iterator[dict]:
    for shard in arrays.rebatch_by_group(batches, "anchor"):
        doc_ids, copies, shifts, starts, anchors = (
            shard[name].to_numpy()
            for name in ("doc_id", "copies", "shift", "start", "anchor")
        )
        content = shard["content"].dictionary_encode()
        strings = content.dictionary
        codes = content.indices.to_numpy()
        order, counts = np.argsort(codes), np.bincount(codes)
        code_offsets = arrays.lengths_to_offsets(counts)[:-1]
        # If an anchor has only one distinct string, that string can only repeat in full.
        _, group_ids, group_sizes = np.unique(
            anchors[order[code_offsets]], return_inverse=True, return_counts=True
        )
        window_counts = np.diff(arrays.flat_bytes(strings)[1]) - min_length + 1
        suffix_counts = np.where(group_sizes[group_ids] > 1, window_counts, 1)
        matches = maximal_repeats(
            strings, suffix_counts, np.bincount(codes, copies) > 1, min_length
        )

        rows = order[
            arrays.concat_ranges(code_offsets[matches.strings], counts[matches.strings])
        ]
        repeat_ids, _, offsets, lengths = (
            np.repeat(column, counts[matches.strings]) for column in matches
        )
        repeat_offsets = np.flatnonzero(np.diff(repeat_ids, prepend=-1))
        match_doc_ids = doc_ids[rows]
        positions = starts[rows] + offsets
        first_doc_ids = np.minimum.reduceat(match_doc_ids, repeat_offsets)[repeat_ids]
        first_doc_positions = np.where(
            match_doc_ids == first_doc_ids, positions, np.iinfo(np.int32).max
        )
        yield {
            "doc_id": match_doc_ids,
            "start": positions,
            "shift": shifts[rows] + offsets,
            "first_doc_id": first_doc_ids,
            "first_start": np.minimum.reduceat(first_doc_positions, repeat_offsets)[
                repeat_ids
            ],
            "length": lengths,
            "occurrences": np.add.reduceat(copies[rows], repeat_offsets)[repeat_ids],
        }


def _scan_blocks(batches: Batches, min_length: int) -> Iterator[dict]:
    return _scan_shards(_unpack_runs(batches, min_length), min_length)


def _sample_anchors(
    batches: Batches, min_length: int, fraction: float
) -> Iterator[dict]:
    for batch in arrays.slice_batches(batches, arrays.SLICE_BYTES // 4):
        anchors = byte_runs(batch["text"], min_length).anchors
        draws = np.random.default_rng(batch["region_id"][0].as_py()).random(
            len(anchors)
        )
        yield {"anchor": anchors[draws < fraction]}


def _find_hot_anchors(
    spark: SparkSession, sample_fn: Callable[[float], DataFrame]
) -> DataFrame:
    """Return anchors with too many runs for one task, estimated from ``sample_fn(fraction)``."""
    threshold = max(get_setting(spark, "hotKeyRows"), 2)
    fraction = min(1.0, _HOT_ANCHOR_SAMPLE_HITS / threshold)
    counts = sample_fn(fraction).groupBy("anchor").count()
    return checkpoint_step(
        counts.filter(col("count") > threshold * fraction).select("anchor"), "crowded"
    )


def _scan_deduplicated_runs(runs: DataFrame, min_length: int) -> DataFrame:
    """Scan the first copy of each distinct run, then join the matches back to every copy."""
    grouped = runs.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.min(struct("doc_id", "start")).alias("first")
    )
    distinct_runs = grouped.select(
        "anchor", "content", "copies", "first.*", lit(0).alias("shift")
    )
    distinct_runs = checkpoint_step(distinct_runs, "folded-runs")
    matches = (
        _find_occurrences(distinct_runs, min_length, are_folded=True)
        .select(
            "doc_id",
            expr("start - shift AS start"),
            col("shift").alias("offset"),
            *_REPEAT_KEY,
        )
        .join(distinct_runs.select("doc_id", "start", "content"), ["doc_id", "start"])
        .drop("doc_id", "start")
    )
    shifted_cols = [
        (col(name) + col("offset")).alias(name) for name in ("start", "shift")
    ]
    return skew_join(runs, checkpoint_step(matches, "repeats"), "content").select(
        "doc_id", *shifted_cols, *_REPEAT_KEY
    )


def _explode_windows(runs: DataFrame, min_length: int) -> DataFrame:
    offsets = explode(sequence(lit(0), length("content") - min_length))
    window = substring("content", col("offset") + 1, min_length)
    shifted_cols = {name: col(name) + col("offset") for name in ("start", "shift")}
    window_cols = {**shifted_cols, "anchor": xxhash64(window), "content": window}
    return runs.withColumn("offset", offsets).withColumns(window_cols).drop("offset")


def _find_occurrences(
    runs: DataFrame, min_length: int, are_folded: bool = False
) -> DataFrame:
    """Find repeat occurrences in ``_RUN_SCHEMA`` rows, deduplicating or splitting hot runs."""

    def scan_runs(df: DataFrame) -> DataFrame:
        return map_batches(
            cluster_by_key(df, "anchor"), _scan_shards, _OCCURRENCE_SCHEMA, min_length
        )

    hot_anchors = _find_hot_anchors(
        runs.sparkSession, partial(runs.select("anchor").sample, seed=0)
    )
    if hot_anchors.isEmpty():
        return scan_runs(runs)
    cold_occurrences = scan_runs(skew_join(runs, hot_anchors, "anchor", "left_anti"))
    hot_runs = checkpoint_step(
        skew_join(runs, hot_anchors, "anchor", "left_semi"), "crowded-runs"
    )
    if are_folded:
        return cold_occurrences.unionByName(
            _find_occurrences(_explode_windows(hot_runs, min_length), min_length)
        )
    return cold_occurrences.unionByName(_scan_deduplicated_runs(hot_runs, min_length))


def _recurring_runs(texts: DataFrame, min_length: int) -> tuple[DataFrame, DataFrame]:
    """Return bucketed blocks of non-hot recurring runs, and the repeat occurrences in hot runs."""
    spark = texts.sparkSession
    regions = recurring_regions(texts, byte_runs, min_length)
    sample_fn = partial(
        map_batches, regions, _sample_anchors, "anchor bigint", min_length
    )
    slots_df = _find_hot_anchors(spark, sample_fn).select(
        pmod("anchor", lit(_HOT_ANCHOR_SLOTS))
    )
    hot_slots = np.array([slot for (slot,) in slots_df.distinct().collect()], np.int32)

    buckets = blocks.bucket_count(
        regions, regions.agg(F.sum(length("text"))).first()[0] or 0
    )
    packed = map_batches(
        regions, _pack_runs, blocks.BLOCK_SCHEMA, min_length, hot_slots, buckets
    )
    if not len(hot_slots):
        return blocks.partition_by_bucket(packed), empty_table(
            spark, StructType.fromDDL(_OCCURRENCE_SCHEMA)
        )
    hot_runs = map_batches(
        regions, _cut_crowded_runs, _RUN_SCHEMA, min_length, hot_slots
    )
    hot_occurrences = _scan_deduplicated_runs(
        checkpoint_step(hot_runs, "crowded-runs"), min_length
    )
    return blocks.partition_by_bucket(packed), hot_occurrences


def _merge_adjacent_repeats(fragments: DataFrame) -> DataFrame:
    """Merge repeats that overlap or are adjacent at the same relative offset in all occurrences."""
    layout_hash = bit_xor(xxhash64("doc_id", col("start") - col("first_start")))
    group_keys = ["first_doc_id", "occurrences", "layout"]
    window_spec = Window.partitionBy(*group_keys).orderBy("first_start", "length")
    end = col("first_start") + col("length")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_repeats = (
        fragments.groupBy(*_REPEAT_KEY)
        .agg(layout_hash.alias("layout"))
        .withColumn("follows_gap", col("first_start") > prev_max_end)
        .withColumn("chain", count_if("follows_gap").over(window_spec))
        .groupBy(*group_keys, "chain")
        .agg(
            F.min(struct("first_start", "length")).alias("head"),
            F.max(end).alias("end"),
        )
        .select("first_doc_id", "head.*", "end")
    )
    return (
        skew_join(
            fragments,
            checkpoint_step(merged_repeats, "heads"),
            ["first_doc_id", "first_start", "length"],
        )
        .withColumn("length", col("end") - col("first_start"))
        .select(*_REPEAT_KEY, "doc_id", "start")
    )


def repeat_groups(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Return one row per occurrence of each repeat of at least ``min_length`` UTF-8 bytes.

    A repeat is identified by its earliest occurrence (``first_doc_id``, ``first_start``) and its
    ``length``. ``occurrences`` is its row count, and ``doc_id`` and ``start`` locate each one.
    A repeat extends for as long as its set of occurrences stays the same. A substring with more
    occurrences is reported as a separate repeat and may split the enclosing one.

    Repeats within a single document are included. Documents are read with ``select_texts``. Empty
    input returns no rows.
    """

    def build_groups() -> DataFrame:
        shards, hot_occurrences = _recurring_runs(select_texts(docs), min_length)
        fragments = map_batches(
            shards, _scan_blocks, _OCCURRENCE_SCHEMA, min_length
        ).unionByName(hot_occurrences)
        return _merge_adjacent_repeats(checkpoint_step(fragments, "parts"))

    return checkpoint_result(docs.sparkSession, "repeats", build_groups)


def _later_occurrences(occurrences: Iterable) -> Iterator[tuple]:
    """Yield occurrences outside each repeat's first document, merging overlapping spans."""
    for batch in occurrences:
        doc_ids, first_doc_ids, starts, lengths = (
            np.asarray(batch[name])
            for name in ("doc_id", "first_doc_id", "start", "length")
        )
        is_later = doc_ids > first_doc_ids
        doc_ids, rows = np.unique(doc_ids[is_later], return_inverse=True)
        starts = (rows << 32) + starts[is_later]
        starts, ends, rows = arrays.merge_spans(
            starts, starts + lengths[is_later], rows
        )
        yield doc_ids[rows], (ends - starts) << 32 | (starts - (rows << 32))


def _pack_later_spans(occurrences: Iterable, buckets: int) -> Iterator[dict]:
    return blocks.pack_all(buckets, _later_occurrences(occurrences))


def _scan_for_later_spans(
    batches: Batches, min_length: int, buckets: int
) -> Iterator[dict]:
    return _pack_later_spans(_scan_blocks(batches, min_length), buckets)


def _later_spans(texts: DataFrame, min_length: int) -> DataFrame:
    """Compute and checkpoint each document's ``spans`` that also occur in an earlier document."""

    def build_spans() -> DataFrame:
        shards, hot_occurrences = _recurring_runs(texts, min_length)
        buckets = blocks.bucket_count(texts)
        cold_spans = map_batches(
            shards, _scan_for_later_spans, blocks.BLOCK_SCHEMA, min_length, buckets
        )
        hot_spans = map_batches(
            hot_occurrences, _pack_later_spans, blocks.BLOCK_SCHEMA, buckets
        )
        return blocks.spans_by_document(cold_spans.union(hot_spans))

    return checkpoint_result(texts.sparkSession, "spans", build_spans)


def _remove_spans(batches: Batches, whole_characters: bool) -> Iterator[dict]:
    for batch in arrays.slice_batches(batches):
        data, offsets = arrays.flat_bytes(batch["text"])
        spans, rows = arrays.flat_list(batch["spans"])
        lengths, starts = np.divmod(spans.to_numpy(), 2**32)
        starts += offsets[rows]
        ends = starts + lengths
        if whole_characters:
            is_continuation = np.append(data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        starts, ends, rows = arrays.merge_spans(starts, ends, rows)
        yield {
            **dict(zip(batch.schema.names, batch.columns)),
            "n_bytes": np.diff(offsets),
            "n_removed": np.bincount(rows, ends - starts, len(batch)).astype(np.int64),
            "spans": arrays.span_lists(starts, ends, rows, offsets),
            "kept": arrays.delete_spans(batch["text"], starts, ends),
        }


def remove_repeated_bytes(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every ``min_length``-byte window that also occurs in a document with a lower ID.

    Each output row has ``doc_id``, ``n_bytes`` (UTF-8 length of the input text), ``n_removed``
    (bytes removed), ``spans`` (maximal removed ranges) and ``kept`` (the remaining bytes).

    Documents are read with ``select_texts``. Documents shorter than ``min_length``, including empty
    ones, are unchanged, as are documents with only internal repeats. Among exact duplicates, the
    lowest ID keeps its text. Empty input returns no rows.
    """
    texts = select_texts(docs)
    with_spans = texts.join(_later_spans(texts, min_length), "doc_id", "left")
    return map_batches(with_spans, _remove_spans, _CLEANED_SCHEMA, False)


def without_repeated_bytes(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Return the ``deduplicate_documents`` rows with text cleaned as in ``remove_repeated_bytes``.

    A character is removed if any of its bytes is, so the result stays valid UTF-8. Documents that
    lose all their text are dropped. Those whose text was already empty or null are unchanged.
    """
    text = coalesce("text", lit("")).alias("text")
    # Empty the text in the struct, preserving only whether it was null.
    row = struct("*").withField("text", left("text", lit(0))).alias("row")
    deduplicated = deduplicate_documents(docs).select(
        col("doc_id").cast("long"), text, row
    )
    with_spans = deduplicated.join(
        _later_spans(deduplicated.drop("row"), min_length), "doc_id", "left"
    )
    schema = StructType.fromDDL("n_removed bigint, kept string").add(
        deduplicated.schema["row"]
    )
    cleaned_text = when(col("row.text").isNotNull(), col("kept"))
    return (
        map_batches(with_spans, _remove_spans, schema, True)
        .filter((col("n_removed") == 0) | (col("kept") != ""))
        .select(col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )
