"""Prefilter a corpus to the regions that may contain duplicate windows.

A window's anchor is the minimum hash of its fixed-length shingles (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). It depends only on the window's content, so equal windows have equal anchors.
Adjacent windows usually take their anchor from the same shingle and form a run. A run with a
unique anchor cannot contain a duplicate window, so it is enough to shuffle one small record per
run instead of one per window, with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tablewright.llm import arrays, blocks
from tablewright.llm.steps import (
    Batches,
    map_batches,
    checkpoint_step,
    checkpoint_result,
)

# Shorter shingles produce fewer runs, but more of them repeat by chance.
_ANCHOR_WIDTH_RATIO = 0.6

# Duplicate anchors within this many bytes of text are detected map-side, before the shuffle.
_COMBINED_BYTES = 2**22

# Bytes of text to hash at a time, sized to keep the working set in the CPU cache.
_HASHED_BYTES = 2**18


class Runs(NamedTuple):
    """Spans of a batch's ``flat_bytes``, each covering distinct windows that share an anchor."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


RunFinder = Callable[[pa.Array, int], Runs]


def _find_anchor_runs(tokens: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    shingle_size = math.ceil(_ANCHOR_WIDTH_RATIO * window)
    shingle_hashes = arrays.mix64(arrays.window_hashes(tokens, shingle_size), 0)
    anchors = arrays.window_minima(shingle_hashes, window - shingle_size + 1)
    # Start a new run where another shingle becomes or ties the minimum, and at text boundaries.
    is_run_start = shingle_hashes[window - shingle_size :] == anchors
    is_run_start[1:] |= anchors[1:] != anchors[:-1]
    boundaries = np.concatenate([offsets, offsets - window + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )

    starts = np.flatnonzero(is_run_start)
    ends = np.append(starts, len(anchors))[1:] + window - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[rows + 1]
    return Runs(
        rows[in_bounds],
        starts[in_bounds],
        ends[in_bounds],
        anchors[starts[in_bounds]].view(np.int64),
    )


def max_run_length(window: int) -> int:
    """Return a run's maximum length in bytes or words, given that its windows share a shingle."""
    return 2 * window - math.ceil(_ANCHOR_WIDTH_RATIO * window)


def byte_runs(texts: pa.Array, window: int) -> Runs:
    """Find the anchor runs for sliding windows of ``window`` bytes."""
    data, offsets = arrays.flat_bytes(texts)
    return _find_anchor_runs(data.astype(np.uint64), offsets, window)


def word_runs(texts: pa.Array, window: int) -> Runs:
    """Find the anchor runs for sliding windows of ``window`` words."""
    words = arrays.Words(texts)
    runs = _find_anchor_runs(words.hashes(), words.offsets, window)
    return runs._replace(
        starts=words.starts[runs.starts], ends=words.ends[runs.ends - 1]
    )


def _marked_runs(
    batches: Batches, find_runs: RunFinder, window: int
) -> Iterator[tuple]:
    """Yield each run's anchor, span and document id. A negated span flags a known duplicate."""
    for batch in arrays.slice_batches(batches, _COMBINED_BYTES):
        chunk_runs = []
        for chunk in arrays.slice_batches([batch], _HASHED_BYTES):
            runs, (_, offsets) = find_runs(chunk["text"], window), arrays.flat_bytes(
                chunk["text"]
            )
            spans = (runs.ends - runs.starts) << 32 | (runs.starts - offsets[runs.rows])
            chunk_runs.append(
                (chunk["doc_id"].to_numpy()[runs.rows], runs.anchors, spans)
            )
        doc_ids, anchors, spans = map(np.concatenate, zip(*chunk_runs))
        # To avoid skew, only an anchor's first run is keyed by it. The rest spread over all tasks.
        codes, _ = pd.factorize(anchors)
        is_repeat = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
        synthetic_keys = arrays.mix64(doc_ids.view(np.uint64), 0).view(np.int64) + spans
        flagged_spans = np.where(np.bincount(codes)[codes] > 1, -spans, spans)
        yield np.where(is_repeat, synthetic_keys, anchors), flagged_spans, doc_ids


def _anchor_records(
    batches: Batches, find_runs: RunFinder, window: int, buckets: int
) -> Iterator[dict]:
    return blocks.pack_all(buckets, _marked_runs(batches, find_runs, window))


def _recurring_records(batches: Batches, buckets: int) -> Iterator[dict]:
    """Pack the document id and span of each record that is flagged or has a duplicate anchor."""

    def iter_duplicates() -> Iterator[tuple]:
        for anchors, spans, doc_ids in blocks.unpack(batches, 3):
            is_duplicate = (spans < 0) | pd.Series(anchors).duplicated(
                keep=False
            ).to_numpy()
            yield doc_ids[is_duplicate], np.abs(spans[is_duplicate])

    return blocks.pack_all(buckets, iter_duplicates())


def _cut_regions(batches: Batches) -> Iterator[dict]:
    for batch in arrays.slice_batches(batches):
        data, offsets = arrays.flat_bytes(batch["text"])
        spans, rows = arrays.flat_list(batch["spans"])
        lengths, starts = np.divmod(spans.to_numpy(), 2**32)
        starts += offsets[rows]
        starts, ends, rows = arrays.merge_spans(starts, starts + lengths, rows)
        content = data[arrays.concat_ranges(starts, ends - starts)]
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts - offsets[rows],
            "text": arrays.binary_array(
                content, arrays.lengths_to_offsets(ends - starts)
            ),
        }


def recurring_regions(texts: DataFrame, find_runs: RunFinder, window: int) -> DataFrame:
    """Return disjoint text regions that together cover every occurrence of a duplicate window.

    Each region has a unique ``region_id``, a ``doc_id``, a ``start`` byte offset, and its bytes as
    ``text``. The result is checkpointed.
    """

    def build_regions() -> DataFrame:
        buckets = blocks.bucket_count(texts)
        # Sort so that a retried task forms the same batches and routes records to the same buckets.
        sorted_texts = texts.sortWithinPartitions("doc_id")
        records = map_batches(
            sorted_texts,
            _anchor_records,
            blocks.BLOCK_SCHEMA,
            find_runs,
            window,
            buckets,
        )
        duplicates = map_batches(
            blocks.partition_by_bucket(records),
            _recurring_records,
            blocks.BLOCK_SCHEMA,
            buckets,
        )
        texts_with_spans = texts.join(
            checkpoint_step(blocks.spans_by_document(duplicates), "runs"), "doc_id"
        )
        regions = map_batches(
            texts_with_spans, _cut_regions, "doc_id bigint, start int, text binary"
        )
        return regions.withColumn("region_id", monotonically_increasing_id())

    return checkpoint_result(texts.sparkSession, "regions", build_regions)
