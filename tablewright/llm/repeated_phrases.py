"""Remove duplicate passages of a minimum length from a corpus, using Aho-Corasick automata.

1. Anchors filter the corpus down to candidate regions that could repeat.
2. Counting the 96-bit fingerprints of their windows confirms the duplicates. Adjacent windows that
   always occur together are merged into one passage, whose text is read from a single occurrence.
3. Documents are processed in shards. Each shard builds an automaton from the passages whose first
   window it contains, then scans its documents to locate every exact word-level match.

As a result, automaton size does not grow with the corpus, and a passage that appears in a third of
all documents is only counted. Its occurrences are never collected into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, min_by, struct

from tablewright.llm import arrays
from tablewright.llm.anchors import recurring_regions, word_runs
from tablewright.llm.corpus import select_texts
from tablewright.llm.steps import (
    Batches,
    cluster_by_key,
    map_batches,
    checkpoint_step,
    checkpoint_result,
)
from tablewright.operators.lookup import apply_bloom_filter
from tablewright.operators.skew import skew_join

# Longer passages are split into overlapping chunks to bound the depth of the automaton.
_MAX_PASSAGE_WINDOWS = 2048

# Bytes of document text per automaton. A larger automaton is slower per word.
_SHARD_BYTES = 2**17

_WINDOW_SCHEMA = "doc_id bigint, region_id bigint, position int, fingerprint bigint, check int, next_word bigint"
_PASSAGE_SCHEMA = "fingerprint bigint, passage string, n_words int, occurrences bigint"
_CLEANED_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, text string"
)


def _fingerprint_windows(batches: Batches, window: int) -> Iterator[dict]:
    for batch in arrays.slice_batches(batches):
        words = arrays.Words(batch["text"])
        counts = words.counts - window + 1
        rows = arrays.segment_ids(counts)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        hashes = words.hashes()
        fingerprints = arrays.window_hashes(hashes, window)[starts]
        check_hashes = arrays.window_hashes(words.hashes(seed=1), window)[starts]
        next_words = np.roll(hashes, -window)[starts]
        next_words[np.cumsum(counts) - 1] = 0
        # Duplicate windows within a region all use the position of the first occurrence.
        window_keys = fingerprints + arrays.mix64(rows.astype(np.uint64), 0)
        _, first_indices, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "region_id": batch["region_id"].take(rows),
            "position": (starts - words.offsets[rows])[first_indices][inverse],
            "fingerprint": fingerprints.view(np.int64),
            "check": check_hashes.view(np.int64) >> 32,
            "next_word": next_words.view(np.int64),
        }


def _join_windows(batches: Batches, window: int) -> Iterator[dict]:
    """Merge adjacent windows into a passage when neither ever occurs without the other."""
    for batch in arrays.slice_batches(batches):
        words, (data, _) = arrays.Words(batch["text"]), arrays.flat_bytes(batch["text"])
        windows, rows = arrays.flat_list(batch["windows"])
        starts = words.offsets[rows] + windows.field("position").to_numpy()
        order = np.argsort(starts)
        starts = starts[order]
        windows = windows.take(order)
        counts = windows.field("occurrences").to_numpy()
        is_branching = np.asarray(windows.field("forks"))

        is_start = windows.field("position").to_numpy() % _MAX_PASSAGE_WINDOWS == 0
        is_start[0] = True
        is_start[1:] |= (
            is_branching[:-1] | (np.diff(starts) != 1) | (np.diff(counts) != 0)
        )
        first_words = starts[is_start]
        last_words = starts[np.roll(is_start, -1)] + window - 1
        spans = zip(words.starts[first_words].tolist(), words.ends[last_words].tolist())
        yield {
            "fingerprint": arrays.window_hashes(words.hashes(), window)[
                first_words
            ].view(np.int64),
            "passage": [data[start:end].tobytes() for start, end in spans],
            "n_words": last_words - first_words + 1,
            "occurrences": counts[is_start],
        }


def _confirm_passages(regions: DataFrame, window: int) -> DataFrame:
    min_next_word = F.min("next_word")
    recurring = (
        map_batches(regions, _fingerprint_windows, _WINDOW_SCHEMA, window)
        .groupBy("fingerprint", "check")
        .agg(
            F.min("region_id").alias("region_id"),
            min_by("position", "region_id").alias("position"),
            count("*").alias("occurrences"),
            ((min_next_word != F.max("next_word")) | (min_next_word == 0)).alias(
                "forks"
            ),
        )
        .filter(col("occurrences") > 1)
    )
    windows = collect_list(struct("position", "occurrences", "forks")).alias("windows")
    region_windows = checkpoint_step(
        cluster_by_key(recurring, "region_id").groupBy("region_id").agg(windows),
        "windows",
    )
    return map_batches(
        regions.join(region_windows, "region_id"),
        _join_windows,
        _PASSAGE_SCHEMA,
        window,
    )


def recurring_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return each repeated ``passage`` in the corpus with its ``n_words`` and ``occurrences``.

    Every repeated sequence of ``window`` words belongs to exactly one passage. Documents are read
    and tokenized as in ``remove_repeated_phrases``.
    """
    regions = recurring_regions(select_texts(docs), word_runs, window)
    return _confirm_passages(regions, window).drop("fingerprint")


def _passages_by_document(texts: DataFrame, window: int) -> DataFrame:
    regions = recurring_regions(texts, word_runs, window)
    passages = checkpoint_step(
        _confirm_passages(regions, window).select("fingerprint", "passage"), "passages"
    )
    windows = map_batches(regions, _fingerprint_windows, _WINDOW_SCHEMA, window)
    candidates = apply_bloom_filter(
        windows.select("doc_id", "fingerprint"), passages, ["fingerprint"]
    )
    matches = skew_join(
        checkpoint_step(candidates.distinct(), "openings"), passages, "fingerprint"
    )
    return matches.groupBy("doc_id").agg(collect_list("passage").alias("passages"))


def _find_passage_spans(words: arrays.Words, num_docs: int) -> tuple[np.ndarray, ...]:
    """Return merged match spans in the first ``num_docs`` texts, using the rest as patterns."""
    codes = tuple(words.codes.tolist())
    offsets = words.offsets.tolist()
    automaton = ahocorasick.Automaton(
        ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE
    )
    for start, end in pairwise(offsets[num_docs:]):
        automaton.add_word(codes[start:end])
    matches = []
    if len(automaton):
        automaton.make_automaton()
        for row, (start, end) in enumerate(pairwise(offsets[: num_docs + 1])):
            for last, length in automaton.iter(codes[start:end]):
                matches.append((start + last + 1 - length, start + last + 1, row))
    return arrays.merge_spans(*np.array(matches, np.int64).reshape(-1, 3).T)


def _remove_passages(batches: Batches) -> Iterator[dict]:
    for shard in arrays.slice_batches(batches, _SHARD_BYTES):
        texts, num_docs = shard["text"], len(shard)
        words = arrays.Words(
            pa.concat_arrays([texts, shard["passages"].flatten().unique()])
        )
        starts, ends, rows = _find_passage_spans(words, num_docs)
        # Remove each word together with its trailing whitespace.
        next_word_starts = np.append(words.starts, words.byte_offsets[-1])[ends]
        byte_ends = np.minimum(next_word_starts, words.byte_offsets[rows + 1])
        yield {
            "doc_id": shard["doc_id"],
            "n_words": words.counts[:num_docs],
            "n_removed": np.bincount(rows, ends - starts, num_docs).astype(np.int64),
            "spans": arrays.span_lists(
                starts, ends, rows, words.offsets[: num_docs + 1]
            ),
            "text": arrays.delete_spans(texts, words.starts[starts], byte_ends),
        }


def remove_repeated_phrases(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including those within a single document. Words are split on ASCII
    whitespace and compared without normalization. Each output row has ``doc_id``, ``n_words``,
    ``n_removed``, the removed ``spans`` as word positions, and the remaining ``text``.

    Documents are read with ``select_texts``. Documents with fewer than ``window`` words, including
    empty ones, are unchanged. Identical texts with different IDs are removed from every copy. Empty
    input returns no rows.
    """
    texts = select_texts(docs)
    doc_passages = checkpoint_result(
        docs.sparkSession, "routes", lambda: _passages_by_document(texts, window)
    )
    return map_batches(
        texts.join(doc_passages, "doc_id", "left"), _remove_passages, _CLEANED_SCHEMA
    )
