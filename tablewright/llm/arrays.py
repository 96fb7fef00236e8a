"""NumPy views of Arrow batches, for vectorized text processing without per-word loops."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text to process at a time, which bounds the size of intermediate arrays.
SLICE_BYTES = 2**20

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each exceeding ``limit`` by at most its last element."""
    _, chunk_starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // limit, return_index=True
    )
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes of ``text``."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group is split. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one contiguous byte array, with the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array, rows: np.ndarray, row_count: int
) -> pa.Array:
    """Build an Arrow array with one list per row from values sorted by row index."""
    offsets = lengths_to_offsets(np.bincount(rows, minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flat_list(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into its elements and their row indices. Null lists count as empty."""
    return lists.flatten(), segment_ids(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. Later rows must have higher offsets."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    rows = rows[order]
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    return starts[is_span_start], ends[np.roll(is_span_start, -1)], rows[is_span_start]


def span_lists(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a list of ``(start, end)`` spans for each row, relative to that row's offset."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return list_array(spans, rows, len(offsets) - 1)


def delete_spans(texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove sorted, disjoint spans from the texts. Spans index into their ``flat_bytes``."""
    data, offsets = flat_bytes(texts)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return binary_array(data[keep_mask], offsets - removed_before)


def mix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded, bijective bit mixer to unsigned 64-bit values."""
    mixed = values * np.uint64(pow(_GOLDEN_RATIO, 2 * seed + 1, 2**64))
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` unsigned 64-bit values."""
    return _rolling_reduce(
        values, width, lambda left, right, seed: mix64(left, seed) + right
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _rolling_reduce(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


class Words:
    """A batch of texts tokenized on ASCII whitespace.

    ``starts`` and ``ends`` locate each word in the texts' ``flat_bytes``. ``offsets`` holds the
    index of each text's first word, and ``codes`` holds each word's index in ``vocabulary``.
    """

    def __init__(self, texts: pa.Array):
        data, self.byte_offsets = flat_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        words = binary_array(
            data[in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.codes = words.indices.to_numpy()
        self.vocabulary = words.dictionary

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        vocab_hashes = [xxhash.xxh3_64_intdigest(word, seed) for word in unique_words]
        return np.array(vocab_hashes, np.uint64)[self.codes]
