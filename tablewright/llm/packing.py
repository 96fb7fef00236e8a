"""Build single-document training sequences with power-of-two lengths.

Each document is split into as many maximum-length sequences as possible, and the remainder by the
binary decomposition of its length (Pouransari et al., "Dataset decomposition", 2024). A training
batch is drawn from one length bucket, so it has no padding and no cross-document attention.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tablewright.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    segment_ids,
    slice_batches,
)
from tablewright.llm.corpus import select_texts
from tablewright.llm.steps import Batches, map_batches
from tablewright.llm.tokens import ENCODE_BATCH_BYTES, Encoder
from tablewright.sources.parquet import SCAN_WRITE_OPTIONS, read_table
from tablewright.sources.scratch import scratch_folder

_SEQUENCE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def power_of_two_chunks(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, longest first within a document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // lengths
    counts[:, 1:] %= 2
    return segment_ids(counts.sum(axis=1)), np.repeat(
        np.tile(lengths, len(sizes)), counts.ravel()
    )


def _decompose(batches: Batches, encoder: Encoder, max_length: int) -> Iterator[dict]:
    for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
        token_ids, doc_offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(doc_offsets)
        doc_indices, lengths = power_of_two_chunks(doc_lengths, max_length)
        offsets = lengths_to_offsets(lengths)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": offsets[:-1] - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": binary_array(
                token_ids.astype("<u4", copy=False), offsets * token_ids.itemsize
            ),
        }


def pack_by_length(
    docs: DataFrame, encoder: Encoder, max_length: int = 1024, path: str | None = None
) -> DataFrame:
    """Write the documents' token sequences to Parquet, partitioned by ``length``, and return them.

    Each row has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    (the document's token count), ``ids`` (little-endian uint32) and a unique ``sequence_id``.
    Every token is in exactly one sequence, and no text or tokens are shuffled. ``path`` must not
    exist yet and defaults to a scratch folder.

    Documents are normalized by ``select_texts``. An empty or null text produces one sequence with
    only the end token. Identical texts are not deduplicated. Empty input produces no sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"The longest sequence must be a power of two, not {max_length}."
        )
    spark = docs.sparkSession
    path = path or f"{scratch_folder(spark, 'sequences')}/buckets"
    chunks = map_batches(
        select_texts(docs), _decompose, _SEQUENCE_SCHEMA, encoder, max_length
    )
    # Writing makes the sequence ids stable: a retried task replaces all of its own output.
    sequences = chunks.withColumn("sequence_id", monotonically_increasing_id())
    sequences.write.options(**SCAN_WRITE_OPTIONS).partitionBy("length").parquet(path)
    return read_table(spark, path, sequences.schema).select(sequences.columns)
