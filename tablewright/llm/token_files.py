"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map.

Documents are concatenated in ``doc_id`` order. Each range partition is written to one file, with
one sequence per row:

- ``input_ids``: a fixed-size list of 16-bit ids, or of 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list that is false for padding (only in a file's last row);
- ``doc_ids`` and ``doc_ends``: the documents that end in this row, and their exclusive end offsets.

The Parquet table ``manifest`` lists the files in order, with the byte offset of every record batch,
so any sequence can be read with one seek. The manifest is written last. Each task attempt writes a
uniquely named file and readers only use listed files, so failed or retried tasks cannot corrupt the
output.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.llm.arrays import binary_array, flat_list, list_array, slice_batches
from tablewright.llm.corpus import select_texts
from tablewright.llm.steps import Batches, map_batches, checkpoint_step
from tablewright.llm.tokens import ENCODE_BATCH_BYTES, Encoder
from tablewright.sources import files

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, tokens bigint, sequences bigint, "
    "batch_rows int, batch_offsets array<bigint>"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class _Layout:
    length: int
    batch_rows: int
    pad_id: int
    id_type: type

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(self.id_type), self.length),
                "attention_mask": pa.list_(pa.bool_(), self.length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )

    def batch(
        self, ids: np.ndarray, doc_ids: np.ndarray, doc_ends: np.ndarray
    ) -> pa.RecordBatch:
        num_rows = math.ceil(len(ids) / self.length)
        padded = np.full(num_rows * self.length, self.pad_id, self.id_type)
        padded[: len(ids)] = ids
        mask = np.repeat([True, False], [len(ids), len(padded) - len(ids)])
        end_rows = (doc_ends - 1) // self.length
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, self.length),
            pa.FixedSizeListArray.from_arrays(mask, self.length),
            list_array(doc_ids, end_rows, num_rows),
            list_array(
                (doc_ends - end_rows * self.length).astype(np.int32), end_rows, num_rows
            ),
        ]
        return pa.record_batch(columns, schema=self.schema)


def _sequence_batches(batches: Batches, encoder: Encoder, layout: _Layout) -> Batches:
    """Tokenize and pack documents into full batches of sequences, then yield any remainder."""
    batch_tokens = layout.length * layout.batch_rows
    ids = np.zeros(0, np.uint32)
    doc_ids = np.zeros(0, np.int64)
    ends = np.zeros(0, np.int64)
    for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
        new_ids, offsets = encoder.encode(batch["text"])
        doc_ids = np.concatenate([doc_ids, batch["doc_id"].to_numpy()])
        ends = np.concatenate([ends, len(ids) + offsets[1:]])
        ids = np.concatenate([ids, new_ids])
        while len(ids) >= batch_tokens:
            n_docs = np.searchsorted(ends, batch_tokens, "right")
            yield layout.batch(ids[:batch_tokens], doc_ids[:n_docs], ends[:n_docs])
            ids = ids[batch_tokens:]
            doc_ids = doc_ids[n_docs:]
            ends = ends[n_docs:] - batch_tokens
    if len(ids):
        yield layout.batch(ids, doc_ids, ends)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark location, which is not URL-encoded."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + folder.removeprefix(
            "file:"
        ).lstrip("/")
    if "://" not in folder:
        return fs.LocalFileSystem(use_mmap=True), folder
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_file(
    batches: Batches, folder: str, encoder: Encoder, layout: _Layout
) -> Iterator[dict]:
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    first_doc_id = first_batch["doc_id"][0].as_py()
    file_name = f"from-{first_doc_id}-{uuid.uuid4().hex}.arrows"
    file_system, path = _resolve_filesystem(folder)
    batch_offsets = []
    num_tokens = 0
    num_sequences = 0
    with file_system.open_output_stream(f"{path}/{file_name}") as sink:
        with pa.ipc.new_stream(sink, layout.schema) as writer:
            for batch in _sequence_batches(
                chain([first_batch], batches), encoder, layout
            ):
                writer.write_batch(batch)
                batch_offsets.append(sink.tell() - pa.ipc.get_record_batch_size(batch))
                num_tokens += batch["attention_mask"].values.true_count
                num_sequences += batch.num_rows
    yield {
        "file": [file_name],
        "first_doc_id": [first_doc_id],
        "tokens": [num_tokens],
        "sequences": [num_sequences],
        "batch_rows": [layout.batch_rows],
        "batch_offsets": [batch_offsets],
    }


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    length: int = 2048,
    batch_rows: int = 256,
    pad_id: int = 0,
) -> None:
    """Tokenize documents and write sequences of ``length`` tokens to a new or empty ``folder``.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each task holds one batch in
    memory at a time.

    Documents are read with ``select_texts``. An empty or null text produces only the end token, and
    a long text spans as many sequences as needed. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.list_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    files.make_folder(spark, folder)
    fits_uint16 = max(encoder.highest_id(), pad_id) < 2**16
    layout = _Layout(
        length, batch_rows, pad_id, np.uint16 if fits_uint16 else np.uint32
    )

    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    output_uri = files.qualify_path(spark, folder)
    manifest = checkpoint_step(
        map_batches(
            sorted_docs, _write_file, _MANIFEST_SCHEMA, output_uri, encoder, layout
        ),
        "files",
    )
    # An unpartitioned window is safe here because there is only one row per file.
    running_window = Window.orderBy("first_doc_id")
    offset_columns = {
        "first_token": F.sum("tokens").over(running_window) - col("tokens"),
        "first_sequence": F.sum("sequences").over(running_window) - col("sequences"),
    }
    manifest.withColumns(offset_columns).write.parquet(f"{folder}/{_MANIFEST}")


def _read_files(batches: Batches, folder: str) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["first_token"]
        ids = np.zeros(0, "<u4")
        with file_system.open_input_file(f"{path}/{entry['file']}") as source:
            for batch in pa.ipc.open_stream(source):
                ends, end_rows = flat_list(batch["doc_ends"])
                ends = (
                    len(ids)
                    + end_rows * batch["input_ids"].type.list_size
                    + ends.to_numpy()
                )
                unpadded = batch["input_ids"].values.filter(
                    batch["attention_mask"].values
                )
                ids = np.concatenate([ids, unpadded.to_numpy()], dtype="<u4")
                offsets = np.concatenate([[0], ends])
                yield {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(ids, offsets * ids.itemsize),
                }
                start, ids = start + offsets[-1], ids[offsets[-1] :]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into one row per document. Each file is read by a single task.

    The columns are ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). Offsets, counts and ids all exclude padding.
    """
    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}").select("file", "first_token")
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "first_token")
    return map_batches(
        partitioned, _read_files, _DOCUMENT_SCHEMA, files.qualify_path(spark, folder)
    )


class TokenSequences:
    """Random access to a folder's sequences for data loaders. Does not require a Spark session."""

    def __init__(self, folder: str):
        self._file_system, self._path = _resolve_filesystem(folder)
        manifest = pq.read_table(
            f"{self._path}/{_MANIFEST}", filesystem=self._file_system
        )
        self._files = manifest.sort_by("first_sequence")
        self._firsts = self._files["first_sequence"].to_numpy()
        self._count = int(self._files["sequences"].to_numpy().sum())

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask, as zero-copy views for local files."""
        if not 0 <= index < self._count:
            raise IndexError(f"There is no sequence {index} among {self._count}.")
        file_index = int(np.searchsorted(self._firsts, index, "right")) - 1
        batch_rows = self._files["batch_rows"][file_index].as_py()
        batch_index, row = divmod(index - int(self._firsts[file_index]), batch_rows)
        path = f"{self._path}/{self._files['file'][file_index].as_py()}"
        with self._file_system.open_input_file(path) as source:
            schema = pa.ipc.read_schema(source)
            source.seek(self._files["batch_offsets"][file_index][batch_index].as_py())
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )
