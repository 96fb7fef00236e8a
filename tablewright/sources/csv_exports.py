"""Read folders of raw CSV exports and write cleaned tables as CSV."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablewright.functions.csv_text import is_valid_record, join_record, split_record
from tablewright.operators.labelled import make_struct
from tablewright.operators.numbering import number_rows_by_block
from tablewright.sources import files
from tablewright.sources.scratch import materialize

LINE_END = "\r\n"

# Spark's placeholder for a null or empty value in a partition folder name.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The lower 33 bits of ``monotonically_increasing_id`` hold the zero-based row index in a partition.
_ROWS_PER_TASK = 2**33


class HiddenExports(Exception):
    """Raised when an input folder contains hidden exports that Spark would silently skip."""


def _unescape(text: Column) -> Column:
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def _export_name(spark: SparkSession, folder: str) -> Column:
    """Derive the export name from the file path.

    An export is a single file or the part files in a ``file_name=<name>`` partition folder. Its
    name is its path relative to the input folder, so files with the same base name do not collide.
    """
    path = col("_metadata.file_path")
    literal_prefix = re.split(r"[*?{\[]", f"{files.qualify_path(spark, folder)}/")[0]
    base_path = substring_index(path, "/", literal_prefix.count("/"))
    rel_path = substr(path, length(base_path) + 2)
    path_suffix = substring_index(rel_path, "/", -2)
    escaped_value = substring_index(substring_index(path_suffix, "/", 1), "=", -1)
    # A folder's name is escaped twice: as a partition value, and again as part of a URI.
    partition_name = concat(
        left(rel_path, length(rel_path) - length(path_suffix)),
        _unescape(replace(escaped_value, lit(_EMPTY_PARTITION))),
    )
    name = when(rel_path == "", col("_metadata.file_name"))
    return _unescape(
        name.when(path_suffix.like("file\\_name=%/%"), partition_name).otherwise(
            rel_path
        )
    )


def find_hidden_exports(spark: SparkSession, folder: str) -> list[str]:
    """List CSV files Spark skips because a file or folder name starts with a dot or underscore."""
    hidden_paths, dir_glob = [], folder.rstrip("/")
    while files.count_glob_matches(spark, f"{dir_glob}/*"):
        for pattern in ("[._]*", "[._]*/*"):
            hidden_paths += files.matches(spark, f"{dir_glob}/{pattern}.[cC][sS][vV]")
        dir_glob += "/*"
    return sorted(set(hidden_paths))


def export_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each export in a folder without reading file contents."""
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return listing.select(_export_name(spark, folder).alias("file_name")).distinct()


def read_lines(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    stream: DataStreamReader | None = None,
) -> DataFrame:
    """Read the lines of the UTF-8 CSV files in a folder, skipping empty lines and headers.

    Uses a batch read unless ``stream`` is given. Multi-line records are not supported, so large
    files can be split across tasks and an unclosed quote cannot corrupt adjacent records. Each row
    has a ``file_name``, its input ``split`` within that file, ``line_text`` and ``is_record``.
    """
    if stream is None and (hidden := find_hidden_exports(spark, folder)):
        raise HiddenExports(
            f"Rename or remove these files, which Spark skips: {', '.join(hidden)}"
        )
    part = col("_metadata.file_name")
    line = col("value")
    # Part numbers are only zero-padded to five digits, so shorter names must sort first.
    split = make_struct(
        width=length(part), part=part, start=col("_metadata.file_block_start")
    )
    without_line_end = when(
        line.endswith("\r"), left(line, length(line) - 1)
    ).otherwise(line)
    lines_to_skip = [
        text + end for text in ("", ",".join(schema.names)) for end in ("", "\r")
    ]
    return (
        (stream or spark.read)
        .text(folder, lineSep="\n", recursiveFileLookup=True)
        .filter(~line.isin(lines_to_skip))
        .select(_export_name(spark, folder), split, without_line_end)
        .toDF("file_name", "split", "line_text")
        .withColumn("is_record", is_valid_record(col("line_text"), len(schema)))
    )


def with_scan_positions(lines: DataFrame) -> DataFrame:
    """Add the scan positions required by ``number_records``.

    ``lines`` must come directly from the scan. Each file ``split`` is read sequentially by one
    task, so numbering records within the task gives their position (``place``) in the split. The
    result must be materialized before use.
    """
    position = monotonically_increasing_id()
    record_sort_key = when(col("is_record"), col("place"))
    indexed_lines = lines.withColumn("place", position)
    return indexed_lines.sortWithinPartitions(record_sort_key).withColumn(
        "place", position
    )


def read_lines_in_order(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Scan the files once with ``read_lines``, add scan positions and materialize the result."""
    return materialize(with_scan_positions(read_lines(spark, folder, schema)))


def records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse well-formed lines into the declared string columns, preserving blanks and whitespace."""
    fields = [
        col("fields")[index].alias(name) for index, name in enumerate(schema.names)
    ]
    metadata_columns = [
        name
        for name in lines.columns
        if name not in ("split", "place", "line_text", "is_record")
    ]
    parsed = lines.filter("is_record").withColumn(
        "fields", split_record(col("line_text"))
    )
    return parsed.select(*metadata_columns, *fields)


def number_records(lines: DataFrame, schema: StructType, offset: int = 0) -> DataFrame:
    """Parse records and assign ``row_seq`` in arrival order: by file name, then by line."""
    block_keys = ["file_name", "split"]
    return records(
        number_rows_by_block(
            lines.filter("is_record"), "row_seq", block_keys, "place", offset
        ),
        schema,
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their source file names."""
    return lines.filter(~col("is_record")).select("file_name", "line_text")


def restore_files(archive: DataFrame, folder: str) -> None:
    """Append the exports archived as ``(file_name, line_no, line_text)`` rows to a folder.

    A large export is written by several tasks as consecutive part files.
    """
    (
        archive.orderBy("file_name", "line_no")
        .select("file_name", "line_text")
        .write.partitionBy("file_name")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(folder, lineSep=LINE_END)
    )


def write_csv(table: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the table as CSV, with a header in every file and CRLF line endings.

    Nulls become empty fields, and strings keep their whitespace and line breaks. Reading the files
    in name order preserves row order. The first file contains only the header, so an empty table
    still gets one.
    """
    header = join_record([lit(name) for name in table.columns])
    line = join_record([col(name) for name in table.columns])
    is_first_in_file = monotonically_increasing_id() % _ROWS_PER_TASK == 0
    lines = table.select(concat_ws(LINE_END, when(is_first_in_file, header), line))
    # Spark would merge a single-partition range and table into one file, duplicating the header.
    header_row = table.sparkSession.sql("VALUES (0)").select(header)
    writer = header_row.union(lines).write.option("maxRecordsPerFile", 0)
    writer.mode("overwrite").text(path, lineSep=LINE_END)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. Empty fields become null, and malformed records raise an error."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        lineSep=LINE_END,
        multiLine=True,
        mode="FAILFAST",
    )
