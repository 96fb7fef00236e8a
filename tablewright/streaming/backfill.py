"""Backfill a streaming job by replaying archived input in arrival order.

The archive is split into batches of roughly equal size. The job is started and stopped for each
batch, as it would be by a scheduler, so it resumes from its checkpoint every time.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.functions.noise import seeded_hash
from tablewright.sources import csv_exports
from tablewright.sources.parquet import SCAN_WRITE_OPTIONS
from tablewright.streaming.base import StreamJob, read_feed
from tablewright.streaming.exports import read_export_folder

# Number of rows sampled per batch to estimate the batch boundaries.
_SAMPLES_PER_BATCH = 100


def split_into_batches(
    archive_df: DataFrame, column: str, num_batches: int
) -> list[DataFrame]:
    """Split all rows into at most ``num_batches`` consecutive ranges of a non-null column."""
    shuffled_df = archive_df.orderBy(
        seeded_hash(0, "deliveries", *archive_df.columns[:2])
    )
    samples = sorted(
        row[0]
        for row in shuffled_df.select(column).take(num_batches * _SAMPLES_PER_BATCH)
    )
    bounds = sorted(
        {
            samples[len(samples) * i // num_batches]
            for i in range(1, num_batches)
            if samples
        }
    )
    batches = []
    for start, end in pairwise([None, *bounds, None]):
        df = archive_df if start is None else archive_df.filter(col(column) >= start)
        batches.append(df if end is None else df.filter(col(column) < end))
    return batches


def backfill_feed(job: StreamJob, feed_df: DataFrame, deliveries: int = 2) -> DataFrame:
    """Replay an archived order feed through a new job in ``row_seq`` order; return its result."""
    inbox = f"{job.folder}/inbox"
    for batch_id, batch_df in enumerate(
        split_into_batches(feed_df, "row_seq", deliveries)
    ):
        batch_df.write.options(**SCAN_WRITE_OPTIONS).parquet(f"{inbox}/{batch_id}")
        job.catch_up(read_feed(job.spark, inbox))
    return job.result()


def backfill_exports(
    job: StreamJob, export_lines_df: DataFrame, deliveries: int = 2
) -> DataFrame:
    """Replay archived CSV exports through a new job in file name order; return its result."""
    inbox = f"{job.folder}/inbox"
    for batch_df in split_into_batches(export_lines_df, "file_name", deliveries):
        csv_exports.restore_files(batch_df, inbox)
        job.catch_up(read_export_folder(job.spark, inbox))
    return job.result()
