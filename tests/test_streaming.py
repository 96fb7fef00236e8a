"""Check that streaming jobs match batch results regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from tablewright.queries import streams
from tablewright.sources import csv_exports
from tablewright.sources.data_folder import read_input, read_stored_tables
from tablewright.streaming import cleaning, duplicates, exports, tables
from tablewright.streaming.backfill import split_into_batches
from tablewright.streaming.base import read_feed
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_export_df,
    create_df,
    get_sample_data_dir,
)

FEED_JOBS = {
    "stream_clean_orders": cleaning.CleanOrders,
    "stream_link_dimensions": cleaning.LinkDimensions,
    "stream_dedup_business_key": duplicates.DropCopies,
    "stream_best_order_version": duplicates.BestOrderVersion,
    "stream_rekeyed_alerts": duplicates.RekeyedAlerts,
    "stream_daily_revenue": tables.DailyRevenue,
    "stream_quality_monitor": tables.QualityMonitor,
}


def inject_failure_after_write(job, stream, monkeypatch):
    """Fail a micro-batch after it writes all its tables, forcing Spark to replay it."""
    original_write = type(job).write

    def write_then_fail(self, batch, step):
        original_write(self, batch, step)
        raise InterruptedError("killed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(type(job), "write", write_then_fail)
        job.catch_up(stream)


def run_feed_with_crash(job, data_dir, monkeypatch):
    """Run the feed in three batches, failing the second. Yield each successful run's result."""
    input_dir = f"{job.folder}/inbox"
    feed = read_input(job.spark, data_dir, "order_feed")
    for batch_index, batch in enumerate(split_into_batches(feed, "row_seq", 3)):
        batch.repartition(2).write.parquet(f"{input_dir}/{batch_index}")
        if batch_index == 1:
            inject_failure_after_write(
                job, read_feed(job.spark, input_dir), monkeypatch
            )
        else:
            job.catch_up(read_feed(job.spark, input_dir))
            yield job.result()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_micro_batch_replay_is_idempotent(
    spark, tmp_path, awkward_data, monkeypatch, name
):
    stored = read_stored_tables(spark, awkward_data)
    lookups = (
        [stored["customers"], stored["products"]]
        if name == "stream_link_dimensions"
        else []
    )
    job = FEED_JOBS[name](spark, str(tmp_path), *lookups)
    *_, result = run_feed_with_crash(job, awkward_data, monkeypatch)
    assert_matches_sql(result, name, awkward_data)


def test_customer_ids_are_stable_across_batches(
    spark, tmp_path, awkward_data, monkeypatch
):
    job = tables.CustomerUpsert(spark, str(tmp_path))
    initial_ids, final_ids = [
        dict(customers.select("identity_key", "customer_id").collect())
        for customers in run_feed_with_crash(job, awkward_data, monkeypatch)
    ]
    assert initial_ids.items() < final_ids.items()
    assert sorted(final_ids.values()) == list(range(1, len(final_ids) + 1))
    assert_matches_sql(job.result().drop("customer_id"), "feed_customers", awkward_data)


def test_customer_upsert_matches_sql_on_sample_feed(spark):
    data_dir = get_sample_data_dir("sf0.01")
    customers = streams.stream_customer_upsert(spark, data_dir)
    assert_matches_sql(customers.drop("customer_id"), "feed_customers", data_dir)


def test_deduplicates_out_of_order_sales(spark, tmp_path):
    job = duplicates.DropCopies(spark, str(tmp_path))
    for row_seq in (5, 2):
        create_export_df(spark, {"row_seq": row_seq}).write.parquet(
            f"{tmp_path}/inbox/{row_seq}"
        )
        job.catch_up(read_feed(spark, f"{tmp_path}/inbox"))
    assert [row.row_seq for row in job.result().collect()] == [5]


def test_unmatched_line_is_released_when_its_product_arrives(spark, tmp_path):
    def create_job(*product_keys):
        customers = create_df(
            spark, [(7, "ana@example.com")], "customer_id long, identity_key string"
        )
        products = create_df(
            spark, enumerate(product_keys), "product_id long, product_key string"
        )
        return cleaning.LinkDimensions(spark, str(tmp_path), customers, products)

    lines = create_export_df(
        spark, {}, {"product_name": "Ink Pen"}, {"product_name": "Tent"}
    )
    lines.write.parquet(f"{tmp_path}/inbox")
    create_job("tea pot").catch_up(read_feed(spark, f"{tmp_path}/inbox"))
    assert create_job("tea pot").releasable().isEmpty()
    released = create_job("tea pot", "ink pen").releasable()
    assert_same_rows(
        released.select("row_seq", "customer_id", "product_id"), [(2, 7, 1)]
    )


def test_files_are_loaded_exactly_once(spark, tmp_path, awkward_data, monkeypatch):
    job = exports.LoadExports(spark, str(tmp_path))
    input_dir = f"{tmp_path}/inbox"
    archive = read_input(spark, awkward_data, "export_lines")
    csv_exports.restore_files(archive.filter("file_name < 'a'"), input_dir)
    inject_failure_after_write(
        job, exports.read_export_folder(spark, input_dir), monkeypatch
    )
    csv_exports.restore_files(archive.filter("file_name >= 'a'"), input_dir)
    for _ in range(2):
        job.catch_up(exports.read_export_folder(spark, input_dir))

    assert_matches_sql(job.result(), "stream_csv_folder", awkward_data)
    raw = job.raw.read()
    reordered = raw.select("row_seq", "file_name", *raw.columns[1:-1])
    assert_matches_sql(reordered, "load_export_csv", awkward_data)


def test_split_into_batches_preserves_rows_and_order(spark, awkward_data):
    feed = read_input(spark, awkward_data, "order_feed")
    batches = [
        sorted(batch.collect()) for batch in split_into_batches(feed, "row_seq", 4)
    ]
    assert len(batches) == 4 and all(batches)
    assert_same_rows(enumerate(sum(batches, [])), enumerate(sorted(feed.collect())))
