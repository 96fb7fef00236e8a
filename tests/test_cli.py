"""End-to-end CLI tests that run each job type on a small synthetic export."""

from __future__ import annotations

from datetime import date

import pytest

from tablewright import cli, schema
from tablewright.jobs.csv_files import read_exported_tables
from tablewright.jobs.upserts import Warehouse
from tablewright.streaming.cleaning import CleanOrders
from tests.support import (
    assert_same_rows,
    create_export_df,
    create_df,
    get_sample_data_dir,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda settings: spark)
    rows = [
        {},
        {"order_id": "2"},
        {"order_id": "3", "quantity": "2"},
        {"order_id": "4", "quantity": "0"},
        {"order_id": "5", "quantity": "5", "category": None},
    ]
    create_export_df(spark, *rows).write.parquet(f"{tmp_path}/raw")
    return lambda line: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in line.split()]
    )


def collect_order_ids(df) -> list[int]:
    return sorted(row.order_id for row in df.collect())


def test_tables_round_trip_through_dirty_export(spark, tmp_path, run):
    assert run("normalize ~/raw ~/clean --run-id tonight") == 0
    assert run("load-checked ~/clean ~/copy") == 0
    assert run("make-dirty ~/copy ~/dirty --seed 1") == 0
    assert run("normalize-csv ~/dirty ~/again") == 0
    assert collect_order_ids(
        read_exported_tables(spark, f"{tmp_path}/again")["orders"]
    ) == [1, 3]


def test_rejected_load_returns_dedicated_exit_code(tmp_path, run):
    assert run("normalize-strict ~/raw ~/clean") == cli.EXIT_REJECTED
    assert not (tmp_path / "clean").exists()


@pytest.mark.parametrize(
    "command", ["upsert ~/raw ~/out", "deliver ~/raw ~/out --delivery-id {}"]
)
def test_export_of_merged_tables_excludes_earlier_versions(
    spark, tmp_path, run, command
):
    for attempt in range(2):
        assert run(command.format(attempt)) == 0
    assert run("export-csv ~/out ~/files") == 0
    assert collect_order_ids(
        read_exported_tables(spark, f"{tmp_path}/files")["orders"]
    ) == [1, 3]


def test_stream_processes_backlog_in_micro_batches(spark, tmp_path, run):
    for order_id in "12":
        create_export_df(spark, {"order_id": order_id}).coalesce(1).write.parquet(
            f"{tmp_path}/in/{order_id}"
        )
    assert run("stream ~/in ~/out --job clean --files-per-batch 1") == 0
    cleaned = CleanOrders(spark, f"{tmp_path}/out").cleaned
    assert (
        collect_order_ids(cleaned.read(before=1)),
        collect_order_ids(cleaned.read()),
    ) == ([1], [1, 2])


def test_releases_pending_lines_when_dimension_keys_arrive(spark, tmp_path, run):
    create_export_df(spark, {"product_name": "Ink Pen"}).write.parquet(
        f"{tmp_path}/older"
    )
    link_cmd = "stream ~/raw ~/lines --job link --dimensions ~/shop"
    for command in (
        "upsert ~/older ~/shop",
        link_cmd,
        "upsert ~/raw ~/shop",
        link_cmd,
        link_cmd,
    ):
        assert run(command) == 0
    assert collect_order_ids(spark.read.parquet(f"{tmp_path}/lines/released")) == [
        1,
        2,
        3,
    ]
    assert collect_order_ids(spark.read.parquet(f"{tmp_path}/lines/linked")) == []


def test_persists_learned_rules_for_later_exports(spark, tmp_path, run):
    create_df(spark, [(1, 1, 2, 1, 1)], schema.REVIEWED_PAIRS).write.parquet(
        f"{tmp_path}/pairs"
    )
    assert run("resolve-people ~/raw ~/first --pairs ~/pairs") == 0
    assert run("resolve-people ~/raw ~/later --rules-from ~/first") == 0
    people_df = spark.read.parquet(f"{tmp_path}/later/people")
    assert_same_rows(people_df.select("person_id", "person_rows"), [(1, 5)] * 5)


@pytest.mark.parametrize("command", ["normalize", "normalize-csv", "review"])
def test_rejects_output_dir_with_unrelated_files(tmp_path, run, command):
    other_file = tmp_path / "home" / "orders" / "list.txt"
    other_file.parent.mkdir(parents=True)
    other_file.write_text("kept")
    assert run(f"{command} ~/raw ~/home") == cli.EXIT_REJECTED
    assert list((tmp_path / "home").rglob("*")) == [other_file.parent, other_file]


def test_upsert_and_deliver_cannot_share_output_dir(run):
    assert run("upsert ~/raw ~/merged") == 0
    assert run("deliver ~/raw ~/merged --delivery-id first") == cli.EXIT_REJECTED
    assert run("deliver ~/raw ~/delivered --delivery-id first") == 0
    assert run("upsert ~/raw ~/delivered") == cli.EXIT_REJECTED


def test_lists_and_runs_queries(spark, tmp_path, run, capsys):
    assert run("list") == 0
    assert "missing_profile" in capsys.readouterr().out
    assert (
        run(
            f"query missing_profile {get_sample_data_dir('sf0.001')} --output ~/profile"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 12


@pytest.mark.parametrize(
    "line",
    [
        "query nonsense ~",
        "normalize ~/raw ~",
        "normalize ~/raw ~/out --conf spark.master",
        "stream ~/raw ~/out --job link",
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
