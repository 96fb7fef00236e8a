"""Tests for CSV import and export, keyed tables and scratch storage. All data is synthetic."""

from __future__ import annotations

import csv
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, md5, raise_error

from tablewright import schema
from tablewright.jobs import csv_files
from tablewright.jobs.output import RunOutput
from tablewright.session import run_concurrently
from tablewright.sources import csv_exports
from tablewright.sources.keyed_table import AppendTable, KeyedTable
from tablewright.sources.scratch import materialize, scratch_folder, scratch_scope
from tablewright.sources.sizing import repartition_for_parallelism
from tests.support import assert_same_rows, create_df, settings

HEADER = ",".join(schema.EXPORT_FIELDS)
KEY_VALUE_SCHEMA = schema.table(key=schema.INTEGER, value=schema.TEXT)


def test_load_preserves_blanks_and_whitespace_and_quarantines_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    lines = [
        HEADER,
        '1," Ana ""A"", Jr",N/A,,,,a\\,,,,, x ',
        '2,"cut off',
        "",
        HEADER,
        "3" + "," * 11,
    ]
    (tmp_path / "in" / "may 1+2.csv").write_bytes(
        "\r\n".join(lines).encode("utf-8-sig")
    )
    (tmp_path / "in" / "June.csv").write_text(f"{HEADER}\n4{',' * 11}\n5;6\n")

    raw_df = csv_files.load_exports(
        f"{tmp_path}/in", RunOutput(spark, f"{tmp_path}/out")
    )
    edge_case_fields = [' Ana "A", Jr', "N/A", "", "", "", "a\\", "", "", "", "", " x "]
    assert_same_rows(
        raw_df,
        [
            (1, "June.csv", "4", *[""] * 11),
            (2, "may 1+2.csv", "1", *edge_case_fields),
            (3, "may 1+2.csv", "3", *[""] * 11),
        ],
    )
    malformed_df = spark.read.parquet(f"{tmp_path}/out/malformed_lines")
    assert_same_rows(malformed_df, [("June.csv", "5;6"), ("may 1+2.csv", '2,"cut off')])


@pytest.mark.parametrize("from_archive", [False, True])
def test_load_preserves_row_order_across_file_splits(spark, tmp_path, from_archive):
    lines = [f"{order_id}{',' * 11}" for order_id in range(1, 5_001)]
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    (tmp_path / "in").mkdir()
    with settings(spark, small_splits_conf):
        if from_archive:
            archive = [
                ("a.csv", line_number, line) for line_number, line in enumerate(lines)
            ]
            csv_exports.restore_files(
                create_df(spark, archive[::-1], schema.EXPORT_LINES), f"{tmp_path}/in"
            )
        else:
            (tmp_path / "in" / "a.csv").write_text("\n".join(lines))
        raw_df = csv_files.load_exports(
            f"{tmp_path}/in", RunOutput(spark, f"{tmp_path}/out")
        )
    assert_same_rows(
        raw_df.select("row_seq", "order_id"), [(n, str(n)) for n in range(1, 5_001)]
    )


@pytest.mark.parametrize("tasks", [1, 8])
def test_files_with_same_name_are_numbered_in_path_order(spark, tmp_path, tasks):
    names = ["2024/orders.csv", "2025/q 1/orders.csv", "z.csv"]
    for file_index, name in enumerate(names):
        path = tmp_path / "my in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(f"{2 * file_index + line}{',' * 11}\n" for line in (1, 2))
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": str(tasks)}):
        raw_df = csv_files.load_exports(
            f"{tmp_path}/my in/", RunOutput(spark, f"{tmp_path}/out")
        )
    expected = [(n + 1, names[n // 2], str(n + 1)) for n in range(6)]
    assert_same_rows(raw_df.select("row_seq", "file_name", "order_id"), expected)
    for pattern, expected_names in (("z.csv", names[2:]), ("202*", names[:2])):
        assert_same_rows(
            csv_exports.export_names(spark, f"{tmp_path}/my in/{pattern}"),
            zip(expected_names),
        )


@pytest.mark.parametrize("name", ["_late.csv", "may/.late.CSV", "_late/orders.csv"])
def test_load_raises_on_hidden_export_files(spark, tmp_path, name):
    (tmp_path / "in" / name).parent.mkdir(parents=True)
    (tmp_path / "in" / name).write_text(HEADER)
    with pytest.raises(csv_exports.HiddenExports, match=name):
        csv_files.load_exports(f"{tmp_path}/in", RunOutput(spark, f"{tmp_path}/out"))


@pytest.mark.parametrize("tasks", [1, 20])
def test_csv_export_round_trips_through_stdlib_and_spark_readers(
    spark, tmp_path, tasks
):
    values = [
        "a\nb",
        "a\r\nb",
        "\r",
        'q"q',
        '"',
        " pad ",
        "a,b",
        "\\",
        "#x",
        "é\t",
        "",
        None,
    ]
    path = f"{tmp_path}/table"
    csv_exports.write_csv(
        create_df(spark, [(99, "earlier export")], KEY_VALUE_SCHEMA), path
    )
    csv_exports.write_csv(
        create_df(spark, enumerate(values), KEY_VALUE_SCHEMA).repartition(tasks), path
    )

    records = []
    for part in Path(path).glob("part-*"):
        assert part.read_bytes().startswith(b"key,value\r\n")
        assert part.read_bytes().endswith(b"\r\n")
        with part.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    assert_same_rows(
        records, [(str(key), value or "") for key, value in enumerate(values)]
    )
    expected = [(key, value or None) for key, value in enumerate(values)]
    assert_same_rows(csv_exports.read_csv(spark, path, KEY_VALUE_SCHEMA), expected)


def test_empty_table_is_exported_with_header(spark, tmp_path):
    csv_exports.write_csv(create_df(spark, [], KEY_VALUE_SCHEMA), f"{tmp_path}/table")
    assert [part.read_bytes() for part in tmp_path.glob("table/part-*")] == [
        b"key,value\r\n"
    ]


def test_append_is_idempotent_per_step(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for step in (0, 1, 1):
        table.append(create_df(spark, [(step, "x")], KEY_VALUE_SCHEMA), step)
    assert_same_rows(table.read(), [(0, "x"), (1, "x")])
    assert_same_rows(table.read(before=1), [(0, "x")])


@pytest.mark.usefixtures("either_size")
def test_keyed_table_applies_merges_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    states = [{}]
    for step in range(7):
        edits = {step: "new", 0: f"v{step}", step - 3: None}
        changes = [
            (key, value, "updated" if value else "deleted")
            for key, value in edits.items()
        ]
        table.merge(
            create_df(spark, changes, "key long, value string, merge_action string"),
            step,
        )
        states.append(
            {key: value for key, value in (states[-1] | edits).items() if value}
        )
    for step, state in enumerate(states):
        assert_same_rows(table.read(before=step), state.items())
    changed_df = table.read_with_actions().filter("merge_action != 'unchanged'")
    assert_same_rows(changed_df, [(6, "new", "updated"), (0, "v6", "updated")])

    superseded = [Path(folder).name for folder in table.superseded_folders()]
    assert len(superseded) >= 4
    shutil.copytree(
        tmp_path, f"{tmp_path}-tidied", ignore=shutil.ignore_patterns(*superseded)
    )
    vacuumed_table = KeyedTable(spark, f"{tmp_path}-tidied", KEY_VALUE_SCHEMA, ["key"])
    assert_same_rows(vacuumed_table.read(), states[7].items())
    assert_same_rows(vacuumed_table.read(before=6), states[6].items())


@pytest.mark.usefixtures("as_if_large")
def test_small_merges_do_not_rewrite_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.merge(
        create_df(
            spark, [(key, f"value {key}") for key in range(5_000)], KEY_VALUE_SCHEMA
        ),
        0,
    )
    for step in (1, 2, 3):
        table.merge(create_df(spark, [(step, "changed")], KEY_VALUE_SCHEMA), step)
    assert spark.read.parquet(f"{tmp_path}/step=3").count() == 3
    assert table.read().count() == 5_000


@pytest.mark.usefixtures("as_if_large")
def test_lookup_prunes_files_by_key(spark, tmp_path):
    df = create_df(
        spark, [(key, f"välue {key}") for key in range(2_000)], KEY_VALUE_SCHEMA
    )
    keyed_table = KeyedTable(
        spark, f"{tmp_path}/keyed", KEY_VALUE_SCHEMA, ["key"], lookup="value"
    )
    append_table = AppendTable(
        spark, f"{tmp_path}/growing", KEY_VALUE_SCHEMA, lookup="key div 10"
    )
    many_files_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_files_conf):
        keyed_table.merge(df, 0)
        append_table.append(df, 0)

    lookup_rows = [(0, "välue 0"), (999, "välue 999"), (None, None), (9_999, "zero")]
    for table in (keyed_table, append_table):
        pruned_df = table.near(create_df(spark, lookup_rows, KEY_VALUE_SCHEMA), 1)
        assert set(lookup_rows[:2]) <= set(pruned_df.collect())
        assert len(pruned_df.inputFiles()) <= 3 < len(table.read().inputFiles())

    assert keyed_table.highest_id() == 1_999
    for step, (key, action, expected_max_id) in enumerate(
        [(1_999, "deleted", 1_998), (5_000, "inserted", 5_000)], 1
    ):
        keyed_table.merge(
            create_df(spark, [(key, "välue 0")], KEY_VALUE_SCHEMA).withColumn(
                "merge_action", lit(action)
            ),
            step,
        )
        assert keyed_table.highest_id() == expected_max_id
    assert (5_000, "välue 0") in keyed_table.near(
        create_df(spark, lookup_rows, KEY_VALUE_SCHEMA)
    ).collect()


def test_opt_in_cleanup_removes_only_superseded_steps_from_current_application(
    spark, tmp_path
):
    (tmp_path / "step=0").mkdir()
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    with settings(spark, {"spark.tablewright.removeSupersededSteps": "1"}):
        for step in range(5):
            table.merge(create_df(spark, [(step, "x")], KEY_VALUE_SCHEMA), step)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "step=0",
        "step=3",
        "step=4",
    ]
    assert table.read().count() == 5


def test_merge_rejects_plain_parquet_table(spark, tmp_path):
    df = create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA)
    df.write.parquet(f"{tmp_path}/plain")
    with pytest.raises(ValueError, match="plain table"):
        KeyedTable(spark, f"{tmp_path}/plain", KEY_VALUE_SCHEMA, ["key"]).merge(df, 0)


def test_read_ignores_failed_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.merge(create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA), 0)
    failing_df = (
        spark.range(3)
        .toDF("key")
        .withColumn("value", raise_error("lost").cast("string"))
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df, 1)
    assert table.next_step() == 1
    assert_same_rows(table.read(), [(1, "old")])


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(spark.range(10))


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_dir = Path(scratch_folder(spark, "test"))
    with scratch_scope():
        (scoped_dir,) = map(
            Path, run_concurrently(spark, lambda: scratch_folder(spark, "test"))
        )
        assert scoped_dir.is_dir()
    assert outer_dir.is_dir() and not scoped_dir.exists()


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for num_files in (1, cores):
        source_df = spark.range(0, 100_000, numPartitions=num_files).withColumn(
            "x", md5(expr("string(id)"))
        )
        source_df.write.mode("overwrite").parquet(f"{tmp_path}/a table")
        df = spark.read.parquet(f"{tmp_path}/a table")
        assert (repartition_for_parallelism(df, "id") is df) == (2 * num_files >= cores)
