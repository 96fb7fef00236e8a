"""End-to-end tests for the normalization job: a worked example, invariants, reruns and restarts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tablewright import schema
from tablewright.jobs import loading
from tablewright.jobs.output import IncompleteLoad, RunOutput, read_tables
from tablewright.operators import constraints
from tablewright.plans import model, staging
from tablewright.sources.data_folder import read_export, read_stored_tables
from tests.support import assert_same_rows, to_multiset, create_df

# Nine synthetic rows whose expected output was computed by hand.
WORKED_EXAMPLE = """\
11|ana ruiz| ANA@EXAMPLE.COM|(212) 555-0101|Austin |tx|Tea  Pot|kitchen|12.50|2|3/4/2024|SHIPPED
10|Ana Ruiz|ana@example.com|2125550101|Austin|TX|Tea Pot|Kitchen|12.50|2|04-03-2024|Shipped
12|ANA RUIZ|ana@example.com||dallas|TX|tea pot|Kitchen|13.00||5/6/24|on hold
13|Bo Lee|bo@example.com|+12125550102|Reno|NV|Ink Pen|Art Supplies|3.25|4|2024-7-1|delivered
13|Bo Lee|N/A|+12125550102|Reno|NV|Ink Pen|Art Supplies|3.25|4|2024-7-1|delivered
14|Bo Lee|n/a|212.555.0102|Reno|NV|Tea Pot|Kitchen|12.50|1|2/30/2024|cancelled
15|Cy Oz||555-0103|Mesa|AZ|Ink Pen|Art Supplies|3.25|3|12/31/99|Pending
15|Cy Oz||555-0103|Mesa|AZ|Ink Pen|Art Supplies|3.25||12/31/99|Pending
13|Bo Lee|bo@example.com|+12125550102|Reno|NV|Ink Pen|Art Supplies|3.25|4|2024-7-1|delivered"""

PEN, POT = Decimal("3.25"), Decimal("12.50")
WORKED_TABLES = {
    "customers": [
        (1, "Ana ruiz", "ana@example.com", None, "dallas", "TX", "ana@example.com"),
        (2, "Bo lee", "bo@example.com", "2125550102", "Reno", "NV", "bo@example.com"),
        (3, "Bo lee", None, "2125550102", "Reno", "NV", "2125550102"),
        (4, "Cy oz", None, None, "Mesa", "AZ", "cy oz"),
    ],
    "products": [
        (1, "Ink Pen", "Art supplies", PEN, "ink pen"),
        (2, "Tea Pot", "Kitchen", POT, "tea pot"),
    ],
    "orders": [
        (11, 1, date(2024, 3, 4), "Shipped"),
        (12, 1, date(2024, 5, 6), "Pending"),
        (13, 2, date(2024, 7, 1), "Delivered"),
        (14, 3, date(1900, 1, 1), "Cancelled"),
        (15, 4, date(1999, 12, 31), "Pending"),
    ],
    "order_items": [
        (1, 11, 2, 2, POT),
        (2, 12, 2, 1, Decimal("13.00")),
        (3, 13, 1, 4, PEN),
        (4, 14, 2, 1, POT),
        (5, 15, 1, 1, PEN),
    ],
}


@pytest.fixture
def worked_export(spark):
    rows = [
        (seq, *line.split("|")) for seq, line in enumerate(WORKED_EXAMPLE.splitlines())
    ]
    return create_df(spark, reversed(rows), schema.RAW_ORDERS).repartition(3)


@pytest.fixture
def worked_tables(spark):
    return {
        name: create_df(spark, rows, schema.TABLES[name])
        for name, rows in WORKED_TABLES.items()
    }


@pytest.fixture
def loaded_folder(spark, tmp_path, worked_tables):
    RunOutput(spark, str(tmp_path)).replace_all(worked_tables)
    return str(tmp_path)


def assert_matches_worked_tables(spark, output_dir):
    for name, df in read_tables(spark, str(output_dir)).items():
        assert_same_rows(df, WORKED_TABLES[name])


def test_staging_passes_are_idempotent(spark, awkward_data):
    staged_df = staging.stage(read_export(spark, awkward_data))
    assert_same_rows(staging.second_pass(staging.first_pass(staged_df)), staged_df)


@dataclass(frozen=True)
class PartialWriteFailure(RunOutput):
    """Simulate a killed job by partially writing the table named by `fatal`, then raising."""

    fatal: str = ""

    def replace(self, name, rows, **options):
        if name == self.fatal:
            rows.limit(1).write.mode("overwrite").parquet(f"{self.folder}/{name}")
            raise InterruptedError
        return super().replace(name, rows, **options)


def test_read_rejects_tables_from_different_runs(spark, loaded_folder, worked_tables):
    RunOutput(spark, loaded_folder).replace("customers", worked_tables["customers"])
    with pytest.raises(IncompleteLoad):
        read_tables(spark, loaded_folder)


@pytest.mark.usefixtures("either_size")
def test_incremental_validation_matches_full_validation(spark, worked_tables):
    rows = {
        "customers": [(5, "Al", "ana@example.com", *[None] * 3, "al", "inserted")],
        "products": [(1, None, None, None, "ink pen", "deleted")],
        "orders": [(16, 99, date(2024, 1, 1), "lost", "inserted")],
        "order_items": [(1, 11, 2, 0, None, "updated")],
    }
    changes, tables = {}, {}
    for name, df in worked_tables.items():
        changes_df = create_df(
            spark, rows[name], schema.table(*df.schema, merge_action=schema.TEXT)
        )
        upserts_df = changes_df.filter("merge_action != 'deleted'").drop("merge_action")
        changes[name], tables[name] = changes_df, df.join(
            changes_df, df.columns[0], "anti"
        ).union(upserts_df)

    with pytest.raises(constraints.ConstraintViolation) as exc_info:
        constraints.enforce_constraints(tables, model.CONSTRAINTS, changes)
    expected_df = constraints.count_violations(tables, model.CONSTRAINTS).filter(
        "violations > 0"
    )
    assert len(exc_info.value.broken) == 6
    assert_same_rows(exc_info.value.broken, expected_df)


def test_load_checked_casts_valid_tables_to_schema(spark, tmp_path, worked_tables):
    string_tables = {
        name: df.select(
            *[col(column).cast("string") for column in reversed(df.columns)]
        )
        for name, df in worked_tables.items()
    }
    report = loading.load_checked(string_tables, RunOutput(spark, str(tmp_path)))
    assert to_multiset(report.select("violations", "loaded")) == {(0, True): 29}
    assert_matches_worked_tables(spark, tmp_path)


def test_load_checked_rejects_tables_with_constraint_violations(
    spark, loaded_folder, awkward_data
):
    report = loading.load_checked(
        read_stored_tables(spark, awkward_data), RunOutput(spark, loaded_folder)
    )
    failed_rules = {
        row.rule_name for row in report.collect() if row.violations and not row.loaded
    }
    assert failed_rules == {"not_null", "unique", "domain", "positive", "foreign_key"}
    assert_matches_worked_tables(spark, loaded_folder)


def test_quarantine_accounts_for_all_rows_and_leaves_valid_tables(
    spark, tmp_path, awkward_data
):
    source_tables = read_stored_tables(spark, awkward_data)
    quarantine_df = loading.load_sound_rows(
        source_tables, RunOutput(spark, str(tmp_path))
    )
    loaded_tables = read_tables(spark, str(tmp_path))
    constraints.enforce_constraints(loaded_tables, model.CONSTRAINTS)
    for name, df in loaded_tables.items():
        id_col = df.columns[0]
        quarantined_ids = quarantine_df.filter(col("table_name") == name).select(
            "row_id"
        )
        assert_same_rows(
            df.select(id_col).union(quarantined_ids),
            source_tables[name].select(id_col).distinct(),
        )
