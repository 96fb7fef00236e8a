"""Jobs that load the four tables from external sources, which may violate constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from tablewright import schema
from tablewright.jobs.output import RunOutput
from tablewright.operators import constraints
from tablewright.operators.constraints import Tables
from tablewright.operators.labelled import union_all
from tablewright.plans import model
from tablewright.sources.parquet import conform_to_schema
from tablewright.sources.scratch import materialize, scratch_scope


def _conform_tables(tables: Tables) -> dict[str, DataFrame]:
    return {
        name: conform_to_schema(tables[name], table_schema)
        for name, table_schema in schema.TABLES.items()
    }


def load_checked(tables: Tables, output: RunOutput) -> DataFrame:
    """Overwrite all four target tables if every constraint passes; otherwise leave them unchanged.

    Returns the violation count per constraint, with the outcome in ``loaded``.
    """
    tables = _conform_tables(tables)
    report = materialize(
        constraints.count_violations(tables, model.CONSTRAINTS), "violations"
    )
    is_valid = report.filter(col("violations") > 0).isEmpty()
    if is_valid:
        with output.publishing() as staging:
            staging.replace_all(tables)
    return report.withColumn("loaded", lit(is_valid))


@scratch_scope()
def load_sound_rows(tables: Tables, output: RunOutput) -> DataFrame:
    """Overwrite the four target tables with the valid rows whose parent rows are also loaded.

    Returns the persisted ``quarantine``: each rejected row's table, id, reason and values as JSON.
    """
    flagged_tables = constraints.flag_invalid_rows(
        _conform_tables(tables), model.CONSTRAINTS
    )
    is_valid = col("reason").isNull()
    valid_tables = {
        name: df.filter(is_valid).drop("reason") for name, df in flagged_tables.items()
    }
    constraints.enforce_constraints(valid_tables, model.CONSTRAINTS)
    quarantine = union_all(
        df.filter(~is_valid).select(
            lit(name).alias("table_name"),
            col(df.columns[0]).alias("row_id"),
            "reason",
            to_json(struct(*schema.TABLES[name].names)).alias("row_values"),
        )
        for name, df in flagged_tables.items()
    )
    with output.publishing() as staging:
        staging.replace_all(valid_tables)
        return output.replace("quarantine", quarantine)
