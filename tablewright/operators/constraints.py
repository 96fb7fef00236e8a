"""Constraint definitions and validation for file-based tables.

As in SQL, nulls violate only ``NotNull``, and strings are compared exactly.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from graphlib import TopologicalSorter
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, lit, when

from tablewright.operators.labelled import (
    explode_structs,
    typed_literal,
    make_struct,
    union_all,
)
from tablewright.operators.lookup import semi_join_keys
from tablewright.operators.merge import is_retained
from tablewright.operators.skew import skew_join
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize, materialize_if_large

Tables = Mapping[str, DataFrame]


class ColumnRef(NamedTuple):
    """A table-qualified column reference."""

    table: str
    column: str


@dataclass(frozen=True)
class Constraint:
    """A constraint on a single column. The first column of each table is its row id."""

    table: str
    column: str
    name: ClassVar[str]

    @property
    def place(self) -> ColumnRef:
        """The constrained column."""
        return ColumnRef(self.table, self.column)


@dataclass(frozen=True)
class RowCheck(Constraint):
    """A constraint evaluated on each row independently. Subclass it to add custom predicates."""

    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the constraint."""
        raise NotImplementedError


@dataclass(frozen=True)
class NotNull(RowCheck):
    """The value must not be null. Empty strings are allowed."""

    name = "not_null"

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Domain(RowCheck):
    """The value must be one of ``values``."""

    values: tuple[str, ...]
    name = "domain"

    def broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Positive(RowCheck):
    """The value must be greater than zero."""

    name = "positive"

    def broken(self) -> Column:
        return col(self.column) <= 0


@dataclass(frozen=True)
class Unique(Constraint):
    """The column must not contain duplicate values."""

    name = "unique"

    @property
    def key(self) -> ColumnRef:
        """The unique key column."""
        return self.place


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """The value must exist in the column of the same name in the ``parent`` table."""

    parent: str
    name = "foreign_key"

    @property
    def key(self) -> ColumnRef:
        """The referenced column in the parent table."""
        return ColumnRef(self.parent, self.column)


class ConstraintViolation(Exception):
    """Raised to prevent writing tables that violate their constraints."""

    def __init__(self, violations: Sequence[Row]):
        self.broken = list(violations)
        template = "{table_name}.{column_name} breaks {rule_name} in {violations} rows"
        super().__init__(
            "; ".join(template.format(**row.asDict()) for row in violations)
        )


def filter_constraints(
    constraints: Sequence[Constraint], constraint_type: type, table: str | None = None
) -> list:
    """Return the constraints of the given type, optionally restricted to one table."""
    return [
        c
        for c in constraints
        if isinstance(c, constraint_type) and table in (None, c.table)
    ]


def _find_row_violations(
    tables: Tables, constraints: Sequence[Constraint]
) -> Iterator[DataFrame]:
    """Yield a ``(rule, row_id)`` DataFrame of row check violations for each checked table."""
    for table, df in tables.items():
        predicates = {
            constraints.index(c): c.broken()
            for c in filter_constraints(constraints, RowCheck, table)
        }
        if predicates:
            rule_ids = array(
                *[when(predicate, rule_id) for rule_id, predicate in predicates.items()]
            )
            invalid_df = df.filter(reduce(operator.or_, predicates.values()))
            yield invalid_df.select(explode(rule_ids), df.columns[0]).toDF(
                "rule", "row_id"
            )


def _rule_metadata_columns(constraints: Sequence[Constraint]) -> list[Column]:
    """Return the table, rule and column names for the constraint index in the ``rule`` column."""
    metadata = typed_literal(
        [[c.table, c.name, c.column] for c in constraints], "array<array<string>>"
    )
    names = ("table_name", "rule_name", "column_name")
    return [
        metadata[col("rule")][index].alias(name) for index, name in enumerate(names)
    ]


def _stack_key_values(
    tables: Tables, key_by_column: Mapping[ColumnRef, ColumnRef]
) -> DataFrame:
    """Unpivot the given columns into non-null ``value`` rows with ``column`` and ``key`` indices."""
    index_of = list(key_by_column).index

    def unpivot_table(table: str) -> DataFrame:
        values = [
            make_struct(
                column=index_of(column_ref),
                key=index_of(key),
                value=col(column_ref.column),
            )
            for column_ref, key in key_by_column.items()
            if column_ref.table == table
        ]
        return tables[table].select(explode_structs(values))

    return union_all(
        map(
            unpivot_table,
            dict.fromkeys(column_ref.table for column_ref in key_by_column),
        )
    ).dropna()


def _find_key_violations(
    tables: Tables, constraints: Sequence[Constraint], changes: Tables | None
) -> Iterator[DataFrame]:
    """Yield ``(rule, violations)`` for duplicate or orphan keys, one DataFrame per key data type.

    All keys of the same data type and the foreign keys that reference them share one aggregation.
    """
    rules_by_type = defaultdict(list)
    for rule in filter_constraints(constraints, Unique | ForeignKey):
        rules_by_type[tables[rule.table].schema[rule.column].dataType].append(rule)

    for rules in rules_by_type.values():
        key_by_column = {rule.key: rule.key for rule in rules} | {
            rule.place: rule.key for rule in rules
        }
        values = _stack_key_values(tables, key_by_column)
        if changes:
            values = semi_join_keys(
                values, _stack_key_values(changes, key_by_column), ["key", "value"]
            )

        count_exprs = [expr("count_if(column = key) AS holders")]
        violation_structs = []
        for rule in rules:
            col_idx = list(key_by_column).index(rule.place)
            if isinstance(rule, Unique):
                violations_sql = f"if(key = {col_idx} AND holders > 1, holders - 1, 0)"
            else:
                count_exprs.append(
                    expr(f"count_if(column = {col_idx}) AS referring_{col_idx}")
                )
                violations_sql = f"if(holders = 0, referring_{col_idx}, 0)"
            violation_structs.append(
                make_struct(
                    rule=constraints.index(rule), violations=expr(violations_sql)
                )
            )
        key_counts = (
            values.groupBy("key", "value").agg(*count_exprs).filter("holders != 1")
        )
        yield key_counts.select(explode_structs(violation_structs))


def count_violations(
    tables: Tables, constraints: Sequence[Constraint], changes: Tables | None = None
) -> DataFrame:
    """Return the number of violating rows per constraint, including constraints with none.

    ``Unique`` counts every row after the first for each value. Row checks run as scan filters.
    Key checks need no join, and hot keys are partially aggregated before the shuffle.

    To incrementally validate tables that were valid before a merge, pass the merged ``changes``,
    including deleted rows. Only the upserted rows and the key values in ``changes`` are checked,
    so ``tables`` may omit all other rows.
    """
    tables_to_check = (
        {name: df.filter(is_retained()) for name, df in changes.items()}
        if changes
        else tables
    )
    spark = next(iter(tables.values())).sparkSession
    all_rules = spark.range(0, len(constraints), numPartitions=1)
    violation_dfs = [
        all_rules.select(col("id").alias("rule"), lit(0).alias("violations")),
        *[
            df.select("rule", lit(1))
            for df in _find_row_violations(tables_to_check, constraints)
        ],
        *_find_key_violations(tables, constraints, changes),
    ]
    return (
        union_all(df.toDF("rule", "violations") for df in violation_dfs)
        .dropna()
        .groupBy("rule")
        .agg(F.sum("violations").alias("violations"))
        .select(*_rule_metadata_columns(constraints), "violations")
    )


def enforce_constraints(
    tables: Tables, constraints: Sequence[Constraint], changes: Tables | None = None
) -> None:
    """Raise ``ConstraintViolation`` if ``count_violations`` reports any violations."""
    report = count_violations(tables, constraints, changes).collect()
    if violations := [row for row in report if row.violations]:
        raise ConstraintViolation(violations)


def find_missing_values(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return the number of ``NotNull`` violations per table, row id and column."""

    def find_nulls(table: str) -> DataFrame:
        null_checks = {
            c.column: c.broken()
            for c in filter_constraints(constraints, NotNull, table)
        }
        null_columns = array(
            *[when(is_null, column) for column, is_null in null_checks.items()]
        )
        invalid_df = tables[table].filter(reduce(operator.or_, null_checks.values()))
        return invalid_df.select(
            lit(table).alias("table_name"),
            col(invalid_df.columns[0]).alias("row_id"),
            explode(null_columns).alias("column_name"),
        )

    table_names = dict.fromkeys(
        c.table for c in filter_constraints(constraints, NotNull)
    )
    return (
        union_all(map(find_nulls, table_names))
        .dropna(subset="column_name")
        .groupBy("table_name", "row_id", "column_name")
        .agg(count("*").alias("row_count"))
    )


def find_duplicate_values(
    tables: Tables, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return each value that violates a ``Unique`` constraint, with its row count and id range."""

    def unpivot_keys(table: str) -> DataFrame:
        values = [
            make_struct(column_name=c.column, key_value=col(c.column).cast("string"))
            for c in filter_constraints(constraints, Unique, table)
        ]
        row_id = col(tables[table].columns[0]).alias("row_id")
        return tables[table].select(
            lit(table).alias("table_name"), row_id, explode_structs(values)
        )

    table_names = dict.fromkeys(
        c.table for c in filter_constraints(constraints, Unique)
    )
    return (
        union_all(map(unpivot_keys, table_names))
        .dropna(subset="key_value")
        .groupBy("table_name", "column_name", "key_value")
        .agg(
            count("*").alias("row_count"),
            F.min("row_id").alias("lowest_id"),
            F.max("row_id").alias("highest_id"),
        )
        .filter(col("row_count") > 1)
    )


def find_orphan_keys(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return each value that violates a ``ForeignKey``, with its number of orphan rows."""

    def count_orphans(fk: ForeignKey) -> DataFrame:
        # Use a single aggregation, since a join would make each task count and sort both sides.
        references = tables[fk.table].select(fk.column, lit(False).alias("_is_held"))
        values = references.union(
            tables[fk.parent].select(fk.column, lit(True))
        ).dropna()
        key_counts = values.groupBy(fk.column).agg(
            count("*").alias("count"), F.max("_is_held").alias("_is_held")
        )
        return key_counts.filter(~col("_is_held")).select(
            lit(fk.table).alias("table_name"),
            lit(fk.column).alias("column_name"),
            col(fk.column).alias("missing_id"),
            col("count").alias("orphan_rows"),
        )

    return union_all(map(count_orphans, filter_constraints(constraints, ForeignKey)))


def find_violating_rows(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return each violating ``row_id`` per constraint. Among duplicates, the lowest id is valid.

    The violating values of each key constraint are computed separately. In a single query plan the
    constraints would share tasks, and one task could end up processing all the keys of a table.
    """

    def find_key_violations(rule: Unique | ForeignKey) -> DataFrame:
        df = tables[rule.table]
        values = df.select(df.columns[0], rule.column).toDF("row_id", "value")
        if isinstance(rule, ForeignKey):
            orphans = find_orphan_keys(tables, [rule]).select(
                col("missing_id").alias("value")
            )
            return skew_join(
                values, materialize_if_large(orphans, "missing"), "value", "left_semi"
            )
        value_counts = values.groupBy("value").agg(F.min("row_id"), count("value"))
        duplicates = value_counts.toDF("value", "owner", "rows").filter(col("rows") > 1)
        duplicates = materialize_if_large(duplicates, "shared")
        if rule.column == df.columns[0]:
            return duplicates.withColumnRenamed("owner", "row_id")
        return skew_join(values, duplicates, "value").filter(
            col("row_id") > col("owner")
        )

    rules = filter_constraints(constraints, Unique | ForeignKey)
    spark = next(iter(tables.values())).sparkSession
    key_violations = run_concurrently(
        spark, *[partial(find_key_violations, rule) for rule in rules]
    )
    violation_dfs = [
        df.withColumn("rule", lit(constraints.index(rule)))
        for rule, df in zip(rules, key_violations)
    ]
    violation_dfs += _find_row_violations(tables, constraints)
    violations = union_all(df.select("rule", "row_id") for df in violation_dfs).dropna(
        subset="rule"
    )
    return violations.select(*_rule_metadata_columns(constraints), "row_id")


def diff_violations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``find_violating_rows`` results.

    Each distinct violation is returned once, labelled ``added``, ``cured`` or ``remaining``.
    """
    combined = before.withColumn("outcome", lit("cured")).union(
        after.withColumn("outcome", lit("added"))
    )
    outcome = when(F.min("outcome") == F.max("outcome"), F.min("outcome")).otherwise(
        "remaining"
    )
    return combined.groupBy(before.columns).agg(outcome.alias("outcome"))


def _flag_table_violations(
    table: str, df: DataFrame, constraints: Sequence[Constraint], flagged_tables: Tables
) -> DataFrame:
    id_col = df.columns[0]
    result = df.distinct()
    reasons = [
        when(c.broken(), c.name)
        for c in filter_constraints(constraints, RowCheck, table)
    ]

    for unique in filter_constraints(constraints, Unique, table):
        if unique.column == id_col:
            continue
        min_id_col = f"_owner_of_{unique.column}"
        duplicates = (
            df.groupBy(unique.column)
            .agg(F.min(id_col).alias(min_id_col), F.max(id_col).alias("_last"))
            .filter(col(min_id_col) != col("_last"))
            .drop("_last")
        )
        result = skew_join(result, duplicates, unique.column, "left", df)
        reasons.append(when(col(min_id_col) < col(id_col), unique.name))

    cascade_reasons = []
    for fk in filter_constraints(constraints, ForeignKey, table):
        parent_valid_col = f"_kept_{fk.column}"
        parents = flagged_tables[fk.parent].select(
            fk.column, col("reason").isNull().alias(parent_valid_col)
        )
        result = skew_join(result, parents, fk.column, "left", df)
        reasons.append(
            when(col(fk.column).isNotNull() & col(parent_valid_col).isNull(), fk.name)
        )
        cascade_reasons.append(when(~col(parent_valid_col), "parent_removed"))

    reason = coalesce(*reasons, *cascade_reasons, lit(None).cast("string"))
    return result.select(*df.columns, reason.alias("reason"))


def flag_invalid_rows(
    tables: Tables, constraints: Sequence[Constraint]
) -> dict[str, DataFrame]:
    """Add a ``reason`` column with each row's first failed check, or null if the row is valid.

    Row checks take precedence, followed by ``unique`` (the lowest id is kept), ``foreign_key`` and
    ``parent_removed``, which cascades to all descendants. Identical rows are deduplicated. Tables
    whose parents have been validated are processed concurrently.
    """
    parents = {
        name: {fk.parent for fk in filter_constraints(constraints, ForeignKey, name)}
        for name in tables
    }
    spark = next(iter(tables.values())).sparkSession
    flagged_tables: dict[str, DataFrame] = {}

    def flag_table(name: str) -> DataFrame:
        return materialize(
            _flag_table_violations(name, tables[name], constraints, flagged_tables),
            "judged",
        )

    sorter = TopologicalSorter(parents)
    sorter.prepare()
    while ready := sorter.get_ready():
        flagged_tables.update(
            zip(
                ready,
                run_concurrently(spark, *[partial(flag_table, name) for name in ready]),
            )
        )
        sorter.done(*ready)
    return {name: flagged_tables[name] for name in tables}
