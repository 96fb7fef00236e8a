"""Parquet tables with incremental, restart-safe appends and upserts.

Each step has a number, such as a micro-batch id, and writes only to its own folder. A retry
overwrites that folder, so steps are idempotent, and a step can read the table's preceding state.

A table's ``lookup`` is the SQL expression that matches incoming rows to existing ones. Large steps
are range-partitioned by it, so ``near`` can skip files that cannot contain a match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tablewright.operators.labelled import union_all
from tablewright.operators.lookup import anti_join_keys
from tablewright.operators.merge import UNCHANGED, UPDATED, is_retained
from tablewright.operators.numbering import highest_id
from tablewright.operators.survivors import keep_latest
from tablewright.schema import INTEGER, TEXT, table
from tablewright.session import get_setting
from tablewright.sources import files, key_ranges
from tablewright.sources.parquet import (
    empty_table,
    read_table,
    replace_table,
    write_table,
)
from tablewright.sources.sizing import estimated_bytes, is_broadcastable

_STEP_PREFIX = "step="

_owned_step_folders = files.OwnedFolderRegistry()


def _list_started_steps(spark: SparkSession, path: str) -> list[int]:
    names = [
        name
        for name in files.list_children(spark, path)
        if name.startswith(_STEP_PREFIX)
    ]
    return sorted(int(name.removeprefix(_STEP_PREFIX)) for name in names)


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table, partitioned by the step that added the rows."""

    spark: SparkSession
    path: str
    schema: StructType
    lookup: str | None = None

    def append(self, df: DataFrame, step: int) -> DataFrame:
        """Write one step's partition and return the stored rows."""
        df = df.select(*self.schema.names)
        folder = f"{self.path}/{_STEP_PREFIX}{step}"
        if self.lookup and key_ranges.should_range_partition(df):
            df = key_ranges.partition_by_range(df, self.lookup)
        stored_df = replace_table(df, folder)
        if self.lookup:
            key_ranges.write_range_stats(stored_df, folder, self.lookup)
        return stored_df

    def near(self, probe_df: DataFrame, before: int) -> DataFrame:
        """Read a superset of the rows from earlier steps that match ``probe_df`` on ``lookup``."""
        if not key_ranges.should_range_partition(df := self.read(before)):
            return df
        steps = [
            step for step in _list_started_steps(self.spark, self.path) if step < before
        ]
        folders = [f"{self.path}/{_STEP_PREFIX}{step}" for step in steps]
        return key_ranges.read_with_file_pruning(
            folders, self.schema, self.lookup, probe_df
        )

    def next_step(self) -> int:
        """Return the last started step plus one, or 0 for a new table."""
        return max(_list_started_steps(self.spark, self.path), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those written before the given step."""
        if before == 0 or not files.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        df = read_table(self.spark, self.path, table(*self.schema, step=INTEGER))
        return (df if before is None else df.filter(col("step") < before)).drop("step")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with unique, non-null keys, stored as a snapshot plus one delta.

    A merge into a large table rewrites only the delta, until the cumulative cost of those rewrites
    reaches that of a new snapshot. Nothing is modified in place, so an interrupted job leaves
    the previous state readable.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    lookup: str | None = None

    def exists(self) -> bool:
        """Return whether any step has been started."""
        return bool(self._steps())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given step."""
        return self._current(before).select(*self.schema.names)

    def has_ranges(self, before: int | None = None) -> bool:
        """Return whether ``near`` can prune files, which requires evaluating its probe rows."""
        return self._snapshot_note(before) is not None

    def near(self, probe_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but may omit rows that do not match ``probe_df`` on ``lookup``."""
        return self._current(before, probe_df).select(*self.schema.names)

    def highest_id(self, before: int | None = None) -> int:
        """Return the maximum integer key, or 0, using range statistics to avoid a snapshot scan."""
        key = self.keys[0]
        snapshot_max = (self._snapshot_note(before) or {}).get("highest_id")
        deltas = [self._layer(step) for step in self._live_steps(before)[1:]]
        if snapshot_max is None or any(
            df.filter(~is_retained() & (df[key] == snapshot_max)).count()
            for df in deltas
        ):
            return highest_id(self.read(before), key)
        delta_max_ids = [
            df.filter(is_retained()).agg(F.max(key)).first()[0] for df in deltas
        ]
        return max(
            value for value in (snapshot_max, *delta_max_ids) if value is not None
        )

    def read_with_actions(self) -> DataFrame:
        """Read the current state, with the last step's action on each row in ``merge_action``."""
        is_last_step = col("merge_step") == self.next_step() - 1
        action = when(is_last_step, col("merge_action")).otherwise(UNCHANGED)
        return self._current(None).select(
            *self.schema.names, action.alias("merge_action")
        )

    def next_step(self) -> int:
        """Return the last committed step plus one, or 0 for a new table."""
        return max(self._live_steps(None), default=-1) + 1

    def merge(self, changes_df: DataFrame, step: int) -> DataFrame:
        """Upsert rows by key and return them as stored.

        An optional ``merge_action`` column is stored with the rows. A row whose action is
        ``deleted`` deletes its key and is not returned.
        """
        if "merge_action" not in changes_df.columns:
            changes_df = changes_df.withColumn("merge_action", lit(UPDATED))
        merge_step = lit(step).cast(INTEGER).alias("merge_step")
        df = changes_df.select(*self.schema.names, "merge_action", merge_step)

        layers = {
            live_step: self._layer(live_step) for live_step in self._live_steps(step)
        }
        snapshot_step = step if _is_snapshot_due(layers, step) else min(layers)
        if layers_to_compact := [
            layer for live_step, layer in layers.items() if live_step != snapshot_step
        ]:
            df = keep_latest(
                union_all([df, *layers_to_compact]), self.keys, ["merge_step"]
            )
        self._write(
            df.filter(is_retained()) if snapshot_step == step else df,
            step,
            snapshot_step,
        )
        if get_setting(self.spark, "removeSupersededSteps"):
            for folder in self.superseded_folders():
                _owned_step_folders.remove_if_own(self.spark, folder)
        return (
            self._layer(step)
            .filter(is_retained() & (col("merge_step") == step))
            .drop("merge_step")
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders no longer needed for reads or for retrying the last step."""
        last_step = self.next_step() - 1
        required_steps = {*self._live_steps(None), *self._live_steps(last_step)}
        return [
            self._folder(step)
            for step in self._steps()
            if step < last_step and step not in required_steps
        ]

    def _folder(self, step: int) -> str:
        return f"{self.path}/{_STEP_PREFIX}{step}"

    def _marker(self, step: int) -> str:
        """Return the path of a step's commit marker, which records its base snapshot's step."""
        return f"{self._folder(step)}/_FINISHED"

    def _write(self, df: DataFrame, step: int, snapshot_step: int) -> None:
        if any(
            name.endswith(".parquet")
            for name in files.list_children(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} holds a plain table, whose rows a merge would ignore."
            )
        if files.exists(self.spark, self._marker(step)):
            files.write_marker(self.spark, self._marker(step), "")
        folder = self._folder(step)
        _owned_step_folders.make(self.spark, folder)
        if (
            snapshot_step == step
            and self.lookup
            and key_ranges.should_range_partition(df)
        ):
            stored_df = replace_table(
                key_ranges.partition_by_range(df, self.lookup), folder
            )
            key_ranges.write_range_stats(stored_df, folder, self.lookup, self.keys[0])
        else:
            write_table(df, folder, "overwrite")
        files.write_marker(self.spark, self._marker(step), str(snapshot_step))

    def _steps(self) -> list[int]:
        return _list_started_steps(self.spark, self.path)

    def _live_steps(self, before: int | None) -> list[int]:
        """Return the step numbers of the snapshot and its delta, where present."""
        for step in reversed(self._steps()):
            if before is None or step < before:
                if snapshot_step := files.read_marker(self.spark, self._marker(step)):
                    return sorted({int(snapshot_step), step})
        return []

    def _stored_schema(self) -> StructType:
        return table(*self.schema, merge_action=TEXT, merge_step=INTEGER)

    def _layer(self, step: int) -> DataFrame:
        return read_table(self.spark, self._folder(step), self._stored_schema())

    def _snapshot_note(self, before: int | None) -> dict | None:
        steps = self._live_steps(before)
        return (
            key_ranges.read_range_stats(self.spark, self._folder(steps[0]))
            if steps
            else None
        )

    def _current(
        self, before: int | None, probe_df: DataFrame | None = None
    ) -> DataFrame:
        steps = self._live_steps(before)
        layers = [self._layer(step) for step in steps]
        if probe_df is not None and self.has_ranges(before):
            folders = [self._folder(steps[0])]
            layers[0] = key_ranges.read_with_file_pruning(
                folders, self._stored_schema(), self.lookup, probe_df
            )
        match layers:
            case [snapshot_df, delta_df]:
                unchanged_df = anti_join_keys(snapshot_df, delta_df, self.keys)
                return delta_df.filter(is_retained()).unionByName(unchanged_df)
            case [snapshot_df]:
                return snapshot_df
        return empty_table(self.spark, self._stored_schema())


def _is_snapshot_due(layers: Mapping[int, DataFrame], step: int) -> bool:
    """Return whether to write a full snapshot, given the snapshot and delta keyed by step."""
    if not layers:
        return True
    snapshot_df, *deltas = layers.values()
    # The delta started empty, so on average each step since the snapshot wrote half its size.
    bytes_written = sum(map(estimated_bytes, deltas)) * (step - min(layers)) / 2
    return is_broadcastable(snapshot_df) or bytes_written >= estimated_bytes(
        snapshot_df
    )
