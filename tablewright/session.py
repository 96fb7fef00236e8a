"""Spark session setup, library settings and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single load or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SETTING_PREFIX = "spark.tablewright."

# These settings tune work distribution and storage; they never affect results.
DEFAULT_SETTINGS = {
    # Minimum row count before a skewed key is split, regardless of its share of the table.
    "hotKeyRows": 20_000,
    # Maximum number of graph edges a single task may hold in memory.
    "edgesPerTask": 250_000,
    # Size at which a table is pre-filtered with a Bloom filter before being shuffled for a lookup.
    "bloomFilterBytes": 2**30,
    # Size at which a merge target is stored range-partitioned by its lookup key.
    "keyRangeBytes": 2**28,
    # If 1, a job deletes a merge target's steps that it wrote itself and no longer needs.
    "removeSupersededSteps": 0,
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or start one. Resource sizing is left to ``spark-submit``."""
    settings = {**SESSION_DEFAULTS, **(settings or {})}
    return (
        SparkSession.builder.appName("tablewright").config(map=settings).getOrCreate()
    )


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for ``spark.tablewright.<name>``, or its default."""
    return int(spark.conf.get(SETTING_PREFIX + name, str(DEFAULT_SETTINGS[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Executors left idle during one job's final tasks can be used by the other jobs. All actions
    finish before this returns or raises, so a failure leaves no write running in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
