"""Tests for shipping the library to executors."""

from __future__ import annotations

import weakref
from concurrent.futures import ThreadPoolExecutor

from tablewright.llm import steps


def test_concurrent_jobs_ship_library_once(spark, monkeypatch):
    shipped_files = []
    monkeypatch.setattr(steps, "_supplied", weakref.WeakSet())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", shipped_files.append)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(steps.prepare_workers, [spark] * 4))
    assert len(shipped_files) == 1
