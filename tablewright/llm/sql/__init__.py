"""Reference DuckDB SQL for selected corpus queries, used by the tests to verify their results."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Load the SQL statement for the named query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
