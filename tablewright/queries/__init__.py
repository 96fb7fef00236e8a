"""Built-in queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the plans and jobs against the tables in ``sources.data_folder``. If a job writes
tables, its query directs them to scratch space and returns the written data. To keep the output,
call the job directly with an output location.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.queries import (
    cleaning,
    dirtying,
    files,
    learned,
    linking,
    normalizing,
    profiling,
    reports,
    reviews,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    cleaning,
    normalizing,
    files,
    profiling,
    reviews,
    reports,
    streams,
    linking,
    learned,
    dirtying,
)


def catalog() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
