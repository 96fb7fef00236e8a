"""Find the earliest matching event within a time tolerance, without a pairwise range join.

Two events match if they have the same key, different owners and times within the tolerance. Time
is split into blocks as wide as the tolerance window, so each window is a suffix of one block plus
a prefix of the next. Prefix and suffix minima per block therefore answer all queries in linear
work. Two minima with different owners are tracked, so at least one differs from the query's owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    greatest,
    lit,
    pmod,
    struct,
    when,
)

from tablewright.operators.labelled import explode_structs, make_struct
from tablewright.operators.running import Running, with_running_aggregates
from tablewright.operators.skew import skew_join
from tablewright.operators.survivors import top_per_group
from tablewright.sources.scratch import materialize_if_large


def _scan_points(prefix_end: Column, suffix_start: Column, block_width: int) -> Column:
    """Emit the block and scan position of ``prefix_end`` (forward) and ``suffix_start`` (backward)."""

    def get_block_start(time: Column) -> Column:
        return time - pmod(time, lit(block_width))

    return explode_structs(
        [
            make_struct(
                forward=True, block=get_block_start(prefix_end), place=prefix_end
            ),
            make_struct(
                forward=False, block=get_block_start(suffix_start), place=-suffix_start
            ),
        ]
    )


def find_earliest_match(
    queries: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    owner_col: str,
    arrival_col: str,
    tolerance: int,
) -> DataFrame:
    """Return the rows of ``queries`` that match an earlier-arriving row of ``events``.

    The added ``rival`` struct holds the arrival and owner of the earliest match. ``time_col`` must
    be an integer column in the same unit as ``tolerance``. Key, time, owner and arrival must be non-null.
    """
    block_width = 2 * tolerance + 1
    time = col(time_col)
    first_arrivals = events.groupBy(key, time_col, owner_col).agg(
        F.min(arrival_col).alias(arrival_col)
    )
    event_points = top_per_group(
        first_arrivals, [key, time_col], [arrival_col], 2, "_place"
    ).select(
        key,
        time_col,
        struct(arrival_col, owner_col).alias("event"),
        _scan_points(time, time, block_width),
    )
    query_points = (
        queries.select(key, time_col)
        .distinct()
        .select(
            key, time_col, _scan_points(time + tolerance, time - tolerance, block_width)
        )
    )
    points = event_points.unionByName(query_points, allowMissingColumns=True)
    points = points.withColumn("is_question", col("event").isNull())

    def with_running_min(df: DataFrame, output_col: str, value: Column) -> DataFrame:
        return with_running_aggregates(
            materialize_if_large(df),
            [key, "forward", "block"],
            ["place", "is_question", "event"],
            **{output_col: Running("min", value, "before")},
        )

    # The earliest event of another owner is the min of greatest(event, leader) where their owners differ.
    owners_differ = col("event")[owner_col] != col("leader")[owner_col]
    points = with_running_min(points, "leader", col("event"))
    points = with_running_min(
        points, "runner_up", when(owners_differ, greatest("event", "leader"))
    )

    minima = [
        F.max(when(col("forward") == is_forward, col(name)))
        for is_forward in (True, False)
        for name in ("leader", "runner_up")
    ]
    candidates = (
        points.filter("is_question")
        .groupBy(key, time_col)
        .agg(array(*minima).alias("leaders"))
    )
    earliest_match = array_min(
        F.filter("leaders", lambda event: event[owner_col] != col(owner_col))
    )
    return (
        skew_join(queries, candidates, [key, time_col])
        .select(*queries.columns, earliest_match.alias("rival"))
        .filter(col("rival")[arrival_col] < col(arrival_col))
    )
