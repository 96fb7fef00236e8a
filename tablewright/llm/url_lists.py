"""Point-in-time matching of captured URLs against blocklists and allowlists.

A list is a change log of timestamped entries. Each ``pattern`` is a host, which also matches its
subdomains, optionally followed by a path, which also matches its subpaths. The ``action`` is
``block``, ``allow`` or ``remove``, and applies from ``listed_at`` until the pattern's next entry.
If a domain changes owners, only pages fetched while it was blocked are flagged. Timestamps have no
time zone.

Each URL is expanded into the few patterns that could match it, which makes the match an equi-join.
A pattern's captures and validity intervals are then unioned into one timeline, where the latest
interval is forward-filled. This avoids joining each capture to a pattern's full history, and the
timelines of hot patterns are split into ranges to limit skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
    when,
)

from tablewright.functions.dates import epoch_micros
from tablewright.llm.steps import checkpoint_step
from tablewright.operators.lookup import apply_bloom_filter
from tablewright.operators.running import Running, with_running_aggregates
from tablewright.operators.skew import skew_join

# In ascending precedence, used to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

VERDICT_COLUMNS = ("pattern", "action", "category", "valid_from", "valid_to")

# An optional scheme and user, the host, an optional port, and the path up to any query or fragment.
_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:]*+)[^/?#]*+([^?#]*+)"
)


def _parse_url(url: Column) -> dict[str, Column]:
    """Parse a URL into lowercase host ``labels`` and path ``segments``."""
    host, path = (regexp_extract(trim(url), _URL_PATTERN, group) for group in (1, 2))
    return {
        "labels": array_remove(split(lower(host), r"\."), ""),
        "segments": array_remove(split(path, "/"), ""),
    }


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Build validity intervals from ``(pattern, action, category, listed_at)`` entries.

    The result has the columns in ``VERDICT_COLUMNS``. ``valid_from`` is inclusive; ``valid_to`` is
    exclusive, and null for an open interval. Duplicates and other no-op entries do not start a new
    interval. Entries with a missing host, missing timestamp or unknown action are ignored.
    """
    action = lower(trim("action"))
    state = struct(
        array_position(lit(list(ACTIONS)), action).alias("precedence"),
        action.alias("action"),
        when(action != "remove", col("category").cast("string")).alias("category"),
    )
    deduplicated = (
        entries.select(
            "pattern", state.alias("state"), col("listed_at").cast("timestamp_ntz")
        )
        .withColumns(_parse_url(col("pattern")))
        .filter((size("labels") > 0) & (col("state.precedence") > 0))
        .dropna(subset="listed_at")
        .groupBy(
            _build_pattern(col("labels"), col("segments")).alias("pattern"), "listed_at"
        )
        .agg(F.max("state").alias("state"))
        .withColumn("moment", epoch_micros(col("listed_at")))
    )
    previous_entry = Running("max", struct("moment", "state"), "before")
    changes = with_running_aggregates(
        checkpoint_step(deduplicated, "entries"),
        ["pattern"],
        ["moment"],
        previous=previous_entry,
    )
    changes = changes.filter(~col("state").eqNullSafe(col("previous.state"))).drop(
        "previous"
    )
    next_change_at = Running("min", col("listed_at"), "after")
    return (
        with_running_aggregates(
            checkpoint_step(changes, "changes"),
            ["pattern"],
            ["moment"],
            valid_to=next_change_at,
        )
        .select("*", "state.*", col("listed_at").alias("valid_from"))
        .filter(col("action") != "remove")
        .select(*VERDICT_COLUMNS)
    )


def _covering_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into candidate patterns, up to the list's maximum host and path depth."""
    max_size_exprs = [
        coalesce(F.max(size(part)), lit(1))
        for part in _parse_url(col("pattern")).values()
    ]
    max_labels, max_segments = intervals.agg(*max_size_exprs).first()

    def explode_lengths(column: str, min_length: int, max_length: int) -> Column:
        return explode(sequence(lit(min_length), least(size(column), lit(max_length))))

    host = F.slice("labels", -col("n_labels"), col("n_labels"))
    return (
        captures.withColumns(_parse_url(col("url")))
        .filter(size("labels") > 0)
        .withColumn("n_labels", explode_lengths("labels", 1, max_labels))
        .withColumn("n_segments", explode_lengths("segments", 0, max_segments))
        .withColumn(
            "pattern", _build_pattern(host, F.slice("segments", 1, col("n_segments")))
        )
        .drop("labels", "segments")
    )


def _active_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the active interval, if any, for each distinct ``(pattern, moment)``."""
    interval_starts = intervals.select(
        "pattern",
        epoch_micros(col("valid_from")).alias("moment"),
        lit(False).alias("is_probe"),
        struct("valid_from", "valid_to", "action", "category").alias("interval"),
    )
    probe_keys = probes.select(
        "pattern", "moment", lit(True).alias("is_probe")
    ).distinct()
    timeline = checkpoint_step(
        interval_starts.unionByName(probe_keys, allowMissingColumns=True), "timeline"
    )
    latest = Running("max", col("interval"), "through")
    is_expired = coalesce(
        epoch_micros(col("latest.valid_to")) <= col("moment"), lit(False)
    )
    return (
        with_running_aggregates(
            timeline, ["pattern"], ["moment", "is_probe"], latest=latest
        )
        .filter(col("is_probe") & col("latest").isNotNull() & ~is_expired)
        .select("pattern", "moment", "latest.*")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag for whether each capture's ``url`` was blocked as of ``fetched_at``.

    The most specific active pattern takes precedence (longest host, then longest path), so an
    allowed path overrides a blocked site. Its interval is added as ``VERDICT_COLUMNS``, which are
    null if nothing matches. Existing columns with the same names are replaced.

    All rows are preserved, including duplicates. The URL's scheme, user, port, query and fragment
    are ignored. Captures with no host or timestamp never match, and an empty list blocks nothing.
    All columns are shuffled once, so pass an id instead of the page content.
    """
    intervals = checkpoint_step(validity_intervals(entries), "intervals")
    fetched_micros = epoch_micros(col("fetched_at").cast("timestamp_ntz")).alias(
        "moment"
    )
    keyed_captures = captures.select(struct("*").alias("row"), "url", fetched_micros)

    probes = _covering_patterns(
        keyed_captures.drop("row").dropna().distinct(), intervals
    )
    probes = checkpoint_step(
        apply_bloom_filter(probes, intervals, ["pattern"]), "probes"
    )
    longest_match = max_by(struct(*VERDICT_COLUMNS), struct("n_labels", "n_segments"))
    verdicts = (
        skew_join(probes, _active_intervals(probes, intervals), ["pattern", "moment"])
        .groupBy("url", "moment")
        .agg(longest_match.alias("verdict"))
    )
    passthrough_columns = [
        name
        for name in captures.columns
        if name.lower() not in ("blocked", *VERDICT_COLUMNS)
    ]
    return skew_join(keyed_captures, verdicts, ["url", "moment"], "left").select(
        *[col("row")[name].alias(name) for name in passthrough_columns],
        col("verdict.action").eqNullSafe("block").alias("blocked"),
        "verdict.*",
    )
