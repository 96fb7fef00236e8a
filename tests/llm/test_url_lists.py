"""Test point-in-time URL list lookups against a per-capture replay. All hosts are fictional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tablewright.llm.url_lists import ACTIONS, flag_blocked_captures, validity_intervals
from tests.support import assert_same_rows, create_df

ENTRIES_SCHEMA = (
    "pattern string, action string, category string, listed_at timestamp_ntz"
)
CAPTURES_SCHEMA = "row long, url string, fetched_at timestamp_ntz, pattern string"


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 3, 9) + timedelta(hours=hour)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("Shop.Example", "block", "spam", timestamp_at_hour(1)),
        ("http://shop.example./", " BLOCK", "spam", timestamp_at_hour(2)),
        ("shop.example", "block", "malware", timestamp_at_hour(3)),
        *[("shop.example", "remove", "any", timestamp_at_hour(4))] * 2,
        ("shop.example", "allow", None, timestamp_at_hour(6)),
        ("shop.example", "block", None, timestamp_at_hour(6)),
        ("shop.example", "ponder", None, timestamp_at_hour(7)),
        ("shop.example", None, None, timestamp_at_hour(7)),
        ("shop.example", "remove", None, None),
        (None, "block", None, timestamp_at_hour(0)),
        ("/path", "block", None, timestamp_at_hour(0)),
    ]
    expected = [
        ("shop.example", "block", "spam", timestamp_at_hour(1), timestamp_at_hour(3)),
        (
            "shop.example",
            "block",
            "malware",
            timestamp_at_hour(3),
            timestamp_at_hour(4),
        ),
        ("shop.example", "block", None, timestamp_at_hour(6), None),
    ]
    assert_same_rows(
        validity_intervals(create_df(spark, entries, ENTRIES_SCHEMA)), expected
    )


def test_matches_only_whole_host_labels_and_path_segments(spark):
    blocked_by_url = {
        "HTTPS://user:pass@WWW.Bad.Example.:8080/a?b#c": True,
        "bad.example": True,
        "//bad.example?x=/help": True,
        f"http://{'a.' * 5_000}bad.example{'/b' * 5_000}": True,
        "http://bad.example/helpless": True,
        "http://bad.example//help/more": False,
        "http://notbad.example/": False,
        "http://bad.example@good.example/bad.example": False,
        "http://[::1]:80/": False,
        "": False,
        None: False,
    }
    entries = [
        ("bad.example", "block", None, timestamp_at_hour(0)),
        ("bad.example/help", "allow", None, timestamp_at_hour(0)),
    ]
    captures = [(0, url, timestamp_at_hour(0), "extra") for url in blocked_by_url] + [
        (0, "bad.example/undated", None, None)
    ]
    flagged_df = flag_blocked_captures(
        create_df(spark, captures, CAPTURES_SCHEMA),
        create_df(spark, entries, ENTRIES_SCHEMA),
    )
    assert_same_rows(
        flagged_df.select("url", "blocked"),
        [*blocked_by_url.items(), ("bad.example/undated", False)],
    )


@pytest.mark.usefixtures("either_size")
def test_flags_captures_using_list_as_of_fetch_time(spark):
    rng = random.Random(6)
    hosts = ["hot.example", "m.hot.example", "other.example"]
    paths = ["", "/a", "/a/b"]
    entries = [
        (
            rng.choice(hosts[:1] * 3 + hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            "x",
            timestamp_at_hour(rng.randrange(60)),
        )
        for _ in range(150)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), timestamp_at_hour(rng.randrange(-5, 65)))
        for _ in range(500)
    ]

    def get_expected_match(host: str, path: str, fetched_at: datetime) -> tuple:
        history = sorted(
            (ts, ACTIONS.index(action), pattern)
            for pattern, action, _, ts in entries
            if ts <= fetched_at
        )
        state = {pattern: ACTIONS[action_index] for _, action_index, pattern in history}
        candidates = [
            h + p
            for h in hosts
            if host.endswith(h)
            for p in paths
            if path.startswith(p)
        ]
        matches = [
            pattern
            for pattern in candidates
            if state.get(pattern, "remove") != "remove"
        ]
        return (
            (state[matches[-1]] == "block", matches[-1]) if matches else (False, None)
        )

    captures = [
        (i, f"https://{host}{path}", ts, "extra")
        for i, (host, path, ts) in enumerate(fetches)
    ]
    flagged_df = flag_blocked_captures(
        create_df(spark, captures * 2, CAPTURES_SCHEMA),
        create_df(spark, entries, ENTRIES_SCHEMA),
    )
    expected = [(i, *get_expected_match(*fetch)) for i, fetch in enumerate(fetches)]
    assert_same_rows(flagged_df.select("row", "blocked", "pattern"), expected * 2)


@pytest.mark.parametrize("count", [0, 1])
def test_empty_list_blocks_nothing(spark, count):
    captures_df = create_df(
        spark,
        [(1, "http://any.example", timestamp_at_hour(0), None)] * count,
        CAPTURES_SCHEMA,
    )
    flagged_df = flag_blocked_captures(
        captures_df, create_df(spark, [], ENTRIES_SCHEMA)
    )
    assert_same_rows(flagged_df.select("blocked", "action"), [(False, None)] * count)
