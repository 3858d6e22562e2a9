"""Tests for URL filtering. All domains and filter list entries are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from carelens.llm.url_filter import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.support import make_df, records, rows

ENTRIES_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def day(offset: int | None) -> datetime | None:
    return (
        None
        if offset is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def make_filter_entries(spark, entries: list[tuple]):
    return make_df(
        spark,
        [
            (pattern, action, "c", day(start), day(end))
            for pattern, action, start, end in entries
        ],
        ENTRIES_SCHEMA,
    )


def test_entries_are_valid_until_expired_or_superseded(spark):
    entries = [
        ("A.example", "block", 1, None),
        ("a.example.", "remove", 3, None),
        ("http://a.example/", "block", 5, 7),
        ("a.example", "allow", 5, None),
        ("a.example", "BLOCK", 9, None),
        ("a.example", "block", 9, None),
        ("b.example", "block", 4, 4),
        (None, "block", 1, None),
        ("c.example", "ponder", 1, None),
        ("c.example", "block", None, None),
    ]
    assert rows(
        build_validity_intervals(make_filter_entries(spark, entries)),
        "pattern",
        "action",
        "valid_from",
        "valid_to",
    ) == [
        ("a.example", "block", day(start), day(end))
        for start, end in [(1, 3), (5, 7), (9, None)]
    ]


def test_urls_match_on_whole_host_labels_and_path_segments(spark):
    entries = [
        (pattern, "block", 0, None)
        for pattern in ("bad.example", "ok.example/a b/c", "0.1", "[::1]")
    ]
    cases = {
        " HTTPS://user:x@WWW.Bad.Example.:8080/page?q#f": True,
        "bad.example": True,
        "http://notbad.example": False,
        "http://bad.example@ok.example/": False,
        "http://ok.example/?next=http://x@bad.example/": False,
        "http://ok.example//a%20b/c/d": True,
        "http://ok.example/a%20b/cd%": False,
        "http://10.0.0.1/": False,
        "http://[::1]:80/": True,
        "": False,
        None: False,
    }
    result_df = flag_blocked_captures(
        make_df(spark, [(url, day(1)) for url in cases], CAPTURES_SCHEMA),
        make_filter_entries(spark, entries),
    )
    assert dict(rows(result_df, "url", "is_blocked")) == cases


def test_capture_actions_match_point_in_time_replay_of_filter_list(spark):
    rng = random.Random(4)
    patterns = [
        (host, path)
        for host in ("a.example", "m.a.example", "b.example")
        for path in ("", "/x", "/x/y")
    ]
    entry_keys = {(rng.choice(patterns), rng.randrange(60)) for _ in range(90)}
    entries = [
        (
            pattern,
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + rng.randrange(9)]),
        )
        for pattern, start in sorted(entry_keys)
    ]

    def get_expected_action(host: str, path: str, as_of: int) -> str | None:
        latest = {
            pattern: (action, end)
            for pattern, action, start, end in entries
            if start <= as_of
        }
        active_matches = [
            (len(domain), len(prefix), action)
            for (domain, prefix), (action, end) in latest.items()
            if action != "remove"
            and (end is None or as_of < end)
            and host.endswith(domain)
            and path.startswith(prefix)
        ]
        return max(active_matches)[2] if active_matches else None

    expected = {
        (f"http://{host}{path}/p", day(as_of)): get_expected_action(host, path, as_of)
        for host, path in patterns
        for as_of in range(-2, 72)
    }
    entries_df = make_filter_entries(
        spark, [("".join(pattern), *rest) for pattern, *rest in entries]
    )
    actual = records(
        flag_blocked_captures(
            make_df(spark, list(expected), CAPTURES_SCHEMA), entries_df
        )
    )
    assert {
        (row["url"], row["fetched_at"]): row["action"] for row in actual
    } == expected
    assert len(actual) == len(expected) and all(
        row["is_blocked"] == (row["action"] == "block") for row in actual
    )


def test_handles_edge_case_captures_and_empty_tables(spark):
    schema = f"{CAPTURES_SCHEMA}, pattern int, period string"
    entries_df = make_filter_entries(spark, [("a.example", "block", 0, None)])
    captures = [
        ("a.example", None, 1, "p"),
        *[("a.example/" + "x/" * 100_000, day(1), 2, "q")] * 2,
    ]
    result_df = flag_blocked_captures(make_df(spark, captures, schema), entries_df)
    assert rows(result_df, "period", "pattern", "is_blocked") == [
        ("p", None, False),
        *[("q", "a.example", True)] * 2,
    ]
    assert (
        rows(
            flag_blocked_captures(
                make_df(spark, captures, schema), make_filter_entries(spark, [])
            ),
            "is_blocked",
        )
        == [(False,)] * 3
    )
    assert rows(flag_blocked_captures(make_df(spark, [], schema), entries_df)) == []


def test_very_long_pattern_is_looked_up_only_at_its_own_depth(spark):
    long_url = "a.example" + "/x" * 200_000
    long_host = "w." * 100_000 + "example"
    entries_df = make_filter_entries(
        spark,
        [
            (long_url, "block", 0, None),
            (long_host, "block", 0, None),
            ("a.example/x", "allow", 0, None),
        ],
    )
    cases = {
        f"{long_url}/below": "block",
        f"{long_url[:-1]}y": "allow",
        f"m.{long_host}/x": "block",
        long_host[2:]: None,
    }
    result_df = flag_blocked_captures(
        make_df(spark, [(url, day(0)) for url in cases], CAPTURES_SCHEMA), entries_df
    )
    assert dict(rows(result_df, "url", "action")) == cases
