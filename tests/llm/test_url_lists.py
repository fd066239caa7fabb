"""Test the as-of join of captures to effective-dated URL lists with explicit cases and a brute-force reference."""

import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from tallyloom.llm.url_lists import ACTIONS, flag_blocked_captures, validity_intervals
from tests.support import assert_rows

# All hosts, users and lists here are synthetic test data.
ENTRIES_SCHEMA = "pattern string, effective_date date, action string, category string, expiry_date date"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def timestamp_at_day(offset):
    return datetime(2024, 1, 1) + timedelta(offset)


def test_converts_entries_to_validity_intervals(table):
    entries = [
        ("A.example.", day(0), "block", "spam", None),
        ("a.example", day(5), "remove", None, None),
        ("a.example", day(9), "allow", None, None),
        ("a.example", day(9), "Block", "spam", day(12)),
        ("a.example", day(9), "Block", "spam", day(12)),
        ("b.example/x/", day(1), "allow", None, None),
        ("c.example", day(3), "block", "over", day(3)),
        (None, day(0), "block", None, None),
        ("d.example", None, "block", None, None),
        ("d.example", day(0), None, None, None),
    ]
    actual = validity_intervals(table(ENTRIES_SCHEMA, entries)).select(
        "pattern", "action", "valid_from", "valid_to"
    )
    blocked_intervals = [
        ("a.example", "block", day(0), day(5)),
        ("a.example", "block", day(9), day(12)),
    ]
    assert_rows(actual, [*blocked_intervals, ("b.example/x", "allow", day(1), None)])


def test_blocked_flags_match_brute_force_reference(table, as_if_large):
    rng = random.Random(4)
    hosts = ["a.example", "w.a.example", "x.w.a.example", "b.example", "aa.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            day(start),
            rng.choice(ACTIONS),
            "spam",
            day(start + 1 + n % 9),
        )
        for n, start in enumerate(rng.choices(range(30), k=120))
    ]
    visits = [
        (rng.choice(hosts + hosts[:1] * 4), rng.choice(paths), rng.randrange(-2, 40))
        for _ in range(600)
    ]

    def lookup_as_of(host, path, fetch_day):
        for host_suffix in sorted(
            (h for h in hosts if f".{host}".endswith(f".{h}")), key=len, reverse=True
        ):
            for path_prefix in sorted(
                (p for p in paths if f"{path}/".startswith(f"{p}/")),
                key=len,
                reverse=True,
            ):
                history = [
                    e
                    for e in entries
                    if e[0] == host_suffix + path_prefix and e[1] <= day(fetch_day)
                ]
                latest = max(
                    history,
                    key=lambda entry: (entry[1], ACTIONS.index(entry[2]), entry[4]),
                    default=None,
                )
                if latest and latest[2] != "remove" and day(fetch_day) < latest[4]:
                    return latest[2] == "block", latest[0]
        return False, None

    captures = [
        (n, f"https://{host}{path}?q=/p", timestamp_at_day(fetch_day))
        for n, (host, path, fetch_day) in enumerate(visits)
    ]
    flagged_df = flag_blocked_captures(
        table(CAPTURES_SCHEMA, captures), table(ENTRIES_SCHEMA, entries)
    )
    assert_rows(
        flagged_df.select("page_id", "blocked", "pattern"),
        [(n, *lookup_as_of(*v)) for n, v in enumerate(visits)],
    )


def test_handles_edge_case_captures(table):
    entries = table(
        ENTRIES_SCHEMA,
        [
            ("a.example", day(1), "block", None, day(2)),
            ("[::1]", day(1), "block", None, None),
        ],
    )
    just_before = timedelta(microseconds=-1)
    cases = [
        (" HTTP://user:pw@WWW.A.Example.:8080/#top", timestamp_at_day(1), True),
        ("a.example", timestamp_at_day(2) + just_before, True),
        ("a.example", timestamp_at_day(2) + just_before, True),
        ("http://[::1]:80/", timestamp_at_day(1), True),
        ("//" + "x." * 3000 + "a.example" + "/y" * 3000, timestamp_at_day(1), True),
        ("a.example", timestamp_at_day(1) + just_before, False),
        ("a.example", timestamp_at_day(2), False),
        ("http://a.example@b.example/a.example", timestamp_at_day(1), False),
        ("a.example", None, False),
        (None, timestamp_at_day(1), False),
        ("", timestamp_at_day(1), False),
    ]
    conflicting_columns = dict.fromkeys(
        ["blocked", "pattern", "visit", "entry", "record"], F.lit("extra")
    )
    captures = table(
        CAPTURES_SCHEMA, [(None, url, ts) for url, ts, _ in cases]
    ).withColumns(conflicting_columns)
    flagged_df = flag_blocked_captures(
        captures, entries.withColumn("labels", F.lit("extra"))
    )
    assert_rows(
        flagged_df.select("url", "fetched_at", "blocked", "visit"),
        [(*case, "extra") for case in cases],
    )
    assert_rows(
        flag_blocked_captures(captures, entries.limit(0)).select("blocked"),
        [(False,)] * len(cases),
    )
    assert flag_blocked_captures(captures.limit(0), entries).isEmpty()


def test_timestamps_are_converted_to_utc_dates(table):
    captures = table(
        "url string, fetched_at timestamp",
        [("a.example", timestamp_at_day(1).replace(tzinfo=timezone.utc))],
    )
    assert (
        flag_blocked_captures(
            captures,
            table(ENTRIES_SCHEMA, [("a.example", day(1), "block", None, None)]),
        )
        .first()
        .blocked
    )
