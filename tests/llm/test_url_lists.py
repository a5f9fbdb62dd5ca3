"""Check URL verdicts against hand-written cases and a per-capture replay of list history. All data is synthetic."""

import random
import re
from datetime import datetime, timedelta

from slotwise.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import with_conflicting_columns
from tests.tables import make_df

ENTRIES_SCHEMA = "list_name string, domain string, path_prefix string, action string, effective_at timestamp_ntz"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


def hour(number):
    return datetime(2024, 1, 1) + timedelta(hours=number)


HISTORY = [
    ("spam", "Bad.example", None, "block", hour(10)),
    ("spam", "bad.example", "/", "block", hour(10)),
    ("spam", "bad.example", None, "remove", hour(10)),
    ("spam", "bad.example", None, "block", hour(30)),
    ("spam", "bad.example.", None, "remove", hour(50)),
    ("spam", "bad.example", None, "block", hour(90)),
    (None, "bad.example", "/docs/", "allow", hour(20)),
    ("spam", None, None, "block", hour(0)),
    ("spam", "good.example", None, None, hour(0)),
    ("spam", "good.example", None, "block", None),
]


def test_builds_validity_intervals_from_entries(spark):
    expected = [
        ("spam", "bad.example", "", hour(10), "block", hour(50)),
        ("spam", "bad.example", "", hour(90), "block", None),
        (None, "bad.example", "docs", hour(20), "allow", None),
    ]
    assert_same_rows(
        build_validity_intervals(make_df(spark, ENTRIES_SCHEMA, HISTORY)), expected
    )


def test_interval_boundaries_and_edge_case_rows(spark):
    cases = [
        ("http://bad.example", hour(9.999), "unlisted"),
        ("http://bad.example", hour(10), "block"),
        ("http://bad.example", hour(50), "unlisted"),
        ("http://bad.example", hour(10_000), "block"),
        ("HTTPS://good.example@WWW.BAD.example.:8080?x=/docs", hour(25), "block"),
        ("bad.example//docs/a#top", hour(25), "allow"),
        ("bad.example/docs/a", hour(15), "block"),
        ("bad.example/docsets", hour(25), "block"),
        ("http://%62ad%2Eexample/%ff", hour(25), "block"),
        ("http://bad。example", hour(25), "block"),
        ("http:\\\\bad.example\\@good.example", hour(25), "block"),
        ("bad.example/docs/a/../%2e%2E/shop", hour(25), "block"),
        ("bad.example/../shop/.././%64ocs/100%", hour(25), "allow"),
        ("bad.example/%2564ocs", hour(25), "block"),
        ("bad.example/docs" + "/b" * 20_000 + "/.." * 20_001, hour(25), "block"),
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, hour(25), "block"),
        ("http://notbad.example/bad.example", hour(25), "unlisted"),
        ("http://bad.example.org", hour(25), "unlisted"),
        ("http://[::1]:80/", hour(25), "unlisted"),
        ("http://good.example", hour(25), "unlisted"),
        ("http://good.example", None, "undated"),
        *(
            (url, hour(25), "invalid")
            for url in (None, "", "http://", "no url at all", "file:///a")
        ),
    ]
    cases_with_ids = [*enumerate(cases), (1, cases[1]), (None, cases[1])]
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [
            (page_id, url, fetched_at)
            for page_id, (url, fetched_at, _) in cases_with_ids
        ],
    )
    entries_df = with_conflicting_columns(
        make_df(spark, ENTRIES_SCHEMA, HISTORY), "url", "day"
    )
    result = apply_url_rules(
        with_conflicting_columns(captures_df, "domain", "count", "verdict"), entries_df
    )
    expected = [
        (page_id, verdict, verdict in ("allow", "unlisted"))
        for page_id, (*_, verdict) in cases_with_ids
    ]
    assert_same_rows(result.select("page_id", "verdict", "kept"), expected)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))


def test_random_history_with_skewed_hosts_matches_replay(spark, without_broadcasts):
    choose = random.Random(0).choice
    hosts = ["example", "a.example", "b.example", "x.a.example", "y.x.a.example"]
    paths = ["", "/p", "/p/q", "/r"]
    timestamps = list(map(hour, range(130)))
    entries = [
        (
            choose("lm"),
            choose(hosts),
            choose(paths),
            choose(ACTIONS),
            choose(timestamps[:120]),
        )
        for _ in range(150)
    ]
    captures = [
        (choose([*hosts, *["x.a.example"] * 5]), choose(paths), choose(timestamps))
        for _ in range(1_500)
    ]

    def replay_history(host, path, fetched_at):
        history = sorted(
            (effective_at, ACTIONS.index(action), *rule)
            for *rule, action, effective_at in entries
            if effective_at <= fetched_at
        )
        state = {tuple(rule): ACTIONS[priority] for _, priority, *rule in history}
        matching_rules = [
            (domain.count("."), prefix.count("/"), action, list_name)
            for (list_name, domain, prefix), action in state.items()
            if action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{prefix}/")
        ]
        return max(matching_rules)[2:] if matching_rules else ("unlisted", None)

    rows = [
        (page_id, f"http://{host}{path}", fetched_at)
        for page_id, (host, path, fetched_at) in enumerate(captures)
    ]
    captures_df = make_df(spark, CAPTURES_SCHEMA, rows)
    result = apply_url_rules(
        captures_df, make_df(spark, ENTRIES_SCHEMA, entries)
    ).select("page_id", "verdict", "list_name")
    assert_same_rows(
        result,
        [
            (page_id, *replay_history(*capture))
            for page_id, capture in enumerate(captures)
        ],
    )


def test_empty_tables(spark):
    captures_df = make_df(spark, CAPTURES_SCHEMA, [(1, "http://a.example", hour(0))])
    assert_same_rows(
        apply_url_rules(captures_df, make_df(spark, ENTRIES_SCHEMA, [])).select(
            "verdict"
        ),
        [("unlisted",)],
    )
    assert apply_url_rules(
        make_df(spark, CAPTURES_SCHEMA, []), make_df(spark, ENTRIES_SCHEMA, HISTORY)
    ).isEmpty()
