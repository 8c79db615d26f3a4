"""Tests for the temporal URL rule join against a replay of the lists. All data is synthetic."""

import random
from operator import itemgetter

from pyspark.sql.functions import lit

from placemill.llm.url_filters import ACTIONS, apply_url_rules, build_validity_intervals

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at long"
CAPTURES_SCHEMA = "id long, url string, fetched_at long"


def find_matching_entry(
    entries: list[tuple], host: str, path: str, fetched_at: int | None
) -> tuple | None:
    state = {}
    for name, pattern, action, effective_at in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]))
    ):
        if fetched_at is None or effective_at <= fetched_at:
            state[name, pattern] = action, effective_at
    matches = []
    for (name, pattern), (action, effective_at) in state.items():
        domain, slash, path_prefix = pattern.partition("/")
        if action != "remove" and f".{host}".endswith(f".{domain}"):
            if f"{path}/".startswith(f"{slash}{path_prefix}/"):
                matches.append(
                    (len(domain), len(pattern), action, name, pattern, effective_at)
                )
    return max(matches)[2:] if matches else None


def test_applied_rules_match_reference_replay(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(10)
    hosts = ["hot.test"] * 6 + [
        "a.hot.test",
        "b.a.hot.test",
        "shot.test",
        "other.example",
    ]
    paths = ["", "", "/x", "/x/y", "/xy", "/x/y/z"]

    def generate_entry() -> tuple:
        pattern = rng.choice(hosts[:-1]) + rng.choice(paths[:-1])
        return (
            rng.choice("pq"),
            pattern,
            rng.choice([*ACTIONS, "remove"]),
            rng.randrange(5, 60),
        )

    entries = [generate_entry() for _ in range(300)]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.choice([None, *range(70)]))
        for _ in range(1500)
    ]
    rows = [
        (n, f"//{host}{path}?{n % 3}", fetched_at)
        for n, (host, path, fetched_at) in enumerate(captures)
    ]
    result_df = apply_url_rules(
        spark.createDataFrame(rows, CAPTURES_SCHEMA),
        spark.createDataFrame(entries, ENTRIES_SCHEMA),
    )
    for row, capture in zip(sorted(result_df.collect()), captures, strict=True):
        rule = row.rule and itemgetter("action", "list_name", "pattern", "valid_from")(
            row.rule
        )
        assert rule == find_matching_entry(entries, *capture)
        assert row.blocked == (rule is not None and rule[0] == "block")


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("ads", "HTTP://Ads.Test./Promo/", "Block", 10),
        ("ads", "ads.test/promo", "allow", 10),
        ("ads", "ads.test/promo", "remove", 20),
        ("ads", "ads.test/promo", "allow", 30),
        ("ads", "ads.test/promo", "allow", 30),
        (None, "ads.test", "block", 5),
        ("ads", None, "block", 1),
        ("ads", "", "block", 1),
        ("ads", "ads.test", None, 1),
        ("ads", "ads.test", "warn", 1),
        ("ads", "ads.test", "block", None),
    ]
    assert sorted(
        build_validity_intervals(
            spark.createDataFrame(entries, ENTRIES_SCHEMA)
        ).collect()
    ) == [
        ("ads.test", "", "block", 5, None),
        ("ads.test/promo", "ads", "allow", 30, None),
        ("ads.test/promo", "ads", "block", 10, 20),
    ]


def test_handles_edge_case_captures(spark):
    blocked_urls = [
        "bad.test/a",
        " HTTPS://user@WWW.Bad.Test.:8080//A/b?c#d",
        "http://b%61d.test/%61",
        "//" + "sub." * 5_000 + "bad.test/a" + "/deep" * 50_000,
        "http://192.0.2.1/100%",
        "http://[2001:db8::1]:80/",
    ]
    allowed_urls = [
        None,
        "",
        "http://",
        "?",
        "http://bad.test@good.test/a",
        "good.test/bad.test/a",
    ]
    allowed_urls += ["http://bad.test/ab", "http://bad.test?/a", "http://198.51.100.7"]
    rows = [(1, url, 7) for url in blocked_urls * 2] + [
        (None, url, 7) for url in allowed_urls
    ]
    patterns = ["bad.test/a", "192.0.2.1", "[2001:db8::1]", "100.7"]
    entries = spark.createDataFrame(
        [("l", pattern, "block", 7) for pattern in patterns], ENTRIES_SCHEMA
    )
    conflicting_columns = dict.fromkeys(
        ["rule", "blocked", "host", "valid_to"], lit("clash")
    )
    captures = spark.createDataFrame(rows, CAPTURES_SCHEMA).withColumns(
        conflicting_columns
    )
    results = apply_url_rules(
        captures, entries.withColumns(conflicting_columns)
    ).collect()
    assert sorted(row.url for row in results if row.blocked) == sorted(blocked_urls * 2)
    assert [row.host for row in results] == ["clash"] * len(rows)


def test_empty_tables(spark):
    entries = spark.createDataFrame([("l", "a.test", "block", 1)], ENTRIES_SCHEMA)
    captures = spark.createDataFrame([(1, "a.test", 2)], CAPTURES_SCHEMA)
    assert apply_url_rules(captures.limit(0), entries).isEmpty()
    assert apply_url_rules(captures, entries.limit(0)).collect() == [
        (1, "a.test", 2, None, False)
    ]
