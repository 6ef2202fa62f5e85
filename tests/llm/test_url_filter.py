import random
from datetime import datetime, timedelta

from modelyard.llm.url_filter import filter_captures, validity_intervals
from tests.helpers import assert_scalable_plan
from tests.llm import samples
from tests.llm.samples import same_rows

ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"


def day_to_timestamp(day):
    return None if day is None else datetime(2024, 1, 1) + timedelta(days=day)


def make_intervals_df(spark, entries):
    rows = [
        (*entry[:3], day_to_timestamp(entry[3]), day_to_timestamp(entry[4]))
        for entry in entries
    ]
    return validity_intervals(spark.createDataFrame(rows, ENTRY_SCHEMA))


def make_captures_df(spark, captures):
    return spark.createDataFrame(
        [(url, day_to_timestamp(day)) for url, day in captures],
        "url string, fetched_at timestamp",
    )


def reference_filter_action(host, path, fetched_at, entries):
    latest_actions = {}
    for list_name, pattern, action, listed_at, expires_at in sorted(
        entries, key=lambda entry: entry[3]
    ):
        if listed_at <= fetched_at:
            latest_actions[list_name, pattern] = (
                action if expires_at is None or fetched_at < expires_at else "remove"
            )
    matches = []
    for (_, pattern), action in latest_actions.items():
        domain, slash, prefix = pattern.partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{slash}{prefix}/")
        ):
            matches.append((len(domain), len(prefix), action == "allow", action))
    return max(matches)[-1] if matches else "unlisted"


def test_verdicts_match_point_in_time_reference(spark):
    rng = random.Random(4)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "b.test", "aa.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice(["one", "two", None]),
            rng.choice(hosts[:4]) + rng.choice(paths[:3]),
            rng.choice(["block", "allow", "remove", "remove"]),
            listed_at,
            rng.choice([None, listed_at + rng.randrange(30)]),
        )
        for listed_at in rng.sample(range(200), 120)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-5, 230))
        for _ in range(1500)
    ]
    urls = [(f"https://{host}{path}", day) for host, path, day in captures]
    result = filter_captures(
        make_captures_df(spark, urls), make_intervals_df(spark, entries)
    )
    expected = [
        (url, day_to_timestamp(day), reference_filter_action(*capture, entries))
        for (url, day), capture in zip(urls, captures)
    ]
    assert same_rows(result.select("url", "fetched_at", "verdict").collect(), expected)
    assert_scalable_plan(result)


def test_filter_handles_edge_case_urls_ties_and_interval_boundaries(spark):
    entries = [
        ("one", "HTTP://Bad.test/", "BLOCK", 10, None),
        ("one", "bad.test", "block", 10, 12),
        ("one", "bad.test", "remove", 10, None),
        ("one", "bad.test", "remove", 100, None),
        ("one", "tie.test", "block", 0, None),
        ("two", "tie.test", "allow", 0, None),
        ("one", None, "block", 0, None),
        ("one", "good.test", None, 0, None),
        ("one", "good.test", "block", None, None),
    ]
    # The username and password are dummy test credentials.
    cases = [
        ("https://name:word@WWW.bad.test.:8080/a?b#c", 10, "block"),
        ("bad.test/" + "a/" * 50_000, 99.99, "block"),
        ("https://bad.test", 9.99, "unlisted"),
        ("https://bad.test", 100, "unlisted"),
        ("https://bad.test", None, "undated"),
        ("https://good.test/?next=bad.test", 20, "unlisted"),
        ("https://tie.test", 20, "allow"),
        ("https://tie.test", 20, "allow"),
        ("", 20, "invalid"),
        ("http:///path", 20, "invalid"),
        ("not a url", 20, "invalid"),
        (None, None, "invalid"),
    ]
    captures_df = samples.with_clashing_columns(
        make_captures_df(spark, [case[:2] for case in cases])
    )
    actual = filter_captures(captures_df, make_intervals_df(spark, entries)).collect()
    expected = [
        (url, day_to_timestamp(day), verdict, verdict not in ("block", "invalid"))
        for url, day, verdict in cases
    ]
    assert same_rows(
        [(row.url, row.fetched_at, row.verdict, row.kept) for row in actual], expected
    )
    assert samples.has_clashing_columns(actual)


def test_filter_handles_empty_lists_and_empty_captures(spark):
    empty_intervals_df = make_intervals_df(spark, [])
    assert (
        filter_captures(
            make_captures_df(spark, [("https://a.test", 1)]), empty_intervals_df
        )
        .first()
        .verdict
        == "unlisted"
    )
    assert filter_captures(make_captures_df(spark, []), empty_intervals_df).isEmpty()
