"""Test the as-of join of captures with a dated URL rule list. All hosts are synthetic."""

import random
import re

from casetally.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from casetally.session import create_small_df
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_in_input_order,
    with_conflicting_columns,
)
from tests.support import day, timestamp_at_offset, rows


def create_entries_df(spark, entries):
    return create_small_df(
        spark, entries, "pattern string, action string, listed_on date"
    )


def create_captures_df(spark, captures):
    indexed_rows = [(i, *capture) for i, capture in enumerate(captures)]
    return create_small_df(
        spark, indexed_rows, "row long, url string, fetched_at timestamp"
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example.", "block", day(0)),
        ("a.example/", "block", day(2)),
        ("a.example", "lift", day(5)),
    ]
    entries += [
        ("a.example", "lift", day(9)),
        ("a.example", "allow", day(9)),
        ("a.example", "allow", day(9)),
    ]
    entries += [
        (None, "block", day(0)),
        ("/x", "block", day(0)),
        ("b.example", "ban", day(0)),
        ("c", "block", None),
    ]
    assert rows(
        build_validity_intervals(
            create_entries_df(spark, [*entries, ("d", None, day(0))])
        )
    ) == [
        ("a.example", "allow", day(9), None),
        ("a.example", "block", day(0), day(5)),
    ]


def test_blocks_expected_urls_by_host_path_and_fetch_time(spark):
    entries = [
        ("bad.example", "block", day(0)),
        ("bad.example", "lift", day(100)),
        ("[::1]", "block", day(0)),
    ]
    entries += [
        ("bad.example/ok", "allow", day(10)),
        ("www.bad.example", "block", day(20)),
    ]
    cases = {
        ("http://bad.example", timestamp_at_offset(-0.00001)): False,
        ("http://bad.example", timestamp_at_offset(0)): True,
        (
            "HTTPS://user:x@M.Bad.Example.:8080/a?b#c",
            timestamp_at_offset(99.99999),
        ): True,
        ("http://bad.example", timestamp_at_offset(100)): False,
        (
            "http://notbad.example/bad.example?@bad.example",
            timestamp_at_offset(1),
        ): False,
        ("http://bad.example@good.example/", timestamp_at_offset(1)): False,
        ("bad.example/ok/page", timestamp_at_offset(9)): True,
        ("bad.example/ok/page", timestamp_at_offset(10)): False,
        ("bad.example/okay", timestamp_at_offset(10)): True,
        ("//www.bad.example/ok", timestamp_at_offset(5000)): True,
        ("http://[::1]:80/" + "a/" * 50_000, timestamp_at_offset(1)): True,
        ("http://bad.example", None): False,
        (None, timestamp_at_offset(1)): False,
        ("", timestamp_at_offset(1)): False,
    }
    captures = with_conflicting_columns(
        create_captures_df(spark, [*cases, *cases]),
        "day",
        "labels",
        "blocked",
        "pattern",
    )
    result = apply_url_rules(captures, create_entries_df(spark, entries))
    assert collect_in_input_order(result, "blocked") == [*cases.values()] * 2
    assert_input_columns_preserved(result)


def test_matched_rules_equal_sequential_replay(spark, scattered, capsys):
    rng = random.Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join([*rng.choices("ab", k=rng.randrange(3)), "example"])
        return host, "".join(rng.choices(["/x", "/y"], k=rng.randrange(3)))

    entries = [
        (*random_host_and_path(), rng.choice(ACTIONS), rng.randrange(0, 200, 8))
        for _ in range(250)
    ]
    captures = [(*random_host_and_path(), rng.uniform(-10, 260)) for _ in range(600)]

    def replay_rules(
        host: str, path: str, fetched_day: float
    ) -> tuple[str | None, str | None]:
        rules_by_specificity = {}
        for *scope, action, listed_day in sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        ):
            if (
                listed_day <= fetched_day
                and f".{host}".endswith(f".{scope[0]}")
                and path.startswith(scope[1])
            ):
                rules_by_specificity[tuple(map(len, scope))] = ("".join(scope), action)
        active_rules = [
            rule
            for _, rule in sorted(rules_by_specificity.items())
            if rule[1] != "lift"
        ]
        return active_rules[-1] if active_rules else (None, None)

    result = apply_url_rules(
        create_captures_df(
            spark,
            [
                (f"https://{host}{path}?q=/x", timestamp_at_offset(fetched_day))
                for host, path, fetched_day in captures
            ],
        ),
        create_entries_df(
            spark,
            [
                (host + path, action, day(listed_day))
                for host, path, action, listed_day in entries
            ],
        ),
    )
    assert collect_in_input_order(result, "pattern", "action") == [
        replay_rules(*capture) for capture in captures
    ]
    result.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_entries_or_captures(spark):
    captures = [("http://a.example", timestamp_at_offset(1))]
    entries = [("a.example", "block", day(0))]
    assert collect_in_input_order(
        apply_url_rules(
            create_captures_df(spark, captures), create_entries_df(spark, [])
        ),
        "blocked",
    ) == [False]
    assert (
        apply_url_rules(
            create_captures_df(spark, []), create_entries_df(spark, entries)
        ).count()
        == 0
    )
