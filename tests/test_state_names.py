"""Tests for fuzzy name matching and alias chain resolution, compared with brute force. Misspellings are synthetic."""

from random import Random

from casetally.operators.chains import resolve_chains
from casetally.operators.spelling import (
    MAX_SHORT_NAME_LENGTH,
    _segment_pair_keys,
    fuzzy_join_names,
)
from casetally.quality import state_names
from tests.support import day, rows, table


def edit_distance(left, right):
    distances = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, distances = distances, [i]
        for j, right_char in enumerate(right, 1):
            distances.append(
                min(
                    prev_row[j] + 1,
                    distances[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return distances[-1]


def test_fuzzy_join_finds_all_matches_across_name_lengths(spark):
    rng, alphabet = Random(0), "aab é州\U0001f600"

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + rng.choice(["", *alphabet])
                + name[position + rng.randrange(2) :]
            )
        return name

    lengths = [
        *range(8),
        *range(8),
        *range(MAX_SHORT_NAME_LENGTH - 3, MAX_SHORT_NAME_LENGTH + 5),
        200,
    ]
    reference_names = {
        "".join(rng.choices(alphabet, k=length)) for length in lengths
    } | {"a" * 30}
    names = {
        apply_random_edits(name) for name in sorted(reference_names) for _ in range(12)
    }
    matches_df = fuzzy_join_names(
        spark.createDataFrame(
            [("here", name) for name in names] + [("elsewhere", "a")],
            "country string, name string",
        ),
        spark.createDataFrame(
            [("here", name) for name in reference_names],
            "country string, listed_name string",
        ),
        ["country"],
        edits=2,
    )
    pairs = [
        (left, right)
        for left in names
        for right in reference_names
        if abs(len(left) - len(right)) <= 2
    ]
    expected = [
        (*pair, distance) for pair in pairs if (distance := edit_distance(*pair)) <= 2
    ]
    assert rows(matches_df, "name", "listed_name", "distance") == sorted(expected)


def test_suggestions_ignore_only_surrounding_spaces_and_ascii_case(spark):
    reported_names = ["Ohio", " OHIO ", " OHIO ", "Iowo", "Éire", "Al", "Nowhere", None]
    reference_names = ["Ohio", "Iowa", "IOWA", "Iowe", "éire", "All"]
    other_country_row = {"country": "India", "state": "Nowhere"}
    suggestions_df = state_names.suggest_spellings(
        table(
            spark,
            "global_reports",
            [{"country": "US", "state": state} for state in reported_names],
        ),
        table(
            spark,
            "demographics",
            [{"country": "US", "state": state} for state in reference_names]
            + [other_country_row],
        ),
    )
    assert rows(suggestions_df.drop("country")) == [
        (" OHIO ", 2, "Ohio", 0),
        ("Al", 1, None, None),
        ("Iowo", 1, "IOWA", 1),
        ("Nowhere", 1, None, None),
        ("Éire", 1, "éire", 1),
    ]


def test_resolves_long_chains_and_detects_cycles_of_any_length(spark):
    chain_edges = [(node, node + 1) for node in range(70)]
    cycle_edges = [
        (100, 101),
        (101, 100),
        (200, 201),
        (201, 202),
        (202, 200),
        (198, 199),
        (199, 200),
    ]
    records = [("a", *edge) for edge in chain_edges + cycle_edges] + [("b", 70, 0)]
    edges_df = spark.createDataFrame(records, "team string, old int, new int")
    expected = [("a", old, 70, 70 - old, False) for old, _ in chain_edges]
    expected += [("a", old, None, None, True) for old, _ in sorted(cycle_edges)]
    assert rows(resolve_chains(edges_df, ["team"], "old", "new")) == [
        *expected,
        ("b", 70, 0, 1, False),
    ]


def test_applies_canonical_names_except_for_cyclic_aliases(spark):
    entries = [
        ("A", "Stale", None),
        ("A", "B", day(0)),
        ("B", "C", None),
        ("X", "Y", None),
        ("Y", "X", None),
    ]
    aliases = [
        {"country": "US", "old_name": old, "new_name": new, "listed_on": listed_on}
        for old, new, listed_on in entries
    ]
    keys = [("US", "A"), ("US", "X"), ("US", "Other"), ("US", None), ("India", "A")]
    reports_df = table(
        spark,
        "global_reports",
        [{"country": country, "state": state} for country, state in keys],
    )
    resolved_df = state_names.apply_canonical_state_names(
        reports_df,
        state_names.resolve_alias_chains(table(spark, "state_aliases", aliases)),
    )
    assert resolved_df.columns == reports_df.columns
    expected = [("India", "A"), ("US", None), ("US", "C"), ("US", "Other"), ("US", "X")]
    assert rows(resolved_df, "country", "state") == expected


def test_long_names_with_common_prefix_share_no_blocking_key(spark):
    rng = Random(1)
    names = [("x" * 40 + "".join(rng.choices("abcdef", k=80)),) for _ in range(30)]
    keys_df = _segment_pair_keys(
        spark.createDataFrame(names, "name string"), "name", edits=2, slack=2
    )
    assert keys_df.distinct().groupBy("key").count().filter("count > 1").isEmpty()
