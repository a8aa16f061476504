"""Test queries against hand-computed results on small synthetic datasets with ties, gaps and nulls."""

import math
import statistics
from datetime import date
from itertools import accumulate

import pytest

from casetally.catalog import QUERIES
from tests.support import day, timestamp_at_offset, rows, write_data_folder

OHIO = {"country": "US", "state": "Ohio"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query against a data folder containing only the given rows."""

    def run_query(name, options=None, **tables):
        return QUERIES[name](
            spark, write_data_folder(tmp_path / "data", tables), **options or {}
        )

    return run_query


def make_report_series(points, **fields):
    """Build reports for one place or state from (day offset, cumulative cases) pairs."""
    return [
        OHIO | fields | {"report_date": day(offset), "confirmed": cases}
        for offset, cases in points
    ]


def test_spike_days(run):
    # The first six increments have median 11 and median absolute deviation 1. Day 40 has too few neighbours.
    totals = accumulate([10, 10, 12, 23, 12, -1, 500])
    reports = make_report_series(zip([0, 1, 2, 3, 5, 14, 40], totals))
    borderline_reports = make_report_series(
        enumerate(accumulate([5, 5, 5, 5, 15])), state="Utah"
    )
    result_df = run(
        "spike_days",
        global_reports=reports * 2
        + borderline_reports
        + make_report_series([(3, 9999)], state=None),
    )
    assert rows(result_df.drop("country")) == [
        ("Ohio", day(3), 23, 11, 1, 12),
        ("Ohio", day(14), -1, 11, 1, -12),
    ]


def test_downward_revisions(run):
    points = [
        (0, -3),
        (1, 10),
        (1, 2),
        (2, None),
        (9, 7),
        (10, 5),
        (11, 5),
        (12, 7),
        (13, 9),
    ]
    result_df = run(
        "downward_revisions",
        global_reports=make_report_series(points, place_id=1)
        + make_report_series([(0, 9), (1, 1)]),
    )
    assert rows(result_df) == [
        (1, day(9), 7, day(1), 10, 3, None),
        (1, day(10), 5, day(9), 7, 2, day(12)),
    ]


def test_country_totals_as_known(run):
    reports = make_report_series(
        [(-1, 10), (-1, 8), (-1, 10)], place_id=1, received_at=timestamp_at_offset(-0.5)
    )
    reports += make_report_series(
        [(-1, 7), (0, 50)], place_id=1, received_at=timestamp_at_offset(0)
    )
    reports += make_report_series(
        [(-3, 100), (5, None)], place_id=2, received_at=timestamp_at_offset(8)
    )
    result_rows = rows(
        run("country_totals_as_known", global_reports=reports).drop("country")
    )
    assert result_rows[:3] == [
        (day(0), 1, 10, 2, 107),
        (day(7), 1, 50, 2, 150),
        (day(14), 2, 150, 2, 150),
    ]
    assert result_rows[-1] == (date(2021, 4, 5), 2, 150, 2, 150)


def test_place_concentration(run, scattered):
    cases_by_day = [
        {1: 0, 2: 4, 3: 4, 4: 2, 5: -9, 6: None, None: 7},
        {1: 5, 2: 5, 3: 5, 4: 5},
        {1: 5},
        {1: 0, 2: 0},
    ]
    counts = [
        (offset, place_id, cases)
        for offset, cases_by_place in enumerate(cases_by_day)
        for place_id, cases in cases_by_place.items()
    ]
    reports = [
        make_report_series([(offset, cases)], place_id=place_id)[0]
        for offset, place_id, cases in [*counts, (0, 4, 1)]
    ]
    assert rows(run("place_concentration", global_reports=reports).drop(*OHIO)) == [
        (day(0), 4, 10, 28 / 80, 0.4, 2, 2),
        (day(1), 4, 20, 0, 0.25, 1, 2),
    ]


def test_weekly_top_states(run):
    # Twelve states tie in the first week. In the second week, L ranks first and A has no report.
    states = list("ABCDEFGHIJKL")
    reports = [
        report
        for state in [*states, "All", "Empty", "Unlisted"]
        for report in make_report_series([(6, 10)], state=state)
    ]
    reports += (
        make_report_series([(7, 40)], state="L")
        + make_report_series([(13, 5)], state="B")
        + make_report_series([(14, 11)], state="A")
    )
    demographics = [
        {"country": "US", "state": state, "population": 1000}
        for state in [*states, "All"]
    ]
    demographics.append({"country": "US", "state": "Empty", "population": 0})
    assert rows(
        run(
            "weekly_top_states", global_reports=reports, demographics=demographics
        ).drop("country")
    ) == [
        *[
            (day(0), rank, state, 10, 1000, None)
            for rank, state in enumerate(states[:10], 1)
        ],
        (day(7), 1, "L", 30, 3000, 12),
        (day(7), 2, "B", -5, -500, 2),
        (day(14), 1, "A", 1, 100, None),
    ]


def test_outbreak_waves(run):
    # The threshold is ten cases per week. Week 3 has no report, week 6 is just below it, and week 7 is isolated.
    cases_by_week = {0: 10, 1: 30, 2: 30, 4: 11, 5: 12, 6: 9, 7: 99}
    reports = make_report_series(
        zip(
            (7 * week + 6 for week in cases_by_week), accumulate(cases_by_week.values())
        )
    )
    result_df = run(
        "outbreak_waves",
        global_reports=reports * 2,
        demographics=[OHIO | {"population": 10_000}],
    )
    assert rows(result_df.drop(*OHIO)) == [
        (1, day(0), day(14), 70, day(7), 30),
        (2, day(28), day(35), 23, day(35), 12),
    ]


def test_case_death_lag(run):
    # Cases have a ten-day period and deaths equal cases lagged by three days, so lags 3, 13 and 23 tie.
    totals = list(accumulate([1, 9, 2, 30, 4, 4, 70, 0, 5, 11] * 9))
    points = [
        {
            "report_date": day(offset),
            "confirmed": totals[offset + 3],
            "deaths": totals[offset],
        }
        for offset in range(80)
    ]
    reports = [point | {"place_id": 1} for point in points] + [
        {"place_id": 1, "report_date": day(9)}
    ]
    reports[50]["deaths"] = None
    reports += [point | {"place_id": 2, "deaths": 5} for point in points]
    reports += [point | {"place_id": 3} for point in points[:36]]
    assert rows(run("case_death_lag", global_reports=reports)) == [
        (1, 3, pytest.approx(1), 80 - 7 - 3 - 2)
    ]


def test_stream_arrival_windows(run):
    reports = make_report_series(
        [(0, 5), (0, 5)], received_at=timestamp_at_offset(1.99999)
    ) + make_report_series([(0, None)], received_at=timestamp_at_offset(2))
    reports += make_report_series(
        [(0, 1)], country=None, received_at=timestamp_at_offset(9)
    )
    assert rows(
        run("stream_arrival_windows", global_reports=reports).drop("country")
    ) == [
        (day(-5), 2, 0, 0, 1),
        *[(day(start), 3, 1, 1, 2) for start in range(-4, 2)],
        (day(2), 1, 1, 1, 2),
    ]


def test_weekly_positivity(run):
    points = [(3, 900, 18_000), (10, 910, 18_050), (10, 910, 18_100), (12, 950, None)]
    points += [(31, 970, 18_300), (35, 960, 18_400)]
    reports = [
        make_report_series([(offset, cases)], tested=tests)[0]
        for offset, cases, tests in points
    ]
    assert rows(run("weekly_positivity", us_reports=reports).drop(*OHIO)) == [
        (day(0), 900, 18_000, None, True, None),
        (day(7), 10, 100, 7, False, 0.1),
        (day(28), 60, 200, 21, False, 0.3),
        (day(35), -10, 100, 4, False, None),
    ]


def test_carried_state_totals(run):
    reports = make_report_series(
        [(0, 5), (1, 6), (1, 4), (3, 9)], place_id=1
    ) + make_report_series([(0, 20), (1, None), (3, 18)], place_id=2)
    assert rows(
        run(
            "carried_state_totals",
            global_reports=reports + make_report_series([(1, 99)]),
        ).drop(*OHIO)
    ) == [
        (day(0), 2, 2, 25, 25),
        (day(1), 1, 2, 6, 26),
        (day(3), 2, 2, 27, 27),
    ]


def test_feed_overlaps(run):
    # The global feed is the source for US data until 51 days before June 1.
    global_reports = make_report_series(
        [(-52, 1), (-51, 4), (-51, 4), (-51, 3), (-50, 9)]
    )
    result_df = run(
        "feed_overlaps",
        global_reports=global_reports,
        us_reports=make_report_series([(-51, None), (-50, 12)]),
    )
    assert rows(result_df) == [("US", "Ohio", date(2020, 4, 11), 7, 0)]


def test_reporting_delays(run):
    reports = make_report_series(
        [(0, 1), (0, 1), (1, None), (-8, 1)], received_at=timestamp_at_offset(1.99999)
    )
    reports += make_report_series([(0, 1)], country=None)
    assert rows(
        run(
            "reporting_delays",
            global_reports=reports,
            us_reports=make_report_series([(2, 1)]),
        ).drop("country")
    ) == [
        ("global", 0, 1, 0.25),
        ("global", 1, 2, 0.75),
        ("global", 9, 1, 1),
        ("us", -1, 1, 1),
    ]


def test_summary_under_final_names(run):
    reports = (
        make_report_series([(0, 5)], state="Oldest")
        + make_report_series([(1, 7), (4, 1)], state="Old")
        + make_report_series([(4, 9), (5, 12)])
    )
    renames = [("Oldest", "Old"), ("Old", "Ohio"), ("Ohio", None)]
    aliases = [
        {"country": "US", "old_name": old, "new_name": new, "listed_on": day(0)}
        for old, new in renames
    ]
    result_df = run(
        "summary_under_final_names", us_reports=reports, state_aliases=aliases
    )
    assert rows(result_df, "state", "report_date", "confirmed") == [
        ("Ohio", day(offset), cases)
        for offset, cases in [(0, 5), (1, 2), (4, 3), (5, 2)]
    ]


# Two states share a name, one has no urban/rural split, one has no demographics, and two are excluded from every report.
PROFILE_TABLES = {
    "us_reports": [
        *make_report_series([(0, 40), (3, 30)], deaths=3),
        *make_report_series([(0, 10)], state="Utah", deaths=1),
        *make_report_series([(0, 20)], state="Iowa", deaths=2),
        *make_report_series([(0, 999)], state="Guam"),
        *make_report_series([(0, 1000)], state="All"),
    ],
    "global_reports": make_report_series([(0, 80)], country="India", deaths=8)
    + make_report_series([(0, 7)], country="Peru", state="Lima"),
    "demographics": [
        OHIO
        | {
            "population": 300,
            "urban_pct": 75.0,
            "rural_pct": 25.0,
            "gdp_ppp_billions": 9.0,
        },
        {
            "country": "India",
            "state": "Ohio",
            "population": 800,
            "urban_pct": 50.0,
            "rural_pct": 50.0,
        },
        {"country": "US", "state": "Utah", "population": 100, "hdi": math.nan},
        {"country": "US", "state": "All", "population": 200_000},
        {"country": "India", "state": "All", "population": 0},
    ],
}


def test_state_profile_by_country(run):
    result_df = run("state_profile_by_country", **PROFILE_TABLES)
    assert rows(
        result_df,
        "country",
        "state",
        "confirmed",
        "population",
        "hdi",
        "gdp_ppp_billions",
    ) == [
        ("India", "Ohio", 80, 800, None, None),
        ("US", "Iowa", 20, None, None, None),
        ("US", "Ohio", 30, 300, None, 9),
        ("US", "Utah", 10, 100, None, None),
    ]


def test_country_trend_lines(run):
    result_df = run("country_trend_lines", {"countries": ("US",)}, **PROFILE_TABLES)
    assert rows(result_df.filter("value != 0"), "report_date", "measure", "value") == [
        (day(0), "confirmed", 1070),
        (day(0), "deaths", 6),
        (day(3), "confirmed", -10),
    ]


def test_urban_rural_trend(run):
    assert rows(
        run("urban_rural_trend", **PROFILE_TABLES),
        "country",
        "report_date",
        "area",
        "state_count",
        "confirmed",
    ) == [
        ("India", day(0), "rural", 1, 40),
        ("India", day(0), "urban", 1, 40),
        ("US", day(0), "rural", 1, 10),
        ("US", day(0), "unknown", 2, 30),
        ("US", day(0), "urban", 1, 30),
        ("US", day(3), "rural", 1, -2.5),
        ("US", day(3), "urban", 1, -7.5),
    ]


def test_correlation_heatmap(run):
    result_df = run(
        "correlation_heatmap", {"countries": ("US",)}, **PROFILE_TABLES
    ).filter("x = 'confirmed'")
    cells = {row.y: (row.r, row.pair_count) for row in result_df.collect()}
    # Ohio appears twice in the profile because it joins to both demographics rows with that state name.
    assert cells["deaths"] == (pytest.approx(1), 4)
    assert cells["population"] == (
        pytest.approx(statistics.correlation([30, 30, 10], [300, 800, 100])),
        3,
    )
    assert (cells["recovered"], cells["urban_pct"], cells["hdi"]) == (
        (None, 4),
        (None, 2),
        (None, 0),
    )


def test_profile_histograms(run):
    result_df = run(
        "profile_histograms", {"countries": ("US",)}, **PROFILE_TABLES
    ).filter("frequency > 0")
    assert rows(
        result_df.filter("variable IN ('confirmed', 'recovered', 'hdi')"),
        "variable",
        "bin",
        "frequency",
    ) == [
        ("confirmed", 0, 1),
        ("confirmed", 25, 1),
        ("confirmed", 49, 2),
        ("recovered", 25, 4),
    ]


def test_compare_chosen_countries_overwrites_output_on_rerun(spark, run, tmp_path):
    options = {"output": str(tmp_path / "out")}
    india, peru, us = rows(run("compare_chosen_countries", options, **PROFILE_TABLES))
    assert us == ("US", day(0), day(3), 1060, 6, 0, day(0), 1070, 200_000, 530, 3)
    assert (india[-3:], peru[-3:]) == ((0, None, None), (None, None, None))
    assert rows(
        run(
            "compare_chosen_countries",
            options | {"countries": ("Peru", "Chad")},
            **PROFILE_TABLES,
        )
    ) == [peru]
    assert rows(
        spark.read.parquet(str(tmp_path / "out/report/state_profile")), "state"
    ) == [("Lima",)]


def test_peak_week_uses_calendar_days_and_breaks_ties_by_earliest_date(run):
    result_df = run(
        "compare_chosen_countries",
        us_reports=make_report_series(zip([0, 6, 7, 30], accumulate([4, 5, 4, 9]))),
    )
    assert rows(result_df, "peak_date", "peak_confirmed_7d") == [(day(6), 9)]


def test_link_uncoded_reports(spark, run, tmp_path):
    def make_report(
        confirmed,
        place_id=None,
        country="US",
        state=None,
        county=None,
        coords=(None, None),
    ):
        location = {
            "country": country,
            "state": state,
            "county": county,
            "latitude": coords[0],
            "longitude": coords[1],
        }
        return location | {"place_id": place_id, "confirmed": confirmed}

    coded_reports = [
        make_report(0, 1, state="Ohio", county="Ada", coords=(0.0, 5.0)),
        make_report(0, 2, state="Ohio", county="Bay", coords=(7.0, 7.0)),
        make_report(0, 3, state="Ohira", county="Bay", coords=(7.0, 7.0)),
        make_report(0, 4, "China", "Hubei", coords=(0.0, 0.0)),
        make_report(0, 5, state="Aßen", county="Cy", coords=(math.nan, 1.0)),
    ]
    test_cases = [
        (make_report(1, state="Ohio", county="Bay", coords=(-0.0, 5.0)), 1, "position"),
        (make_report(2, state="Ohio", county="Bay", coords=(7.0, 7.0)), 2, "name"),
        (make_report(3, country="Mainland China", state="Hubei"), 4, "name"),
        (make_report(4, state="Ada County, OHI"), 1, "label"),
        (make_report(4, state="Ada County, OHI"), 1, "label"),
        (make_report(5, state="Cy County, ASSE", coords=(math.nan, 1.0)), 5, "label"),
        (make_report(6, state="Bay County, OHI"), None, "ambiguous"),
        (make_report(7, country="China", coords=(0.0, 0.0)), None, "none"),
        (make_report(8, country=None, state="Hubei"), None, "none"),
    ]
    reports = coded_reports * 2 + [case[0] for case in test_cases]
    result_df = run(
        "link_uncoded_reports",
        {"output": str(tmp_path / "out")},
        global_reports=reports,
    )
    expected = [
        (report["confirmed"], report["country"], *match)
        for report, *match in test_cases
    ]
    assert rows(result_df, "confirmed", "country", "place_id", "matched_by") == expected
    linked_df = spark.read.parquet(str(tmp_path / "out/linked_reports"))
    assert (linked_df.count(), linked_df.filter("place_id IS NULL").count()) == (
        len(reports),
        3,
    )


def test_place_name_history(run):
    reports = make_report_series(
        [(0, 1), (0, 1), (4, 1), (5, 1), (6, 1), (9, 1)], place_id=1
    )
    reports += make_report_series([(5, 1)], place_id=1, county="") + make_report_series(
        [(6, 1)], place_id=1, state="ohio"
    )
    reports += make_report_series(
        [(9, 1)], place_id=1, state="Zed", received_at=timestamp_at_offset(0)
    )
    reports += make_report_series([(2, 1)], place_id=1, state=None)
    assert rows(
        run("place_name_history", global_reports=reports).drop("place_id", "country")
    ) == [
        (1, "Ohio", None, day(0), day(5), day(4), 2),
        (2, "Ohio", "", day(5), day(6), day(5), 1),
        (3, "ohio", None, day(6), day(9), day(6), 1),
        (4, "Ohio", None, day(9), None, day(9), 1),
    ]
