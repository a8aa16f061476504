"""Tests for the physical plan properties that the core queries need in order to scale."""

import re

import pytest

from casetally.catalog import QUERIES
from casetally.operators.evaluation import broadcast_if_small
from casetally.plans.panel import build_panel
from casetally.rules import PanelRules
from tests.support import day, rows, table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""

    def explain(query):
        (
            QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name in settings:
        spark.conf.unset(name)


def test_daily_summary_uses_one_sort_and_no_joins_or_python_udfs(plan_of):
    plan = plan_of("daily_summary")
    assert (plan.count("Sort ["), plan.count("Exchange hashpartitioning")) == (1, 4)
    assert not re.search("Join|Python|Pandas|Arrow|SinglePartition", plan)


def test_country_filter_is_pushed_down_to_both_scans(plan_of):
    assert (
        len(re.findall(r"PushedFilters: \[.*In\(country", plan_of("daily_summary")))
        == 2
    )


def test_cutover_date_filter_is_pushed_down_to_global_feed_scan(plan_of):
    pushed_filters = re.search(
        r"global_reports.*PushedFilters: (.*), ReadSchema", plan_of("daily_summary")
    )[1]
    assert (
        "GreaterThanOrEqual(report_date,2020-01-22),LessThanOrEqual(report_date,2020-04-11)"
        in pushed_filters
    )


def test_feed_cutover_applies_to_country_aliases(spark):
    names = ["US", "USA", "Peru"]
    reports = [
        {"country": name, "state": name, "report_date": day(offset)}
        for name in names
        for offset in (-51, -50)
    ]
    rules = PanelRules(countries=None, country_aliases={"USA": "US"})
    panel_df = build_panel(
        table(spark, "global_reports", reports), table(spark, "us_reports", []), rules
    )
    assert rows(panel_df, "country", "state", "report_date") == [
        ("Peru", "Peru", day(-51)),
        ("Peru", "Peru", day(-50)),
        ("US", "US", day(-51)),
        ("US", "USA", day(-51)),
    ]


def test_notes_are_hashed_before_first_shuffle(plan_of):
    assert (
        "sha2("
        in plan_of("rolling_incidence")
        .split("global_reports")[0]
        .rsplit("Exchange", 1)[1]
    )


def test_state_profile_uses_no_window_or_forced_broadcast(plan_of):
    assert not re.search("Window|Broadcast", plan_of("state_profile"))


def test_place_series_prunes_columns_and_pre_aggregates_only_large_places(
    plan_of, monkeypatch
):
    plan = plan_of("stale_count_runs")
    assert (
        "ReadSchema: struct<report_date:date,place_id:bigint,confirmed:bigint>" in plan
    )
    assert plan.count("Exchange") == 1
    assert "partial_max" not in plan.rsplit("Exchange", 1)[1]
    # Partial aggregation runs before the shuffle only when a place has too many rows for one task.
    monkeypatch.setattr("casetally.operators.evaluation.ROWS_PER_TASK", 100)
    plan = plan_of("stale_count_runs")
    assert plan.count("Exchange") == 3
    assert "partial_max" in plan.rsplit("Exchange", 1)[1]


def test_lines_are_parsed_once_when_filtering_on_multiple_fields(plan_of):
    assert plan_of("redelivery_changes").count("regexp_extract_all(") == 1


def test_broadcast_if_small_respects_row_limit(spark, plan_of):
    fact_df = spark.range(100)
    dimension_df = spark.range(10)
    assert "BroadcastHashJoin" in plan_of(
        fact_df.join(broadcast_if_small(dimension_df, max_rows=10), "id")
    )
    assert "Broadcast" not in plan_of(
        fact_df.join(broadcast_if_small(dimension_df, max_rows=9), "id")
    )
