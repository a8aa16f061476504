"""Tests for case concentration in regular and skewed state-days, against reference SQL. All reports are synthetic."""

import pytest

from casetally.indicators.queries import place_concentration
from casetally.operators import evaluation
from tests.support import assert_same_rows, run_statement, write_data_folder


def make_state_reports(state, place_counts):
    return [
        {"country": "US", "state": state, "place_id": place_id, "confirmed": count}
        for place_id, count in place_counts
    ]


EDGE_CASE_REPORTS = [
    *make_state_reports("Ties", [(3, 5), (1, 5), (2, 5), (4, 5), (5, 0), (6, 0)]),
    *make_state_reports("Repeats", [(1, 2), (1, 9), (1, 9), (2, 9), (3, 1)]),
    *make_state_reports("Gaps", [(None, 50), (1, None), (2, -4), (3, 1), (4, 2)]),
    *make_state_reports("Alone", [(1, 3), (1, 4)]),
    *make_state_reports("Zeros", [(1, 0), (2, 0)]),
    *make_state_reports("", [(1, 1), (2, 2)]),
    *make_state_reports(None, [(1, 1), (2, 2)]),
]


@pytest.mark.parametrize("crowd", [0, 2000])
def test_only_skewed_state_days_need_multiple_shuffles(
    spark, scattered, tmp_path, monkeypatch, capsys, crowd
):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 100)
    skewed_reports = make_state_reports(
        "Crowded", [(i % 1500, i % 97) for i in range(crowd)]
    )
    data_dir = write_data_folder(
        tmp_path, {"global_reports": EDGE_CASE_REPORTS + skewed_reports}
    )
    result_df = place_concentration(spark, data_dir)
    result_df.explain()
    regular_plan, scan_node, skewed_plan = capsys.readouterr().out.partition("FileScan")
    assert_same_rows(
        result_df.toArrow(), run_statement("place_concentration", data_dir)
    )
    assert scan_node and regular_plan.count("Exchange") == 1
    assert ("_range" in skewed_plan) == bool(crowd)
