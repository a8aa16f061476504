"""Tests for selecting the stored rows affected by a change."""

import pytest

from casetally.operators.restating import select_rows_around_changes
from casetally.session import create_small_df
from tests.support import day, rows


@pytest.fixture
def stored(spark):
    history = [
        (place_id, day(offset), offset)
        for place_id in (1, 2, 3)
        for offset in range(0, 400, 2)
    ]
    return create_small_df(
        spark, history, "place_id long, report_date date, offset int"
    )


@pytest.mark.parametrize("max_broadcast_rows", [10, 0], ids=["broadcast", "joined"])
def test_widely_spaced_changes_select_only_adjacent_rows(
    spark, stored, max_broadcast_rows
):
    changes_df = create_small_df(
        spark,
        [(1, day(7)), (1, day(300)), (1, day(303))],
        "place_id long, report_date date",
    )
    affected_df = select_rows_around_changes(
        stored, changes_df, ["place_id"], max_broadcast_rows
    )
    assert rows(affected_df, "place_id", "offset", "is_baseline") == [
        (1, 6, True),
        (1, 8, False),
        (1, 298, True),
        (1, 300, False),
        (1, 302, False),
        (1, 304, False),
    ]


def test_empty_change_set_selects_no_rows(stored):
    assert select_rows_around_changes(stored, stored.limit(0), ["place_id"]).isEmpty()
