"""Tests for per-series curve fitting, against brute-force reference implementations."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.models import curve_fits
from casetally.sources.tables import read_table
from tests.support import run_statement


def reference_isotonic_regression(counts):
    """Compute isotonic regression with the max-min formula.

    Each fitted value is the maximum, over start indices, of the minimum mean of any interval containing the point.
    """
    size = len(counts)
    prefix_sums = np.append(0, np.cumsum(counts))
    min_means = [
        np.minimum.accumulate(
            (
                (prefix_sums[start + 1 :] - prefix_sums[start])
                / np.arange(1, size - start + 1)
            )[::-1]
        )[::-1]
        for start in range(size)
    ]
    return [
        max(min_means[start][i - start] for start in range(i + 1)) for i in range(size)
    ]


def enumerate_segmentations(size, start=0):
    if size - start >= 4:
        yield [start]
    for next_start in range(start + 4, size):
        yield from (
            [start, *rest] for rest in enumerate_segmentations(size, next_start)
        )


def segmentation_cost(x, y, starts):
    segments = [
        (x[start:stop], y[start:stop]) for start, stop in pairwise([*starts, len(x)])
    ]
    return sum(
        1 + ((np.polyval(np.polyfit(x, y, 1), x) - y) ** 2).sum() for x, y in segments
    )


def logistic(t, rate, midpoint):
    return 1 / (1 + np.exp(-rate * (t - midpoint)))


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.integers(-50, 10**12), min_size=1, max_size=12))
def test_isotonic_regression_matches_reference(counts):
    np.testing.assert_allclose(
        curve_fits.isotonic_regression(np.array(counts)),
        reference_isotonic_regression(counts),
    )


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 3), st.integers(0, 12)), min_size=4, max_size=15)
)
def test_piecewise_linear_fit_finds_minimum_cost_segmentation(points):
    steps, y = np.array(points, dtype=float).T
    x = np.cumsum(steps)
    cost, starts = curve_fits.fit_piecewise_linear(x, y, min_length=4, penalty=1)
    assert starts in list(enumerate_segmentations(len(x)))
    assert cost == pytest.approx(segmentation_cost(x, y, starts))
    assert cost == pytest.approx(
        min(
            segmentation_cost(x, y, candidate)
            for candidate in enumerate_segmentations(len(x))
        )
    )


def test_logistic_fit_recovers_true_parameters():
    t = np.arange(20.0, 400)
    capacity, rate, midpoint, _ = curve_fits.fit_logistic_curve(
        t, 50_000 * logistic(t, 0.057, 213.4)
    )
    assert (capacity, rate, midpoint) == pytest.approx((50_000, 0.057, 213.4), rel=1e-3)


@pytest.fixture(scope="module")
def reports(spark, awkward_dir):
    return read_table(spark, awkward_dir, "global_reports")


def test_monotone_curves_match_reference_for_every_place(reports, awkward_dir):
    sort_columns = ["place_id", "report_date", "confirmed"]
    fitted = (
        curve_fits.fit_monotone_curves(reports).toPandas().sort_values(sort_columns)
    )
    place_days = (
        run_statement("place_days", awkward_dir).to_pandas().sort_values(sort_columns)
    )
    np.testing.assert_array_equal(fitted[sort_columns], place_days[sort_columns])
    for _, place in fitted.groupby("place_id"):
        np.testing.assert_allclose(
            place.fitted, reference_isotonic_regression(place.confirmed.to_numpy())
        )


def test_growth_curves_fit_at_least_as_well_as_coarse_grid_search(reports, awkward_dir):
    fits = {
        (fit.country, fit.state): fit
        for fit in curve_fits.fit_growth_curves(reports).collect()
    }
    state_groups = (
        run_statement("state_days", awkward_dir)
        .to_pandas()
        .groupby(["country", "state"])
    )
    eligible_states = {
        key: days
        for key, days in state_groups
        if len(days) >= 30 and days.confirmed.max() > 0
    }
    assert eligible_states
    assert fits.keys() == eligible_states.keys()
    for key, days in eligible_states.items():
        fit, counts = fits[key], days.confirmed.to_numpy(float)
        t = np.array(
            [
                (report_date - curve_fits.REFERENCE_DATE).days
                for report_date in days.report_date
            ]
        )
        unit_curves = [
            logistic(t, *params)
            for params in product(
                curve_fits.INITIAL_RATES, curve_fits.INITIAL_MIDPOINTS
            )
        ]
        curves = [fit.capacity * logistic(t, fit.rate, fit.midpoint)]
        curves += [
            curve * max(curve @ counts / (curve @ curve), 0) for curve in unit_curves
        ]
        fit_rmse, *grid_rmses = np.sqrt(((np.array(curves) - counts) ** 2).mean(axis=1))
        assert (fit.day_count, fit.rmse) == (len(days), pytest.approx(fit_rmse))
        assert fit.rmse <= min(grid_rmses) * (1 + 1e-9)
        assert (
            fit.capacity >= 0
            and 0.001 <= fit.rate <= 1
            and -100 <= fit.midpoint <= 1000
        )


def test_trend_phases_start_on_reported_weeks_and_match_reference_cost(
    reports, awkward_dir
):
    place_days = run_statement("place_days", awkward_dir).to_pandas(
        date_as_object=False
    )
    weekly_cases = place_days.groupby(
        ["place_id", place_days.report_date.dt.to_period("W").dt.start_time.dt.date]
    ).new_confirmed.sum()
    phases = curve_fits.detect_trend_phases(reports).collect()
    week_counts = weekly_cases.groupby("place_id").size()
    assert {place.place_id: place.week_count for place in phases} == week_counts[
        week_counts >= 4
    ].to_dict()
    for place in phases:
        cases = weekly_cases[place.place_id]
        x = np.array([(week_start - cases.index[0]).days for week_start in cases.index])
        starts = [cases.index.get_loc(week_start) for week_start in place.phase_starts]
        assert place.cost == pytest.approx(
            segmentation_cost(x, np.log1p(cases.clip(lower=0).to_numpy()), starts)
        )
