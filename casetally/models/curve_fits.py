"""Per-series curve fitting. Spark aggregates the reports into short time series, and NumPy fits each one."""

from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import log_count
from casetally.names import PLACE_KEY, PLACE_DAY_KEY, STATE_KEY
from casetally.operators.series import (
    fit_per_series,
    transform_per_series,
    day_range_window,
)
from casetally.plans import levels

REFERENCE_DATE = date(2020, 1, 22)

# Initial search grid and parameter bounds for the logistic fit.
INITIAL_RATES = (0.01, 0.02, 0.04, 0.08, 0.16)
INITIAL_MIDPOINTS = tuple(range(0, 601, 10))
RATE_BOUNDS = (0.001, 1.0)
MIDPOINT_BOUNDS = (-100.0, 1000.0)


def isotonic_regression(counts: np.ndarray) -> np.ndarray:
    """Return the least-squares non-decreasing fit, using the pool adjacent violators algorithm."""
    pools: list[tuple[int, int]] = []
    for total in counts.tolist():
        size = 1
        while pools and pools[-1][0] * size > total * pools[-1][1]:
            prev_total, prev_size = pools.pop()
            total, size = total + prev_total, size + prev_size
        pools.append((total, size))
    return np.repeat(
        [total / size for total, size in pools], [size for _, size in pools]
    )


def fit_monotone_curves(reports: DataFrame) -> DataFrame:
    """Return each place's counts with their isotonic (non-decreasing) regression as ``fitted``."""
    return transform_per_series(
        levels.place_days(reports),
        PLACE_KEY,
        ["confirmed"],
        lambda days, counts: (days, counts, isotonic_regression(counts)),
        "confirmed bigint, fitted double",
    )


def fit_logistic_curve(
    t: np.ndarray, counts: np.ndarray, steps: int = 30
) -> tuple[float, float, float, float]:
    """Fit a logistic curve to the counts and return its capacity, rate, midpoint and RMSE.

    For a given rate and midpoint the optimal capacity has a closed form. A coarse grid search is refined by a
    pattern search, which halves the step size whenever no neighbouring point improves the fit.
    """

    def grid_search(
        rates: np.ndarray, midpoints: np.ndarray
    ) -> tuple[float, float, float, float]:
        rate = np.repeat(rates, len(midpoints))
        midpoint = np.tile(midpoints, len(rates))
        sigmoids = 1 / (
            1 + np.exp(np.minimum(rate[:, None] * (midpoint[:, None] - t), 700))
        )
        sq_norms = (sigmoids * sigmoids).sum(axis=1)
        capacity = np.divide(
            sigmoids @ counts,
            sq_norms,
            out=np.zeros_like(sq_norms),
            where=sq_norms > 1e-200,
        ).clip(min=0)
        rmse = np.sqrt(((capacity[:, None] * sigmoids - counts) ** 2).mean(axis=1))
        best = rmse.argmin()
        return capacity[best], rate[best], midpoint[best], rmse[best]

    fit = grid_search(np.array(INITIAL_RATES), np.array(INITIAL_MIDPOINTS, dtype=float))
    deltas = np.array([-0.5, 0.0, 0.5])
    for _ in range(steps):
        _, rate, midpoint, rmse = fit
        trial = grid_search(
            (rate * 2**deltas).clip(*RATE_BOUNDS),
            (midpoint + 10 * deltas).clip(*MIDPOINT_BOUNDS),
        )
        fit, deltas = (trial, deltas) if trial[-1] < rmse else (fit, deltas / 2)
    return fit


def fit_growth_curves(
    reports: DataFrame, min_days: int = 30, day_zero: date = REFERENCE_DATE
) -> DataFrame:
    """Fit ``capacity / (1 + exp(-rate * (t - midpoint)))`` to each state's cases, ``t`` days after ``day_zero``."""
    offset = (day_zero - date(1970, 1, 1)).days

    def fit(days: np.ndarray, counts: np.ndarray) -> tuple | None:
        if len(days) < min_days or counts.max() <= 0:
            return None
        return len(days), *fit_logistic_curve(days - offset, counts.astype(float))

    schema = (
        "day_count bigint, capacity double, rate double, midpoint double, rmse double"
    )
    return fit_per_series(
        levels.state_days(reports), STATE_KEY, ["confirmed"], fit, schema
    )


def fit_piecewise_linear(
    x: np.ndarray, y: np.ndarray, min_length: int, penalty: float
) -> tuple[float, list[int]]:
    """Return the cost and start indices of the optimal linear segments, each costing its SSE plus ``penalty``."""
    x, y = x - x.mean(), y - y.mean()
    prefix_sums = np.pad(
        np.cumsum([np.ones_like(x), x, y, x * x, y * y, x * y], axis=1),
        ((0, 0), (1, 0)),
    )
    start, end = np.triu_indices(len(x) + 1, min_length)
    n, sx, sy, sxx, syy, sxy = prefix_sums[:, end] - prefix_sums[:, start]
    line_cost = np.full((len(x) + 1, len(x) + 1), np.inf)
    line_cost[end, start] = penalty + (
        syy - sy * sy / n - (sxy - sx * sy / n) ** 2 / (sxx - sx * sx / n)
    ).clip(min=0)

    cost = np.append(0.0, np.full(len(x), np.inf))
    starts: dict[int, list[int]] = {0: []}
    for stop in range(min_length, len(x) + 1):
        last_start = int((cost + line_cost[stop]).argmin())
        cost[stop], starts[stop] = cost[last_start] + line_cost[stop, last_start], [
            *starts[last_start],
            last_start,
        ]
    return cost[-1], starts[len(x)]


def detect_trend_phases(
    reports: DataFrame, min_weeks: int = 4, penalty: float = 1.0
) -> DataFrame:
    """Segment each place's weekly new cases into phases of steady growth or decline with a piecewise log-linear fit."""

    def fit(days: np.ndarray, values: np.ndarray) -> tuple | None:
        if len(days) < min_weeks:
            return None
        cost, starts = fit_piecewise_linear(days / 7, values, min_weeks, penalty)
        return len(days), cost, days[starts]

    weekly_cases = levels.aggregate_weekly_cases(
        levels.compute_place_new_cases(reports), PLACE_KEY
    )
    phases = fit_per_series(
        weekly_cases.withColumn("value", log_count(F.col("new_confirmed"))),
        PLACE_KEY,
        ["value"],
        fit,
        "week_count int, cost double, phase_starts array<int>",
        order="week_start",
    )
    return phases.withColumn(
        "phase_starts", F.transform("phase_starts", F.date_from_unix_date)
    )


def best_lag(
    days: np.ndarray,
    leading: np.ndarray,
    following: np.ndarray,
    max_lag: int,
    min_pairs: int,
) -> tuple[int, float, int] | None:
    """Return the lag in days that maximizes the cross-correlation, that correlation, and its number of pairs."""
    lagged_days = days - np.arange(max_lag + 1)[:, None]
    indices = np.searchsorted(days, lagged_days)
    shifted = np.where(days[indices] == lagged_days, leading[indices], np.nan)
    is_paired = ~np.isnan(shifted + following)
    pairs = np.where(is_paired, np.broadcast_arrays(shifted, following), np.nan)
    both_vary = (np.fmin.reduce(pairs, axis=2) < np.fmax.reduce(pairs, axis=2)).all(
        axis=0
    )
    lags = np.flatnonzero(both_vary & (is_paired.sum(axis=1) >= min_pairs))
    if not len(lags):
        return None
    x, y = np.where(
        is_paired[lags],
        pairs[:, lags] - np.nanmean(pairs[:, lags], axis=2, keepdims=True),
        0.0,
    )
    r = ((x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))).clip(
        -1, 1
    )
    # Round away floating-point noise so that ties resolve to the shortest lag.
    best = r.round(9).argmax()
    return lags[best], r[best], is_paired[lags[best]].sum()


def estimate_death_lags(
    reports: DataFrame, max_lag: int = 28, min_pairs: int = 30
) -> DataFrame:
    """Estimate the lag in days between cases and deaths for each place.

    Both series are transformed to the log of their seven-day increase, which removes weekly reporting seasonality
    and keeps one large wave from dominating the result.
    """

    def log_weekly_increase(measure: str) -> Column:
        return log_count(
            F.col(measure) - F.first(measure).over(day_range_window(PLACE_KEY, -7, -7))
        )

    measures = ["confirmed", "deaths"]
    increases = (
        reports.filter(F.isnotnull("place_id"))
        .groupBy(*PLACE_DAY_KEY)
        .agg(*[F.max(measure).alias(measure) for measure in measures])
        .withColumns({measure: log_weekly_increase(measure) for measure in measures})
    )
    fit = partial(best_lag, max_lag=max_lag, min_pairs=min_pairs)
    return fit_per_series(
        increases,
        PLACE_KEY,
        measures,
        fit,
        "best_lag int, correlation double, pair_count bigint",
    )
