"""Tests for correlations, histograms, medians and chart tables, compared with pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from casetally.operators import charts, statistics
from tests.support import rows

COLUMNS = ["a", "b", "ties", "constant", "lonely", "blank"]


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(0)
    a = rng.normal(size=80)
    frame = pd.DataFrame(
        {"a": 1e6 + a, "b": a + rng.normal(size=80), "ties": a.round(), "constant": 0.1}
    )
    frame = frame.mask(rng.random(frame.shape) < 0.2)
    return frame.assign(lonely=[5.0] + [np.nan] * 79, blank=np.nan)


@pytest.fixture(scope="module")
def df(spark, frame):
    return spark.createDataFrame(frame).repartition(7)


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize(
    ("method", "correlate"),
    [
        ("pearson", statistics.correlation_cells),
        ("spearman", statistics.rank_correlation_cells),
    ],
)
def test_correlations_use_pairwise_complete_observations(df, frame, method, correlate):
    cells = correlate(df, COLUMNS).toPandas().pivot(index="x", columns="y")
    non_null_mask = frame.notna().astype(int)
    np.testing.assert_allclose(
        cells["r"].loc[COLUMNS, COLUMNS], frame.corr(method), atol=1e-9
    )
    np.testing.assert_array_equal(
        cells["pair_count"].loc[COLUMNS, COLUMNS], non_null_mask.T @ non_null_mask
    )


def test_correlation_matrix_is_symmetric_and_preserves_column_order(df):
    matrix_df = statistics.correlation_matrix(df, COLUMNS)
    assert [row[1] for row in rows(matrix_df, "row_no", "variable")] == COLUMNS
    cells = {
        (x, y): r for x, y, r in charts.unpivot_matrix(matrix_df, COLUMNS).collect()
    }
    assert len(cells) == len(COLUMNS) ** 2
    assert all(r == cells[y, x] for (x, y), r in cells.items())
    assert [cells[name, name] for name in COLUMNS] == [1, 1, 1, None, None, None]


def test_histogram_matches_numpy_and_skips_all_null_columns(df, frame):
    bins = statistics.histogram(df, COLUMNS, bins=7).toPandas().sort_values("bin")
    assert set(bins.variable) == set(COLUMNS) - {"blank"}
    for variable, actual in bins.groupby("variable"):
        frequencies, edges = np.histogram(frame[variable].dropna(), bins=7)
        np.testing.assert_array_equal(actual.frequency, frequencies)
        np.testing.assert_allclose(
            [*actual.lower_edge, actual.upper_edge.iloc[-1]], edges, atol=1e-9
        )


def test_histogram_puts_constant_in_middle_bin_even_with_null_group_key(spark):
    df = spark.createDataFrame(
        [(None, 3), (None, 3), ("a", 0), ("a", 9)], "team string, value int"
    )
    non_empty_bins_df = statistics.histogram(df, ["value"], groups=["team"]).filter(
        "frequency > 0"
    )
    assert rows(non_empty_bins_df, "team", "bin", "frequency") == [
        (None, 25, 2),
        ("a", 0, 1),
        ("a", 49, 1),
    ]


def test_medians_are_exact_with_ties_and_even_sizes(spark):
    groups = {
        "odd": [5, 1, 9],
        "even": [1, 2, 7, 8],
        "tied": [1, 4, 4, 4],
        "split": [1, 1, 6, 6],
        "one": [-2, None],
    }
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, value int",
    )
    medians = dict(rows(statistics.spread_by(df, ["name"], "value"), "name", "median"))
    assert medians == {"odd": 5, "even": 4.5, "tied": 4, "split": 3.5, "one": -2}


def test_pivot_distinguishes_missing_rows_from_zero(spark):
    df = spark.createDataFrame(
        [(1, "US", 0), (2, "US", 4), (2, "India", -1)],
        "day int, country string, deaths int",
    )
    pivoted_df = charts.pivot_measure(
        df, "day", "country", "deaths", {"US": "us", "India": "india"}
    )
    assert rows(pivoted_df) == [(1, 0, None), (2, 4, -1)]


def test_unpivot_returns_one_row_per_measure(spark):
    df = spark.createDataFrame([(1, 5, None)], "day int, cases int, deaths int")
    assert rows(charts.unpivot_measures(df, ["day"], ["cases", "deaths"])) == [
        (1, "cases", 5),
        (1, "deaths", None),
    ]


def test_apportion_assigns_rows_with_invalid_shares_to_fallback_category(spark):
    records = [("US", 200, 75.0, 25.0), ("US", 10, None, 25.0), ("US", 1, 120.0, 0.0)]
    df = spark.createDataFrame(
        records, "country string, cases int, town double, land double"
    )
    apportioned_df = charts.apportion(
        df,
        ["country"],
        ["cases"],
        {"urban": "town", "rural": "land"},
        otherwise="unknown",
    )
    assert rows(apportioned_df) == [
        ("US", "rural", 1, 50),
        ("US", "unknown", 2, 11),
        ("US", "urban", 1, 150),
    ]
