"""Tests for bootstrap intervals, regression, PCA and GDP imputation, against NumPy reference results."""

import numpy as np
import pandas as pd
import pytest

from casetally.models import factors, gdp
from casetally.names import PROFILE_VARIABLES
from tests.support import day, rows, table


def generate_synthetic_states(count):
    rng = np.random.default_rng(count)
    population = rng.lognormal(13, 1, count).astype(int)
    urban_pct = rng.uniform(10, 95, count)
    hdi = 0.5 + urban_pct / 400 + rng.uniform(0, 0.2, count)
    cases = (population * hdi * rng.gamma(3, 0.01, count)).astype(int)
    return pd.DataFrame(
        {
            "country": "US",
            "state": [f"State {i}" for i in range(count)],
            "confirmed": cases,
            "deaths": rng.binomial(cases, rng.uniform(0.005, 0.03, count)),
            "recovered": rng.integers(0, cases),
            "population": population,
            "urban_pct": urban_pct,
            "rural_pct": 100 - urban_pct,
            "hdi": hdi,
            "gdp_ppp_billions": population
            * np.exp(6 * hdi - 16 + rng.normal(0, 0.1, count)),
        }
    )


def create_profile_df(spark, states):
    return (
        spark.createDataFrame(states)
        .withColumnRenamed("country", "matched_country")
        .replace(np.nan, None)
    )


@pytest.mark.parametrize("count", [11, 150])
def test_interval_bounds_lie_in_tails_of_reference_bootstrap(spark, count):
    states = generate_synthetic_states(count)
    states.loc[:1, "hdi"] = np.nan
    intervals = rows(
        factors.correlations_with_intervals(create_profile_df(spark, states))
    )
    assert len(intervals) == 12
    rng = np.random.default_rng(0)
    for measure, factor, pair_count, correlation, lower, upper in intervals:
        pairs = states[[measure, factor]].dropna().to_numpy(float)
        assert (pair_count, correlation) == (
            len(pairs),
            pytest.approx(np.corrcoef(pairs.T)[0, 1]),
        )
        if pair_count < 10:
            assert lower is upper is None
            continue
        resamples = rng.choice(pairs, (10_000, len(pairs)))
        x, y = (resamples - resamples.mean(axis=1, keepdims=True)).transpose(2, 0, 1)
        quantiles = np.quantile(
            (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1)),
            [0.005, 0.06, 0.94, 0.995],
        )
        assert (
            quantiles[0] <= lower <= quantiles[1]
            and quantiles[2] <= upper <= quantiles[3]
        )
    reordered_intervals = rows(
        factors.correlations_with_intervals(
            create_profile_df(spark, states[::-1]).repartition(3)
        )
    )
    assert [row[4:] for row in reordered_intervals] == [row[4:] for row in intervals]


def fit_death_rate_terms(spark, states):
    records = states.to_dict("records")
    stale_records = [
        record | {"report_date": day(-1), "deaths": 9**9} for record in records
    ]
    reports_df = table(spark, "global_reports", records + stale_records)
    demographics_df = table(spark, "demographics", records)
    return {
        row.term: row
        for row in factors.regress_death_rates(reports_df, demographics_df).collect()
    }


def test_regression_matches_numpy_on_valid_states(spark):
    states = generate_synthetic_states(40)
    states.loc[0, "state"], states.loc[1, "population"], states.loc[2, "hdi"] = (
        "All",
        0,
        np.inf,
    )
    valid_states = states[3:]
    design_matrix = np.column_stack(
        [
            np.ones(37),
            valid_states.urban_pct,
            valid_states.hdi,
            np.log(valid_states.population),
        ]
    )
    target = valid_states.deaths * 1e5 / valid_states.population
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, target, rcond=None)
    std_errors = np.sqrt(
        rss / 33 * np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
    )
    terms = fit_death_rate_terms(spark, states)
    for name, coefficient, std_error in zip(
        ["intercept", "urban_pct", "hdi", "ln_population"], coefficients, std_errors
    ):
        assert terms[name][1:] == pytest.approx(
            (coefficient, std_error, 1 - rss / (37 * target.var(ddof=0)), 37)
        )


@pytest.mark.parametrize(
    "states",
    [
        generate_synthetic_states(4),
        generate_synthetic_states(20).assign(hdi=0.7),
        generate_synthetic_states(20).eval("hdi = 0.3 + urban_pct / 700"),
    ],
    ids=["too few", "constant term", "dependent terms"],
)
def test_degenerate_regression_returns_nulls(spark, states):
    assert [term[1:] for term in fit_death_rate_terms(spark, states).values()] == [
        (None, None, None, len(states))
    ] * 4


def test_constant_target_is_fitted_with_null_r_squared(spark):
    terms = fit_death_rate_terms(
        spark, generate_synthetic_states(9).eval("deaths = population")
    )
    assert terms["intercept"][1:4] == (pytest.approx(1e5), 0, None)


def test_principal_components_match_svd_of_complete_rows(spark):
    states = generate_synthetic_states(60)
    states.loc[0, "hdi"] = np.nan
    complete_rows = states[list(PROFILE_VARIABLES)].dropna()
    _, singular_values, vt = np.linalg.svd(
        (complete_rows - complete_rows.mean()) / complete_rows.std()
    )
    components_df = factors.principal_components(create_profile_df(spark, states))
    actual = components_df.toPandas().pivot(index="component", columns="variable")
    np.testing.assert_allclose(
        actual.loading[complete_rows.columns], vt[:3] * np.sign(vt[:3, :1]), atol=1e-9
    )
    np.testing.assert_allclose(
        actual.variance_share.hdi, singular_values[:3] ** 2 / (singular_values**2).sum()
    )


@pytest.mark.parametrize(
    "states",
    [generate_synthetic_states(3), generate_synthetic_states(20).assign(recovered=0)],
    ids=["too few", "constant"],
)
def test_principal_components_are_empty_for_too_few_rows_or_constant_column(
    spark, states
):
    assert factors.principal_components(create_profile_df(spark, states)).isEmpty()


def run_fill_gdp(spark, states):
    demographics_df = table(spark, "demographics", states.to_dict("records"))
    return gdp.impute_gdp(demographics_df).toPandas().set_index("state").sort_index()


def test_impute_gdp_recovers_masked_values_despite_outliers_without_target_leakage(
    spark,
):
    ground_truth = generate_synthetic_states(150)
    states = ground_truth.copy()
    states.loc[:29, "gdp_ppp_billions"] = [np.nan, 0, -1, np.inf, np.nan] * 6
    states.loc[30, "gdp_ppp_billions"] = 1e200
    states.loc[[0, 31], "hdi"], states.loc[[1, 32], "urban_pct"] = np.nan, 1e300
    states.loc[148, "state"], states.loc[149, "population"] = "All", 0
    filled = run_fill_gdp(spark, states)
    assert set(filled.index) == set(ground_truth.state[:148])
    assert set(filled.index[filled.imputed]) == set(ground_truth.state[:30])
    assert (np.isfinite(filled.estimate) & (filled.estimate > 0)).all()
    assert (
        filled.gdp_filled[ground_truth.state[:30]].to_numpy()
        / ground_truth.gdp_ppp_billions[:30]
        - 1
    ).abs().median() < 0.12
    assert filled.gdp_filled["State 40"] == ground_truth.gdp_ppp_billions[40]

    states.loc[40, "gdp_ppp_billions"] *= 1.2
    assert run_fill_gdp(spark, states).estimate["State 40"] == pytest.approx(
        filled.estimate["State 40"], rel=1e-12
    )


def test_impute_gdp_requires_at_least_ten_known_values(spark):
    assert run_fill_gdp(spark, generate_synthetic_states(9)).estimate.isna().all()
    assert (
        run_fill_gdp(
            spark, generate_synthetic_states(10).assign(hdi=None, population=500)
        ).estimate
        > 0
    ).all()
