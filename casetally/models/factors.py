"""Factor analysis of state totals: correlation intervals, linear regression and PCA."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import finite_or_null, per_100k
from casetally.functions.predicates import all_of
from casetally.names import DEMOGRAPHIC_FACTORS, MEASURES, PROFILE_VARIABLES, STATE_KEY
from casetally.operators.bootstrap import bootstrap_correlation_intervals
from casetally.operators.combining import join_dimension
from casetally.operators.least_squares import fit_linear
from casetally.operators.statistics import correlation_cells
from casetally.plans.levels import get_latest_state_days, filter_populated_states
from casetally.plans.report import PROFILE_KEY
from casetally.session import create_small_df
from casetally.storage.workspace import materialize


def correlations_with_intervals(profile: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Correlate each measure with each demographic factor and add a 95% bootstrap confidence interval.

    The bounds are null when fewer than ``min_pairs`` states have both values.
    """
    profile = materialize(profile)
    correlations = correlation_cells(profile, PROFILE_VARIABLES).filter(
        F.col("x").isin(*MEASURES) & F.col("y").isin(*DEMOGRAPHIC_FACTORS)
    )
    intervals = bootstrap_correlation_intervals(
        profile, PROFILE_KEY, list(product(MEASURES, DEMOGRAPHIC_FACTORS))
    )
    has_interval = (F.col("pair_count") >= min_pairs) & F.isnotnull("r")
    return join_dimension(correlations, intervals, ["x", "y"]).select(
        F.col("x").alias("measure"),
        F.col("y").alias("factor"),
        "pair_count",
        F.col("r").alias("correlation"),
        *[
            F.when(has_interval, F.col(bound)).alias(bound)
            for bound in ("lower_bound", "upper_bound")
        ],
    )


def regress_death_rates(reports: DataFrame, demographics: DataFrame) -> DataFrame:
    """Regress state deaths per 100,000 people on urban percentage, HDI and log population.

    Returns one row per ``term``. The estimates are null if there are too few states or the terms are collinear.
    """
    features = {
        "urban_pct": finite_or_null(F.col("urban_pct")),
        "hdi": finite_or_null(F.col("hdi")),
        "ln_population": F.ln("population"),
    }
    complete_demographics = filter_populated_states(demographics).filter(
        all_of(feature.isNotNull() for feature in features.values())
    )
    states = get_latest_state_days(reports).join(complete_demographics, list(STATE_KEY))
    fit = fit_linear(
        states,
        list(features.values()),
        per_100k(F.col("deaths"), F.col("population")),
        F.lit(0),
    ).get(0)

    term_names = ["intercept", *features]
    if fit is None or fit.std_errors is None:
        rows = [
            (name, None, None, None, fit.row_count if fit else 0) for name in term_names
        ]
    else:
        rows = [
            (*term, fit.r_squared, fit.row_count)
            for term in zip(term_names, fit.coefficients, fit.std_errors)
        ]
    schema = "term string, coefficient double, std_error double, r_squared double, state_count bigint"
    return create_small_df(reports.sparkSession, rows, schema)


def principal_components(profile: DataFrame, num_components: int = 3) -> DataFrame:
    """Run PCA on the complete profile rows and return each variable's ``loading`` on each component.

    Components are eigenvectors of the correlation matrix, so they are scale-invariant. Signs are chosen so that
    confirmed cases load positively. The result is empty if a variable is constant or there are too few rows.
    """
    cells = correlation_cells(
        profile.dropna(subset=PROFILE_VARIABLES), PROFILE_VARIABLES
    ).collect()
    rows = []
    if all(cell.r is not None and cell.pair_count > num_components for cell in cells):
        correlations = {(cell.x, cell.y): cell.r for cell in cells}
        eigenvalues, eigenvectors = np.linalg.eigh(
            [[correlations[x, y] for y in PROFILE_VARIABLES] for x in PROFILE_VARIABLES]
        )
        for component in range(1, num_components + 1):
            loadings = eigenvectors[:, -component] * np.copysign(
                1, eigenvectors[0, -component]
            )
            variance_share = eigenvalues[-component] / len(PROFILE_VARIABLES)
            rows += [
                (component, variable, loading, variance_share)
                for variable, loading in zip(PROFILE_VARIABLES, loadings)
            ]
    schema = "component int, variable string, loading double, variance_share double"
    return create_small_df(profile.sparkSession, rows, schema)
