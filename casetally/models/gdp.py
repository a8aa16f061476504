"""Impute state GDP from population, urban percentage and HDI."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import clamp, finite_or_null
from casetally.names import STATE_KEY
from casetally.operators.least_squares import fit_linear, predict
from casetally.plans.levels import filter_populated_states

# GDP per capita, in billions. Used when one fold contains every labelled row and so has no training data.
FALLBACK_GDP_PER_CAPITA = 2e-5


def _feature_columns() -> list[Column]:
    """Build the features. Null or out-of-range values become 0, with a missing indicator so the fit can compensate."""

    def null_if_out_of_range(column: str, max_value: float) -> Column:
        return F.when(F.col(column).between(0, max_value), F.col(column))

    nullable_features = [
        null_if_out_of_range("hdi", 1),
        F.coalesce(
            null_if_out_of_range("urban_pct", 100),
            100 - null_if_out_of_range("rural_pct", 100),
        ),
    ]
    return [
        F.ln("population"),
        *map(F.zeroifnull, nullable_features),
        *[feature.isNull().cast("int") for feature in nullable_features],
    ]


def _value_for_fold(values_by_fold: dict[int, Column], default: Column) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("fold") == fold, value)
            for fold, value in values_by_fold.items()
        ],
        default
    )


def impute_gdp(
    demographics: DataFrame, num_folds: int = 5, min_labelled_rows: int = 10
) -> DataFrame:
    """Compute a GDP ``estimate`` for every populated state and use it as ``gdp_filled`` where GDP is missing.

    Log GDP per capita is fitted by least squares, then refitted without the rows whose residual exceeds three
    times the RMSE. Estimates are out-of-fold, so comparing them with known values gives a fair measure of
    imputation accuracy.
    """
    gdp, features = F.col("gdp"), _feature_columns()
    target = F.ln(gdp) - F.ln("population")
    states = filter_populated_states(demographics).withColumns(
        {
            "gdp": F.when(
                F.col("gdp_ppp_billions") > 0, finite_or_null(F.col("gdp_ppp_billions"))
            ),
            "fold": F.pmod(F.xxhash64(*STATE_KEY), num_folds).cast("int"),
        }
    )
    labelled = states.filter(gdp.isNotNull())
    estimate = F.lit(None).cast("double")
    if labelled.count() >= min_labelled_rows:
        training = labelled.withColumn(
            "fold",
            F.explode(F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))),
        )
        fits = fit_linear(training, features, target, F.col("fold"))
        is_outlier_by_fold = {
            fold: F.abs(target - predict(fit, features)) > 3 * fit.rmse + 1e-6
            for fold, fit in fits.items()
        }
        fits = fit_linear(
            training.filter(~_value_for_fold(is_outlier_by_fold, F.lit(False))),
            features,
            target,
            F.col("fold"),
        )
        per_capita_by_fold = {
            fold: F.exp(clamp(predict(fit, features), *fit.target_range))
            for fold, fit in fits.items()
        }
        estimate = _value_for_fold(
            per_capita_by_fold, F.lit(FALLBACK_GDP_PER_CAPITA)
        ) * F.col("population")
    return states.withColumn("estimate", estimate).select(
        *STATE_KEY,
        gdp.isNull().alias("imputed"),
        "estimate",
        F.coalesce(gdp, "estimate").alias("gdp_filled")
    )
