"""Linear regression in a single aggregation. Only one covariance matrix per group is collected to the driver."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eigenvalues of the feature correlation matrix below this are rounding error, meaning the features are collinear.
_MIN_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """An ordinary least-squares fit. Arrays start with the intercept, followed by the features.

    Attributes:
        row_count: The number of rows fitted.
        coefficients: The estimates. With collinear features they are not unique, but remain valid for prediction.
        std_errors: Classical standard errors; ``None`` with collinear features or no residual degrees of freedom.
        r_squared: The fraction of the target's variance that is explained; ``None`` for a constant target.
        rmse: The root mean squared error.
        target_range: The minimum and maximum observed target values.
    """

    row_count: int
    coefficients: np.ndarray
    std_errors: np.ndarray | None
    r_squared: float | None
    rmse: float
    target_range: tuple[float, float]


def fit_linear(
    df: DataFrame, features: Sequence[Column], target: Column, group: Column
) -> dict[int, LinearFit]:
    """Regress ``target`` on ``features`` for each value of a low-cardinality ``group``. Inputs must be non-null."""
    values = F.col("values")
    a = F.col("a")
    b = F.col("b")
    moments_df = (
        df.select(
            group.alias("group"),
            F.array(*features, target).cast("array<double>").alias("values"),
        )
        .select("group", values, F.posexplode(values).alias("i", "a"))
        .select("group", "i", a, F.posexplode(values).alias("j", "b"))
        .groupBy("group", "i", "j")
        .agg(
            F.count("*").alias("rows"),
            F.covar_pop(a, b).alias("covariance"),
            F.avg(b).alias("mean"),
            F.min(b).alias("low"),
            F.max(b).alias("high"),
        )
    )
    moments_by_group = (
        moments_df.toArrow().to_pandas().sort_values(["i", "j"]).groupby("group")
    )
    return {
        int(key): _solve_normal_equations(moments) for key, moments in moments_by_group
    }


def _solve_normal_equations(moments: pd.DataFrame) -> LinearFit:
    """Solve the normal equations on standardized features. The target is the last variable."""
    variable_stats = moments[moments["i"] == 0]
    row_count = int(variable_stats["rows"].iloc[0])
    means, mins, maxs = variable_stats[["mean", "low", "high"]].to_numpy().T
    covariance = moments["covariance"].to_numpy().reshape(len(means), -1)
    has_variance = mins < maxs
    covariance = covariance * np.outer(has_variance, has_variance)
    scale = np.where(has_variance, np.sqrt(np.diag(covariance)), 1.0)[:-1]
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    inverse = np.linalg.pinv(
        correlation, _MIN_EIGENVALUE / len(scale), hermitian=True
    ) / np.outer(scale, scale)
    slopes = inverse @ covariance[:-1, -1]
    residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)

    degrees_of_freedom = row_count - len(means)
    std_errors = None
    if degrees_of_freedom > 0 and np.linalg.eigvalsh(correlation)[0] > _MIN_EIGENVALUE:
        variance_factors = np.append(
            1 + means[:-1] @ inverse @ means[:-1], np.diag(inverse)
        )
        std_errors = np.sqrt(residual_variance / degrees_of_freedom * variance_factors)
    return LinearFit(
        row_count=row_count,
        coefficients=np.append(means[-1] - slopes @ means[:-1], slopes),
        std_errors=std_errors,
        r_squared=(
            float(1 - residual_variance / covariance[-1, -1])
            if has_variance[-1]
            else None
        ),
        rmse=float(np.sqrt(residual_variance)),
        target_range=(float(mins[-1]), float(maxs[-1])),
    )


def predict(fit: LinearFit, features: Sequence[Column]) -> Column:
    """Return the predicted value for a row's features."""
    intercept, *slopes = fit.coefficients.tolist()
    return sum(
        (slope * feature for slope, feature in zip(slopes, features, strict=True)),
        F.lit(intercept),
    )
