"""Poisson bootstrap confidence intervals for correlations, without materialising resamples.

When sampling n of n rows with replacement, each row's count is approximately Poisson(1) (Chamandy et al.,
"Estimating uncertainty for massive data streams", 2012). Each task therefore weights its own rows and emits only
the weighted sums needed to compute a correlation. Weights are derived from a hash of the row key, so they are
deterministic across reruns and task retries.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import safe_divide

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_BATCH_ROWS = 512
_SUM_COLUMNS = ("n", "x", "y", "xx", "yy", "xy")


def _poisson_weights(key_hashes: np.ndarray, replicates: int) -> np.ndarray:
    """Generate a Poisson(1) weight per replicate and row from a SplitMix64 sequence seeded with the row's key hash."""
    bits = key_hashes.view(np.uint64) + np.arange(replicates, dtype=np.uint64)[
        :, None
    ] * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> np.uint64(shift)) * np.uint64(multiplier)
    return np.searchsorted(_POISSON_CDF, bits / 2.0**64).astype(float)


def _sum_replicates(
    batches: Iterator[pa.RecordBatch], pairs: Sequence[tuple[str, str]], replicates: int
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's weighted sums per ``pair`` and ``replicate``, skipping rows missing either value."""
    sums = np.zeros((len(_SUM_COLUMNS), len(pairs), replicates))
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            chunk = batch.slice(start, _BATCH_ROWS).to_pandas()
            x, y = (chunk[list(columns)].to_numpy().T for columns in zip(*pairs))
            terms = np.where(
                np.isnan(x + y), 0.0, [np.ones_like(x), x, y, x * x, y * y, x * y]
            )
            sums += terms @ _poisson_weights(chunk["key"].to_numpy(), replicates).T
    pair_ids, replicate_ids = np.indices(sums.shape[1:]).reshape(2, -1)
    yield pa.record_batch(
        {
            "pair": pair_ids,
            "replicate": replicate_ids,
            **dict(zip(_SUM_COLUMNS, sums.reshape(len(_SUM_COLUMNS), -1))),
        }
    )


def _correlation_from_sums() -> Column:
    """Aggregate partial sums into a Pearson correlation, or null if either variance is within rounding error of 0."""

    def scaled_covariance(left: str, right: str) -> Column:
        return F.sum("n") * F.sum(left + right) - F.sum(left) * F.sum(right)

    def has_variance(column: str) -> Column:
        return scaled_covariance(column, column) > 1e-13 * F.sum("n") * F.sum(
            column + column
        )

    denominator = F.when(
        has_variance("x") & has_variance("y"),
        F.sqrt(scaled_covariance("x", "x") * scaled_covariance("y", "y")),
    )
    # Round because the last digits depend on the order in which the partial sums are added.
    return F.round(safe_divide(scaled_covariance("x", "y"), denominator), 10)


def bootstrap_correlation_intervals(
    df: DataFrame,
    keys: Sequence[str],
    pairs: Sequence[tuple[str, str]],
    replicates: int = 2000,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Compute a percentile interval, ``lower_bound`` to ``upper_bound``, for the correlation of each pair ``x``, ``y``.

    ``keys`` must uniquely identify a row. Each pair uses the rows that have both values, and replicates in which
    either variable is constant are skipped. ``df`` is scanned twice.
    """
    columns = sorted({column for pair in pairs for column in pair})
    # Mean-centre the values to avoid catastrophic cancellation in the sums of squares.
    means = df.agg(*[F.zeroifnull(F.avg(column)) for column in columns]).first()
    centred = df.select(
        F.xxhash64(*keys).alias("key"),
        *[(F.col(name) - mean).alias(name) for name, mean in zip(columns, means)],
    )
    schema = ", ".join(
        [
            "pair bigint",
            "replicate bigint",
            *[f"{name} double" for name in _SUM_COLUMNS],
        ]
    )
    replicate_correlations = (
        centred.mapInArrow(
            partial(_sum_replicates, pairs=pairs, replicates=replicates), schema
        )
        .groupBy("pair", "replicate")
        .agg(_correlation_from_sums().alias("r"))
    )
    x, y = (F.lit(list(names))[F.col("pair")] for names in zip(*pairs))
    bounds = F.percentile("r", [(1 - confidence_level) / 2, (1 + confidence_level) / 2])
    return replicate_correlations.groupBy(x.alias("x"), y.alias("y")).agg(
        bounds[0].alias("lower_bound"), bounds[1].alias("upper_bound")
    )
