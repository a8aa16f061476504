"""Reshape DataFrames for charting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.predicates import all_of


def unpivot_matrix(matrix: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot a square matrix with row labels in ``variable`` into heatmap cells ``x``, ``y`` and ``r``."""
    return matrix.withColumnRenamed("variable", "x").unpivot(
        "x", list(columns), "y", "r"
    )


def unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per key and ``measure`` with its ``value``, so each measure can be plotted as a line."""
    return df.unpivot(list(keys), list(measures), "measure", "value")


def pivot_measure(
    df: DataFrame,
    key: str,
    pivot_column: str,
    measure: str,
    labels: Mapping[object, str],
) -> DataFrame:
    """Pivot and sum a measure into one row per ``key`` and one column per labelled value of ``pivot_column``.

    Combinations with no rows are null, not 0.
    """
    columns = [
        F.sum(F.when(F.col(pivot_column) == value, F.col(measure))).alias(label)
        for value, label in labels.items()
    ]
    return df.groupBy(key).agg(*columns)


def apportion(
    df: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
    percent_columns: Mapping[str, str],
    otherwise: str,
) -> DataFrame:
    """Allocate each row's measures to parts by percentage, then sum them per group and ``part``.

    ``percent_columns`` maps each part to its percentage column. A row with any percentage that is null or outside
    0 to 100 is allocated entirely to the part ``otherwise``. ``row_count`` is the number of contributing rows.
    """
    has_valid_percentages = all_of(
        F.col(column).between(0, 100) for column in percent_columns.values()
    )
    percentages = F.map_from_arrays(
        F.lit(list(percent_columns)), F.array(*percent_columns.values())
    )
    allocations = F.when(has_valid_percentages, percentages).otherwise(
        F.create_map(F.lit(otherwise), F.lit(100.0))
    )
    weighted_sums = [
        F.sum(F.col(measure) * F.col("percent") / 100).alias(measure)
        for measure in measures
    ]
    return (
        df.select(
            *group_keys, *measures, F.explode(allocations).alias("part", "percent")
        )
        .groupBy(*group_keys, "part")
        .agg(F.count("*").alias("row_count"), *weighted_sums)
    )
