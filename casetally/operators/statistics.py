"""Correlations, histograms and medians over tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import finite_or_null, pearson
from casetally.operators.evaluation import broadcast_if_small, repartition_by_keys
from casetally.operators.ordering import scan_in_order
from casetally.storage.workspace import materialize


def _to_double_array(columns: Sequence[str]) -> Column:
    return F.array(
        *[finite_or_null(F.col(column).cast("double")) for column in columns]
    )


def _build_correlation_matrix(
    observations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build a long-format correlation matrix from values ``a`` and ``b`` of the columns at indices ``i <= j``."""
    i, j, a, b = (F.col(name) for name in "ijab")
    # Add a null placeholder row per pair so that pairs without data still appear in the output.
    placeholders = observations.sparkSession.range(
        len(columns), numPartitions=1
    ).select(F.col("id").cast("int").alias("j"))
    placeholders = placeholders.withColumn("i", F.explode(F.sequence(F.lit(0), j)))
    upper_triangle = (
        observations.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("i", "j")
        .agg(F.count(a + b).alias("pair_count"), pearson(a, b).alias("r"))
    )
    column_names = F.lit(list(columns))
    symmetric_df = upper_triangle.withColumn(
        "row", F.explode(F.array_distinct(F.array(i, j)))
    )
    row = F.col("row")
    return symmetric_df.select(
        column_names[row].alias("x"),
        column_names[i + j - row].alias("y"),
        "pair_count",
        "r",
    )


def correlation_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns ``x``, ``y`` in one pass.

    Each pair uses the ``pair_count`` rows in which both are non-null. ``r`` is null if either column is constant.
    """
    values = F.col("values")
    observations = (
        df.select(_to_double_array(columns).alias("values"))
        .select(values, F.posexplode(values).alias("j", "b"))
        .select(
            "j", "b", F.posexplode(F.slice(values, 1, F.col("j") + 1)).alias("i", "a")
        )
    )
    return _build_correlation_matrix(observations, columns)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot :func:`correlation_cells` to ``variable``, its 1-based ``row_no``, and one column per variable."""
    cells = correlation_cells(df, columns)
    pivoted_df = cells.groupBy(F.col("x").alias("variable")).agg(
        *[
            F.max(F.when(F.col("y") == column, F.col("r"))).alias(column)
            for column in columns
        ]
    )
    row_no = F.array_position(F.lit(list(columns)), F.col("variable")).cast("int")
    return pivoted_df.select("variable", row_no.alias("row_no"), *columns)


def rank_correlation_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`correlation_cells`, but compute Spearman's correlation, assigning ties their average rank.

    Ranks are computed per pair, over the rows where both values are non-null. They all come from one ordered
    scan of each column's distinct values, which keeps a separate row count for every paired column.
    """
    column_indices = range(len(columns))
    rows_df = materialize(
        df.select(
            F.monotonically_increasing_id().alias("row"),
            _to_double_array(columns).alias("values"),
        )
    )
    unpivoted_df = rows_df.select(
        "*", F.posexplode("values").alias("column", "value")
    ).filter(F.isnotnull("value"))
    tie_counts = unpivoted_df.groupBy("column", "value").agg(
        *[
            F.count(F.col("values")[index]).alias(f"equal_{index}")
            for index in column_indices
        ]
    )
    counts_below = {
        f"below_{index}": F.col(f"equal_{index}") for index in column_indices
    }
    mean_ranks = [
        F.col(f"below_{index}") + (F.col(f"equal_{index}") + 1) / 2
        for index in column_indices
    ]
    ranks = scan_in_order(
        tie_counts, ["value"], ["column"], total_before=counts_below
    ).select("column", "value", F.array(*mean_ranks).alias("by_partner"))
    ranked_rows = (
        unpivoted_df.join(ranks, ["column", "value"])
        .groupBy("row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("column", "by_partner"))).alias(
                "ranks"
            )
        )
    )
    i, j = F.col("i"), F.col("j")
    observations = (
        ranked_rows.withColumn("j", F.explode(F.map_keys("ranks")))
        .withColumn("i", F.explode(F.sequence(F.lit(0), j)))
        .select(i, j, F.col("ranks")[i][j].alias("a"), F.col("ranks")[j][i].alias("b"))
    )
    return _build_correlation_matrix(observations, columns)


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 50, groups: Sequence[str] = ()
) -> DataFrame:
    """Count each column's values in equal-width bins between its min and max, per group, including empty bins.

    The last bin includes the maximum. A constant column's range is widened by 0.5 on each side. Nulls are ignored,
    and an all-null column produces no rows.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin")
    value_counts = materialize(
        df.select(
            *groups, F.posexplode(_to_double_array(columns)).alias("column", "value")
        )
        .filter(value.isNotNull())
        .groupBy(*groups, "column", "value")
        .count()
        .select(F.struct(*groups, "column").alias("series"), "value", "count")
    )
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = value_counts.groupBy("series").agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )
    # Without groups there is only one range per column, so it is always safe to broadcast.
    ranges = broadcast_if_small(materialize(ranges)) if groups else F.broadcast(ranges)
    bin_counts = (
        value_counts.join(ranges, "series")
        .withColumn(
            "bin",
            F.least(F.floor((value - low) * bins / (high - low)), F.lit(bins - 1)).cast(
                "int"
            ),
        )
        .groupBy("series", low, high, bin_no)
        .agg(F.sum("count").alias("frequency"))
        .groupBy("series", low, high)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_no, "frequency"))).alias(
                "frequencies"
            )
        )
    )
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *[F.col("series")[group].alias(group) for group in groups],
        F.lit(list(columns))[F.col("series.column")].alias("variable"),
        bin_no,
        (low + bin_no * (high - low) / bins).alias("lower_edge"),
        (low + (bin_no + 1) * (high - low) / bins).alias("upper_edge"),
        F.zeroifnull(F.col("frequencies")[bin_no]).alias("frequency"),
    )


def spread_by(
    df: DataFrame, keys: Sequence[str], column: str, row_count: int | None = None
) -> DataFrame:
    """Compute the ``count``, ``min``, exact ``median`` and ``max`` of a count column per key, ignoring nulls.

    Duplicate values are aggregated before the shuffle, and distinct values are ranked in range partitions, so no task
    sorts a whole group. For high-cardinality columns, pass an upper bound as ``row_count``: values are then aggregated
    after the shuffle, and more rows result in more partitions instead of larger ones.
    """
    value, frequency = F.col(column), F.col("copies")
    non_null_df = df.filter(value.isNotNull())
    if row_count is not None:
        non_null_df = repartition_by_keys(non_null_df, [*keys, column], row_count)
    value_counts = non_null_df.groupBy(*keys, column).agg(F.count("*").alias("copies"))
    ranked_df = scan_in_order(
        value_counts,
        [column],
        keys,
        total_before={"below": frequency},
        group_total={"size": frequency},
        row_count=row_count,
    )
    spans_midpoint = (F.col("size") / 2).between(
        F.col("below"), F.col("below") + frequency
    )
    return ranked_df.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        F.min(value).alias("min"),
        F.avg(F.when(spans_midpoint, value)).alias("median"),
        F.max(value).alias("max"),
    )
