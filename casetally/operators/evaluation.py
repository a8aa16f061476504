"""Execution tuning helpers for partitioning, skew and broadcasts. None of them changes query results."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.predicates import is_in_large_list

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 500_000
# Below this row count, a separate task is not worth the overhead, even if a core is idle.
_MIN_ROWS_PER_TASK = 10_000
_SAMPLED_ROWS_PER_TASK = 50


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how often it is referenced downstream.

    Spark pushes a filter below a plain ``withColumn`` by inlining the column's expression at every reference.
    It cannot do that with the output of ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def ensure_min_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than the cluster has cores. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, unique_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def estimate_num_partitions(df: DataFrame, row_count: int) -> int:
    """Return a partition count giving about :data:`ROWS_PER_TASK` rows each, or fewer rows if cores would be idle."""
    usable_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / ROWS_PER_TASK), usable_cores, 2)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash partition by ``keys``, using ``row_count`` to target about :data:`ROWS_PER_TASK` rows per partition.

    Spark sizes partitions by compressed bytes, which can leave one task with millions of narrow rows to sort and group.
    """
    return df.repartition(estimate_num_partitions(df, row_count), *keys)


def estimate_size_and_skew(df: DataFrame, key_hash: Column) -> tuple[int, list[int]]:
    """Estimate the row count and find the ``key_hash`` values with too many rows for one task.

    Both come from a single sample, so use them only for partitioning decisions.
    """
    sample_fraction = _SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK
    key_count = F.col("count")
    key_counts = (
        df.select(key_hash.alias("key_hash"))
        .sample(sample_fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    is_skewed = key_count > _SAMPLED_ROWS_PER_TASK
    sample_size, skewed_hashes = key_counts.agg(
        F.zeroifnull(F.sum(key_count)),
        F.collect_list(F.when(is_skewed, key_counts.key_hash)),
    ).first()
    return round(sample_size / sample_fraction), skewed_hashes


def aggregate_after_repartition(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a high-cardinality aggregation after :func:`repartition_by_keys`. It must group by at least ``keys``.

    Map-side partial aggregation would hold an entire input split in memory while barely reducing the row count. It
    only pays off for skewed keys with too many rows for one task, so those keys skip the repartition. They are
    detected by sampling, which only affects routing: every row takes exactly one of the two paths.
    """
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    skewed_hashes = []
    if row_count > 2 * ROWS_PER_TASK:
        key_counts = (
            hashed.sample(_SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK, seed=0)
            .groupBy("_key_hash")
            .count()
        )
        skewed_hashes = [
            row[0]
            for row in key_counts.filter(
                F.col("count") > _SAMPLED_ROWS_PER_TASK
            ).collect()
        ]
    is_skewed = is_in_large_list("_key_hash", skewed_hashes)
    non_skewed_df, skewed_df = (
        hashed.filter(condition).drop("_key_hash")
        for condition in (~is_skewed, is_skewed)
    )
    return aggregate(repartition_by_keys(non_skewed_df, keys, row_count)).unionByName(
        aggregate(skewed_df)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a materialised DataFrame of narrow rows and add a broadcast hint if it has at most ``max_rows``.

    Spark does not know a checkpoint's size until it has also started shuffling the other side of the join. Larger
    DataFrames use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def repartition_deterministically(
    df: DataFrame, row_count: int, rows_per_partition: int = 10_000
) -> DataFrame:
    """Partition and sort rows by their values alone, independent of cluster size and input order.

    MLlib samples rows by their position within a partition, so a seeded fit needs this to be reproducible.
    """
    num_partitions = 1 + row_count // rows_per_partition
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)
