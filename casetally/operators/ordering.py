"""Running totals and lag/lead values over a whole table or over groups of any size.

A plain window would sort each group in a single task. Here the rows are range-partitioned into roughly equal
sizes, a window runs within each partition, and per-partition summary rows carry the result across boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casetally.operators.evaluation import repartition_by_keys, estimate_num_partitions
from casetally.storage.workspace import materialize


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort globally in ascending order with nulls last. Strings are compared by Unicode code point."""
    return df.orderBy(*[F.asc_nulls_last(key) for key in keys])


def scan_in_order(
    df: DataFrame,
    order: Sequence[str],
    groups: Sequence[str] = (),
    *,
    total_before: Mapping[str, Column] | None = None,
    group_total: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
    next_after: Mapping[str, Column] | None = None,
    row_count: int | None = None,
    cut_groups: bool = True,
) -> DataFrame:
    """Add window columns ordered by ``order``, which must be unique within each group.

    Args:
        df: The input DataFrame.
        order: Columns to sort by, ascending.
        groups: Columns to partition the window by; empty for the whole table.
        total_before: Columns to add, each the sum of an expression over the preceding rows, or 0.
        group_total: Columns to add, each the sum of an expression over the whole group, or 0.
        last_before: Columns to add, each the last non-null value of an expression over the preceding rows.
        next_after: Columns to add, each the value of an expression on the next row.
        row_count: An upper bound on the row count. If given, it sets the partition count instead of the session.
        cut_groups: False if every group is known to fit in one task. Range partitioning is then skipped, and rows
            already partitioned by ``groups`` are not shuffled again.
    """
    running_sums = total_before or {}
    group_sums = group_total or {}
    lags = last_before or {}
    leads = next_after or {}

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{name: F.sum(name).over(preceding_frame) for name in running_sums},
            **{name: F.sum(name).over(full_frame) for name in group_sums},
            **{
                name: F.last(name, ignorenulls=True).over(preceding_frame)
                for name in lags
            },
            # Wrap in a struct to distinguish a null value in the next row from there being no next row.
            **{
                name: F.lead(F.struct(F.col(name).alias("value"))).over(window)
                for name in leads
            },
        }

    input_df = df.withColumns({**running_sums, **group_sums, **lags, **leads})
    if not cut_groups:
        partitioned_df = (
            input_df
            if row_count is None
            else repartition_by_keys(input_df, groups, row_count)
        )
        return partitioned_df.withColumns(
            build_window_columns(Window.partitionBy(*groups).orderBy(*order))
        ).select(
            *df.columns,
            *[F.zeroifnull(name).alias(name) for name in (*running_sums, *group_sums)],
            *lags,
            *[F.col(name)["value"].alias(name) for name in leads],
        )

    partition_args = (
        [] if row_count is None else [estimate_num_partitions(df, row_count)]
    )
    # Range bounds are sampled, so materialize to make both downstream consumers see the same partitions.
    ranged_df = materialize(
        input_df.repartitionByRange(*partition_args, *groups, *order).withColumns(
            {
                "_group": F.struct(*groups) if groups else F.lit(0),
                "_range": F.spark_partition_id(),
            }
        )
    )

    sort_key = F.struct(*order)
    range_summaries = ranged_df.groupBy("_group", "_range").agg(
        *[F.sum(name).alias(name) for name in (*running_sums, *group_sums)],
        *[
            F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name in lags
        ],
        *[F.min_by(name, sort_key).alias(name) for name in leads],
    )
    group_window = Window.partitionBy("_group")
    carry_columns = {
        f"_carried_{name}": value
        for name, value in build_window_columns(group_window.orderBy("_range")).items()
    }
    carry_df = (
        range_summaries.withColumns(
            {**carry_columns, "_is_cut": F.count("*").over(group_window) > 1}
        )
        .filter("_is_cut")
        .select("_group", "_range", *carry_columns)
    )

    if row_count is not None:
        ranged_df = repartition_by_keys(ranged_df, ["_group", "_range"], row_count)
    # Only a partition's first and last group can span a boundary, so at most two rows per partition are broadcast.
    windowed_df = ranged_df.withColumns(
        build_window_columns(Window.partitionBy("_group", "_range").orderBy(*order))
    )
    return windowed_df.join(F.broadcast(carry_df), ["_group", "_range"], "left").select(
        *df.columns,
        *[
            (F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
            for name in running_sums
        ],
        *[
            F.coalesce(f"_carried_{name}", name, F.lit(0)).alias(name)
            for name in group_sums
        ],
        *[F.coalesce(name, f"_carried_{name}").alias(name) for name in lags],
        *[F.coalesce(name, f"_carried_{name}")["value"].alias(name) for name in leads],
    )


def diff_consecutive_rows(
    df: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their difference from the previous row, ordering the whole table by ``order``.

    The result is null for the first row, and wherever the current or previous value is null.
    """
    lagged_df = scan_in_order(df, order, last_before={"_before": F.struct(*columns)})
    differences = {
        column: F.col(column) - F.col("_before")[column] for column in columns
    }
    return lagged_df.withColumns(differences).drop("_before")
