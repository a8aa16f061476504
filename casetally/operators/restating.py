"""Select the stored rows needed to restate a time series when some of its dates change."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.operators.evaluation import MAX_BROADCAST_ROWS

_BEFORE, _AFTER = -1, -2


def select_rows_around_changes(
    stored_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """For each series in ``changes_df``, return the stored rows on the changed dates and the adjacent rows.

    The row after a changed date must be restated too. The row before one only supplies the count to subtract, and is
    flagged ``is_baseline`` unless it also follows a changed date. An aggregation keeps only the first and last row of
    each segment of unchanged dates, so the rest of the history is never shuffled, however old the change is.
    """
    report_date = F.col("report_date")
    columns = [name for name in stored_df.columns if name not in keys]
    changed_dates, num_series = changes_df.agg(
        F.collect_set(report_date), F.approx_count_distinct(F.struct(*keys))
    ).first()
    if not changed_dates:
        return stored_df.limit(0).withColumn("is_baseline", F.lit(False))
    change_ranges = changes_df.groupBy(*keys).agg(
        F.min(report_date).alias("first_change"),
        F.max(report_date).alias("last_change"),
    )

    def get_segment_endpoints(
        df: DataFrame, first_change: Column, last_change: Column
    ) -> DataFrame:
        segment_id = (
            F.when(report_date < first_change, _BEFORE)
            .when(report_date > last_change, _AFTER)
            .otherwise(_segment_id(report_date, changed_dates))
        )
        agg_funcs = {"earliest": F.min_by, "latest": F.max_by}
        agg_exprs = [
            F.struct(*[func(name, report_date).alias(name) for name in columns]).alias(
                endpoint
            )
            for endpoint, func in agg_funcs.items()
        ]
        return df.groupBy(*keys, segment_id.alias("run")).agg(*agg_exprs)

    if num_series <= max_broadcast_rows:
        segments = get_segment_endpoints(
            stored_df.join(F.broadcast(change_ranges), list(keys)),
            F.col("first_change"),
            F.col("last_change"),
        )
    else:
        segments = get_segment_endpoints(
            stored_df, F.lit(min(changed_dates)), F.lit(max(changed_dates))
        ).join(change_ranges, list(keys), "left_semi")

    restated_row = F.when(F.col("run") != _BEFORE, F.col("earliest"))
    is_distinct_row = ~restated_row["report_date"].eqNullSafe(
        F.col("latest.report_date")
    )
    baseline_row = F.when((F.col("run") != _AFTER) & is_distinct_row, F.col("latest"))
    output_rows = F.array(
        restated_row.withField("is_baseline", F.lit(False)),
        baseline_row.withField("is_baseline", F.lit(True)),
    )
    return segments.select(*keys, F.inline(output_rows)).filter(report_date.isNotNull())


def _segment_id(report_date: Column, changed_dates: Sequence[date]) -> Column:
    """Assign one id to each changed date and one to each run of unchanged dates between them."""
    start_date, changed_dates = min(changed_dates), set(changed_dates)
    change_flags = [
        start_date + timedelta(offset) in changed_dates
        for offset in range((max(changed_dates) - start_date).days + 1)
    ]
    segment_ids = accumulate(
        (previous or current for previous, current in pairwise(change_flags)), initial=0
    )
    return F.get(
        F.expr(f"array({', '.join(map(str, segment_ids))})"),
        F.datediff(report_date, F.lit(start_date)),
    )
