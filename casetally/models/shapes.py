"""Similarity search and clustering on normalised case curves, independent of outbreak size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.names import PLACE_KEY, STATE_KEY
from casetally.operators.clustering import k_means
from casetally.operators.neighbours import nearest_neighbours
from casetally.plans import levels
from casetally.session import create_small_df
from casetally.storage.workspace import materialize


def build_case_curves(
    totals: DataFrame, keys: Sequence[str], period_column: str
) -> tuple[DataFrame, list[date]]:
    """Return each series' cases per period as a ``vector`` normalised to sum to 1, and the periods in vector order.

    Missing periods and negative totals are treated as 0. Series with no positive period are dropped.
    """
    cases = F.col("new_confirmed")
    sparse_curves = materialize(
        totals.filter(cases > 0)
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(period_column, cases))).alias(
                "cases"
            ),
            F.sum(cases).alias("total"),
        )
    )
    periods = sorted(
        row[0]
        for row in sparse_curves.select(F.explode(F.map_keys("cases")))
        .distinct()
        .collect()
    )
    shares = F.transform(
        F.lit(periods).cast("array<date>"),
        lambda period_start: F.zeroifnull(F.col("cases")[period_start])
        / F.col("total"),
    )
    return materialize(sparse_curves.select(*keys, shares.alias("vector"))), periods


def find_similar_places(reports: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each place's ``num_neighbours`` nearest neighbours by cosine similarity of weekly new cases."""
    curves, _ = build_case_curves(
        levels.aggregate_weekly_cases(
            levels.compute_place_new_cases(reports), PLACE_KEY
        ),
        PLACE_KEY,
        "week_start",
    )
    neighbours = nearest_neighbours(
        curves.withColumnRenamed("place_id", "id"), num_neighbours
    )
    return neighbours.withColumnsRenamed(
        {"id": "place_id", "neighbour": "similar_place_id"}
    )


def cluster_states(
    reports: DataFrame, demographics: DataFrame, num_clusters: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Cluster the states in the demographics table by their normalised monthly case curves.

    Returns each state's ``cluster_no`` and ``distance`` from that cluster's mean curve, and the mean curves.
    """
    monthly_cases = levels.aggregate_monthly_cases(
        levels.compute_state_increments(reports), STATE_KEY
    )
    curves, periods = build_case_curves(
        monthly_cases.join(demographics, list(STATE_KEY), "left_semi"),
        STATE_KEY,
        "month_start",
    )
    assignments, centroids = k_means(curves, num_clusters)
    rows = [
        (cluster_no, *point)
        for cluster_no, centroid in enumerate(centroids.tolist())
        for point in zip(periods, centroid)
    ]
    mean_curves = create_small_df(
        reports.sparkSession, rows, "cluster_no int, month_start date, share double"
    )
    return assignments.drop("vector"), mean_curves
