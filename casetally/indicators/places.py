"""Distribution of cases across places: within states, geographically and over the whole feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.predicates import is_in_large_list, all_not_null
from casetally.names import PLACE_KEY, STATE_KEY, STATE_DAY_KEY
from casetally.operators.evaluation import repartition_by_keys, estimate_size_and_skew
from casetally.operators.ordering import scan_in_order
from casetally.operators.spatial import cluster_points
from casetally.plans import levels
from casetally.storage.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_case_concentration(reports_df: DataFrame) -> DataFrame:
    """Measure how concentrated cases are across places, per state and day.

    Returns the Gini coefficient, the top place and its share, and the fewest places that account for half of the
    cases. Each state-day is shuffled once and ranked within its partition. Skewed keys, with too many rows for one
    task, are pre-aggregated and range-partitioned instead. Sampling only selects the path; both paths use all rows.
    """
    counts_df = reports_df.filter(
        all_not_null([*STATE_KEY, "place_id"]) & (F.col("confirmed") >= 0)
    ).select(
        *STATE_DAY_KEY,
        "place_id",
        F.col("confirmed").alias("count"),
        F.xxhash64(*STATE_DAY_KEY).alias("key_hash"),
    )
    row_count, skewed_keys = estimate_size_and_skew(counts_df, F.col("key_hash"))
    is_skewed = is_in_large_list("key_hash", skewed_keys)
    non_skewed_df, skewed_df = (
        counts_df.filter(condition).drop("key_hash")
        for condition in (~is_skewed, is_skewed)
    )

    # Size partitions for twice the row count: each task holds its rows sorted by place and again sorted by count.
    result_df = _compute_concentration_metrics(
        _tiers_by_place(
            repartition_by_keys(non_skewed_df, STATE_DAY_KEY, 2 * row_count)
        ),
        cut_groups=False,
    )
    return (
        result_df.unionByName(
            _compute_concentration_metrics(_tiers_by_count(skewed_df), cut_groups=True)
        )
        if skewed_keys
        else result_df
    )


def _tiers_by_place(counts_df: DataFrame) -> DataFrame:
    """Deduplicate to one row (tier) per state, day and place, keeping the highest count."""
    dedup_window = Window.partitionBy(*STATE_DAY_KEY, "place_id").orderBy(
        F.desc("count")
    )
    deduped_df = counts_df.withColumn("rank", F.row_number().over(dedup_window)).filter(
        "rank = 1"
    )
    return deduped_df.select(*counts_df.columns, F.lit(1).alias("places"))


def _tiers_by_count(counts_df: DataFrame) -> DataFrame:
    """Group each state-day's places by their highest count into one row (tier), keeping the minimum ``place_id``."""
    return (
        counts_df.groupBy(*STATE_DAY_KEY, "place_id")
        .agg(F.max("count").alias("count"))
        .groupBy(*STATE_DAY_KEY, "count")
        .agg(F.count("*").alias("places"), F.min("place_id").alias("place_id"))
    )


def _compute_concentration_metrics(tiers_df: DataFrame, cut_groups: bool) -> DataFrame:
    """Compute the :func:`compute_case_concentration` metrics from tiers: ``count`` values weighted by ``places``."""
    count = F.col("count")
    places = F.col("places")
    order_cols = ["largest_first", "place_id"]
    place_count = F.col("place_count")
    total_cases = F.col("confirmed")
    ranked_df = scan_in_order(
        tiers_df.withColumn("largest_first", -count),
        order_cols,
        STATE_DAY_KEY,
        total_before={"places_before": places, "cases_before": count * places},
        group_total={"place_count": places, "confirmed": count * places},
        next_after={"next_count": count},
        cut_groups=cut_groups,
    ).filter((place_count >= 2) & (total_cases > 0))
    cumulative_places = F.col("places_before") + places
    cumulative_cases = F.col("cases_before") + count * places

    # Gini numerator: the gap between consecutive counts contributes to every pair with one place on each side of it.
    pairwise_diffs = (
        (count - F.col("next_count")).cast("double")
        * cumulative_places
        * (place_count - cumulative_places)
    )
    twice_excess_over_half = 2 * cumulative_cases - total_cases
    excess_places = F.least(
        F.call_function("div", twice_excess_over_half, F.nullifzero(2 * count)), places
    )
    return ranked_df.groupBy(*STATE_DAY_KEY).agg(
        F.max(place_count).alias("place_count"),
        F.max(total_cases).alias("confirmed"),
        (
            F.zeroifnull(F.sum(pairwise_diffs))
            / F.max(place_count)
            / F.max(total_cases)
        ).alias("gini"),
        (F.max(count) / F.max(total_cases)).alias("top_share"),
        F.min_by("place_id", F.struct(*order_cols)).alias("top_place_id"),
        F.min(
            F.when(twice_excess_over_half >= 0, cumulative_places - excess_places)
        ).alias("places_for_half"),
    )


def _monthly_totals_with_coordinates(reports_df: DataFrame) -> DataFrame:
    monthly_df = levels.aggregate_monthly_cases(
        levels.compute_place_new_cases(reports_df), PLACE_KEY
    )
    return monthly_df.join(levels.get_latest_coordinates(reports_df), "place_id")


def aggregate_by_grid_cell(reports_df: DataFrame) -> DataFrame:
    """Aggregate monthly new cases and reporting places on a one-degree grid, excluding places without coordinates."""
    grid_cols = [
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
    ]
    return (
        _monthly_totals_with_coordinates(reports_df)
        .groupBy(*grid_cols, "month_start")
        .agg(
            F.count("*").alias("place_count"),
            F.sum("new_confirmed").alias("new_confirmed"),
        )
    )


def find_hotspots(
    reports_df: DataFrame, min_cases: int = 200, link_km: float = 30
) -> DataFrame:
    """Cluster each month's high-case places by linking those at most ``link_km`` apart, ignoring borders.

    Returns one row per month and place with at least ``min_cases``. The cluster ID is its minimum ``place_id``.
    """
    high_case_df = _monthly_totals_with_coordinates(reports_df).filter(
        F.col("new_confirmed") >= min_cases
    )
    members_df = cluster_points(high_case_df, "month_start", "place_id", link_km)
    cluster_stats_df = members_df.groupBy("month_start", "area").agg(
        F.min("place_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.sum("new_confirmed").alias("cluster_confirmed"),
    )
    # Materialize first: Spark can split a skewed cluster across tasks only if no aggregation feeds the join directly.
    enriched_df = members_df.join(
        materialize(cluster_stats_df), ["month_start", "area"]
    )
    return enriched_df.select(
        "month_start", "place_id", "cluster_id", "cluster_size", "cluster_confirmed"
    )


def increment_quantiles(reports_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate daily quantiles of new cases across places, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("confirmed", list(QUANTILES.values()), accuracy)
    return (
        levels.compute_place_new_cases(reports_df)
        .groupBy("report_date")
        .agg(
            F.count("*").alias("place_count"),
            F.min("confirmed").alias("min_new"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("confirmed").alias("max_new"),
        )
    )


def estimate_reporting_coverage(
    reports_df: DataFrame, periods: tuple[int, ...] = (7, 28), sketch_bits: int = 13
) -> DataFrame:
    """Estimate the number of distinct reporting places per country over trailing windows of ``periods`` days.

    Each task shuffles only one theta sketch per country and day. A sketch keeps the ``2 ** sketch_bits`` smallest
    hashes: it is exact up to that many places, within about 1% beyond, and unaffected by row order or duplicates.
    """
    age_days = F.col("age")
    daily_sketches_df = (
        levels.filter_place_reports(reports_df)
        .filter(F.isnotnull("country"))
        .groupBy("country", "report_date")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("place_id", sketch_bits).alias("places"),
        )
    )
    sketch_unions = {
        period: F.theta_union_agg(
            F.when(age_days < period, F.col("places")), sketch_bits
        )
        for period in periods
    }
    return (
        daily_sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
        )
        .groupBy("country", F.date_add("report_date", age_days).alias("report_date"))
        .agg(
            F.max(F.when(age_days == 0, F.col("row_count"))).alias("row_count"),
            *[
                F.theta_sketch_estimate(sketch).alias(f"places_{period}d")
                for period, sketch in sketch_unions.items()
            ],
        )
        .filter(F.isnotnull("row_count"))
    )
