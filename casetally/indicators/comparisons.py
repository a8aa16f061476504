"""Cross-state comparisons. One country may hold half of all states, so no country is sorted in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.numbers import finite_or_null, pearson, per_100k
from casetally.indicators.trends import aggregate_state_weeks
from casetally.names import STATE_KEY
from casetally.operators.combining import join_dimension
from casetally.operators.evaluation import broadcast_if_small
from casetally.operators.ordering import scan_in_order
from casetally.operators.series import series_window
from casetally.operators.statistics import spread_by
from casetally.plans import levels
from casetally.storage.workspace import materialize


def align_curves(reports_df: DataFrame, threshold: int = 100) -> DataFrame:
    """Compute min, median and max state cases per country, by days since each state reached ``threshold`` cases."""
    threshold_date = F.min(
        F.when(F.col("confirmed") >= threshold, F.col("report_date"))
    ).over(series_window(STATE_KEY))
    aligned_df = levels.state_days(reports_df).withColumn(
        "days_since", F.datediff("report_date", threshold_date)
    )
    group_cols = ["country", "days_since"]
    stats_df = spread_by(
        aligned_df.filter(F.isnotnull("days_since")),
        group_cols,
        "confirmed",
        reports_df.count(),
    )
    return stats_df.toDF(
        *group_cols, "state_count", "min_confirmed", "median_confirmed", "max_confirmed"
    )


def rank_states_by_incidence(
    reports_df: DataFrame, demographics: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` states per country and week by new cases per 100,000 people, with the prior week's rank.

    Spark keeps only each task's top rows before the shuffle. The previous rank may fall outside the top N, so it
    is computed by counting the states ranked at or above the state. This avoids fully ranking any country's states.
    """
    week_key = ["country", "week_start"]
    population = F.col("population")
    rates_df = materialize(
        aggregate_state_weeks(reports_df)
        .join(levels.filter_populated_states(demographics), list(STATE_KEY))
        .select(
            *week_key,
            "state",
            "new_confirmed",
            per_100k(F.col("new_confirmed"), population).alias("per_100k"),
            per_100k(F.col("previous_confirmed"), population).alias("rate_before"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*week_key).orderBy(F.desc("per_100k"), "state")
    )
    top_states_df = materialize(
        rates_df.withColumn("rank_no", rank).filter(F.col("rank_no") <= top_n)
    )

    previous_rate = F.col("rate_before")
    peer_rate = F.col("rival_rate")
    shifted_rates_df = rates_df.select(
        "country", F.date_add("week_start", 7), "state", "per_100k"
    )
    peers_df = shifted_rates_df.toDF(*week_key, "rival", "rival_rate")
    previous_ranks_df = (
        peers_df.join(broadcast_if_small(top_states_df), week_key)
        .filter(
            (peer_rate > previous_rate)
            | ((peer_rate == previous_rate) & (F.col("rival") <= F.col("state")))
        )
        .groupBy(*week_key, "rank_no")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return join_dimension(
        top_states_df.drop("rate_before"), previous_ranks_df, [*week_key, "rank_no"]
    )


def rates_by_hdi_band(
    reports_df: DataFrame, demographics: DataFrame, bands: int = 5
) -> DataFrame:
    """Compute case and death rates per country in equal-population bands of states, ordered by ascending HDI.

    States are never split: each is assigned to the band in which its cumulative population range starts.
    """
    valid_demographics_df = levels.filter_populated_states(demographics).filter(
        F.col("hdi").between(0, 1)
    )
    states_df = levels.get_latest_state_days(reports_df).join(
        valid_demographics_df, list(STATE_KEY)
    )
    cumulative_df = scan_in_order(
        states_df.select(*STATE_KEY, "hdi", "population", "confirmed", "deaths"),
        ["hdi", "state"],
        ["country"],
        total_before={"people_before": F.col("population")},
    )
    country_population_df = materialize(
        cumulative_df.groupBy("country").agg(F.sum("population").alias("people"))
    )
    band = 1 + F.call_function("div", bands * F.col("people_before"), F.col("people"))
    band_totals_df = (
        cumulative_df.join(broadcast_if_small(country_population_df), "country")
        .groupBy("country", band.cast("int").alias("band"))
        .agg(
            F.count("*").alias("state_count"),
            *[
                F.sum(name).alias(name)
                for name in ("population", "confirmed", "deaths")
            ],
        )
    )
    return band_totals_df.withColumns(
        {
            f"{name}_per_100k": per_100k(F.col(name), F.col("population"))
            for name in ("confirmed", "deaths")
        }
    )


def correlate_by_month(
    reports_df: DataFrame, demographics: DataFrame, min_states: int = 3
) -> DataFrame:
    """Correlate states' monthly cases per capita with urban share, HDI and GDP per capita, for each country."""
    population = F.col("population")
    value = finite_or_null(F.col("value"))
    observations_df = (
        levels.aggregate_monthly_cases(
            levels.compute_state_increments(reports_df), STATE_KEY
        )
        .join(levels.filter_populated_states(demographics), list(STATE_KEY))
        .withColumn("rate", F.col("new_confirmed") / population)
        .withColumn("gdp_per_head", F.col("gdp_ppp_billions") / population)
        .unpivot(
            ["country", "month_start", "rate"],
            ["urban_pct", "hdi", "gdp_per_head"],
            "factor",
            "value",
        )
    )
    return observations_df.groupBy("country", "month_start", "factor").agg(
        F.count(value).alias("state_count"),
        F.when(F.count(value) >= min_states, pearson(F.col("rate"), value)).alias(
            "correlation"
        ),
    )
