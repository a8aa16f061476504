"""Clean and combine both feeds into the panel: cumulative counts per feed, state and day."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.predicates import any_of, is_in
from casetally.names import (
    GLOBAL_FEED,
    MEASURES,
    NATIONAL_STATE,
    STATE_DAY_KEY,
    US_FEED,
)
from casetally.operators import cleaning
from casetally.operators.combining import Feed, union_feeds, sum_by, union_all
from casetally.plans.ingest import ingest_folders
from casetally.plans.levels import deduplicate_reports
from casetally.rules import PANEL_RULES, PanelRules
from casetally.storage.sinks import write_table

PANEL_KEY = ("feed", *STATE_DAY_KEY)

# The US feed resends a state's counts with new timestamps, so deduplicate on these columns only.
US_DEDUP_KEY = (*STATE_DAY_KEY, *MEASURES)


def with_feed_column(reports: DataFrame, feed: str) -> DataFrame:
    """Add a ``feed`` column identifying the source feed."""
    return reports.withColumn("feed", F.lit(feed))


def normalize_keys(reports: DataFrame, rules: PanelRules = PANEL_RULES) -> DataFrame:
    """Normalize the global feed's country and state keys, whose spelling and grain changed over time."""
    is_national_only = (F.col("country") == rules.handover_country) & (
        F.col("report_date") <= rules.national_until
    )
    reports = cleaning.fill_null_key(
        reports, "state", NATIONAL_STATE, is_in("country", rules.undivided_countries)
    )
    reports = cleaning.replace_aliases(reports, "country", rules.country_aliases)
    return cleaning.overwrite_key(reports, "state", NATIONAL_STATE, is_national_only)


def is_global_feed_active(
    rules: PanelRules = PANEL_RULES, repaired: bool = True
) -> Column:
    """Return whether the global feed is a valid source for a row's country and date. Never null.

    ``repaired`` indicates whether the country names have already been normalized.
    """
    country_names = (
        [rules.handover_country]
        if repaired
        else rules.as_written(rules.handover_country)
    )
    is_handover_country = any_of(
        F.col("country").eqNullSafe(name) for name in country_names
    )
    return ~is_handover_country | F.col("report_date").between(
        rules.global_from, rules.global_until
    )


def combine_feeds_into_panel(
    global_rows: DataFrame, us_rows: DataFrame, rules: PanelRules = PANEL_RULES
) -> DataFrame:
    """Build the panel from deduplicated rows. A key present in both feeds yields two rows, never their sum."""
    # Filter on raw country names, before normalization, so the predicates are pushed down to the scan.
    if rules.countries is not None:
        global_rows = cleaning.keep_values(
            global_rows, "country", rules.as_written(*rules.countries)
        )
        us_rows = cleaning.keep_values(us_rows, "country", rules.countries)
    combined = union_feeds(
        [
            Feed(
                with_feed_column(global_rows, GLOBAL_FEED),
                valid=is_global_feed_active(rules, repaired=False),
                repair=lambda df: normalize_keys(df, rules),
            ),
            Feed(with_feed_column(us_rows, US_FEED), valid=F.lit(True)),
        ]
    )
    return sum_by(combined, PANEL_KEY, MEASURES)


def build_panel(
    global_reports: DataFrame, us_reports: DataFrame, rules: PanelRules = PANEL_RULES
) -> DataFrame:
    """Deduplicate the typed feeds and build the panel."""
    return combine_feeds_into_panel(
        deduplicate_reports(global_reports),
        cleaning.distinct_on_columns(us_reports, US_DEDUP_KEY),
        rules,
    )


def feed_overlaps(panel: DataFrame) -> DataFrame:
    """Return the state-days present in both feeds, with each feed's case count."""
    counts = {
        f"{feed}_confirmed": F.max(F.when(F.col("feed") == feed, F.col("confirmed")))
        for feed in (GLOBAL_FEED, US_FEED)
    }
    return (
        panel.groupBy(*STATE_DAY_KEY)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .dropna()
    )


def store_panel(panel: DataFrame, output: str) -> DataFrame:
    """Write ``<output>/panel`` and ``<output>/feed_overlaps``, and return the stored panel."""
    stored = write_table(panel, f"{output}/panel")
    write_table(feed_overlaps(stored), f"{output}/feed_overlaps")
    return stored


def build_panel_from_snapshots(
    ingested_rows: DataFrame, rules: PanelRules = PANEL_RULES
) -> DataFrame:
    """Build the panel from the ingested rows of both feeds, which are already deduplicated."""
    global_rows, us_rows = cleaning.split_by_value(ingested_rows, "feed", GLOBAL_FEED)
    return combine_feeds_into_panel(global_rows, us_rows, rules)


def load_panel(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str,
    rules: PanelRules = PANEL_RULES,
    strict: bool = False,
) -> DataFrame:
    """Ingest the feed folders and write the panel, file manifest and quarantined lines under ``output``."""
    return store_panel(
        build_panel_from_snapshots(
            ingest_folders(spark, folders, output, strict=strict), rules
        ),
        output,
    )


def union_raw_feeds(
    global_reports: DataFrame, us_reports: DataFrame, rules: PanelRules = PANEL_RULES
) -> DataFrame:
    """Union all raw rows of both feeds with normalized keys. ``in_force`` flags rows kept by the handover rules."""
    global_rows = normalize_keys(global_reports, rules).withColumn(
        "in_force", is_global_feed_active(rules)
    )
    us_rows = us_reports.withColumn("in_force", F.lit(True))
    return union_all(
        with_feed_column(global_rows, GLOBAL_FEED), with_feed_column(us_rows, US_FEED)
    ).select(
        "feed",
        "report_date",
        "country",
        "state",
        "county",
        "place_id",
        *MEASURES,
        "tested",
        "in_force",
    )
