"""Schemas and readers for the Parquet tables in a data directory, each stored at ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Raw global feed: typically one row per day and county, or per day and state if it has no county breakdown.
    "global_reports": """
        report_date date, place_id bigint, county string, state string, country string,
        last_update timestamp, latitude double, longitude double,
        confirmed bigint, deaths bigint, recovered bigint, note string, received_at timestamp
    """,
    # Raw US feed: typically one row per state and day.
    "us_reports": """
        report_date date, state string, country string, last_update timestamp,
        confirmed bigint, deaths bigint, recovered bigint, tested bigint, received_at timestamp
    """,
    # Archive of delivered CSV files: one row per delivery, and one row per data line (header excluded).
    "snapshot_files": "file_id bigint, feed string, file_name string, header_line string, delivered_at timestamp",
    "snapshot_lines": "line_id bigint, file_id bigint, line_text string",
    # One row per country and state.
    "demographics": """
        country string, state string, population bigint,
        urban_pct double, rural_pct double, hdi double, gdp_ppp_billions double
    """,
    # Retroactive corrections to a state's cumulative counts for one day.
    "corrections": """
        correction_id bigint, country string, state string, report_date date,
        confirmed bigint, deaths bigint, recovered bigint, withdrawn boolean, reason string, issued_at timestamp
    """,
    # Lookup table of former and misspelled state names.
    "state_aliases": "country string, old_name string, new_name string, listed_on date",
    # Analyst labels indicating whether a place's count for one day is a data entry error.
    "point_reviews": "review_id bigint, place_id bigint, report_date date, corrupt boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
