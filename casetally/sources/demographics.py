"""The manually maintained CSV sheet of state demographics: population, urban share, HDI and GDP."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.numbers import finite_or_null
from casetally.functions.predicates import all_not_null
from casetally.names import NATIONAL_STATE, STATE_KEY
from casetally.sources.tables import SCHEMAS
from casetally.storage.sinks import read_csv, write_csv, write_table

# Maps column names to CSV headers.
SHEET_HEADERS = {
    "country": "Country",
    "state": "State",
    "population": "Population",
    "urban_pct": "Urban Population %",
    "rural_pct": "Rural Population %",
    "hdi": "HDI",
    "gdp_ppp_billions": "GDP-PPP in Billions$",
}
_DECIMAL_COLUMNS = ("urban_pct", "rural_pct", "hdi", "gdp_ppp_billions")

# Rounding tolerance, in percentage points, when checking that the urban and rural shares sum to 100.
SHARE_TOLERANCE = 0.05


def nullify_non_finite(demographics: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return demographics.withColumns(
        {column: finite_or_null(F.col(column)) for column in _DECIMAL_COLUMNS}
    )


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Read the demographics CSV. Fails on an unexpected header or an unparseable number."""
    raw_demographics = read_csv(spark, path, SCHEMAS["demographics"], SHEET_HEADERS)
    return nullify_non_finite(raw_demographics.fillna("", STATE_KEY))


def write_sheet(demographics: DataFrame, path: str) -> None:
    """Write the demographics table as CSV with the sheet's headers."""
    write_csv(demographics, path, SHEET_HEADERS)


def with_validation_flags(demographics: DataFrame) -> DataFrame:
    """Add ``is_national`` and a ``status``: ``out_of_range``, ``bad_shares``, ``incomplete`` or ``ok``."""
    urban = F.col("urban_pct")
    rural = F.col("rural_pct")
    out_of_range = (
        (F.col("population") < 1)
        | ~urban.between(0, 100)
        | ~rural.between(0, 100)
        | ~F.col("hdi").between(0, 1)
        | (F.col("gdp_ppp_billions") < 0)
    )
    status = (
        F.when(out_of_range, "out_of_range")
        .when(F.abs(urban + rural - 100) > SHARE_TOLERANCE, "bad_shares")
        .when(~all_not_null(["population", *_DECIMAL_COLUMNS]), "incomplete")
        .otherwise("ok")
    )
    return demographics.withColumns(
        {"is_national": F.col("state") == NATIONAL_STATE, "status": status}
    )


def load_dimension(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Load the CSV into a table at ``output_path`` and return it. Invalid rows are flagged, not dropped."""
    return write_table(
        with_validation_flags(read_dimension(spark, csv_path)), output_path
    )
