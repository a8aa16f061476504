"""Read and write the daily summary and correlation matrix CSV exports using their published headers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.names import (
    DEMOGRAPHIC_FACTORS,
    MEASURES,
    PROFILE_VARIABLES,
    STATE_KEY,
    STATE_DAY_KEY,
)
from casetally.operators.cleaning import replace_aliases
from casetally.operators.ordering import sort_by_keys
from casetally.plans.summary import SUMMARY_SCHEMA
from casetally.session import create_small_df
from casetally.sources.demographics import SHEET_HEADERS
from casetally.storage.sinks import read_csv, write_csv
from casetally.storage.workspace import materialize

# Published summary headers. Downstream consumers depend on these exact names, including the "Cummulative" typo.
SUMMARY_HEADERS = {
    "country": "Country_Region",
    "state": "Province_State",
    "report_date": "Date",
    "confirmed": "Confirmed",
    "deaths": "Deaths",
    "recovered": "Recovered",
    "confirmed_cumulative": "Confirmed_Cummulative",
    "deaths_cumulative": "Deaths_Cummulative",
    "recovered_cumulative": "Recovered_Cummulative",
}
MATRIX_LABELS = {
    **{measure: SUMMARY_HEADERS[measure] for measure in MEASURES},
    **{factor: SHEET_HEADERS[factor] for factor in DEMOGRAPHIC_FACTORS},
}
_MATRIX_HEADERS = {"variable": "", **MATRIX_LABELS}


def write_summary(
    summary: DataFrame, path: str, headers: Mapping[str, str] = SUMMARY_HEADERS
) -> None:
    """Export the summary as CSV files, globally sorted by country, state and date when read in file name order."""
    write_csv(sort_by_keys(summary, STATE_DAY_KEY), path, headers)


def read_summary(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str] = SUMMARY_HEADERS,
    numbered: bool = False,
) -> DataFrame:
    """Read an exported summary. If ``numbered``, add each row's position in the export as ``row_no``."""
    df = read_csv(spark, path, SUMMARY_SCHEMA, headers, lineSep="\n")
    # Keys are never null, so an empty cell represents an empty string.
    return (_with_row_numbers(df) if numbered else df).fillna("", STATE_KEY)


def write_matrix(matrix: DataFrame, path: str) -> None:
    """Export the profile's correlation matrix as one CSV file, with row labels in an unnamed first column."""
    sorted_matrix = matrix.repartition(1).sortWithinPartitions("row_no")
    write_csv(
        replace_aliases(sorted_matrix, "variable", MATRIX_LABELS),
        path,
        _MATRIX_HEADERS,
        emptyValue="",
    )


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported matrix, returning ``variable`` (the exported label), ``row_no`` and the coefficients."""
    schema = ", ".join(
        ["variable string", *[f"{name} double" for name in PROFILE_VARIABLES]]
    )
    # The single file is read as one partition, so the IDs are consecutive from 0.
    row_no = (F.monotonically_increasing_id() + 1).cast("int")
    matrix = read_csv(spark, path, schema, _MATRIX_HEADERS)
    return matrix.select("variable", row_no.alias("row_no"), *PROFILE_VARIABLES)


def _with_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``row_no`` to a scan of unsplit files, in file name order, without shuffling the rows.

    Spark's row IDs are already consecutive within a file, so each file only needs an offset.
    """
    indexed = materialize(
        df.select(
            "*", "_metadata.file_name", F.monotonically_increasing_id().alias("row_id")
        )
    )
    offsets, next_row_no = [], 1
    for file_name, first_id, row_count in sorted(
        indexed.groupBy("file_name").agg(F.min("row_id"), F.count("*")).collect()
    ):
        offsets.append((file_name, next_row_no - first_id))
        next_row_no += row_count
    with_offsets = indexed.join(
        create_small_df(df.sparkSession, offsets, "file_name string, shift bigint"),
        "file_name",
    )
    return with_offsets.select(
        (F.col("row_id") + F.col("shift")).alias("row_no"), *df.columns
    )
