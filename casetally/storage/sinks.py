"""Helpers for writing and reading back Parquet tables and CSV files. A rerun overwrites the previous output."""

import posixpath
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from casetally.storage.files import exists, list_folder, to_uri, touch

# Standard CSV that round-trips strings: quotes are doubled, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-.*|_SUCCESS(\.crc)?|_temporary|spark-staging-.*|\w+=.*)"
)


def claim_output_folder(
    spark: SparkSession, path: str, output_pattern: re.Pattern
) -> None:
    """Check that ``path`` is safe to overwrite: it may contain only output previously written by this library.

    A hidden marker file is created next to the directory before the first write, so partial output is recognised too.
    """
    uri = to_uri(spark, path)
    marker_uri = f"{posixpath.dirname(uri)}/.{posixpath.basename(uri)}.casetally"
    has_marker = exists(marker_uri)
    for entry in list_folder(uri, missing_ok=True):
        if not (has_marker and output_pattern.fullmatch(entry.base_name)):
            raise FileExistsError(
                f"{path} holds {entry.base_name!r}, which is not from an earlier run"
            )
    touch(marker_uri)


def _overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    claim_output_folder(df.sparkSession, path, _SPARK_OUTPUT_PATTERN)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps do not recompute ``df``."""
    _overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str], **options: str
) -> None:
    """Write the columns mapped in ``headers`` to a CSV directory, one file per partition, each with a header row."""
    _overwrite_writer(df.select(*headers).toDF(*headers.values()), path).options(
        **_CSV_OPTIONS, **options
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: Mapping[str, str],
    **options: str,
) -> DataFrame:
    """Read CSV with an explicit schema, where ``headers`` maps column names to CSV headers. Values may be multiline.

    Reading fails on a header mismatch or on a value that cannot be parsed as its declared type.
    """
    target_schema = StructType.fromDDL(schema)
    csv_schema = StructType(
        [StructField(headers[field.name], field.dataType) for field in target_schema]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, **options, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, csv_schema).toDF(*target_schema.names)
