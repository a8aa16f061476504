"""Helpers for building small inputs and comparing results."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetally.sources.tables import SCHEMAS
from casetally.statements import render_statement

BASE_DATE = date(2020, 6, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``BASE_DATE``, a Monday in the middle of the epidemic."""
    return BASE_DATE + timedelta(days=offset)


def timestamp_at_offset(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after midnight UTC on ``BASE_DATE``."""
    return datetime(2020, 6, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def make_arrow_table(name: str, records: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table.

    Omitted columns are null, except for ``report_date`` and ``received_at``, which are never null and get defaults.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    defaults = {"report_date": day(0), "received_at": timestamp_at_offset(1)}
    return pa.Table.from_pylist([defaults | dict(record) for record in records], schema)


def table(
    spark: SparkSession, name: str, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, records))


def write_data_folder(
    folder: Path, tables: Mapping[str, Iterable[Mapping[str, object]]]
) -> str:
    """Write every input table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against a data folder and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for view in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return connection.sql(render_statement(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> Path:
    """Write text files under ``folder`` from a mapping of relative path to lines."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
        )
    return folder


def read_csv_lines(folder: Path) -> list[str]:
    """Return the header shared by a CSV export's part files, followed by their rows in file name order."""
    lines_per_file = [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(folder.glob("part-*"))
    ]
    (header,) = {lines[0] for lines in lines_per_file}
    return [header, *[line for lines in lines_per_file for line in lines[1:]]]
