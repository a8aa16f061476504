"""Tests for CSV parsing and writing, run on all short strings of special characters. All inputs are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from casetally.functions import csv_text
from casetally.plans import exports
from casetally.plans.summary import SUMMARY_SCHEMA
from casetally.sources.demographics import read_dimension, write_sheet
from tests.support import day, rows, table

CELL_PATTERN = r'"(?:[^"]|"")*"|[^,"]*'


def generate_strings(alphabet, max_length):
    return [
        "".join(tokens)
        for length in range(max_length + 1)
        for tokens in product(alphabet, repeat=length)
    ]


NAMES = generate_strings('a,"\\ \t\n\r#\ufeff\u2028\U0001f600', 3) + [
    "NA",
    "null",
    "\\N",
]


def expected_cells(line):
    if not re.fullmatch(f"(?:(?:{CELL_PATTERN}),)+", line + ","):
        return None
    cells = [
        cell[1:-1].replace('""', '"') if '"' in cell else cell
        for cell in re.findall(f"({CELL_PATTERN}),", line + ",")
    ]
    return [None if cell in ("", "NA") else cell for cell in cells]


def test_split_cells_parses_only_well_formed_lines_and_preserves_content(spark):
    lines = generate_strings(["NA", *'a,"\\ '], 6) + generate_strings(
        ',"#\t\x00\uffff\ufeff\u2028\U0001f600', 4
    )
    cells = csv_text.split_cells(F.col("line"))
    cell_values = F.transform(
        cells, lambda _, position: csv_text.cell_at(cells, position)
    )
    parsed_df = spark.createDataFrame(zip(lines), "line string").select(
        "line", cell_values
    )
    assert {
        line: cells
        for line, cells in parsed_df.collect()
        if cells != expected_cells(line)
    } == {}


@pytest.mark.usefixtures("scattered")
def test_multi_file_export_round_trip_preserves_names_and_order(spark, tmp_path):
    sorted_rows = sorted((name, name, day(0), 1, -2, 3, 4, 5, 2**62) for name in NAMES)
    exports.write_summary(
        spark.createDataFrame(sorted_rows[::-1], SUMMARY_SCHEMA), str(tmp_path)
    )
    assert len(list(tmp_path.glob("part-*"))) > 1
    numbered_rows = [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert (
        rows(exports.read_summary(spark, str(tmp_path), numbered=True)) == numbered_rows
    )


def test_demographics_round_trip_preserves_names_and_numbers(spark, tmp_path):
    records = [
        {"country": name, "state": name, "hdi": 0.1 + 0.2, "gdp_ppp_billions": 1e-300}
        for name in NAMES
    ]
    demographics_df = table(spark, "demographics", records)
    write_sheet(demographics_df, str(tmp_path))
    assert rows(read_dimension(spark, str(tmp_path))) == rows(demographics_df)
