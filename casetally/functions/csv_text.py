"""Expressions that parse file names, headers, cells and counts from raw CSV snapshots.

Spark's CSV reader applies one header to a whole directory and silently tolerates malformed quoting. Snapshot
schemas vary between files, and malformed lines must be reported, so lines are read as text and split here.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetally.functions.predicates import any_of

# Cell values that are treated as null, like an empty cell.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

_FILE_DATE_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\.csv\z"
_COUNT_PATTERN = r"^-?[0-9]{1,15}(\.0+)?\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_SHORT_TIMESTAMP_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{2}) ([0-9]{2}:[0-9]{2})\z"
# A cell is either fully quoted, with inner quotes doubled, or contains no commas or quotes. Possessive
# quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long cells.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CELL_PATTERN = r'[^,"]*+'
_CELL_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_CELL_PATTERN})'
_MISSING_TOKEN_PATTERN = "|".join(re.escape(token) for token in MISSING_TOKENS)
# Matches one cell and its trailing comma. Captures the content without enclosing quotes, unless it is a missing token.
_NEXT_CELL_PATTERN = f'(?:{_MISSING_TOKEN_PATTERN}|"(?:{_MISSING_TOKEN_PATTERN})"|"?((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_CELL_PATTERN})"?),'


def parse_file_date(file_name: Column) -> Column:
    """Parse the date from a file name such as ``3-22-2020.csv``; return null if it is not a valid date."""
    return F.when(
        file_name.rlike(_FILE_DATE_PATTERN),
        F.regexp_replace(file_name, _FILE_DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark from ``text``."""
    return F.regexp_replace(text, "^\N{BYTE ORDER MARK}", "")


def parse_header(header_line: Column) -> Column:
    """Split a header line into column names, without normalizing them."""
    return F.split(strip_bom(header_line), ",")


def has_valid_quoting(line: Column) -> Column:
    """Check that every cell in a line is either correctly quoted or unquoted."""
    return line.rlike(rf"^{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z")


def split_cells(line: Column) -> Column:
    """Split a line into cells to be read with :func:`cell_at`; return null if its quoting is malformed."""
    # Fast path: most lines contain no quotes or missing tokens, so a plain split is enough.
    is_plain = ~any_of(line.contains(token) for token in ('"', *MISSING_TOKENS))
    regex_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_NEXT_CELL_PATTERN), 1
    )
    return F.when(is_plain, F.split(line, ",")).when(
        has_valid_quoting(line), regex_cells
    )


def cell_at(cells: Column, index: Column) -> Column:
    """Return the unescaped cell at a zero-based index, or null if the value is missing or the index is out of range."""
    return F.replace(F.nullif(F.get(cells, index), F.lit("")), F.lit('""'), F.lit('"'))


def parse_count(content: Column) -> Column:
    """Parse an integer such as ``28``, ``-3`` or ``28.0``; return null for anything else."""
    return F.when(
        content.rlike(_COUNT_PATTERN),
        F.substring_index(content, ".", 1).try_cast("bigint"),
    )


def parse_decimal(content: Column) -> Column:
    """Parse a number such as ``-12`` or ``40.25`` as a double; return null for anything else."""
    return F.when(content.rlike(_DECIMAL_PATTERN), content.try_cast("double"))


def parse_time(content: Column) -> Column:
    """Parse a UTC timestamp such as ``2020-03-22 23:45:00`` or ``03/22/20 23:45``; return null if it is invalid."""
    normalized = F.regexp_replace(content, _SHORT_TIMESTAMP_PATTERN, "20$3-$1-$2 $4:00")
    return F.when(
        normalized.rlike(_ISO_TIMESTAMP_PATTERN),
        F.concat(normalized, F.lit("Z")).try_cast("timestamp"),
    )
