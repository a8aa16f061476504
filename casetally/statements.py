"""Reference SQL for the queries, written in DuckDB's dialect against views named after the tables.

The statements live in each subpackage's ``sql`` directory and favour clarity over performance. The tests compare
the Spark jobs' results against them. A ``${name}`` placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path


def list_statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def render_statement(name: str) -> str:
    """Return a statement's SQL with its placeholders expanded recursively."""
    template = list_statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
