"""Extract the snapshot detail columns that ingestion drops, selecting them by position rather than by header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions import csv_text
from casetally.names import STATE_KEY
from casetally.operators.cleaning import distinct_on_columns, select_by_position
from casetally.operators.combining import union_all
from casetally.plans import ingest
from casetally.rules import LAYOUTS, Layout
from casetally.sources.snapshots import list_deliveries, read_headers
from casetally.storage.workspace import materialize

# Parser for each detail column. Values that cannot be parsed become null.
DETAIL_PARSERS = {
    "county": lambda value: value,
    "place_code": csv_text.parse_count,
    "last_update": csv_text.parse_time,
    "latitude": csv_text.parse_decimal,
    "longitude": csv_text.parse_decimal,
    "tested": csv_text.parse_count,
}
_GROUP_KEYS = ("feed", "report_date", *STATE_KEY)


def scan_columns(
    spark: SparkSession, folders: Mapping[str, str], layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the feed, date, state and layout ``details`` (as strings) of each valid line in the accepted files.

    A detail is null if its cell is missing, is past the end of the line, or is not defined in the layout.
    """
    deliveries = list_deliveries(spark, folders)
    manifest = materialize(
        ingest.build_manifest(read_headers(spark, deliveries), layouts)
    )
    files = manifest.select(
        "file_id", "feed", "file_name", "layout_no", "status"
    ).collect()
    ingest.log_rejected_files(files)

    def scan_layout(layout_no: int, layout: Layout) -> DataFrame:
        lines = ingest.scan_accepted(
            spark, deliveries, [file for file in files if file.layout_no == layout_no]
        )
        # The manifest is small enough to broadcast: about one row per feed and day.
        valid_lines = ingest.parse_lines(
            lines.join(F.broadcast(manifest), ["feed", "entry"])
        ).filter(F.isnull("reason"))
        positions = range(max(layout.details.values(), default=0) + 1)
        cells = valid_lines.select(
            *_GROUP_KEYS,
            *[
                csv_text.cell_at(F.col("cells"), F.lit(i)).alias(f"cell_{i}")
                for i in positions
            ],
        )
        return select_by_position(
            cells, list(layout.details.values()), _GROUP_KEYS
        ).toDF(*_GROUP_KEYS, *layout.details)

    return union_all(
        *[scan_layout(*indexed_layout) for indexed_layout in enumerate(layouts)]
    )


def read_details(
    spark: SparkSession, folders: Mapping[str, str], layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the distinct details per feed, date and state, typed by :data:`DETAIL_PARSERS`, with ``line_count``."""
    cells = scan_columns(spark, folders, layouts)
    null_string = F.lit(None).cast("string")
    parsed = {
        name: parse(F.col(name) if name in cells.columns else null_string)
        for name, parse in DETAIL_PARSERS.items()
    }
    return distinct_on_columns(
        cells.withColumns(parsed), [*_GROUP_KEYS, *DETAIL_PARSERS], copies="line_count"
    )
