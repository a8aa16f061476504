"""Audits of the archive of delivered files. Each takes the file manifest and the raw lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.csv_text import cell_at, parse_header
from casetally.functions.predicates import any_of
from casetally.names import MEASURES, STATE_KEY
from casetally.operators.cleaning import fill_null_measures
from casetally.operators.combining import join_dimension, sum_by
from casetally.plans.ingest import (
    ACCEPTED,
    BAD_LINES,
    REJECTIONS,
    REPLACED,
    BlockedLoadError,
    filter_accepted_files,
    deduplicate_lines,
    parse_lines,
)


def _parse_valid_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    return parse_lines(lines.join(files, "file_id")).filter(F.isnull("reason"))


def summarize_file_status(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's report date, column count, line count and status."""
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
    with_counts = fill_null_measures(
        join_dimension(manifest, line_counts, ["file_id"]), ["line_count"]
    )
    return with_counts.select(
        "file_id", "feed", "file_name", "report_date", "width", "line_count", "status"
    )


def bad_lines(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the malformed lines of accepted files, with their raw text and rejection reason."""
    parsed_lines = parse_lines(lines.join(filter_accepted_files(manifest), "file_id"))
    return parsed_lines.filter(F.isnotnull("reason")).select(
        "line_id", "file_id", "file_name", "reason", "line_text"
    )


def validate_daily_deliveries(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate every day in each feed's date range, and every CSV file that has no report date.

    A day's ``verdict`` is ``missing``, ``bad_layout``, ``bad_lines``, ``empty`` or ``ok``. ``blocking`` flags the
    verdicts that fail a strict load: the source may skip a day, but an unusable delivery means data loss.
    """
    status = F.col("status")
    good_lines = F.col("good_lines")
    bad_lines = F.col("bad_lines")
    date_spine = (
        manifest.groupBy("feed")
        .agg(F.sequence(F.min("report_date"), F.max("report_date")).alias("days"))
        .select("feed", F.explode("days").alias("report_date"))
    )
    line_counts = (
        parse_lines(lines.join(filter_accepted_files(manifest), "file_id"))
        .groupBy("file_id")
        .agg(
            F.count_if(F.isnull("reason")).alias("good_lines"),
            F.count("reason").alias("bad_lines"),
        )
    )
    files = join_dimension(
        manifest.filter(status.isin(ACCEPTED, *REJECTIONS)), line_counts, ["file_id"]
    ).withColumns(
        {
            name: F.when(status == ACCEPTED, F.zeroifnull(name))
            for name in ("good_lines", "bad_lines")
        }
    )
    verdict = (
        F.when(status.isNull(), "missing")
        .when(status != ACCEPTED, status)
        .when(bad_lines > 0, BAD_LINES)
        .when(good_lines == 0, "empty")
        .otherwise("ok")
    )
    return (
        files.join(date_spine, ["feed", "report_date"], "full")
        .select(
            "feed",
            "report_date",
            "file_id",
            "file_name",
            good_lines,
            bad_lines,
            verdict.alias("verdict"),
        )
        .withColumn("blocking", F.col("verdict").isin(*REJECTIONS, BAD_LINES))
    )


def fail_if_blocked(validation_results: DataFrame) -> None:
    """Raise :class:`BlockedLoadError` listing any files that :func:`validate_daily_deliveries` flagged as blocking."""
    if (
        blocking_files := validation_results.filter("blocking")
        .select("feed", "file_name", "verdict")
        .collect()
    ):
        raise BlockedLoadError(blocking_files)


def diff_redelivered_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the states whose totals differ between a replaced file and the accepted file for the same feed and day.

    ``change`` is ``added``, ``removed`` or ``changed``. Each delta is new minus old, with a missing side treated as 0.
    """
    feed_day_key = ["feed", "report_date"]
    readable_replaced_files = manifest.filter(
        (F.col("status") == REPLACED) & F.isnotnull("positions")
    )
    sign_by_file_id = F.create_map("old_file_id", F.lit(-1), "file_id", F.lit(1))
    signed_files = (
        readable_replaced_files.select(
            *feed_day_key, F.col("file_id").alias("old_file_id")
        )
        .join(filter_accepted_files(manifest), feed_day_key)
        .select(
            "old_file_id",
            *feed_day_key,
            F.explode(sign_by_file_id).alias("file_id", "sign"),
        )
    )
    files_to_compare = manifest.join(signed_files, "file_id", "left_semi")
    valid_rows = deduplicate_lines(_parse_valid_lines(files_to_compare, lines))

    sign = F.col("sign")
    deltas = {f"{measure}_delta": F.sum(sign * F.col(measure)) for measure in MEASURES}
    change_type = (
        F.when(F.min(sign) > 0, "added")
        .when(F.max(sign) < 0, "removed")
        .when(any_of(delta != 0 for delta in deltas.values()), "changed")
    )
    return (
        sum_by(valid_rows, ["file_id", *STATE_KEY], MEASURES)
        .join(signed_files, "file_id")
        .groupBy("old_file_id", *feed_day_key, *STATE_KEY)
        .agg(
            change_type.alias("change"),
            *[delta.alias(name) for name, delta in deltas.items()],
        )
        .filter(F.isnotnull("change"))
    )


def profile_columns(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Profile each feed's CSV columns: their presence in accepted files, and value statistics over the valid lines.

    If a header repeats a column name, only the first occurrence is profiled.
    """
    key = ["feed", "column_name"]
    header = parse_header(F.col("header_line"))
    columns = F.transform(
        F.array_distinct(header),
        lambda name: F.struct(
            name.alias("column_name"),
            (F.array_position(header, name) - 1).alias("position"),
        ),
    )
    files = filter_accepted_files(manifest).withColumn("columns", columns)
    presence_stats = (
        files.select("feed", "report_date", F.inline("columns"))
        .groupBy(*key)
        .agg(
            F.count("*").alias("file_count"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
    )
    content = F.col("content")
    value_stats = (
        _parse_valid_lines(files, lines)
        .select("feed", "cells", F.inline("columns"))
        .withColumn("content", cell_at(F.col("cells"), F.col("position")))
        .groupBy(*key)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(content.isNull()).alias("missing_count"),
            F.count_distinct(content).alias("distinct_count"),
            F.max(F.length(content)).alias("max_length"),
        )
    )
    return fill_null_measures(
        join_dimension(presence_stats, value_stats, key),
        ["line_count", "missing_count", "distinct_count"],
    )
