"""End-to-end pipeline that builds the export and report from both snapshot folders and the demographics sheet."""

from pyspark.sql import DataFrame, SparkSession

from casetally.names import GLOBAL_FEED, US_FEED
from casetally.plans.exports import read_summary, write_summary
from casetally.plans.panel import load_panel
from casetally.plans.report import build_report
from casetally.plans.summary import build_daily_summary
from casetally.rules import PANEL_RULES, REPORT_RULES, PanelRules, ReportRules
from casetally.session import run_concurrently
from casetally.sources.demographics import load_dimension
from casetally.storage.sinks import write_table


def run(
    spark: SparkSession,
    global_folder: str,
    us_folder: str,
    demographics_path: str,
    output: str,
    panel_rules: PanelRules = PANEL_RULES,
    report_rules: ReportRules = REPORT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Run all stages for the countries in ``panel_rules`` and return the summary read back from the export.

    Under ``output``, writes ``manifest`` and ``lines`` (loaded and rejected input, with reasons), ``demographics``,
    ``panel``, ``feed_overlaps``, ``summary``, the ``summary_csv`` export and the ``report`` tables. Each is rebuilt
    from the inputs, so reruns are idempotent, even after an interrupted run.

    If ``strict`` and any input is rejected or quarantined, raises :class:`casetally.plans.ingest.BlockedLoadError`
    and leaves the previous run's panel, summary and report unchanged.
    """
    folders = {GLOBAL_FEED: global_folder, US_FEED: us_folder}
    demographics, panel = run_concurrently(
        spark,
        lambda: load_dimension(spark, demographics_path, f"{output}/demographics"),
        lambda: load_panel(spark, folders, output, panel_rules, strict),
    )
    publish(panel, demographics, output, report_rules)
    return read_summary(spark, f"{output}/summary_csv")


def publish(
    panel: DataFrame,
    demographics: DataFrame,
    output: str,
    rules: ReportRules = REPORT_RULES,
) -> DataFrame:
    """Overwrite ``summary``, ``summary_csv`` and ``report`` under ``output``, and return the stored summary."""
    summary = write_table(build_daily_summary(panel), f"{output}/summary")
    run_concurrently(
        panel.sparkSession,
        lambda: write_summary(summary, f"{output}/summary_csv"),
        lambda: build_report(summary, demographics, f"{output}/report", rules),
    )
    return summary
