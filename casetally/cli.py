"""Command-line interface for running the full pipeline, an incremental load, or a single query."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from casetally.catalog import QUERIES
from casetally.names import GLOBAL_FEED, US_FEED
from casetally.plans import end_to_end
from casetally.plans.incremental import IncrementalSummary
from casetally.plans.ingest import BlockedLoadError
from casetally.rules import COUNTRIES, PanelRules
from casetally.session import local_session
from casetally.storage.sinks import write_table


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return (
        local_session(options.local)
        if options.local
        else SparkSession.builder.appName("casetally").getOrCreate()
    )


def _get_config_overrides(options: argparse.Namespace) -> dict[str, object]:
    """Return the ``countries`` and ``strict`` options that the user set explicitly."""
    overrides = {
        name: value
        for name, value in vars(options).items()
        if name in ("countries", "strict")
    }
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in overrides.items()
    }


def _rules(options: argparse.Namespace) -> PanelRules:
    return PanelRules(_get_config_overrides(options).get("countries", COUNTRIES))


def _run_pipeline(options: argparse.Namespace) -> None:
    input_paths = options.global_folder, options.us_folder, options.demographics
    exported_df = end_to_end.run(
        _get_spark_session(options),
        *input_paths,
        options.output,
        _rules(options),
        strict="strict" in options,
    )
    print(f"Exported {exported_df.count()} rows to {options.output}/summary_csv")


def _run_incremental_load(options: argparse.Namespace) -> None:
    summary = IncrementalSummary(
        _get_spark_session(options),
        options.output,
        _rules(options),
        strict="strict" in options,
    )
    feed_dirs = {GLOBAL_FEED: options.global_folder, US_FEED: options.us_folder}
    print(
        f"Dealt with {summary.load(feed_dirs, datetime.now(timezone.utc).date())} new files"
    )


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_kwargs = _get_config_overrides(options)
    parameters = inspect.signature(query).parameters
    if unsupported_options := query_kwargs.keys() - parameters.keys():
        raise SystemExit(
            f"{options.name} has no choice of {' or '.join(sorted(unsupported_options))}"
        )
    if "output" in parameters:
        query_kwargs["output"] = options.output
    result_df = query(_get_spark_session(options), options.data_dir, **query_kwargs)
    if options.output:
        result_df = write_table(result_df, f"{options.output}/result")
    result_df.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="casetally", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run",
        help="build the summary export and the report from folders of CSV snapshots",
    )
    load_parser = subparsers.add_parser(
        "load", help="merge newly delivered snapshots into a stored summary"
    )
    for subparser in (run_parser, load_parser):
        subparser.add_argument(
            "--global-folder", required=True, help="the global feed's daily CSV files"
        )
        subparser.add_argument(
            "--us-folder", required=True, help="the US feed's daily CSV files"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for all results"
        )
    run_parser.add_argument(
        "--demographics", required=True, help="the demographics sheet, as CSV"
    )

    query_parser = subparsers.add_parser(
        "query", help="run one query over a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those that 'list' shows"
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.add_argument(
        "--output",
        help="a folder for the result and for any tables that the query writes",
    )
    subparsers.add_parser("list", help="show all queries")

    for subparser in (run_parser, load_parser, query_parser):
        override_group = subparser.add_argument_group(
            "choices", argument_default=argparse.SUPPRESS
        )
        override_group.add_argument(
            "--countries",
            nargs="+",
            help=f"the countries to keep, as a rule {', '.join(COUNTRIES)}",
        )
        override_group.add_argument(
            "--all-countries",
            dest="countries",
            action="store_const",
            const=None,
            help="keep all",
        )
        override_group.add_argument(
            "--strict",
            action="store_true",
            help="fail rather than set a CSV file or line aside",
        )

    options = parser.parse_args(argv)
    try:
        {
            "run": _run_pipeline,
            "load": _run_incremental_load,
            "query": _run_query,
            "list": _list_queries,
        }[options.command](options)
    except BlockedLoadError as exc:
        raise SystemExit(str(exc)) from exc
