"""The command line: ``python -m careworth <command>``, or ``spark-submit`` with the same words."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careworth.catalog import all_queries
from careworth.plans.dashboard import slices
from careworth.plans.dashboard.records import (
    RECORD_COLUMNS,
    build_dashboard,
    round_metrics,
)
from careworth.plans.publishing.build import Build, build_reports, compute_output_totals
from careworth.plans.publishing.outputs import read_published_csv
from careworth.plans.publishing.reports import MASTER_REPORTS, read_published_master
from careworth.plans.revisions.refresh import refresh_reports
from careworth.rules import DEFAULT_RULES, ScoringRules
from careworth.session import start_session
from careworth.sources.csv_files import LayoutError


def _rules(options: argparse.Namespace) -> ScoringRules:
    return ScoringRules(
        tuple(options.weights),
        options.star_limit,
        options.spend_limit,
        options.bottom_share,
    )


def _print_build_summary(
    spark: SparkSession, build: Build, options: argparse.Namespace
) -> None:
    for name, value in build.summary.asDict().items():
        print(f"{name}: {value}")
    if options.verify:
        compute_output_totals(spark, options.output, build.outputs).show(truncate=False)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the five CSV downloads and publish CSV files, report bundle and reporting extract."""
    places = (options.input, options.output)
    _print_build_summary(
        spark, build_reports(spark, *places, _rules(options), options.id_width), options
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the dashboard's data from a published master CSV."""
    build_dashboard(spark, options.master_csv, options.output)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the revision feeds, rescore the downloads under them and replace every output."""
    places = (options.input, options.feeds, options.output)
    _print_build_summary(
        spark,
        refresh_reports(spark, *places, _rules(options), options.id_width),
        options,
    )


def _slice(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the dashboard's figures, top states and hospitals for one choice of filters."""
    if options.published:
        records = round_metrics(read_published_master(spark, options.published))
    else:
        records = round_metrics(
            read_published_csv(spark, options.master_csv, RECORD_COLUMNS)
        )
    view = slices.create_single_view(
        spark, options.state, options.ownership, options.type, options.search
    )
    for panel in (slices.view_kpis, slices.view_top_states, slices.view_previews):
        panel(records, view).drop("view_id").show(slices.PREVIEW_ROWS, truncate=40)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    kept_tables = {"output_dir": options.output} if options.output else {}
    _save_or_show(
        all_queries()[options.name](spark, options.data, **kept_tables), options
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer a named report from a finished build's master, without reading a raw table."""
    _save_or_show(
        MASTER_REPORTS[options.name](read_published_master(spark, options.published)),
        options,
    )


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _add_build_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--input", required=True, help="folder with the five CSV downloads"
    )
    command.add_argument("--output", required=True, help="folder to publish under")
    command.add_argument(
        "--id-width", type=int, help="restore leading zeros up to this ID length"
    )
    command.add_argument(
        "--verify", action="store_true", help="read the outputs back, show totals"
    )
    rules = command.add_argument_group("scoring rules")
    rules.add_argument(
        "--weights",
        nargs=3,
        type=float,
        default=DEFAULT_RULES.weights,
        metavar=("EXPERIENCE", "READMISSION", "INFECTIONS"),
    )
    rules.add_argument("--star-limit", type=float, default=DEFAULT_RULES.star_limit)
    rules.add_argument("--spend-limit", type=float, default=DEFAULT_RULES.spend_limit)
    rules.add_argument("--bottom-share", type=float, default=DEFAULT_RULES.bottom_share)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "careworth", description="Hospital value scoring on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(run) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.set_defaults(run=run)
        return command

    _add_build_arguments(add(_build))

    refresh = add(_refresh)
    _add_build_arguments(refresh)
    refresh.add_argument(
        "--feeds", required=True, help="folder with the two revision tables"
    )

    dashboard = add(_dashboard)
    dashboard.add_argument(
        "--master-csv", required=True, help="the published master CSV"
    )
    dashboard.add_argument(
        "--output", required=True, help="folder for the dashboard data"
    )

    sliced = add(_slice)
    master = sliced.add_mutually_exclusive_group(required=True)
    master.add_argument(
        "--published", help="output folder of a build; reads its Parquet master"
    )
    master.add_argument(
        "--master-csv", help="a published master CSV, which is parsed whole"
    )
    for choice in ("--state", "--ownership", "--type", "--search"):
        sliced.add_argument(choice)

    named = add(_query)
    named.add_argument("name", choices=all_queries(), metavar="NAME")
    named.add_argument("--data", required=True, help="folder with the Parquet tables")
    named.add_argument(
        "--output", help="folder for the tables that the query keeps, if it does"
    )

    report = add(_report)
    report.add_argument("name", choices=MASTER_REPORTS)
    report.add_argument(
        "--published", required=True, help="output folder of a build or refresh"
    )

    for command in (named, report):
        command.add_argument(
            "--save", help="new folder for the result; else 20 rows are shown"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        for name, function in all_queries().items():
            print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
        return
    if options.command == "query" and options.output:
        if (
            "output_dir"
            not in inspect.signature(all_queries()[options.name]).parameters
        ):
            parser.error(
                f"{options.name} keeps no tables; use --save to store its result"
            )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("careworth").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or start_session(), options)
    except (FileNotFoundError, FileExistsError, LayoutError) as problem:
        parser.exit(1, f"careworth: {problem}\n")
