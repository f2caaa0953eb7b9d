"""Run the end-to-end batch build and compute control totals for its outputs."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from careworth.operators.joins import union_all
from careworth.operators.ordering import POSITION_COLUMN
from careworth.plans.dashboard.records import build_dashboard
from careworth.plans.publishing.downloads import read_downloads
from careworth.plans.publishing.outputs import MASTER_CSV, Report, publish_outputs
from careworth.plans.scoring.master import build_hospital_metrics, score_hospitals
from careworth.plans.scoring.summary import get_reporting_periods, summarize_run
from careworth.rules import DEFAULT_RULES, ScoringRules
from careworth.session import run_concurrently
from careworth.sources.csv_files import RFC_4180_OPTIONS
from careworth.sources.sinks import overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Build:
    """A completed build's output names and its summary of reporting periods and counts."""

    outputs: list[str]
    summary: Row


def build_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: ScoringRules = DEFAULT_RULES,
    id_width: int | None = None,
) -> Build:
    """Score the five CSV downloads in ``input_dir`` and publish all outputs to ``output_dir``."""
    sources = read_downloads(spark, input_dir)
    periods, report = run_concurrently(
        spark,
        lambda: get_reporting_periods(sources),
        lambda: Report.of(
            score_hospitals(build_hospital_metrics(sources, id_width), rules=rules)
        ),
    )
    return publish_build(spark, report, periods, output_dir)


def publish_build(
    spark: SparkSession,
    report: Report,
    periods: Mapping[str, str],
    output_dir: str,
    with_dashboard: bool = False,
) -> Build:
    """Write a report's nine outputs, then the optional dashboard data, then ``run_summary``.

    Reports are staged on creation, so invalid input fails before any output is modified.
    The summary is truncated first: while it is empty, the outputs may come from different builds.
    """
    outputs = report.everything()
    summary_path = f"{output_dir}/run_summary"
    summary = summarize_run(periods, report.hospitals)
    overwrite_table(summary.filter("false"), summary_path)
    publish_outputs(spark, outputs, output_dir)
    if with_dashboard:
        build_dashboard(spark, f"{output_dir}/{MASTER_CSV}", f"{output_dir}/dashboard")
    (summary_row,) = overwrite_table(summary, summary_path).collect()
    log.info("Published %s: %s", output_dir, summary_row.asDict())
    return Build(list(outputs), summary_row)


def compute_output_totals(
    spark: SparkSession, output_dir: str, names: Iterable[str]
) -> DataFrame:
    """Read outputs back and compute control totals, which should match across a table's formats."""

    def compute_totals(name: str) -> DataFrame:
        path = f"{output_dir}/{name}"
        if name.startswith("csv/"):
            output_df = spark.read.csv(path, multiLine=True, **RFC_4180_OPTIONS)
        else:
            output_df = spark.read.parquet(path).drop(POSITION_COLUMN)
        (score_column,) = (
            c for c in output_df.columns if c.lower() in ("value_score", "avg_value")
        )
        return output_df.selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS row_count",
            f"{len(output_df.columns)}L AS column_count",
            f"count({score_column}) AS scored_rows",
            f"sum(double({score_column})) AS value_sum",
        )

    return union_all(
        run_concurrently(spark, *(partial(compute_totals, name) for name in names))
    )
