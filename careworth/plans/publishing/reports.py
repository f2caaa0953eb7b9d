"""Generate reports from a completed build's Parquet master table without rescoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from careworth.operators.ordering import POSITION_COLUMN
from careworth.plans.dashboard.charts import count_by_grid_cell
from careworth.plans.dashboard.records import (
    kpi_aggregates,
    list_facet_values,
    round_metrics,
)
from careworth.plans.reports import (
    benchmarks,
    distributions,
    explanations,
    focus,
    peers,
)
from careworth.sources.sinks import is_complete

# Maps each query name to the transformation that derives it from the master table.
MASTER_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "state_benchmarks": benchmarks.rank_states,
    "region_benchmarks": lambda master: benchmarks.rank_groups(master, "region"),
    "geography_benchmarks": benchmarks.roll_up_geography,
    "facet_benchmarks": benchmarks.cube_facets,
    "focus_list": focus.list_for_review,
    "flag_breakdown": focus.count_by_flag,
    "rating_agreement": focus.compare_with_rating,
    "score_coverage": focus.explain_coverage,
    "hospital_peer_ranks": peers.rank_among_peers,
    "top_hospitals_per_state": peers.best_and_worst,
    "better_alternatives": peers.find_alternatives,
    "metric_correlations": distributions.correlate_metrics,
    "measure_outliers": distributions.find_outliers,
    "mix_adjusted_state_value": explanations.adjust_states_for_mix,
    "dashboard_facets": list_facet_values,
    "dashboard_baseline_kpis": lambda master: round_metrics(master).agg(
        *kpi_aggregates()
    ),
    "scatter_density": lambda master: count_by_grid_cell(round_metrics(master)),
}


def read_published_master(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the master table from a build's output directory, with roster order in ``row_no``.

    Raises:
        FileNotFoundError: the directory has no completed build, or a build is in progress.
    """
    summary_path = f"{output_dir}/run_summary"
    if (
        not is_complete(spark, summary_path)
        or spark.read.parquet(summary_path).isEmpty()
    ):
        raise FileNotFoundError(f"There is no finished build at {output_dir}")
    master = spark.read.parquet(f"{output_dir}/bundle/hospital_value")
    return master.withColumnRenamed(POSITION_COLUMN, "row_no")
