"""Shared aggregate expressions that keep metric definitions consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from careworth.plans.scoring.master import IS_FLAGGED, IS_SCORED

_COUNT_EXPRS = {
    "hospitals": "count(*)",
    "scored": "count(value_score)",
    "flagged": f"count_if({IS_FLAGGED})",
}
COUNT_COLUMNS = tuple(_COUNT_EXPRS)

# Maps each published mean to its source column in the master table.
BENCHMARK_MEANS = {
    "avg_experience": "experience_star",
    "avg_readmission": "readmission_rate",
    "avg_hai_sir": "hai_sir_avg",
    "avg_mspb": "mspb",
    "avg_quality": "quality",
    "avg_value": "value_score",
}
KPI_MEANS = ("avg_experience", "avg_mspb", "avg_value")
KPI_INPUT_COLUMNS = ("experience_star", "mspb", "value_score", "focus_flag")


def count_aggregates(*names: str) -> list[Column]:
    """Return the named hospital count expressions; defaults to total, scored and flagged."""
    return [expr(f"{_COUNT_EXPRS[name]} AS {name}") for name in names or _COUNT_EXPRS]


def mean_aggregates(*names: str) -> list[Column]:
    """Return the named benchmark mean expressions (all by default), each ignoring nulls."""
    return [
        expr(f"avg({BENCHMARK_MEANS[name]}) AS {name}")
        for name in names or BENCHMARK_MEANS
    ]


def kpi_aggregates() -> list[Column]:
    """Return the KPI expressions: hospital counts, and three means over scored hospitals only."""
    scored_means = [
        expr(f"avg({BENCHMARK_MEANS[name]}) FILTER (WHERE {IS_SCORED}) AS {name}")
        for name in KPI_MEANS
    ]
    return [*count_aggregates(), *scored_means]
