"""Compute the size of the review list under alternative flag thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from careworth.catalog import query
from careworth.functions.literals import sql_double
from careworth.operators.joins import union_all
from careworth.operators.quantiles import exact_quantiles
from careworth.plans.scoring.master import load_master
from careworth.rules import FLOAT_TOLERANCE

# A scenario is (star rating limit, spending limit in percent, low-value percentile).
Scenario = tuple[int, int, int]
PUBLISHED_SCENARIO = (2, 110, 20)
SCENARIOS = tuple(product((1, 2, 3), (105, 110, 115), (10, 20, 30)))


def count_flags_by_scenario(
    master: DataFrame,
    scenarios: Sequence[Scenario] = SCENARIOS,
    baseline: Scenario = PUBLISHED_SCENARIO,
) -> DataFrame:
    """Return one row per scenario with flag counts and additions and removals against the baseline.

    Hospitals are pre-aggregated by which individual thresholds they meet. Scenarios are evaluated
    on that small aggregate, so hospital rows are not replicated for each scenario.
    """
    star_limits, spend_limits, percentiles = (
        sorted(set(limits)) for limits in zip(baseline, *scenarios)
    )
    quantiles = exact_quantiles(
        master, [("value_score", percentile / 100) for percentile in percentiles]
    )
    cutoffs = dict(zip(percentiles, map(sql_double, quantiles)))
    tolerance = sql_double(FLOAT_TOLERANCE)
    predicates = {
        **{f"star_{limit}": f"experience_star <= {limit}" for limit in star_limits},
        **{
            f"spend_{limit}": f"mspb - {limit} / 100 > {tolerance}"
            for limit in spend_limits
        },
        **{
            f"bottom_{limit}": f"value_score <= {cutoffs[limit]} + {tolerance}"
            for limit in percentiles
        },
    }
    grouped = master.groupBy(
        *(expr(f"({sql}) IS TRUE AS {name}") for name, sql in predicates.items())
    )
    # Add a zero-count row so every scenario appears even when there are no hospitals.
    counts = union_all([grouped.count(), master.sparkSession.sql("SELECT 0L AS count")])

    def build_conditions(star: int, spend: int, percentile: int) -> tuple[str, str]:
        return f"(star_{star} AND spend_{spend})", f"bottom_{percentile}"

    stack_args = ", ".join(
        f"{star}L, {spend}L, {pct}L, {cutoffs[pct]}, {', '.join(build_conditions(star, spend, pct))}"
        for star, spend, pct in scenarios
    )
    scenario_columns = ["star_limit", "spend_percent", "bottom_percent", "value_cutoff"]
    count_conditions = {
        "high_spend": "high",
        "low_value": "low AND NOT high",
        "flagged": "high OR low",
        "added": "(high OR low) AND NOT listed",
        "removed": "listed AND NOT (high OR low)",
    }
    return (
        counts.selectExpr(
            "count",
            f"{' OR '.join(build_conditions(*baseline))} AS listed",
            f"stack({len(scenarios)}, {stack_args}) AS ({', '.join(scenario_columns)}, high, low)",
        )
        .groupBy(*scenario_columns)
        .agg(
            *(
                expr(f"sum(if({sql}, count, 0)) AS {name}")
                for name, sql in count_conditions.items()
            )
        )
    )


@query
def threshold_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each of the 27 threshold combinations, with its review list size."""
    return count_flags_by_scenario(
        load_master(spark, data_dir, "experience_star", "mspb", "value_score")
    )
