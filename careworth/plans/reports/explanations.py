"""Explanations of hospital flags, and state value scores adjusted for hospital type mix."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from careworth.catalog import query
from careworth.functions.literals import sql_double
from careworth.operators.joins import lookup_join
from careworth.plans.reports.figures import count_aggregates, mean_aggregates
from careworth.plans.scoring.master import IS_FLAGGED, IS_SCORED, load_master
from careworth.rules import (
    COMPONENTS,
    DEFAULT_RULES,
    HIGH_SPEND,
    FLOAT_TOLERANCE,
    ScoringRules,
)


def explain_flags(master: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Compute each flagged hospital's weakest component and the targets that clear its flag.

    ``weakest_component`` is the one farthest below its national mean, by ``component_gap`` points.
    With the cutoff held constant, there are two ways to clear both rules. One is to spend
    ``target_mspb`` or less, which is null if no ratio is sufficient. The other is to reach both
    ``target_star`` and ``target_quality``, each of which is null if already met. Targets are
    rounded to the nearest sufficient whole star or thousandth.
    """
    (national_means,) = master.selectExpr(
        *(f"avg({name})" for name in COMPONENTS)
    ).collect()
    gaps = ", ".join(
        f"nvl2({name}, struct({name} - {sql_double(mean)} AS gap, '{name}' AS component), NULL)"
        for name, mean in zip(COMPONENTS, national_means)
    )
    is_high_spend = f"focus_flag = '{HIGH_SPEND}'"
    tolerance = sql_double(FLOAT_TOLERANCE)
    spend_rule_mspb = f"if({is_high_spend}, {sql_double(rules.spend_limit)}, NULL)"
    value_rule_mspb = (
        f"(ceil((try_divide(quality, value_cutoff) - {tolerance}) * 1000) - 1) / 1000"
    )
    target_star = sql_double(math.floor(rules.star_limit) + 1)
    target_quality = f"(floor((value_cutoff * mspb + {tolerance}) * 1000) + 1D) / 1000"
    return (
        master.filter(IS_FLAGGED)
        .selectExpr(
            "*",
            f"least({gaps}) AS weakest",
            f"least({spend_rule_mspb}, {value_rule_mspb}) AS ratio",
        )
        .selectExpr(
            "facility_id",
            "focus_flag",
            "weakest.component AS weakest_component",
            "weakest.gap AS component_gap",
            "mspb",
            "if(ratio > 0 AND quality > 0, ratio, NULL) AS target_mspb",
            "experience_star",
            f"if({is_high_spend}, {target_star}, NULL) AS target_star",
            "quality",
            f"if(value_score <= value_cutoff, {target_quality}, NULL) AS target_quality",
        )
    )


def adjust_states_for_mix(master: DataFrame) -> DataFrame:
    """Compare each state's mean value with the national mean for the same hospital type mix."""
    scored = master.filter(IS_SCORED)
    type_means = scored.groupBy("hospital_type").agg(
        avg("value_score").alias("type_value")
    )
    return (
        lookup_join(scored, type_means, ["hospital_type"], spread_by="facility_id")
        .filter("state IS NOT NULL")
        .groupBy("state")
        .agg(
            *count_aggregates("scored"),
            *mean_aggregates("avg_value"),
            avg("type_value").alias("expected_value"),
        )
        .selectExpr("*", "try_divide(avg_value, expected_value) AS value_index")
    )


@query
def flag_exit_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flagged hospital with its weakest component and flag exit targets."""
    score_cols = (
        "mspb",
        "experience_star",
        *COMPONENTS,
        "quality",
        "value_score",
        "value_cutoff",
    )
    return explain_flags(
        load_master(spark, data_dir, "facility_id", "focus_flag", *score_cols)
    )


@query
def mix_adjusted_state_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state with its value score adjusted for hospital type mix."""
    columns = ("facility_id", "state", "hospital_type", "value_score")
    return adjust_states_for_mix(load_master(spark, data_dir, *columns))
