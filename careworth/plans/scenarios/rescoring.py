"""Rescore hospitals with padded IDs, peer groups, alternative weights or an approximate cutoff."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from careworth.catalog import query
from careworth.functions.literals import sql_double, sql_text
from careworth.functions.numeric import safe_divide, row_mean
from careworth.operators.quantiles import exact_quantiles
from careworth.plans.scoring.master import (
    SCORE_INPUTS,
    focus_flag,
    build_hospital_metrics,
    load_master,
    score_hospitals,
    score_within_groups,
)
from careworth.rules import COMPONENTS, DEFAULT_RULES, FLOAT_TOLERANCE
from careworth.session import run_concurrently
from careworth.sources.datasets import ROSTER
from careworth.sources.tables import Sources, read_sources

ID_WIDTH = 10

# Weights for experience, readmission and infections. The first scenario is the baseline.
WEIGHT_SCENARIOS = {
    "equal": (1, 1, 1),
    "experience_double": (2, 1, 1),
    "readmission_double": (1, 2, 1),
    "infection_double": (1, 1, 2),
    "no_experience": (0, 1, 1),
    "no_readmission": (1, 0, 1),
    "no_infection": (1, 1, 0),
}


def compare_with_padded_ids(sources: Sources, id_width: int = ID_WIDTH) -> DataFrame:
    """Compare each roster row's scores with and without zero-padded facility IDs."""
    columns = ("facility_id", "state", "mspb", "quality", "value_score", "focus_flag")
    padded, unpadded = run_concurrently(
        sources[ROSTER].sparkSession,
        lambda: score_hospitals(
            build_hospital_metrics(sources, id_width), ["row_no", *columns]
        ),
        lambda: score_hospitals(
            build_hospital_metrics(sources), ["row_no", "value_score", "focus_flag"]
        ),
    )
    previous = unpadded.toDF("row_no", "previous_value", "previous_flag")
    return padded.join(previous.hint("merge"), "row_no", "left").selectExpr(
        "* EXCEPT (row_no)",
        "previous_value IS NULL AND value_score IS NOT NULL AS newly_scored",
    )


def compare_within_type(master: DataFrame) -> DataFrame:
    """Compute scores and flags using each hospital type's own scaling bounds and cutoff."""
    hospitals = master.selectExpr(
        "facility_id", "hospital_type", *SCORE_INPUTS, "focus_flag AS national_flag"
    )
    return score_within_groups(hospitals, "hospital_type").select(
        "facility_id",
        "hospital_type",
        "read_n",
        "hai_n",
        "quality",
        "value_score",
        col("value_cutoff").alias("type_cutoff"),
        focus_flag(cutoff=f"value_cutoff + {sql_double(FLOAT_TOLERANCE)}").alias(
            "focus_flag"
        ),
        "national_flag",
    )


def score_weight_scenarios(
    master: DataFrame, scenarios: Mapping[str, Sequence[float]] = WEIGHT_SCENARIOS
) -> DataFrame:
    """Compute each hospital's quality, value score and flag for each weight scenario.

    Scenarios stay in wide format until the final unpivot, so all cutoffs share the same passes.
    """
    indices = range(len(scenarios))
    wide = master.withColumns(
        {
            f"quality_{i}": row_mean(COMPONENTS, weights)
            for i, weights in enumerate(scenarios.values())
        }
    ).withColumns({f"value_{i}": safe_divide(f"quality_{i}", "mspb") for i in indices})
    cutoffs = exact_quantiles(
        wide, [(f"value_{i}", DEFAULT_RULES.bottom_share) for i in indices]
    )
    cutoff_exprs = [
        f"{sql_double(cutoff)} + {sql_double(FLOAT_TOLERANCE)}" for cutoff in cutoffs
    ]
    flags = {
        f"flag_{i}": focus_flag(value=f"value_{i}", cutoff=cutoff_exprs[i])
        for i in indices
    }
    stack_args = ", ".join(
        f"{sql_text(name)}, facility_id, quality_{i}, value_{i}, flag_{i}, flag_{i} <> flag_0"
        for i, name in enumerate(scenarios)
    )
    return wide.withColumns(flags).selectExpr(
        f"""stack({len(scenarios)}, {stack_args})
            AS (scenario, facility_id, quality, value_score, focus_flag, flag_changed)"""
    )


def flag_with_approx_cutoff(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Flag hospitals using a single-pass cutoff with relative rank error at most ``1 / accuracy``."""
    cutoff_expr = percentile_approx("value_score", DEFAULT_RULES.bottom_share, accuracy)
    ((cutoff,),) = master.agg(cutoff_expr).collect()
    return master.selectExpr("*", f"{sql_double(cutoff)} AS value_cutoff").select(
        "facility_id", "value_score", "value_cutoff", focus_flag().alias("focus_flag")
    )


@query
def rescore_with_padded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital, scored with and without zero-padded IDs."""
    return compare_with_padded_ids(read_sources(spark, data_dir))


@query
def rescore_within_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital, scaled and flagged within its type, with its national flag."""
    columns = ("facility_id", "hospital_type", *SCORE_INPUTS, "focus_flag")
    return compare_within_type(load_master(spark, data_dir, *columns))


@query
def weight_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital for each of seven weight scenarios, marking flag changes."""
    columns = ("facility_id", "experience_star", "mspb", *COMPONENTS)
    return score_weight_scenarios(load_master(spark, data_dir, *columns))


@query
def approx_focus_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital, flagged by an approximate cutoff that takes one pass at any scale."""
    columns = ("facility_id", "experience_star", "mspb", "value_score")
    return flag_with_approx_cutoff(load_master(spark, data_dir, *columns))
