"""Hospital peer comparisons.

The data can be heavily skewed towards one state or hospital type, so these plans avoid pairwise
self-joins and windows over an entire group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from careworth.catalog import query
from careworth.operators.dominance import compute_dominance_tiers
from careworth.operators.joins import lookup_join
from careworth.operators.ordering import (
    POSITION_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from careworth.operators.picking import top_n_per_group
from careworth.plans.scoring.master import IS_FLAGGED, IS_SCORED, load_master
from careworth.rules import COMPARISON_DECIMALS

_SCORED_IN_STATE = f"{IS_SCORED} AND state IS NOT NULL"
_MARKET_KEY = ("state", "county", "hospital_type")
_TOP_LIST_COLUMNS = (
    "facility_id",
    "facility_name",
    "quality",
    "mspb",
    "value_score",
    "focus_flag",
)


def _round_for_comparison(column: str) -> Column:
    """Round a column to the precision used to compare hospitals."""
    return F.round(column, COMPARISON_DECIMALS)


def _with_comparison_values(master: DataFrame) -> DataFrame:
    return master.withColumns(
        {
            "mspb_level": _round_for_comparison("mspb"),
            "quality_level": _round_for_comparison("quality"),
        }
    )


def rank_among_peers(master: DataFrame) -> DataFrame:
    """Rank each scored hospital by value score nationally, within its state and within its type.

    The three rankings share a single sort over the counts per peer group and score.
    """
    hospital_cols = ["facility_id", "state", "hospital_type", "value_score"]
    group_cols = ["scope", "peers"]
    memberships = (
        master.filter(IS_SCORED)
        .withColumn("level", _round_for_comparison("value_score"))
        .selectExpr(
            *hospital_cols,
            "level",
            "stack(3, 'nation', '', 'state', state, 'type', hospital_type) AS (scope, peers)",
        )
        .filter("peers IS NOT NULL")
    )
    running_totals = with_running_aggregates(
        memberships.groupBy(*group_cols, "level").agg(
            F.count("*").alias("tied"), F.sum("value_score").alias("value")
        ),
        group_cols,
        ["level"],
        lower=RunningAggregate("sum", "tied"),
        higher=RunningAggregate("sum", "tied", "after"),
        lower_value=RunningAggregate("sum", "value"),
        higher_value=RunningAggregate("sum", "value", "after"),
    )
    ranks = running_totals.selectExpr(
        *group_cols,
        "level",
        "higher + 1 AS rank",
        "100 * (lower + tied) / (lower + tied + higher) AS percentile",
        "(lower_value + value + higher_value) / (lower + tied + higher) AS peer_mean",
    )
    return (
        lookup_join(memberships, ranks, [*group_cols, "level"], spread_by="facility_id")
        .groupBy(*hospital_cols)
        .agg(
            expr("max(rank) FILTER (WHERE scope = 'nation') AS national_rank"),
            expr("max(rank) FILTER (WHERE scope = 'state') AS state_rank"),
            expr("max(rank) FILTER (WHERE scope = 'type') AS type_rank"),
            expr(
                "max(percentile) FILTER (WHERE scope = 'nation') AS national_percentile"
            ),
            expr("max(peer_mean) FILTER (WHERE scope = 'state') AS state_mean"),
        )
        .selectExpr(
            "* EXCEPT (state_mean)",
            "try_divide(value_score, state_mean) AS state_index",
        )
    )


def best_and_worst(master: DataFrame, count: int = 10) -> DataFrame:
    """Return each state's top and bottom ``count`` hospitals by value; roster order breaks ties."""
    candidates = (
        master.filter(_SCORED_IN_STATE)
        .withColumn("level", _round_for_comparison("value_score"))
        .selectExpr("*", "stack(2, 'best', -level, 'worst', level) AS (side, sort_key)")
    )
    ranked = top_n_per_group(
        candidates, ["state", "side"], ["sort_key", "row_no"], count
    )
    return ranked.selectExpr("state", "side", POSITION_COLUMN, *_TOP_LIST_COLUMNS)


def find_alternatives(master: DataFrame) -> DataFrame:
    """Find each flagged hospital's best cheaper, higher-quality peer of the same county and type.

    A running count and running maximum over each market's spending levels, in ascending order,
    summarise all cheaper peers without a pairwise join.
    """
    hospitals = _with_comparison_values(master)
    candidate = """struct(quality_level, -mspb_level AS thrift, -row_no AS seniority,
                          facility_id, mspb, quality)"""
    spending_levels = (
        hospitals.filter(IS_SCORED)
        .dropna(subset=_MARKET_KEY)
        .groupBy(*_MARKET_KEY, "mspb_level")
        .agg(F.count("*").alias("peers"), expr(f"max({candidate}) AS candidate"))
    )
    cheaper_peer_stats = with_running_aggregates(
        spending_levels,
        _MARKET_KEY,
        ["mspb_level"],
        cheaper_peers=RunningAggregate("sum", "peers"),
        best=RunningAggregate("max", "candidate"),
    ).drop("peers", "candidate")
    matched = lookup_join(
        hospitals.filter(IS_FLAGGED),
        cheaper_peer_stats.filter("cheaper_peers > 0"),
        [*_MARKET_KEY, "mspb_level"],
        "left",
        spread_by="facility_id",
    )
    return matched.withColumn(
        "best", expr("if(best.quality_level > quality_level, best, NULL)")
    ).selectExpr(
        "facility_id",
        "mspb",
        "quality",
        "coalesce(cheaper_peers, 0) AS cheaper_peers",
        "best.facility_id AS alternative_id",
        "best.mspb AS alternative_mspb",
        "best.quality AS alternative_quality",
    )


def tier_by_state(master: DataFrame) -> DataFrame:
    """Assign Pareto tiers on spending and quality within each state; tier 1 is non-dominated."""
    hospitals = _with_comparison_values(master.filter(_SCORED_IN_STATE))
    tiers = compute_dominance_tiers(
        hospitals, "state", cost="mspb_level", merit="quality_level"
    )
    join_keys = ["state", "mspb_level", "quality_level"]
    return lookup_join(hospitals, tiers, join_keys, spread_by="facility_id").selectExpr(
        "facility_id", "state", "mspb", "quality", "tier"
    )


@query
def hospital_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scored hospital with its national, state and hospital type ranks."""
    columns = ("facility_id", "state", "hospital_type", "value_score")
    return rank_among_peers(load_master(spark, data_dir, *columns))


@query
def top_hospitals_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten top and ten bottom hospitals per state by value score."""
    return best_and_worst(
        load_master(spark, data_dir, "row_no", "state", *_TOP_LIST_COLUMNS)
    )


@query
def better_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged hospital with a cheaper, higher-quality peer of its county and type.

    The alternative is null where no such hospital exists.
    """
    columns = (
        "row_no",
        "facility_id",
        *_MARKET_KEY,
        "mspb",
        "quality",
        "value_score",
        "focus_flag",
    )
    return find_alternatives(load_master(spark, data_dir, *columns))


@query
def value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scored hospital with its Pareto tier within its state.

    Unlike the value score, a tier does not let low spending offset low quality.
    """
    columns = ("facility_id", "state", "mspb", "quality", "value_score")
    return tier_by_state(load_master(spark, data_dir, *columns))
