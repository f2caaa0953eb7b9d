"""The review list, with flag breakdown, rating agreement and score coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from careworth.catalog import query
from careworth.operators.ordering import POSITION_COLUMN, with_position
from careworth.plans.reports.figures import count_aggregates, mean_aggregates
from careworth.plans.scoring.master import IS_FLAGGED, IS_SCORED, load_master
from careworth.rules import HIGH_SPEND, ORDERING_DECIMALS

FOCUS_COLUMNS = (
    "facility_id",
    "facility_name",
    "state",
    "region",
    "ownership",
    "hospital_type",
    "experience_star",
    "readmission_rate",
    "hai_sir_avg",
    "mspb",
    "quality",
    "value_score",
    "focus_flag",
)


def list_for_review(master: DataFrame) -> DataFrame:
    """Rank flagged hospitals: high spend first, then by ascending value, then by roster order."""
    order_by = [
        col("focus_flag") != HIGH_SPEND,
        F.round("value_score", ORDERING_DECIMALS).asc_nulls_last(),
        "row_no",
    ]
    flagged = master.filter(IS_FLAGGED).selectExpr("row_no", *FOCUS_COLUMNS)
    return with_position(flagged, order_by).selectExpr(POSITION_COLUMN, *FOCUS_COLUMNS)


def count_by_flag(master: DataFrame) -> DataFrame:
    """Compute each flag's hospital count and share of the review list."""
    flag_counts = (
        master.filter(IS_FLAGGED)
        .groupBy("focus_flag")
        .agg(*count_aggregates("hospitals"))
    )
    return (
        flag_counts.selectExpr(
            "collect_list(struct(*)) AS both_flags", "sum(hospitals) AS listed"
        )
        .selectExpr("inline(both_flags)", "listed")
        .selectExpr("focus_flag", "hospitals", "hospitals / listed AS list_share")
    )


def compare_with_rating(master: DataFrame) -> DataFrame:
    """Compute the distribution of the three flags within each publisher rating."""
    rating_flag_stats = master.groupBy("overall_rating", "focus_flag").agg(
        *count_aggregates("hospitals", "scored"),
        *mean_aggregates("avg_quality", "avg_value"),
    )
    return rating_flag_stats.selectExpr(
        "overall_rating",
        "focus_flag",
        "hospitals",
        "scored",
        "hospitals / sum(hospitals) OVER (PARTITION BY overall_rating) AS rating_share",
        "avg_quality",
        "avg_value",
    )


def explain_coverage(master: DataFrame) -> DataFrame:
    """Count scored hospitals per state and type, and unscored ones by first applicable reason."""
    conditions = {
        "no_spending": "mspb IS NULL",
        "bad_spending": "mspb <= 0",
        "no_quality": "mspb > 0 AND quality IS NULL",
        "scored": IS_SCORED,
        "fully_scored": f"{IS_SCORED} AND quality_components = 3",
        "thinly_scored": f"{IS_SCORED} AND quality_components = 1",
    }
    count_exprs = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return (
        master.groupBy("state", "hospital_type")
        .agg(*count_aggregates("hospitals"), *count_exprs)
        .selectExpr("*", "scored / hospitals AS scored_share")
    )


@query
def focus_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flagged hospital, numbered by review priority."""
    return list_for_review(load_master(spark, data_dir, "row_no", *FOCUS_COLUMNS))


@query
def flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flag in use, with its hospital count and share of the review list."""
    return count_by_flag(load_master(spark, data_dir, "focus_flag"))


@query
def rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per publisher rating and flag, to show how well the two agree."""
    columns = ("overall_rating", "focus_flag", "quality", "value_score")
    return compare_with_rating(load_master(spark, data_dir, *columns))


@query
def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state and type, counting scored hospitals and unscored ones by reason."""
    columns = (
        "state",
        "hospital_type",
        "mspb",
        "quality",
        "quality_components",
        "value_score",
    )
    return explain_coverage(load_master(spark, data_dir, *columns))
