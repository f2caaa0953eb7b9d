"""Cross-field consistency checks on each facility's published values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from careworth.catalog import query
from careworth.functions.literals import sql_double
from careworth.functions.text import number
from careworth.plans.scoring.measures import (
    pivot_infection_details,
    unpivot_infections_sql,
)
from careworth.plans.scoring.roster import load_hospitals, with_clean_id
from careworth.rules import FLOAT_TOLERANCE, PUBLISHED_DECIMALS
from careworth.sources.datasets import INFECTION, INFECTION_DETAILS, SURVEY
from careworth.sources.tables import read_table

# The publisher's measure IDs for the percentages of positive, neutral and negative responses.
_ANSWER_COLUMNS = {"TOP": "top_share", "MID": "mid_share", "LOW": "low_share"}
_ANSWER_SHARE_PATTERN = r"\AH_(.+)_(TOP|MID|LOW)_PCT\z"


def find_implausible_ratios(infections: DataFrame) -> DataFrame:
    """Return invalid infection ratios, with the first failed check in ``problem``.

    A ratio must equal observed / expected infections and lie within its limits. Published ratios
    and expected counts are rounded, so discrepancies explained by rounding are tolerated.
    """
    tolerance = sql_double(0.5 * 10**-PUBLISHED_DECIMALS + FLOAT_TOLERANCE)
    problem_sql = f"""CASE WHEN ratio < 0 THEN 'negative'
                       WHEN observed < greatest(ratio - {tolerance}, 0) * (expected - {tolerance})
                         OR observed > (ratio + {tolerance}) * (expected + {tolerance})
                       THEN 'contradicts_counts'
                       WHEN ratio < lower_limit - {tolerance} OR ratio > upper_limit + {tolerance}
                       THEN 'outside_limits' END AS problem"""
    return (
        pivot_infection_details(infections, *INFECTION_DETAILS)
        .selectExpr("facility_id", unpivot_infections_sql(*INFECTION_DETAILS))
        .selectExpr("*", problem_sql)
        .dropna(subset=["ratio", "problem"])
    )


def find_unbalanced_answers(survey: DataFrame) -> DataFrame:
    """Return topics whose three answer shares are all present but do not sum to 100 percent.

    As with star ratings, the first row per facility and measure is used. Shares are whole
    percentages, so the total is allowed a rounding error of one point.
    """
    is_share = col("measure_id").rlike(_ANSWER_SHARE_PATTERN)
    shares = with_clean_id(
        survey.filter("endswith(measure_id, '_PCT')").filter(is_share)
    ).select(
        "row_no",
        "facility_id",
        regexp_extract("measure_id", _ANSWER_SHARE_PATTERN, 1).alias("topic"),
        regexp_extract("measure_id", _ANSWER_SHARE_PATTERN, 2).alias("answer"),
        number("answer_percent").alias("share"),
    )
    first_share_aggregates = [
        expr(f"min_by(share, row_no) FILTER (WHERE answer = '{answer}') AS {name}")
        for answer, name in _ANSWER_COLUMNS.items()
    ]
    return (
        shares.filter("facility_id IS NOT NULL")
        .groupBy("facility_id", "topic")
        .agg(*first_share_aggregates)
        .selectExpr("*", "top_share + mid_share + low_share AS total")
        .filter("abs(total - 100) > 1")
    )


@query
def unbalanced_answer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility and patient survey topic with inconsistent answer shares."""
    return find_unbalanced_answers(read_table(spark, data_dir, SURVEY.table))


@query
def implausible_infection_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scored infection ratio that is inconsistent with its counts or limits.

    Facilities missing from the roster are excluded because they do not contribute to any score.
    """
    invalid_ratios = find_implausible_ratios(
        read_table(spark, data_dir, INFECTION.table)
    )
    return invalid_ratios.join(
        load_hospitals(spark, data_dir), "facility_id", "left_semi"
    )
