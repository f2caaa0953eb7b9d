"""Case-weighted state metrics from measure rows that are not used in scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from careworth.catalog import query
from careworth.plans.scoring.measures import (
    align_measure_schema,
    pivot_infection_details,
    parse_measure_columns,
    unpivot_infections_sql,
)
from careworth.plans.scoring.roster import load_hospitals
from careworth.sources.datasets import INFECTION, SURVEY
from careworth.sources.tables import read_table

_INFECTION_COUNT_COLUMNS = ("observed", "expected")


def _with_state(df: DataFrame, hospitals: DataFrame) -> DataFrame:
    state_lookup = hospitals.filter("state IS NOT NULL").select("facility_id", "state")
    return df.join(state_lookup.hint("merge"), "facility_id")


def benchmark_topics(hospitals: DataFrame, survey: DataFrame) -> DataFrame:
    """Compute unweighted and respondent-weighted mean star ratings by state and topic."""
    star_ratings = survey.filter(
        "startswith(measure_id, 'H_') AND endswith(measure_id, '_STAR_RATING')"
    )
    deduplicated = (
        parse_measure_columns(align_measure_schema(star_ratings, SURVEY))
        .groupBy("facility_id", "measure_id")
        .agg(
            min_by("score", "row_no").alias("star"),
            min_by("completed_surveys", "row_no").alias("patients"),
        )
        .filter("star IS NOT NULL")
        .withColumn("patients", expr("if(patients > 0, patients, NULL)"))
    )
    return (
        _with_state(deduplicated, hospitals)
        .groupBy("state", "measure_id")
        .agg(
            expr("count(*) AS hospitals"),
            expr("avg(star) AS avg_star"),
            expr("coalesce(sum(patients), 0) AS surveys"),
            expr("sum(star * patients) / sum(patients) AS weighted_star"),
        )
    )


def compute_pooled_infection_ratios(
    hospitals: DataFrame, infections: DataFrame
) -> DataFrame:
    """Divide total observed by total expected infections for each state and infection type."""
    return (
        _with_state(
            pivot_infection_details(infections, *_INFECTION_COUNT_COLUMNS), hospitals
        )
        .selectExpr("state", unpivot_infections_sql(*_INFECTION_COUNT_COLUMNS))
        .filter("observed >= 0 AND expected > 0")
        .groupBy("state", "infection_kind")
        .agg(
            count("*").alias("hospitals"),
            F.sum("observed").alias("observed"),
            F.sum("expected").alias("expected"),
        )
        .selectExpr("*", "observed / expected AS pooled_sir")
    )


@query
def survey_topic_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state and topic with unweighted and respondent-weighted mean stars."""
    survey = read_table(spark, data_dir, SURVEY.table)
    return benchmark_topics(load_hospitals(spark, data_dir), survey)


@query
def pooled_infection_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state and infection type with its pooled observed-to-expected ratio."""
    infections = read_table(spark, data_dir, INFECTION.table)
    return compute_pooled_infection_ratios(load_hospitals(spark, data_dir), infections)
