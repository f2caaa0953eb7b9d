"""Profile the measure datasets: summary statistics, duplicate rows and reporting periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from careworth.catalog import query
from careworth.functions.text import parse_date
from careworth.operators.counting import with_distinct_count
from careworth.plans.scoring.measures import union_measure_datasets, scoring_rows
from careworth.sources.datasets import MEASURE_DATASETS, SURVEY
from careworth.sources.tables import read_sources


def find_conflicts(rows: DataFrame) -> DataFrame:
    """Find duplicate scoring rows per facility and measure, with their range and the value used."""
    used_value_sql = f"if(dataset = '{SURVEY.name}', min_by(score, row_no), avg(score))"
    return (
        rows.filter("facility_id IS NOT NULL")
        .groupBy("dataset", "facility_id", "measure_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(score) AS numeric_rows"),
            expr("count(DISTINCT score) AS distinct_values"),
            expr("min(score) AS min_value"),
            expr("max(score) AS max_value"),
            expr(f"{used_value_sql} AS used_value"),
        )
        .filter("row_count > 1")
    )


def list_periods(rows: DataFrame) -> DataFrame:
    """Count scoring rows and facilities per reporting period, regardless of date format."""
    periods = rows.select(
        "dataset",
        parse_date("start_date").alias("period_start"),
        parse_date("end_date").alias("period_end"),
        "facility_id",
    )
    return (
        periods.groupBy("dataset", "period_start", "period_end")
        .agg(
            count("*").alias("row_count"),
            count_distinct("facility_id").alias("facilities"),
        )
        .selectExpr(
            "*", "row_count / sum(row_count) OVER (PARTITION BY dataset) AS row_share"
        )
    )


def profile_measures(measure_rows: DataFrame) -> DataFrame:
    """Compute row counts, distinct facility counts and value statistics for each measure."""
    group_cols = ["dataset", "measure_id"]
    stats = (
        measure_rows.groupBy(*group_cols)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(score) AS numeric_rows"),
            expr("min(score) AS min_value"),
            expr("max(score) AS max_value"),
            expr("avg(score) AS mean_value"),
        )
        .filter("measure_id IS NOT NULL")
    )
    profile = with_distinct_count(
        stats, measure_rows, group_cols, "facility_id", "facilities"
    )
    return profile.select(
        *group_cols,
        "row_count",
        "facilities",
        "numeric_rows",
        "min_value",
        "max_value",
        "mean_value",
    )


@query
def measure_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per duplicated facility and measure, with the value used for scoring."""
    return find_conflicts(scoring_rows(read_sources(spark, data_dir, MEASURE_DATASETS)))


@query
def reporting_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's reporting periods from its scoring rows.

    The build summary reports only one period.
    """
    return list_periods(scoring_rows(read_sources(spark, data_dir, MEASURE_DATASETS)))


@query
def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per measure, scored or not, with its facility coverage and value range."""
    return profile_measures(
        union_measure_datasets(read_sources(spark, data_dir, MEASURE_DATASETS))
    )
