"""Metric distributions, correlations and outliers."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from careworth.catalog import query
from careworth.functions.literals import sql_double
from careworth.functions.numeric import correlation
from careworth.operators.clipping import iterative_sigma_clip
from careworth.operators.joins import lookup_join
from careworth.operators.quantiles import quantiles_by_group
from careworth.plans.reports.figures import count_aggregates
from careworth.plans.scoring.master import IS_SCORED, load_master
from careworth.rules import FLOAT_TOLERANCE

_VALUE_QUANTILES = {"p10": 0.1, "p20": 0.2, "p50": 0.5, "p80": 0.8, "p90": 0.9}
_UNBOUNDED_METRICS = ("mspb", "readmission_rate", "hai_sir_avg")
_CORRELATED_METRICS = (
    "mspb",
    "experience_star",
    "readmission_rate",
    "hai_sir_avg",
    "quality",
    "overall_rating",
)


def compute_value_distribution_by_state(master: DataFrame) -> DataFrame:
    """Compute each state's exact value quantiles and share at or below the national cutoff."""
    scored = master.filter(f"{IS_SCORED} AND state IS NOT NULL")
    shares = scored.groupBy("state").agg(
        *count_aggregates("scored"),
        expr("avg(int(value_score <= value_cutoff)) AS national_bottom_share"),
    )
    quantiles = quantiles_by_group(scored, ["state"], "value_score", _VALUE_QUANTILES)
    return shares.join(quantiles, "state").selectExpr(
        "state", "scored", *_VALUE_QUANTILES, "national_bottom_share"
    )


def correlate_metrics(master: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each metric pair over hospitals that have both."""
    pair_exprs = [
        f"'{a}', '{b}', nvl2({b}, {a}, NULL), nvl2({a}, {b}, NULL)"
        for a, b in combinations(_CORRELATED_METRICS, 2)
    ]
    observations = master.selectExpr(
        "region",
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (metric_a, metric_b, a, b)",
    )
    return (
        observations.withColumn("scope", expr("explode(array('All', region))"))
        .groupBy("scope", "metric_a", "metric_b")
        .agg(count("a").alias("hospitals"), correlation("a", "b").alias("correlation"))
    )


def find_outliers(master: DataFrame, reach: float = 1.5) -> DataFrame:
    """Find metric values more than ``reach`` IQRs outside their hospital type's quartiles."""
    group_cols = ["metric", "hospital_type"]
    metric_values = master.unpivot(
        ["facility_id", "hospital_type"],
        list(_UNBOUNDED_METRICS),
        "metric",
        "metric_value",
    ).dropna()
    quartiles = quantiles_by_group(
        metric_values, group_cols, "metric_value", {"q1": 0.25, "q3": 0.75}
    )
    margin = f"{sql_double(reach)} * (q3 - q1)"
    tolerance = sql_double(FLOAT_TOLERANCE)
    fences = quartiles.selectExpr(
        *group_cols, f"q1 - {margin} AS lower_fence", f"q3 + {margin} AS upper_fence"
    )
    side = f"""CASE WHEN lower_fence - metric_value > {tolerance} THEN 'low'
                    WHEN metric_value - upper_fence > {tolerance} THEN 'high' END AS side"""
    return (
        lookup_join(metric_values, fences, group_cols, spread_by="facility_id")
        .selectExpr(
            "facility_id",
            *group_cols,
            "metric_value",
            "lower_fence",
            "upper_fence",
            side,
        )
        .filter("side IS NOT NULL")
    )


@query
def value_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's five exact value percentiles and its share at or below the cutoff."""
    return compute_value_distribution_by_state(
        load_master(spark, data_dir, "state", "value_score", "value_cutoff")
    )


@query
def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one correlation row per metric pair, overall and by region."""
    return correlate_metrics(
        load_master(spark, data_dir, "region", *_CORRELATED_METRICS)
    )


@query
def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per metric value outside the Tukey fences of its hospital type.

    These should be reviewed because a single outlier widens the scaling range for all hospitals.
    """
    columns = ("facility_id", "hospital_type", *_UNBOUNDED_METRICS)
    return find_outliers(load_master(spark, data_dir, *columns))


@query
def trimmed_scale_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per metric with its range after three-sigma clipping."""
    return iterative_sigma_clip(
        load_master(spark, data_dir, *_UNBOUNDED_METRICS), _UNBOUNDED_METRICS
    )
