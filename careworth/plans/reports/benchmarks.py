"""Mean metrics by state, region, county and dashboard filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careworth.catalog import query
from careworth.functions.numeric import round_scaled
from careworth.operators.ordering import with_position
from careworth.plans.reports.figures import (
    BENCHMARK_MEANS,
    KPI_INPUT_COLUMNS,
    count_aggregates,
    kpi_aggregates,
    mean_aggregates,
)
from careworth.plans.scoring.master import load_master
from careworth.rules import FACETS, ORDERING_DECIMALS, PUBLISHED_DECIMALS

_METRICS = tuple(BENCHMARK_MEANS.values())


def rank_groups(master: DataFrame, group_col: str) -> DataFrame:
    """Rank non-null groups by descending mean value score, with counts and unrounded means."""
    group_stats = (
        master.filter(f"{group_col} IS NOT NULL")
        .groupBy(group_col)
        .agg(*count_aggregates("hospitals"), *mean_aggregates())
    )
    return with_position(
        group_stats,
        [F.round("avg_value", ORDERING_DECIMALS).desc_nulls_last(), group_col],
    )


def rank_states(master: DataFrame) -> DataFrame:
    """Rank states by mean value score, then round the means for publication.

    A sum of three or more doubles depends on their order. That floating-point error is rounded
    off first, so a mean on a rounding boundary is published deterministically.
    """

    def round_for_publication(mean_col: str) -> Column:
        stable_mean = (
            f"if(hospitals > 2, round({mean_col}, {ORDERING_DECIMALS}), {mean_col})"
        )
        return round_scaled(stable_mean, PUBLISHED_DECIMALS)

    rounded_means = {
        mean_col: round_for_publication(mean_col) for mean_col in BENCHMARK_MEANS
    }
    return rank_groups(master, "state").withColumns(rounded_means)


def roll_up_geography(master: DataFrame) -> DataFrame:
    """Compute national, region, state and county benchmarks in a single rollup.

    A hospital contributes to each level down to its most specific non-null one.
    """
    level = """CASE WHEN county IS NOT NULL THEN 'county'
                    WHEN state IS NOT NULL THEN 'state'
                    WHEN region IS NOT NULL THEN 'region'
                    ELSE 'nation' END"""
    return (
        master.rollup("region", "state", "county")
        .agg(*count_aggregates("hospitals", "flagged"), *mean_aggregates())
        .filter(_non_null_group_filter("state", "county"))
        .selectExpr(f"{level} AS geo_level", "*")
    )


def cube_facets(master: DataFrame) -> DataFrame:
    """Compute KPIs for every filter combination that matches a hospital; null means 'all'."""
    return (
        master.cube(*FACETS)
        .agg(*kpi_aggregates())
        .filter(_non_null_group_filter(*FACETS))
    )


def _non_null_group_filter(*columns: str) -> str:
    """Build a SQL predicate that keeps subtotals but drops groups with a missing key value."""
    return " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in columns
    )


@query
def state_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state as spelled, ranked by mean value, with means to three decimals."""
    return rank_states(load_master(spark, data_dir, "state", *_METRICS))


@query
def region_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per census region, ranked by mean value with hospitals weighted equally."""
    return rank_groups(load_master(spark, data_dir, "region", *_METRICS), "region")


@query
def geography_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for the nation and for each region, state and county, for drill-down."""
    columns = ("region", "state", "county", "focus_flag", *_METRICS)
    return roll_up_geography(load_master(spark, data_dir, *columns))


@query
def facet_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of precomputed KPIs per combination of the three report filters."""
    return cube_facets(load_master(spark, data_dir, *FACETS, *KPI_INPUT_COLUMNS))
