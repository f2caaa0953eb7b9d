"""Approximate checks on a new download. Each scans once and shuffles only fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from careworth.catalog import query
from careworth.functions.literals import sql_double
from careworth.plans.scoring.measures import union_measure_datasets
from careworth.sources.datasets import MEASURE_DATASETS
from careworth.sources.tables import read_sources

_PERCENTILES = {"p05": 0.05, "p20": 0.2, "p50": 0.5, "p80": 0.8, "p95": 0.95}


def sketch_quantiles(measure_rows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate five percentiles per measure, with relative rank error at most ``1 / accuracy``."""
    percentiles = percentile_approx("score", list(_PERCENTILES.values()), accuracy)
    return (
        measure_rows.groupBy("dataset", "measure_id")
        .agg(count("score").alias("numeric_rows"), percentiles.alias("bands"))
        .filter("measure_id IS NOT NULL AND numeric_rows > 0")
        .selectExpr(
            "* EXCEPT (bands)",
            *(f"bands[{i}] AS {name}" for i, name in enumerate(_PERCENTILES)),
        )
    )


def sketch_facility_counts(measure_rows: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct facilities with a numeric value per measure, per dataset and overall.

    The rollup merges the per-measure HyperLogLog sketches, so each row is hashed once. At the
    default precision the standard error is 0.8%.
    """
    return (
        measure_rows.dropna(subset=["facility_id", "measure_id", "score"])
        .groupBy("dataset", "measure_id")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("facility_id", precision).alias("ids"),
        )
        .rollup("dataset", "measure_id")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_facilities"),
        )
    )


def sketch_heavy_hitter_facilities(
    measure_rows: DataFrame, threshold: float = 0.01
) -> DataFrame:
    """Return all IDs whose fraction of dataset rows exceeds ``threshold``, and none below half that.

    A frequent-items sketch with k entries has a count error of at most 3.5 / k of the rows. It is
    sized to keep the error below ``0.25 * threshold``, and IDs are reported when their estimated
    frequency is at least ``0.75 * threshold``.
    """
    top_k = math.ceil(2 / threshold)
    max_items_tracked = math.ceil(20 / threshold)
    top_k_sql = f"approx_top_k(facility_id, {top_k}, {max_items_tracked})"
    return (
        measure_rows.filter("facility_id IS NOT NULL")
        .groupBy("dataset")
        .agg(count("*").alias("dataset_rows"), expr(f"{top_k_sql} AS heaviest"))
        .selectExpr(
            "dataset", "inline(heaviest) AS (facility_id, approx_rows)", "dataset_rows"
        )
        .filter(f"approx_rows >= {sql_double(0.75 * threshold)} * dataset_rows")
    )


def _load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_measure_datasets(read_sources(spark, data_dir, MEASURE_DATASETS))


@query
def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per measure with five approximate percentiles for benchmarking values."""
    return sketch_quantiles(_load_rows(spark, data_dir))


@query
def approx_facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of reporting facilities per measure, per dataset and overall."""
    return sketch_facility_counts(_load_rows(spark, data_dir))


@query
def approx_heavy_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs with about 1% or more of a dataset's rows, which is implausible for one hospital."""
    return sketch_heavy_hitter_facilities(_load_rows(spark, data_dir))
