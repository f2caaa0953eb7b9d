"""Binning and sampling for the quality vs. spending chart when there are too many points to plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from careworth.catalog import query
from careworth.operators.picking import top_n_per_group
from careworth.plans.dashboard.records import load_records
from careworth.plans.reports.figures import count_aggregates, mean_aggregates
from careworth.plans.scoring.master import IS_SCORED, load_master

_SAMPLE_COLUMNS = ("facility_id", "focus_flag", "facility_name", "mspb", "quality")


def count_by_grid_cell(
    records: DataFrame, width: float = 0.02, height: float = 2.0
) -> DataFrame:
    """Aggregate scored records by grid cell, binning in whole thousandths to keep edges exact."""
    bin_cols = [
        expr(f"floor(rint({metric} * 1000) / {round(bin_size * 1000)}) AS {metric}_bin")
        for metric, bin_size in (("mspb", width), ("quality", height))
    ]
    aggregates = [
        *count_aggregates("hospitals", "flagged"),
        *mean_aggregates("avg_value"),
    ]
    return records.filter(IS_SCORED).groupBy(*bin_cols).agg(*aggregates)


def sample_per_flag(
    master: DataFrame, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` scored hospitals per flag, with inverse-probability weights.

    Rows are selected by a hash of the ID, so the sample is uniform and independent of
    partitioning and row order.
    """
    scored = master.filter(IS_SCORED)
    hash_order = [expr(f"xxhash64({seed:d}, facility_id)"), "facility_id"]
    weights = scored.groupBy("focus_flag").agg(
        expr(f"greatest(count(*) / {sample_size:d}, 1) AS sample_weight")
    )
    sampled = top_n_per_group(scored, ["focus_flag"], hash_order, sample_size)
    return sampled.join(weights, "focus_flag").select(*_SAMPLE_COLUMNS, "sample_weight")


@query
def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-empty cell of the spending and quality grid, for a heat map."""
    columns = ("mspb", "quality", "value_score", "focus_flag")
    return count_by_grid_cell(load_records(spark, data_dir, *columns))


@query
def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted stratified sample of up to 500 rows per flag, so rare flags stay visible."""
    return sample_per_flag(
        load_master(spark, data_dir, *_SAMPLE_COLUMNS, "value_score")
    )
