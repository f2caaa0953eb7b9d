"""Build the dashboard's records (a rounded projection of the master), facet values and KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from careworth.catalog import query
from careworth.functions.numeric import exact_mean, round_scaled
from careworth.operators.ordering import POSITION_COLUMN, with_group_position
from careworth.plans.publishing.headers import get_published_headers
from careworth.plans.publishing.outputs import (
    MASTER_CSV,
    read_published_csv,
    write_master_csv,
)
from careworth.plans.reports.figures import (
    BENCHMARK_MEANS,
    KPI_INPUT_COLUMNS,
    count_aggregates,
)
from careworth.plans.scoring.master import (
    IS_SCORED,
    ORDERED_MASTER_COLUMNS,
    load_master,
)
from careworth.plans.scoring.roster import load_hospitals
from careworth.rules import FACETS, PUBLISHED_DECIMALS
from careworth.session import new_scratch_path, run_concurrently
from careworth.sources.file_order import with_file_row_numbers
from careworth.sources.sinks import overwrite_json

_METRICS = tuple(BENCHMARK_MEANS.values())
RECORD_COLUMNS = ("facility_name", *FACETS, *_METRICS, "focus_flag")

# Number of decimal places displayed for each KPI mean.
_KPI_DECIMALS = {"avg_experience": 2, "avg_mspb": 3, "avg_value": 1}


def round_metrics(master: DataFrame) -> DataFrame:
    """Round any metric columns present to the dashboard's precision."""
    metric_cols = [name for name in _METRICS if name in master.columns]
    return master.withColumns(
        {name: round_scaled(name, PUBLISHED_DECIMALS) for name in metric_cols}
    )


def kpi_aggregates() -> list[Column]:
    """Return the KPI aggregates: three counts, and three rounded means over scored records."""
    means = [
        exact_mean(f"if({IS_SCORED}, {BENCHMARK_MEANS[name]}, NULL)", decimals).alias(
            name
        )
        for name, decimals in _KPI_DECIMALS.items()
    ]
    return [*count_aggregates(), *means]


def list_facet_values(records: DataFrame) -> DataFrame:
    """Return each facet's distinct values, unmodified and numbered in code point order."""
    values = (
        records.unpivot([], list(FACETS), "facet", "facet_value").dropna().distinct()
    )
    return with_group_position(values, ["facet"], ["facet_value"])


def build_dashboard(spark: SparkSession, master_csv: str, output_dir: str) -> None:
    """Write ``records``, ``facets`` and ``baseline_kpis`` using only a published master CSV.

    All three outputs are JSON Lines. Records are in roster order and use their published headers.

    Raises:
        LayoutError: If the master is missing a dashboard column. No output is written.
    """
    records = round_metrics(read_published_csv(spark, master_csv, RECORD_COLUMNS))
    headers = get_published_headers(RECORD_COLUMNS)
    run_concurrently(
        spark,
        lambda: overwrite_json(
            records.orderBy("row_no"), f"{output_dir}/records", headers
        ),
        lambda: overwrite_json(list_facet_values(records), f"{output_dir}/facets"),
        lambda: overwrite_json(
            records.agg(*kpi_aggregates()), f"{output_dir}/baseline_kpis"
        ),
    )


def read_dashboard_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records written by ``build_dashboard`` and number them in file order."""
    schema = ", ".join(
        f"`{header}` {'DOUBLE' if name in _METRICS else 'STRING'}"
        for name, header in get_published_headers(RECORD_COLUMNS).items()
    )
    records = spark.read.json(f"{output_dir}/records", schema, mode="FAILFAST").toDF(
        *RECORD_COLUMNS
    )
    return with_file_row_numbers(records).withColumnRenamed("row_no", POSITION_COLUMN)


def load_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Score the data in ``data_dir`` and return the requested record columns without publishing."""
    return round_metrics(load_master(spark, data_dir, *columns))


@query
def dashboard_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the master, build the dashboard data from that CSV, and return its records."""
    output_dir = output_dir or new_scratch_path(spark, "published")
    master_csv = f"{output_dir}/{MASTER_CSV}"
    dashboard_dir = f"{output_dir}/dashboard"
    write_master_csv(load_master(spark, data_dir, *ORDERED_MASTER_COLUMNS), master_csv)
    build_dashboard(spark, master_csv, dashboard_dir)
    return read_dashboard_records(spark, dashboard_dir)


@query
def dashboard_baseline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the dashboard's unfiltered counts and means."""
    return load_records(spark, data_dir, *KPI_INPUT_COLUMNS).agg(*kpi_aggregates())


@query
def dashboard_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered options for the three drop-down filters. Only the roster is read."""
    return list_facet_values(load_hospitals(spark, data_dir))
