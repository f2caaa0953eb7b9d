"""Summarize a build's reporting periods, hospital counts, scaling bounds and cutoff."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, struct, when

from careworth.catalog import query
from careworth.functions.text import cleaned
from careworth.operators.staging import local_table
from careworth.plans.scoring.master import (
    IS_FLAGGED,
    SCALING_BOUNDS,
    build_hospital_metrics,
    load_master,
    score_hospitals,
)
from careworth.plans.scoring.measures import (
    first_value,
    is_scoring_measure,
    scoring_rows,
    with_clean_period,
)
from careworth.session import run_concurrently
from careworth.sources.datasets import INFECTION, READMISSION, SPENDING, SURVEY, Dataset
from careworth.sources.tables import Sources, read_sources

_PERIOD_SEPARATOR = " to "
_PERIOD_COLUMNS = {
    SPENDING: "mspb_period",
    SURVEY: "hcahps_period",
    READMISSION: "readm_period",
    INFECTION: "hai_period",
}
_PERIOD_INPUT_COLUMNS = (
    "row_no",
    "facility_id",
    "measure_id",
    "start_date",
    "end_date",
)


def get_reporting_periods(sources: Sources) -> dict[str, str]:
    """Return each dataset's ``<start> to <end>`` using the first non-null dates in its scoring rows."""
    raw_periods = (
        scoring_rows(sources)
        .groupBy("dataset", "start_date", "end_date")
        .agg(F.min("row_no").alias("row_no"))
    )
    start, end = (
        f"coalesce({first_value(column)}, '')" for column in ("start_date", "end_date")
    )
    period_expr = expr(f"{start} || '{_PERIOD_SEPARATOR}' || {end}")
    periods = dict(
        with_clean_period(raw_periods).groupBy("dataset").agg(period_expr).collect()
    )
    return {
        name: periods.get(d.name, _PERIOD_SEPARATOR)
        for d, name in _PERIOD_COLUMNS.items()
    }


class ReportingPeriodObserver:
    """Captures the rows needed by ``get_reporting_periods`` during an existing scan.

    Attributes:
        sources: the input sources, with measure datasets filtered to scoring measures and observed.
            The scan must read these to populate the observations.
    """

    def __init__(self, sources: Sources) -> None:
        self._unwatched = sources
        self.sources = dict(sources)
        self._seen = {dataset: Observation() for dataset in _PERIOD_COLUMNS}
        row = struct(*_PERIOD_INPUT_COLUMNS)
        row_no = col("row_no")
        first_row_exprs = [
            min_by(row, when(cleaned(column).isNotNull(), row_no)).alias(column)
            for column in ("start_date", "end_date")
        ]
        for dataset, observation in self._seen.items():
            scoring_df = sources[dataset].filter(is_scoring_measure(dataset))
            self.sources[dataset] = scoring_df.observe(observation, *first_row_exprs)

    def deciding_rows(self) -> Sources:
        """Return each dataset's first row with a start date and first row with an end date.

        Blocks until the observed scan completes.
        """
        return {dataset: self._deciding_rows(dataset) for dataset in self._seen}

    def _deciding_rows(self, dataset: Dataset) -> DataFrame:
        df = self._unwatched[dataset].select(*_PERIOD_INPUT_COLUMNS)
        observation = self._seen[dataset]
        # Spark prunes a plan branch that contributes no rows, along with its observed metrics.
        # ``Observation.get`` fails in that case, so check the underlying JVM row first.
        if not observation._jo.getRow().size():
            return df
        return local_table(
            df.sparkSession, filter(None, observation.get.values()), df.schema.toDDL()
        )


def summarize_run(periods: Mapping[str, str], master: DataFrame) -> DataFrame:
    """Return one row with the reporting periods and counts of listed, scored and flagged hospitals."""
    counts = master.selectExpr(
        "count(*) AS hospital_count",
        "count(value_score) AS value_count",
        f"count_if({IS_FLAGGED}) AS focus_count",
    )
    return counts.select(
        *(lit(period).alias(name) for name, period in periods.items()), "*"
    )


@query
def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of build metadata: four reporting periods and three hospital counts."""
    sources = read_sources(spark, data_dir)
    periods, master = run_concurrently(
        spark,
        lambda: get_reporting_periods(sources),
        lambda: score_hospitals(
            build_hospital_metrics(sources), ["value_score", "focus_flag"]
        ),
    )
    return summarize_run(periods, master)


@query
def score_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the scaling bounds and cutoff needed to reproduce any score manually."""
    master = load_master(
        spark, data_dir, *SCALING_BOUNDS, "value_score", "value_cutoff"
    )
    return master.selectExpr(
        *(f"max({name}) AS {name}" for name in SCALING_BOUNDS),
        "count(value_score) AS scored",
        "max(value_cutoff) AS value_cutoff",
        "count_if(value_score <= value_cutoff) AS at_or_below_cutoff",
    )
