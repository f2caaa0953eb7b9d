"""Pivot the four long-format measure files to one row of measure values per facility.

Any number of fields requires just one filtered scan per file and one aggregation. Map-side partial
aggregation handles skew: a hospital chain that reports a third of a dataset under one facility ID
adds only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, nullifzero

from careworth.catalog import query
from careworth.functions.literals import sql_text, sql_string_list
from careworth.functions.numeric import count_non_null, row_mean
from careworth.functions.text import cleaned, number, trimmed
from careworth.operators.joins import union_all
from careworth.plans.scoring.roster import with_clean_id
from careworth.sources.datasets import (
    INFECTION,
    INFECTION_DETAILS,
    INFECTION_KINDS,
    INFECTION_RATIO_IDS,
    MEASURE_DATASETS,
    OVERALL_STAR_ID,
    READMISSION,
    READMISSION_RATE_ID,
    RECOMMEND_STAR_ID,
    SPENDING,
    SPENDING_RATIO_ID,
    SURVEY,
    Dataset,
)
from careworth.sources.tables import Sources, read_sources


@dataclass(frozen=True)
class MeasureField:
    """A measure's source column and how to aggregate it across a facility's rows.

    ``first_row`` takes the first row's value even if it is null; ``first_value`` skips nulls.
    """

    dataset: Dataset
    measure: str
    cell: str = "score"
    pick: Literal["mean", "first_row", "first_value"] = "mean"

    def aggregate(self, alias: str) -> Column:
        agg_exprs = {
            "mean": f"avg({self.cell})",
            "first_row": f"min_by({self.cell}, row_no)",
            "first_value": first_value(self.cell),
        }
        filter_clause = f"FILTER (WHERE measure_id = {sql_text(self.measure)})"
        return expr(f"{agg_exprs[self.pick]} {filter_clause} AS {alias}")


# Fields that scoring extracts from the measure files.
MEASURE_FIELDS = {
    "mspb": MeasureField(SPENDING, SPENDING_RATIO_ID),
    "overall_star": MeasureField(SURVEY, OVERALL_STAR_ID, pick="first_row"),
    "completed_surveys": MeasureField(
        SURVEY, OVERALL_STAR_ID, "completed_surveys", "first_row"
    ),
    "recommend_star": MeasureField(SURVEY, RECOMMEND_STAR_ID, pick="first_row"),
    "readmission_rate": MeasureField(READMISSION, READMISSION_RATE_ID),
    "readmission_vs_national": MeasureField(
        READMISSION, READMISSION_RATE_ID, "compared_to_national", "first_value"
    ),
    **{
        measure.lower(): MeasureField(INFECTION, measure)
        for measure in INFECTION_RATIO_IDS
    },
}
NUMERIC_MEASURE_FIELDS = tuple(
    name for name in MEASURE_FIELDS if name != "readmission_vs_national"
)
RATIO_COLUMNS = tuple(
    name for name, field in MEASURE_FIELDS.items() if field.dataset is INFECTION
)


def first_value(column: str) -> str:
    """Return aggregate SQL for a column's first non-null value in file order."""
    return f"min_by({column}, nvl2({column}, row_no, NULL))"


def align_measure_schema(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Tag raw rows with their ``dataset`` name and rename the value column to ``score``."""
    tagged_df = raw_df.selectExpr(f"'{dataset.name}' AS dataset", "*")
    return tagged_df.withColumnRenamed(dataset.value_column, "score")


def parse_measure_columns(df: DataFrame, id_width: int | None = None) -> DataFrame:
    """Normalize the facility ID of schema-aligned rows and parse any value columns present."""
    parsers = {
        "score": number,
        "completed_surveys": number,
        "compared_to_national": cleaned,
    }
    parsed_columns = {
        column: parsers[column](column) for column in df.columns if column in parsers
    }
    return with_clean_id(df, id_width).withColumns(parsed_columns)


def with_clean_period(df: DataFrame) -> DataFrame:
    """Clean the reporting period's start and end dates, keeping them as strings."""
    return df.withColumns(
        {column: cleaned(column) for column in ("start_date", "end_date")}
    )


def is_scoring_measure(dataset: Dataset) -> Column:
    """Return a predicate matching this dataset's raw ``measure_id`` values used in scoring."""
    if not dataset.trims_measure_id:
        return expr(f"measure_id IN ({sql_string_list(dataset.measures)})")
    (measure,) = dataset.measures
    # The substring predicate is pushed down to the scan, so most rows never need trimming.
    return expr(f"contains(measure_id, {sql_text(measure)})") & (
        trimmed("measure_id") == measure
    )


def scoring_rows(sources: Sources, id_width: int | None = None) -> DataFrame:
    """Return parsed rows for the scoring measures, including rows with a null ID or value."""

    def select_scoring_rows(dataset: Dataset) -> DataFrame:
        df = align_measure_schema(
            sources[dataset].filter(is_scoring_measure(dataset)), dataset
        )
        if dataset.trims_measure_id:
            return df.withColumn("measure_id", lit(dataset.measures[0]))
        return df

    df = union_all(
        select_scoring_rows(dataset)
        for dataset in MEASURE_DATASETS
        if dataset in sources
    )
    return parse_measure_columns(df, id_width)


def union_measure_datasets(sources: Sources) -> DataFrame:
    """Union and parse all four measure datasets, keeping the original ID in ``raw_measure_id``."""
    df = union_all(
        align_measure_schema(sources[dataset], dataset) for dataset in MEASURE_DATASETS
    )
    id_columns = {
        "raw_measure_id": expr("measure_id"),
        "measure_id": cleaned("measure_id"),
    }
    return parse_measure_columns(df).withColumns(id_columns)


def pivot_facility_measures(
    sources: Sources,
    names: Sequence[str],
    id_width: int | None = None,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Pivot the named ``MEASURE_FIELDS`` for each facility with a scoring row in their datasets.

    ``extras`` are additional aggregates computed over those rows in the same pass.
    """
    required_sources = {
        MEASURE_FIELDS[name].dataset: sources[MEASURE_FIELDS[name].dataset]
        for name in names
    }
    df = scoring_rows(required_sources, id_width).filter("facility_id IS NOT NULL")
    agg_exprs = [MEASURE_FIELDS[name].aggregate(name) for name in names]
    return df.groupBy("facility_id").agg(*agg_exprs, *extras)


def pivot_infection_details(raw_df: DataFrame, *details: str) -> DataFrame:
    """Pivot the given ``INFECTION_DETAILS`` to one row per facility with ``<detail>_<kind>`` columns."""
    fields = {
        f"{detail}_{kind}": MeasureField(
            INFECTION, INFECTION_DETAILS[detail].format(kind=kind)
        )
        for detail in details
        for kind in INFECTION_KINDS
    }
    filtered_df = raw_df.filter(
        f"measure_id IN ({sql_string_list(field.measure for field in fields.values())})"
    )
    df = parse_measure_columns(filtered_df).filter("facility_id IS NOT NULL")
    return df.groupBy("facility_id").agg(
        *(field.aggregate(name) for name, field in fields.items())
    )


def unpivot_infections_sql(*details: str) -> str:
    """Return SQL that unpivots a ``pivot_infection_details`` row to one row per ``infection_kind``."""
    structs = (
        f"struct({kind}L AS infection_kind, {', '.join(f'{d}_{kind} AS {d}' for d in details)})"
        for kind in INFECTION_KINDS
    )
    return f"inline(array({', '.join(structs)}))"


def with_experience_star(measures: DataFrame) -> DataFrame:
    """Add ``experience_star``: the overall star rating, falling back to the recommend rating."""
    return measures.selectExpr(
        "*", "coalesce(overall_star, recommend_star) AS experience_star"
    )


def with_infection_average(measures: DataFrame) -> DataFrame:
    """Add the unweighted mean and count of the infection ratios; both are null if there are none."""
    count = nullifzero(count_non_null(RATIO_COLUMNS))
    return measures.withColumns(
        {"hai_sir_avg": row_mean(RATIO_COLUMNS), "hai_sir_count": count}
    )


def _load_measure_values(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    names = [name for name, field in MEASURE_FIELDS.items() if field.dataset is dataset]
    return pivot_facility_measures(read_sources(spark, data_dir, [dataset]), names)


@query
def spending_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility with its mean spending ratio, the value score's denominator."""
    return _load_measure_values(spark, data_dir, SPENDING)


@query
def experience_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility with its patient star ratings and completed survey count."""
    return with_experience_star(_load_measure_values(spark, data_dir, SURVEY)).select(
        "facility_id", "experience_star", "completed_surveys", "recommend_star"
    )


@query
def readmission_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility with its mean readmission rate and published national comparison."""
    return _load_measure_values(spark, data_dir, READMISSION)


@query
def infection_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility that reports an infection ratio, with all six ratios as columns."""
    return _load_measure_values(spark, data_dir, INFECTION).dropna(
        how="all", subset=RATIO_COLUMNS
    )


@query
def infections_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility with the mean and count of its infection ratios."""
    return with_infection_average(infection_matrix(spark, data_dir)).drop(
        *RATIO_COLUMNS
    )
