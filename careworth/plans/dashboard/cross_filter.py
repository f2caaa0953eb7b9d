"""Cross-filter the report by a selected table row, chart point or state bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careworth.catalog import query
from careworth.operators.joins import lookup_join, union_all
from careworth.operators.staging import stage_with_count
from careworth.plans.reports.figures import (
    COUNT_COLUMNS,
    KPI_INPUT_COLUMNS,
    kpi_aggregates,
)
from careworth.plans.scoring.master import load_master
from careworth.sources.tables import read_table

_SELECTION_KEYS = ["facility_id", "state"]
_TABLE_COLUMNS = (
    "facility_id",
    "facility_name",
    "state",
    "experience_star",
    "mspb",
    "quality",
    "value_score",
    "focus_flag",
)


def _get_selected_ids(selections: DataFrame) -> DataFrame:
    return selections.filter("facility_id <> ''").select("facility_id").distinct()


def _filter_by_ids(master: DataFrame, ids: DataFrame) -> DataFrame:
    return lookup_join(
        master, ids, ["facility_id"], "left_semi", spread_by="facility_id"
    )


def compute_selection_kpis(master: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute KPIs for each selection, treating an empty or null field as no filter.

    KPIs are computed once per key that can match a hospital and reused for duplicate selections.
    """
    rows_by_state = master.selectExpr(
        "facility_id",
        "explode(if(state <> '', array('', state), array(''))) AS state",
        *KPI_INPUT_COLUMNS,
    )
    rows_by_selection = union_all(
        [
            rows_by_state.selectExpr("'' AS facility_id", "* EXCEPT (facility_id)"),
            _filter_by_ids(rows_by_state, _get_selected_ids(selections)),
        ]
    )
    kpis = rows_by_selection.groupBy(*_SELECTION_KEYS).agg(*kpi_aggregates())
    matched = lookup_join(
        selections.fillna(""), kpis, _SELECTION_KEYS, "left", spread_by="selection_id"
    )
    return matched.drop(*_SELECTION_KEYS).fillna(0, COUNT_COLUMNS)


def get_selected_hospitals(master: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the selected hospitals, or all hospitals if no selection has a facility ID."""
    ids, id_count = stage_with_count(_get_selected_ids(selections))
    return _filter_by_ids(master, ids) if id_count else master


@query
def cross_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per report selection, with counts and means for the matching hospitals."""
    master = load_master(spark, data_dir, *_SELECTION_KEYS, *KPI_INPUT_COLUMNS)
    return compute_selection_kpis(
        master, read_table(spark, data_dir, "report_selections")
    )


@query
def cross_filter_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per selected hospital, or all hospitals if none is selected."""
    master = load_master(spark, data_dir, *_TABLE_COLUMNS)
    return get_selected_hospitals(
        master, read_table(spark, data_dir, "report_selections")
    )
