"""Compute dashboard data for saved views, each defined by facet filters and a name search."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    expr,
    inline,
    lower,
    struct,
)

from careworth.catalog import query
from careworth.functions.numeric import exact_mean
from careworth.functions.text import trimmed
from careworth.operators.joins import lookup_join
from careworth.operators.ordering import POSITION_COLUMN, with_position
from careworth.operators.picking import top_n_per_group
from careworth.operators.staging import local_table, stage_with_metrics
from careworth.plans.dashboard.records import kpi_aggregates, load_records
from careworth.plans.reports.figures import (
    COUNT_COLUMNS,
    KPI_INPUT_COLUMNS,
    count_aggregates,
)
from careworth.plans.scoring.master import IS_SCORED
from careworth.rules import FACETS
from careworth.sources.tables import SCHEMAS, read_table

PREVIEW_ROWS = 400
TOP_STATES = 15

_FACET_CHOICES = {facet: f"{facet}_choice" for facet in FACETS}
_MATCHED_COLUMNS = ("row_no", "facility_name", *FACETS)
_PREVIEW_METRICS = ("experience_star", "mspb", "quality", "value_score", "focus_flag")


def create_single_view(
    spark: SparkSession,
    state: str | None = None,
    ownership: str | None = None,
    hospital_type: str | None = None,
    search_text: str | None = None,
) -> DataFrame:
    """Create a single-row views DataFrame for ad hoc filtering."""
    view = (1, state, ownership, hospital_type, search_text)
    return local_table(spark, [view], SCHEMAS["dashboard_views"])


def _normalize_view_filters(views: DataFrame) -> DataFrame:
    """Normalize view filters for matching, using '' for unset filters."""
    return views.fillna("").select(
        "view_id",
        *(col(facet).alias(filter_col) for facet, filter_col in _FACET_CHOICES.items()),
        lower(trimmed("search_text")).alias("search"),
    )


def _join_records_to_views(records: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per record and matching view, including the ``view_id``.

    Each record is exploded into one join key per facet combination in use (at most eight), so it
    joins only to views whose facet filters it satisfies.
    """
    facet_mask = struct(
        *(col(filter_col) != "" for filter_col in _FACET_CHOICES.values())
    )
    filters, metrics = stage_with_metrics(filters, shapes=collect_set(facet_mask))

    def build_join_key(mask: Sequence[bool]) -> Column:
        exprs = (
            f"nullif({facet}, '')" if active else "''"
            for facet, active in zip(FACETS, mask)
        )
        return struct(
            *(expr(e).alias(c) for e, c in zip(exprs, _FACET_CHOICES.values()))
        )

    join_keys = array(
        *map(build_join_key, sorted(metrics["shapes"]) or [[False] * len(FACETS)])
    )
    normalized = records.withColumn("name", expr("lower(coalesce(facility_name, ''))"))
    exploded = normalized.select("*", inline(join_keys))
    matched = lookup_join(
        exploded, filters, list(_FACET_CHOICES.values()), spread_by="row_no"
    )
    return matched.filter("contains(name, search)").selectExpr(
        "view_id", *records.columns
    )


def _summarize_views(
    records: DataFrame,
    views: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Summarize each view's records, computing the summary once for views with identical filters."""
    filters = _normalize_view_filters(views)
    filter_cols = [*_FACET_CHOICES.values(), "search"]
    unique_filters = filters.groupBy(*filter_cols).agg(
        F.min("view_id").alias("view_id")
    )
    summaries = (
        summarize(_join_records_to_views(records, unique_filters))
        .join(unique_filters, "view_id")
        .drop("view_id")
    )
    return lookup_join(filters, summaries, filter_cols, how, spread_by="view_id").drop(
        *filter_cols
    )


def view_kpis(records: DataFrame, views: DataFrame) -> DataFrame:
    """Compute KPIs for each view. Views with no matching records get zero counts."""

    def aggregate_kpis(view_records: DataFrame) -> DataFrame:
        return view_records.groupBy("view_id").agg(*kpi_aggregates())

    return _summarize_views(records, views, aggregate_kpis, "left").fillna(
        0, COUNT_COLUMNS
    )


def view_previews(
    records: DataFrame, views: DataFrame, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each view's first ``count`` records in roster order, including unscored records."""

    def get_preview_rows(view_records: DataFrame) -> DataFrame:
        preview = top_n_per_group(view_records, ["view_id"], ["row_no"], count)
        return preview.selectExpr(
            "view_id", POSITION_COLUMN, "facility_name", *FACETS, *_PREVIEW_METRICS
        )

    return _summarize_views(records, views, get_preview_rows)


def view_top_states(
    records: DataFrame, views: DataFrame, count: int = TOP_STATES
) -> DataFrame:
    """Return each view's top states by mean value score, breaking ties by first appearance."""

    def get_top_states(view_records: DataFrame) -> DataFrame:
        states = view_records.groupBy("view_id", "state").agg(
            *count_aggregates("scored"),
            exact_mean("value_score").alias("avg_value"),
            F.min("row_no").alias("first_row"),
        )
        top_states = top_n_per_group(
            states, ["view_id"], [desc("avg_value"), "first_row"], count
        )
        return top_states.select(
            "view_id", POSITION_COLUMN, "state", "scored", "avg_value"
        )

    return _summarize_views(
        records.filter(f"{IS_SCORED} AND state IS NOT NULL"), views, get_top_states
    )


def get_view_points(records: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's scored records as scatter points, identified by global record position."""
    scored = with_position(records, ["row_no"]).filter(IS_SCORED)
    return _join_records_to_views(scored, _normalize_view_filters(views)).selectExpr(
        "view_id",
        f"{POSITION_COLUMN} AS record_position",
        "mspb",
        "quality",
        "facility_name",
    )


def _load_records_and_views(
    spark: SparkSession, data_dir: str, *metrics: str
) -> tuple[DataFrame, DataFrame]:
    records = load_records(spark, data_dir, *_MATCHED_COLUMNS, *metrics)
    return records, read_table(spark, data_dir, "dashboard_views")


@query
def dashboard_slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per saved view, with counts and means for the matching hospitals."""
    return view_kpis(*_load_records_and_views(spark, data_dir, *KPI_INPUT_COLUMNS))


@query
def dashboard_slice_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of each saved view's hospital table, limited to the first 400 rows."""
    return view_previews(*_load_records_and_views(spark, data_dir, *_PREVIEW_METRICS))


@query
def dashboard_slice_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per saved view and matching scored hospital, to plot quality vs. spending."""
    return get_view_points(
        *_load_records_and_views(spark, data_dir, "mspb", "quality", "value_score")
    )


@query
def dashboard_slice_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 15 states per saved view, ranked by mean value score for the bar chart."""
    return view_top_states(*_load_records_and_views(spark, data_dir, "value_score"))
