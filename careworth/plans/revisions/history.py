"""Roster version history and point-in-time state metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from careworth.catalog import query
from careworth.functions.literals import sql_string_list
from careworth.operators.joins import union_all
from careworth.operators.ordering import RunningAggregate, with_running_aggregates
from careworth.operators.picking import latest_per_key
from careworth.operators.staging import stage
from careworth.plans.reports.figures import count_aggregates, mean_aggregates
from careworth.plans.revisions.applying import (
    get_latest_measure_values,
    with_revised_measures,
)
from careworth.plans.revisions.feeds import (
    VERSION_COLUMNS,
    valid_measure_revisions,
    valid_roster_revisions,
)
from careworth.plans.revisions.refresh import read_feeds
from careworth.plans.scoring.master import (
    IS_FLAGGED,
    SCORE_INPUTS,
    join_measure_values,
    derive_metrics,
    focus_flag,
    score_within_groups,
)
from careworth.plans.scoring.roster import deduplicate_roster
from careworth.session import new_scratch_path
from careworth.sources.datasets import ROSTER
from careworth.sources.sinks import overwrite_table
from careworth.sources.tables import Sources, read_sources, read_table

TRACKED_COLUMNS = ("facility_name", "state", "hospital_type", "ownership")
QUARTERLY_REBUILDS = (
    date(2023, 4, 1),
    date(2023, 7, 1),
    date(2023, 10, 1),
    date(2024, 1, 1),
)


def _build_roster_events(raw_roster: DataFrame, roster_feed: DataFrame) -> DataFrame:
    """Union valid revisions with the roster rows, as upserts whose null timestamps sort first."""
    initial_upserts = deduplicate_roster(raw_roster).selectExpr(
        "*", "'upsert' AS change_type"
    )
    return union_all([initial_upserts, valid_roster_revisions(roster_feed)])


def build_roster_history(raw_roster: DataFrame, roster_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a hospital's tracked columns.

    Previous and next events are found with running maxima and minima, so a skewed provider number
    with many revisions is distributed across tasks.
    """
    key_cols = ["facility_id"]
    order_by = ["published_at"]
    events = latest_per_key(
        _build_roster_events(raw_roster, roster_feed),
        key_cols + order_by,
        ["revision_id"],
    )
    profile = f"if(change_type = 'upsert', struct({', '.join(TRACKED_COLUMNS)}), NULL) AS profile"
    changes = with_running_aggregates(
        events.selectExpr(*key_cols, *order_by, profile),
        key_cols,
        order_by,
        previous=RunningAggregate("max", "struct(published_at, profile)"),
    ).filter("profile IS DISTINCT FROM previous.profile")
    versions = with_running_aggregates(
        changes.drop("previous"),
        key_cols,
        order_by,
        earlier_versions=RunningAggregate("sum", "int(profile IS NOT NULL)"),
        valid_to=RunningAggregate("min", "published_at", "after"),
    )
    return versions.filter("profile IS NOT NULL").selectExpr(
        "facility_id",
        "earlier_versions + 1 AS version_no",
        "profile.*",
        "published_at AS valid_from",
        "valid_to",
    )


def rebuild_at_dates(
    sources: Sources,
    roster_feed: DataFrame,
    measure_feed: DataFrame,
    dates: Sequence[date] = QUARTERLY_REBUILDS,
) -> DataFrame:
    """Score hospitals at each ``as_of`` date, using only revisions published before it.

    ``rebuild`` is the zero-based date index. Sources are read and aggregated once for all dates.
    """
    dates_expr = (
        f"cast(array({sql_string_list(map(str, sorted(dates)))}) AS ARRAY<DATE>)"
    )

    def explode_by_rebuild(revisions: DataFrame) -> DataFrame:
        exploded = revisions.selectExpr(
            "*", f"posexplode({dates_expr}) AS (rebuild, as_of)"
        )
        return exploded.filter("published_at IS NULL OR date(published_at) < as_of")

    key_cols = ["facility_id", "rebuild"]
    rosters = latest_per_key(
        explode_by_rebuild(_build_roster_events(sources[ROSTER], roster_feed)),
        key_cols,
        VERSION_COLUMNS,
    )
    revised_values = get_latest_measure_values(
        explode_by_rebuild(valid_measure_revisions(measure_feed)), key_cols
    )
    base_values = join_measure_values(rosters.filter("change_type = 'upsert'"), sources)
    metrics = derive_metrics(
        with_revised_measures(
            base_values.join(revised_values.hint("merge"), key_cols, "left")
        )
    )
    staged = stage(metrics.select(*key_cols, "as_of", "state", *SCORE_INPUTS))
    return score_within_groups(staged, "rebuild").withColumn("focus_flag", focus_flag())


def trend_by_state(rebuilds: DataFrame) -> DataFrame:
    """Aggregate metrics by state and rebuild, adding the preceding rebuild's mean value score."""
    previous = """max(avg_value) OVER (PARTITION BY state ORDER BY rebuild
                                       RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return (
        rebuilds.filter("state IS NOT NULL")
        .groupBy("rebuild", "as_of", "state")
        .agg(
            *count_aggregates(),
            *mean_aggregates("avg_mspb", "avg_quality", "avg_value"),
        )
        .selectExpr("* EXCEPT (rebuild)", f"{previous} AS previous_avg_value")
    )


def count_flagged_rebuilds(rebuilds: DataFrame) -> DataFrame:
    """Compute the flag count, first and last flag dates and value range per flagged hospital."""
    return (
        rebuilds.groupBy("facility_id")
        .agg(
            expr("count(*) AS times_listed"),
            expr(f"count_if({IS_FLAGGED}) AS times_flagged"),
            expr(f"min(as_of) FILTER (WHERE {IS_FLAGGED}) AS first_flagged"),
            expr(f"max(as_of) FILTER (WHERE {IS_FLAGGED}) AS last_flagged"),
            expr("min(value_score) AS lowest_value"),
            expr("max(value_score) AS highest_value"),
        )
        .filter("times_flagged > 0")
    )


def _load_rebuilds(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebuild_at_dates(read_sources(spark, data_dir), *read_feeds(spark, data_dir))


@query
def roster_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row per hospital version, for point-in-time lookups."""
    output_dir = output_dir or new_scratch_path(spark, "history")
    roster = read_table(spark, data_dir, ROSTER.table)
    feed = read_table(spark, data_dir, "roster_revisions")
    return overwrite_table(
        build_roster_history(roster, feed), f"{output_dir}/roster_history"
    )


@query
def state_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state and quarter with metrics as of the end of that quarter."""
    return trend_by_state(_load_rebuilds(spark, data_dir))


@query
def flag_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital flagged in any quarterly rebuild, to find persistent flags."""
    return count_flagged_rebuilds(_load_rebuilds(spark, data_dir))
