"""Rebuild reports after revisions. Scaling bounds and the cutoff shift, so all hospitals are rescored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from careworth.catalog import query
from careworth.operators.ordering import POSITION_COLUMN
from careworth.operators.picking import latest_per_key
from careworth.operators.staging import stage
from careworth.plans.publishing.build import Build, publish_build
from careworth.plans.publishing.downloads import read_downloads
from careworth.plans.publishing.outputs import Report
from careworth.plans.revisions.applying import (
    IS_OPEN,
    get_latest_measure_values,
    apply_roster_revisions,
    with_revised_measures,
)
from careworth.plans.revisions.feeds import (
    VERSION_COLUMNS,
    valid_measure_revisions,
    valid_roster_revisions,
)
from careworth.plans.revisions.stores import MEASURE_FEED, ROSTER_FEED, RevisionStore
from careworth.plans.scoring.master import (
    IS_LISTED,
    derive_metrics,
    build_hospital_metrics,
    join_facility_tables,
    score_hospitals,
)
from careworth.plans.scoring.measures import (
    MEASURE_FIELDS,
    NUMERIC_MEASURE_FIELDS,
    pivot_facility_measures,
    with_experience_star,
    with_infection_average,
)
from careworth.plans.scoring.roster import deduplicate_roster, with_padded_id
from careworth.plans.scoring.summary import (
    ReportingPeriodObserver,
    get_reporting_periods,
)
from careworth.rules import DEFAULT_RULES, NOT_FLAGGED, ScoringRules
from careworth.session import new_scratch_path, run_concurrently
from careworth.sources.datasets import ROSTER
from careworth.sources.tables import Sources, read_sources, read_table


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the roster and measure revision feeds from a data directory."""
    return tuple(
        read_table(spark, data_dir, feed.table) for feed in (ROSTER_FEED, MEASURE_FEED)
    )


def merge_and_apply_revisions(
    facilities: DataFrame,
    roster_feed: DataFrame,
    measure_feed: DataFrame,
    output_dir: str,
    id_width: int | None = None,
) -> DataFrame:
    """Merge both feeds into their stores and return hospital metrics with all revisions applied.

    ``facilities`` is the unrevised output of ``build_hospital_metrics``, including unlisted
    facilities so that newly opened hospitals get their existing measure values. New hospitals
    sort after existing ones in roster order.
    """
    spark = roster_feed.sparkSession
    roster_store = RevisionStore(spark, f"{output_dir}/revisions/roster", ROSTER_FEED)
    measure_store = RevisionStore(
        spark, f"{output_dir}/revisions/measures", MEASURE_FEED
    )
    run_concurrently(
        spark,
        lambda: roster_store.merge(roster_feed),
        lambda: measure_store.merge(measure_feed),
    )

    roster_changes = roster_store.winners.read()
    if id_width:
        roster_changes = latest_per_key(
            with_padded_id(roster_changes, id_width), ["facility_id"], VERSION_COLUMNS
        )
    measure_changes = get_latest_measure_values(
        with_padded_id(measure_store.winners.read(), id_width)
    )
    # A full outer join loses its partitioning, so join the feeds first to shuffle facilities only once.
    revisions = roster_changes.join(measure_changes, "facility_id", "full")
    hospitals = (
        apply_roster_revisions(facilities, revisions, *MEASURE_FIELDS, "revised")
        .filter(IS_OPEN)
        .withColumn(
            "row_no", expr("struct(row_no IS NULL, coalesce(row_no, revision_id))")
        )
    )
    return derive_metrics(with_revised_measures(hospitals))


def refresh_reports(
    spark: SparkSession,
    input_dir: str,
    feeds_dir: str,
    output_dir: str,
    rules: ScoringRules = DEFAULT_RULES,
    id_width: int | None = None,
) -> Build:
    """Rescore the CSV downloads with revisions applied and overwrite the reports and dashboard data.

    Revisions are persisted under ``output_dir``, so ``feeds_dir`` only needs to contain new ones.
    The summary's reporting periods still come from the downloads.
    """
    sources = read_downloads(spark, input_dir)
    feeds = read_feeds(spark, feeds_dir)
    facilities = build_hospital_metrics(sources, id_width, unlisted=True)
    metrics = merge_and_apply_revisions(facilities, *feeds, output_dir, id_width)
    report = Report.of(score_hospitals(metrics, rules=rules))
    return publish_build(
        spark, report, get_reporting_periods(sources), output_dir, with_dashboard=True
    )


def compare_flags(
    sources: Sources, roster_feed: DataFrame, measure_feed: DataFrame
) -> DataFrame:
    """Return hospitals that enter, leave or switch flags on the review list after revisions.

    The sources are aggregated once and reused to score both sides of the comparison.
    """
    latest_revisions = latest_per_key(
        valid_roster_revisions(roster_feed), ["facility_id"], VERSION_COLUMNS
    )
    hospitals = apply_roster_revisions(
        deduplicate_roster(sources[ROSTER]), latest_revisions
    )
    measures = stage(
        join_facility_tables(
            hospitals.select("facility_id", "outcome"),
            pivot_facility_measures(sources, NUMERIC_MEASURE_FIELDS),
            get_latest_measure_values(
                valid_measure_revisions(measure_feed), names=NUMERIC_MEASURE_FIELDS
            ),
        )
    )

    def score_snapshot(prefix: str, df: DataFrame) -> DataFrame:
        metrics = with_infection_average(with_experience_star(df))
        return score_hospitals(
            metrics.selectExpr("*", "revised IS NOT NULL AS own_revisions"),
            ["facility_id", "own_revisions", "focus_flag", "value_score"],
        ).toDF("facility_id", "own_revisions", f"{prefix}_flag", f"{prefix}_value")

    old, new = run_concurrently(
        measures.sparkSession,
        lambda: score_snapshot("old", measures.filter("outcome <> 'inserted'")),
        lambda: score_snapshot("new", with_revised_measures(measures.filter(IS_OPEN))),
    )
    old_flag, new_flag = (
        f"coalesce({prefix}_flag, '{NOT_FLAGGED}')" for prefix in ("old", "new")
    )
    movement_sql = f"""CASE '{NOT_FLAGGED}' WHEN {old_flag} THEN 'entered' WHEN {new_flag} THEN 'left'
                   ELSE 'switched' END AS movement"""
    changed = old.join(new, ["facility_id", "own_revisions"], "full").filter(
        f"{old_flag} <> {new_flag}"
    )
    return changed.selectExpr(
        "facility_id",
        movement_sql,
        "old_flag",
        "new_flag",
        "old_value",
        "new_value",
        "own_revisions",
    )


@query
def refresh_and_republish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the unrevised build, apply both feeds, republish and return the master table.

    The sources are aggregated once to one row per facility and reused to score both builds.
    The refreshed tables are computed while the first build is still being written.
    """
    output_dir = output_dir or new_scratch_path(spark, "published")
    sources = read_sources(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    observer = ReportingPeriodObserver(sources)
    facilities = stage(
        build_hospital_metrics(observer.sources, unlisted=True).drop(*ROSTER.optional)
    )

    def publish_unrevised() -> dict[str, str]:
        periods, unrevised = run_concurrently(
            spark,
            lambda: get_reporting_periods(observer.deciding_rows()),
            lambda: Report.of(
                score_hospitals(facilities.filter(IS_LISTED), is_staged=True)
            ),
        )
        publish_build(spark, unrevised, periods, output_dir, with_dashboard=True)
        return periods

    def rescore() -> Report:
        return Report.of(
            score_hospitals(merge_and_apply_revisions(facilities, *feeds, output_dir))
        )

    periods, refreshed = run_concurrently(spark, publish_unrevised, rescore)
    publish_build(spark, refreshed, periods, output_dir, with_dashboard=True)
    return spark.read.parquet(f"{output_dir}/bundle/hospital_value").drop(
        POSITION_COLUMN
    )


@query
def refresh_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital whose flag changes due to its own or other hospitals' revisions."""
    return compare_flags(read_sources(spark, data_dir), *read_feeds(spark, data_dir))
