"""Streaming jobs that monitor spending between full rebuilds."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from careworth.catalog import query
from careworth.functions.literals import sql_string_list
from careworth.operators.joins import lookup_join
from careworth.operators.staging import stage
from careworth.plans.revisions.applying import (
    get_latest_measure_values,
    with_revised_measures,
)
from careworth.plans.revisions.feeds import valid_measure_revisions
from careworth.plans.scoring.master import is_high_spend, join_facility_tables
from careworth.plans.scoring.measures import (
    MEASURE_FIELDS,
    pivot_facility_measures,
    with_experience_star,
)
from careworth.plans.scoring.roster import deduplicate_roster, load_hospitals
from careworth.rules import DEFAULT_RULES, ScoringRules
from careworth.sources.bucketed_table import BucketedTable
from careworth.sources.datasets import ROSTER, SPENDING, SPENDING_RATIO_ID, SURVEY
from careworth.sources.keyed_table import KeyedTable
from careworth.sources.tables import Sources, read_sources, stream_table
from careworth.streaming.job import StreamingJob, deduplicate_stream

_WEEKLY_KEY = ["week_start", "state"]
_WEEKLY_SCHEMA = """week_start DATE, state STRING, revisions BIGINT, total_mspb DOUBLE, max_mspb DOUBLE,
             above_limit BIGINT, batch BIGINT"""
_WATCHLIST_SCHEMA = """facility_id STRING, standing STRING, mspb DOUBLE, experience_star DOUBLE,
                batch BIGINT"""
_WATCHLIST_MEASURES = ("mspb", "overall_star", "recommend_star")
_FACILITY_STATE_SCHEMA = "facility_id STRING, state STRING"
_INITIAL_MEASURES_SCHEMA = """facility_id STRING, mspb DOUBLE, overall_star DOUBLE, recommend_star DOUBLE,
                       was_listed BOOLEAN"""


class WeeklySpendingJob(StreamingJob):
    """Maintains running totals of published spending ratios by week and state in ``weekly``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        rules: ScoringRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, output_dir)
        self._rules = rules
        self._states = BucketedTable(
            spark, f"{self.output_dir}/states", _FACILITY_STATE_SCHEMA, "facility_id"
        )
        self.weekly = KeyedTable(
            spark, f"{self.output_dir}/weekly", _WEEKLY_SCHEMA, _WEEKLY_KEY, ["batch"]
        )

    def start_from(self, hospitals_df: DataFrame) -> Self:
        """Initialize the facility-to-state lookup before the first run. Later calls are no-ops."""
        states_df = hospitals_df.filter("state IS NOT NULL").select(
            "facility_id", "state"
        )
        self._states.write_once(states_df)
        return self

    def transform(self, stream_df: DataFrame) -> DataFrame:
        ratios_df = (
            valid_measure_revisions(stream_df.filter(f"dataset = '{SPENDING.name}'"))
            .filter(f"measure_id = '{SPENDING_RATIO_ID}' AND score IS NOT NULL")
            .withColumn("week_start", expr("trunc(date(published_at), 'week')"))
            .select("revision_id", "facility_id", "score", "week_start")
        )
        return deduplicate_stream(ratios_df, "revision_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the micro-batch to the totals. The ``batch`` column makes replays idempotent."""
        batch_df = stage(batch_df)
        states_df = self._states.rows_for(batch_df)
        batch_totals_df = (
            lookup_join(batch_df, states_df, ["facility_id"], spread_by="revision_id")
            .groupBy(*_WEEKLY_KEY)
            .agg(
                count("*").alias("revisions"),
                F.sum("score").alias("total_mspb"),
                F.max("score").alias("max_mspb"),
                count_if(col("score") > self._rules.spend_limit).alias("above_limit"),
            )
        )
        sum_exprs = [
            f"new.{name} + coalesce(old.{name}, 0) AS {name}"
            for name in ("revisions", "total_mspb", "above_limit")
        ]
        self.weekly.upsert(
            batch_totals_df.alias("new")
            .join(self.weekly.read().alias("old"), _WEEKLY_KEY, "left")
            .filter(f"old.batch IS NULL OR old.batch < {batch_id}")
            .selectExpr(
                *_WEEKLY_KEY,
                *sum_exprs,
                "greatest(new.max_mspb, old.max_mspb) AS max_mspb",
                f"{batch_id}L AS batch",
            )
        )

    def read(self) -> DataFrame:
        return self.weekly.read().selectExpr(
            *_WEEKLY_KEY,
            "revisions",
            "total_mspb / revisions AS avg_mspb",
            "max_mspb",
            "above_limit",
        )


class HighSpendWatchlistJob(StreamingJob):
    """Tracks hospitals with high spending and poor patient experience in ``watchlist``.

    The rule needs no population statistics, so it can be evaluated incrementally per hospital.
    Spark's state store holds the latest values of the three measures for each facility, and a
    micro-batch rewrites only the facilities it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        rules: ScoringRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, output_dir)
        self._rules = rules
        self._figures = BucketedTable(
            spark,
            f"{self.output_dir}/starting_figures",
            _INITIAL_MEASURES_SCHEMA,
            "facility_id",
        )
        self.watchlist = KeyedTable(
            spark,
            f"{self.output_dir}/watchlist",
            _WATCHLIST_SCHEMA,
            ["facility_id"],
            ["batch"],
        )

    def start_from(self, sources: Sources) -> Self:
        """Initialize the measures and watchlist before the first run. Later calls are no-ops."""
        roster_df = deduplicate_roster(sources[ROSTER])
        measures = pivot_facility_measures(sources, _WATCHLIST_MEASURES)
        hospitals_df = with_experience_star(join_facility_tables(roster_df, measures))
        was_listed = is_high_spend(self._rules).alias("was_listed")
        self._figures.write_once(
            hospitals_df.select("facility_id", *_WATCHLIST_MEASURES, was_listed)
        )
        self._update(self._figures.read().filter("was_listed"), batch_id=-1)
        return self

    def transform(self, stream_df: DataFrame) -> DataFrame:
        measure_ids = sql_string_list(
            MEASURE_FIELDS[name].measure for name in _WATCHLIST_MEASURES
        )
        revisions_df = valid_measure_revisions(stream_df).filter(
            f"measure_id IN ({measure_ids})"
        )
        return get_latest_measure_values(revisions_df, names=_WATCHLIST_MEASURES)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage(batch_df)
        affected_df = self._figures.rows_for(batch_df).join(batch_df, "facility_id")
        self._update(with_revised_measures(affected_df), batch_id)

    def _update(self, measures_df: DataFrame, batch_id: int) -> None:
        """Upsert each hospital's ``standing``; null soft-deletes an earlier ``entered`` row."""
        standing_expr = """CASE WHEN was_listed THEN if(is_listed, 'stayed', 'left')
                           WHEN is_listed THEN 'entered' END AS standing"""
        flagged_df = with_experience_star(measures_df).withColumn(
            "is_listed", is_high_spend(self._rules)
        )
        self.watchlist.upsert(
            flagged_df.selectExpr("*", standing_expr, f"{batch_id}L AS batch")
        )

    def read(self) -> DataFrame:
        return self.watchlist.read().filter("standing IS NOT NULL").drop("batch")


@query
def stream_state_spending(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the measure feed and return new spending ratios aggregated by week and state."""
    job = WeeklySpendingJob(spark, output_dir).start_from(
        load_hospitals(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "measure_revisions"))


@query
def stream_high_spend_watchlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the measure feed and return hospitals that stayed on, entered or left the watchlist."""
    sources = read_sources(spark, data_dir, [ROSTER, SPENDING, SURVEY])
    job = HighSpendWatchlistJob(spark, output_dir).start_from(sources)
    return job.catch_up(stream_table(spark, data_dir, "measure_revisions"))
