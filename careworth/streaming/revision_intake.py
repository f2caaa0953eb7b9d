"""Streaming jobs that validate measure revisions and maintain the latest value for each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from careworth.catalog import query
from careworth.operators.joins import union_all
from careworth.operators.staging import stage
from careworth.plans.revisions.applying import MEASURE_KEY
from careworth.plans.revisions.feeds import (
    check_measure_revisions,
    valid_measure_revisions,
)
from careworth.plans.revisions.stores import MEASURE_FEED, RevisionStore
from careworth.session import run_concurrently
from careworth.sources.tables import SCHEMAS, stream_table
from careworth.streaming.job import (
    BatchPartitionedTable,
    StreamingJob,
    deduplicate_stream,
)

LATE_AFTER_HOURS = 168

_ACCEPTED_SCHEMA = SCHEMAS[MEASURE_FEED.table]
_QUARANTINE_SCHEMA = f"{_ACCEPTED_SCHEMA}, reason STRING"


class RevisionIngestionJob(StreamingJob):
    """Deduplicates and validates revisions, routing each to ``accepted`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.accepted = BatchPartitionedTable(
            spark, f"{self.output_dir}/accepted", _ACCEPTED_SCHEMA
        )
        self.quarantine = BatchPartitionedTable(
            spark, f"{self.output_dir}/quarantine", _QUARANTINE_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return check_measure_revisions(deduplicate_stream(stream_df, "revision_id"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = stage(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(
                validated_df.filter("reason IS NULL"), batch_id
            ),
            lambda: self.quarantine.append(
                validated_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def read(self) -> DataFrame:
        is_late = f"received_at > published_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
        return (
            union_all([self.accepted.read(), self.quarantine.read()])
            .groupBy(
                expr("date(received_at) AS received_day"),
                expr("coalesce(reason, 'accepted') AS outcome"),
            )
            .agg(
                expr("count(*) AS revisions"),
                expr(f"count_if({is_late}) AS late_revisions"),
            )
        )


class LatestMeasuresJob(StreamingJob):
    """Upserts revisions into ``RevisionStore.winners``. That table is the job's only state."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.winners = RevisionStore(spark, self.output_dir, MEASURE_FEED).winners

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return valid_measure_revisions(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.winners.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.winners.read().select(
            *MEASURE_KEY, "revision_id", "published_at", "score"
        )


@query
def stream_revision_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the measure feed and return total and late revision counts by day and outcome."""
    stream_df = stream_table(spark, data_dir, MEASURE_FEED.table)
    return RevisionIngestionJob(spark, output_dir).catch_up(stream_df)


@query
def stream_latest_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the measure feed and return the latest revision for each facility and measure."""
    stream_df = stream_table(spark, data_dir, MEASURE_FEED.table)
    return LatestMeasuresJob(spark, output_dir).catch_up(stream_df)
