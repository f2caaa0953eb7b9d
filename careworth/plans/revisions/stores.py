"""Persistent roster and measure tables that revisions are merged into.

Stores use merge-on-read: base rows from the source files are written once, and a keyed table of
the latest revision per key is applied to them at read time. Merge cost therefore scales with the
feed rather than the much larger source files. Deletes stay in the keyed table as tombstones, so
an older, late-arriving upsert does not reopen a hospital.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from careworth.catalog import query
from careworth.plans.revisions import feeds
from careworth.plans.revisions.applying import (
    IS_OPEN,
    MEASURE_KEY,
    MEASURE_VALUES,
    revise_measure_rows,
    apply_roster_revisions,
)
from careworth.plans.scoring.measures import union_measure_datasets
from careworth.plans.scoring.roster import TEXT_COLUMNS, clean_roster
from careworth.session import new_scratch_path, run_concurrently
from careworth.sources.datasets import MEASURE_DATASETS
from careworth.sources.keyed_table import KeyedTable
from careworth.sources.sinks import write_once
from careworth.sources.tables import (
    SCHEMAS,
    read_sources,
    read_table,
    string_columns_ddl,
)


@dataclass(frozen=True)
class FeedSpec:
    """Schema and transformations that a store uses for a revision feed.

    Attributes:
        key: the columns that identify the record being revised.
        winner_columns: DDL for the stored columns of the latest revision, excluding its version.
        check: validates raw revisions, adding a ``reason`` for invalid ones.
        parse: returns the valid revisions with typed columns.
        apply: applies the latest revisions to the base rows.
    """

    table: str
    key: Sequence[str]
    winner_columns: str
    check: Callable[[DataFrame], DataFrame]
    parse: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]


MEASURE_FEED = FeedSpec(
    table="measure_revisions",
    key=MEASURE_KEY,
    winner_columns="""dataset STRING, facility_id STRING, measure_id STRING,
                      score DOUBLE, completed_surveys DOUBLE, compared_to_national STRING""",
    check=feeds.check_measure_revisions,
    parse=feeds.valid_measure_revisions,
    apply=revise_measure_rows,
)
ROSTER_FEED = FeedSpec(
    table="roster_revisions",
    key=("facility_id",),
    winner_columns=f"""change_type STRING, facility_id STRING,
                       {string_columns_ddl(TEXT_COLUMNS)}, overall_rating DOUBLE""",
    check=feeds.check_roster_revisions,
    parse=feeds.valid_roster_revisions,
    apply=lambda hospitals, revisions: apply_roster_revisions(
        hospitals, revisions
    ).filter(IS_OPEN),
)


class RevisionStore:
    """A directory of base rows (``files``), latest revisions (``winners``) and a ``quarantine`` table."""

    def __init__(self, spark: SparkSession, path: str, feed: FeedSpec) -> None:
        self._spark = spark
        self._files_path = f"{path}/files"
        self._feed = feed
        revision_schema = (
            f"revision_id BIGINT, published_at TIMESTAMP_NTZ, {feed.winner_columns}"
        )
        self.winners = KeyedTable(
            spark, f"{path}/winners", revision_schema, feed.key, feeds.VERSION_COLUMNS
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            f"{SCHEMAS[feed.table]}, reason STRING",
            keys=["revision_id"],
            version=["received_at"],
        )

    def start_from(self, base_df: DataFrame) -> None:
        """Write the base rows from the source files, unless a previous run already did."""
        write_once(base_df, self._files_path)

    def merge(self, revisions: DataFrame) -> None:
        """Upsert a raw batch, quarantining invalid revisions. Idempotent and order-independent."""
        run_concurrently(
            self._spark,
            lambda: self.winners.upsert(self._feed.parse(revisions)),
            lambda: self.quarantine.upsert(
                self._feed.check(revisions).filter("reason IS NOT NULL")
            ),
        )

    def read(self) -> DataFrame:
        """Return the base rows with all merged revisions applied."""
        return self._feed.apply(
            self._spark.read.parquet(self._files_path), self.winners.read()
        )


def merge_feed(
    spark: SparkSession,
    data_dir: str,
    feed: FeedSpec,
    base_df: DataFrame,
    store_dir: str | None,
) -> DataFrame:
    """Initialize the store if needed, merge the feed from ``data_dir`` and return the current rows."""
    store = RevisionStore(spark, store_dir or new_scratch_path(spark, feed.table), feed)
    run_concurrently(
        spark,
        lambda: store.start_from(base_df),
        lambda: store.merge(read_table(spark, data_dir, feed.table)),
    )
    return store.read()


@query
def merge_measure_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the measure feed into its store and return the current measure rows."""
    base_df = (
        union_measure_datasets(read_sources(spark, data_dir, MEASURE_DATASETS))
        .select("row_no", *MEASURE_KEY, "raw_measure_id", *MEASURE_VALUES)
        .dropna(subset=MEASURE_KEY)
    )
    return merge_feed(spark, data_dir, MEASURE_FEED, base_df, output_dir)


@query
def merge_roster_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the roster feed into its store and return the currently open hospitals."""
    hospitals = clean_roster(spark, data_dir)
    return merge_feed(spark, data_dir, ROSTER_FEED, hospitals, output_dir).drop(
        "row_no"
    )
