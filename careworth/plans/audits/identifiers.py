"""Audit facility ID formats and the rows dropped for missing, duplicate or unmatched IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, min_by, struct

from careworth.catalog import query
from careworth.functions.text import clean_id
from careworth.operators.joins import lookup_join, union_all
from careworth.plans.scoring.measures import scoring_rows
from careworth.plans.scoring.roster import DESCRIPTIVE_COLUMNS, parse_roster_columns
from careworth.session import new_scratch_path
from careworth.sources.datasets import ROSTER
from careworth.sources.sinks import overwrite_table
from careworth.sources.tables import Sources, read_sources, read_table


def _roster_ids(raw_roster: DataFrame) -> DataFrame:
    return (
        raw_roster.select(clean_id("facility_id").alias("facility_id"))
        .dropna()
        .distinct()
    )


def _with_on_roster(facilities: DataFrame, raw_roster: DataFrame) -> DataFrame:
    """Add an ``on_roster`` flag to aggregated rows.

    Uses a left join because Spark would push a semi or anti join down to the skewed raw rows.
    """
    roster_ids = _roster_ids(raw_roster).selectExpr("facility_id", "true AS on_roster")
    return facilities.join(roster_ids.hint("merge"), "facility_id", "left").fillna(
        {"on_roster": False}
    )


def map_id_spellings(sources: Sources) -> DataFrame:
    """Map each dataset's raw IDs to cleaned IDs, cleaning each distinct value once."""
    id_mapping = (
        union_all(
            raw.selectExpr(f"'{dataset.name}' AS dataset", "facility_id AS raw_id")
            for dataset, raw in sources.items()
        )
        .filter("raw_id IS NOT NULL")
        .groupBy("dataset", "raw_id")
        .agg(count("*").alias("row_count"))
        .withColumn("facility_id", clean_id("raw_id"))
    )
    return _with_on_roster(id_mapping, sources[ROSTER]).selectExpr(
        "dataset", "raw_id", "facility_id AS clean_id", "row_count", "on_roster"
    )


def find_orphans(sources: Sources) -> DataFrame:
    """Count scoring rows per dataset and facility ID for IDs missing from the roster.

    A likely match is suggested when exactly one roster ID differs only by leading zeros.
    """
    facility_row_counts = (
        scoring_rows(sources)
        .filter("facility_id IS NOT NULL")
        .groupBy("dataset", "facility_id")
        .agg(count("*").alias("row_count"), count("score").alias("numeric_rows"))
    )
    unpadded_id = expr("trim(LEADING '0' FROM facility_id) AS stem")
    unique_match = expr(
        "if(count(*) = 1, min(facility_id), NULL) AS likely_facility_id"
    )
    candidates = _roster_ids(sources[ROSTER]).groupBy(unpadded_id).agg(unique_match)
    return (
        _with_on_roster(facility_row_counts, sources[ROSTER])
        .filter("NOT on_roster")
        .select("*", unpadded_id)
        .join(candidates.hint("merge"), "stem", "left")
        .select(*facility_row_counts.columns, "likely_facility_id")
    )


def find_dropped_rows(raw_roster: DataFrame) -> DataFrame:
    """Return roster rows dropped by cleaning, with a reason and the original row in ``raw_row``.

    A duplicate is a ``repeat`` if it matches the row retained for its ID, otherwise a ``conflict``.
    """
    rows = parse_roster_columns(raw_roster.selectExpr("*", "struct(*) AS raw_row"))
    duplicates = (
        rows.filter("facility_id IS NOT NULL")
        .groupBy("facility_id")
        .agg(
            min_by(struct("row_no", *DESCRIPTIVE_COLUMNS), "row_no").alias("kept"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    diff_count_sql = " + ".join(
        f"bigint(NOT {name} <=> kept.{name})" for name in DESCRIPTIVE_COLUMNS
    )
    reason_sql = """CASE WHEN facility_id IS NULL THEN 'no_id'
                     WHEN differing_columns = 0 THEN 'repeat'
                     ELSE 'conflict' END AS reason"""
    return (
        lookup_join(rows, duplicates, ["facility_id"], "left", spread_by="row_no")
        .filter("facility_id IS NULL OR row_no > kept.row_no")
        .withColumn("differing_columns", expr(f"nvl2(kept, {diff_count_sql}, NULL)"))
        .selectExpr(
            "row_no",
            "facility_id",
            reason_sql,
            "kept.row_no AS kept_row_no",
            "differing_columns",
            "raw_row",
        )
    )


@query
def facility_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dataset and raw ID, with the cleaned ID and an ``on_roster`` flag."""
    return map_id_spellings(read_sources(spark, data_dir))


@query
def orphan_measure_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dataset and orphan ID in the scoring rows, with any likely roster match."""
    return find_orphans(read_sources(spark, data_dir))


@query
def roster_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write roster rows dropped by cleaning to ``quarantine`` and return the rejection reasons."""
    output_dir = output_dir or new_scratch_path(spark, "roster-rejects")
    dropped = find_dropped_rows(read_table(spark, data_dir, ROSTER.table))
    return overwrite_table(dropped, f"{output_dir}/quarantine").drop("raw_row")
