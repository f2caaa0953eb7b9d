"""Validate and parse the measure and roster revision feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from careworth.functions.literals import sql_string_list
from careworth.functions.text import clean_id, cleaned
from careworth.plans.scoring.measures import parse_measure_columns
from careworth.plans.scoring.roster import parse_roster_columns
from careworth.sources.datasets import MEASURE_DATASETS, READMISSION, SURVEY

# Columns that order the revisions of each key.
VERSION_COLUMNS = ("published_at", "revision_id")

_MEASURE_DATASET_NAMES = sql_string_list(dataset.name for dataset in MEASURE_DATASETS)


def check_measure_revisions(feed: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed validation check, or null if valid."""
    reason = (
        when(
            expr(f"(dataset IN ({_MEASURE_DATASET_NAMES})) IS NOT TRUE"),
            "unknown_dataset",
        )
        .when(clean_id("facility_id").isNull(), "no_id")
        .when(cleaned("measure_id").isNull(), "no_measure")
        .when(isnull("published_at"), "no_time")
    )
    return feed.withColumn("reason", reason)


def check_roster_revisions(feed: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed validation check, or null if valid."""
    reason = (
        when(
            expr("(change_type IN ('upsert', 'delete')) IS NOT TRUE"), "unknown_change"
        )
        .when(clean_id("facility_id").isNull(), "no_id")
        .when(isnull("published_at"), "no_time")
    )
    return feed.withColumn("reason", reason)


def valid_measure_revisions(feed: DataFrame) -> DataFrame:
    """Return valid revisions with cleaned keys and parsed values. Replays are not deduplicated."""
    valid = check_measure_revisions(feed).filter("reason IS NULL").drop("reason")
    # Each of these columns applies to a single dataset, so set it to null for the others.
    dataset_specific_cols = {
        column: expr(f"if(dataset = '{dataset.name}', {column}, NULL)")
        for column, dataset in (
            ("completed_surveys", SURVEY),
            ("compared_to_national", READMISSION),
        )
    }
    parsed = parse_measure_columns(valid).withColumn(
        "measure_id", cleaned("measure_id")
    )
    return parsed.withColumns(dataset_specific_cols)


def valid_roster_revisions(feed: DataFrame) -> DataFrame:
    """Return valid revisions parsed as roster rows. Replays are not deduplicated."""
    return parse_roster_columns(
        check_roster_revisions(feed).filter("reason IS NULL").drop("reason")
    )
