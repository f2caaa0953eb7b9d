"""Clean and deduplicate the hospital roster, which defines the population of every report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careworth.catalog import query
from careworth.functions.geography import region_of
from careworth.functions.text import blank_to_null, clean_id, number, zero_pad_id
from careworth.operators.picking import first_per_key
from careworth.sources.datasets import ROSTER
from careworth.sources.tables import read_table

TEXT_COLUMNS = (
    "facility_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county",
    "hospital_type",
    "ownership",
    "emergency_services",
)
DESCRIPTIVE_COLUMNS = (*TEXT_COLUMNS, "overall_rating")


def with_padded_id(df: DataFrame, id_width: int | None) -> DataFrame:
    """Zero-pad a normalized ``facility_id`` to ``id_width``, if given."""
    if not id_width:
        return df
    return df.withColumn("facility_id", zero_pad_id("facility_id", id_width))


def with_clean_id(df: DataFrame, id_width: int | None = None) -> DataFrame:
    """Normalize ``facility_id`` for use as the join key across files."""
    return with_padded_id(
        df.withColumn("facility_id", clean_id("facility_id")), id_width
    )


def parse_roster_columns(raw_df: DataFrame, id_width: int | None = None) -> DataFrame:
    """Normalize the ID, parse the rating and convert blanks to null, leaving other text unchanged."""
    parsed_columns = {name: blank_to_null(name) for name in TEXT_COLUMNS}
    parsed_columns["overall_rating"] = number("overall_rating")
    return with_clean_id(raw_df, id_width).withColumns(parsed_columns)


def deduplicate_roster(raw_df: DataFrame, id_width: int | None = None) -> DataFrame:
    """Keep the first row per facility ID in file order, without filling nulls from later rows."""
    valid_df = parse_roster_columns(raw_df, id_width).filter("facility_id IS NOT NULL")
    return first_per_key(valid_df, ["facility_id"], "row_no")


def load_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the hospital roster in ``data_dir``."""
    return deduplicate_roster(read_table(spark, data_dir, ROSTER.table))


@query
def clean_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility ID, with all values taken from its first roster record.

    Only these hospitals are scored, and ``row_no`` gives their roster order.
    """
    return load_hospitals(spark, data_dir).selectExpr(
        "row_no", "facility_id", *DESCRIPTIVE_COLUMNS
    )


@query
def hospital_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital with its census region, or ``Other`` for an unknown state."""
    hospitals = load_hospitals(spark, data_dir)
    return hospitals.select("facility_id", "state", region_of("state").alias("region"))
