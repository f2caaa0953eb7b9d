"""Record linkage of provider numbers that share an address or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lower, regexp_replace

from careworth.catalog import query
from careworth.functions.text import cleaned
from careworth.operators.components import connected_components
from careworth.operators.joins import lookup_join
from careworth.operators.staging import stage
from careworth.plans.scoring.master import IS_FLAGGED, load_master

_PHONE_DIGITS = 10


def _build_edges(master: DataFrame) -> DataFrame:
    """Build edges from each hospital to the lowest facility ID sharing its address or phone.

    A phone number shared by n hospitals yields n - 1 edges between them instead of one per pair.
    """
    contacts = (
        master.select(
            "facility_id",
            lower(cleaned("address")).alias("address"),
            cleaned("zip_code").alias("zip_code"),
            regexp_replace("phone", "[^0-9]+", "").alias("phone"),
        )
        .withColumn("phone", expr(f"if(length(phone) = {_PHONE_DIGITS}, phone, NULL)"))
        # A cleaned ZIP code is never empty, so address keys cannot collide with phone keys.
        .selectExpr(
            "facility_id", "stack(2, address, zip_code, phone, '') AS (contact, area)"
        )
        .dropna()
    )
    shared_contacts = (
        contacts.groupBy("contact", "area")
        .agg(F.min("facility_id").alias("first_id"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    linked = lookup_join(
        contacts, shared_contacts, ["contact", "area"], spread_by="facility_id"
    )
    return linked.selectExpr("facility_id AS source", "first_id AS target")


def group_linked_hospitals(master: DataFrame) -> DataFrame:
    """Assign each hospital to its connected component and attach that group's aggregates."""
    components = connected_components(_build_edges(master)).withColumnRenamed(
        "node", "facility_id"
    )
    scores = master.selectExpr(
        "facility_id", "value_score", f"bigint({IS_FLAGGED}) AS flagged"
    )
    hospitals = stage(scores.join(components.hint("merge"), "facility_id", "left"))
    group_stats = (
        hospitals.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min("facility_id").alias("group_id"),
            count("*").alias("group_size"),
            F.sum("flagged").alias("group_flagged"),
            avg("value_score").alias("group_avg_value"),
        )
    )
    joined = lookup_join(
        hospitals, group_stats, ["component"], "left", spread_by="facility_id"
    )
    return joined.selectExpr(
        "facility_id",
        "coalesce(group_id, facility_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(group_flagged, flagged) AS group_flagged",
        "coalesce(group_avg_value, value_score) AS group_avg_value",
    )


@query
def linked_facility_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital with its group, linked by shared addresses and phone numbers.

    One organisation often holds several provider numbers, and is best reviewed as a whole.
    """
    columns = (
        "facility_id",
        "address",
        "zip_code",
        "phone",
        "value_score",
        "focus_flag",
    )
    return group_linked_hospitals(load_master(spark, data_dir, *columns))
