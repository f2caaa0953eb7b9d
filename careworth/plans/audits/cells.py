"""Audit the results of cleaning and numeric parsing on raw cell values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from careworth.catalog import query
from careworth.functions.literals import sql_string_list
from careworth.functions.text import classify_cell, cleaned, number
from careworth.operators.joins import union_all
from careworth.sources.datasets import Dataset
from careworth.sources.tables import Sources, read_sources


def _cells(raw: DataFrame, dataset: Dataset, columns: Iterable[str]) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, skipping columns that are not in the dataset."""
    cells = raw.unpivot(
        [], [c for c in columns if c in dataset.headers], "column_name", "raw_text"
    )
    return cells.selectExpr(f"'{dataset.table}' AS table_name", "*")


def audit_missing_values(sources: Sources) -> DataFrame:
    """Count the blank, labelled-missing, usable and padded cells in each raw column.

    Only the few cells changed by cleaning are grouped; the rest are derived from the row count.
    """
    changed_cells = (
        union_all(
            _cells(raw, dataset, dataset.headers) for dataset, raw in sources.items()
        )
        .select("table_name", "column_name", classify_cell("raw_text").alias("kind"))
        .filter("kind <> 'plain'")
    )
    row_counts = [
        raw.selectExpr("count(*) AS size").selectExpr(
            f"'{dataset.table}' AS table_name",
            f"explode(array({sql_string_list(dataset.headers)})) AS column_name",
            "size",
        )
        for dataset, raw in sources.items()
    ]
    return (
        union_all([changed_cells, *row_counts])
        .groupBy("table_name", "column_name")
        .agg(
            expr("max(size) AS row_count"),
            expr("count_if(kind = 'blank') AS blank_cells"),
            expr("count_if(kind = 'label') AS label_cells"),
            expr("max(size) - count_if(kind IN ('blank', 'label')) AS usable_cells"),
            expr("count_if(kind = 'padded') AS padded_cells"),
        )
    )


def audit_number_texts(sources: Sources) -> DataFrame:
    """Parse each distinct string in a numeric column once and report its value and parse status."""
    numeric_cells = [
        _cells(raw, d, (d.value_column, "completed_surveys"))
        for d, raw in sources.items()
    ]
    parsed_values = (
        union_all(numeric_cells)
        .filter("raw_text IS NOT NULL")
        .groupBy("table_name", "column_name", "raw_text")
        .agg(count("*").alias("row_count"))
        .withColumn("parsed_value", number("raw_text"))
    )
    status = (
        when(col("parsed_value").isNotNull(), "number")
        .when(cleaned("raw_text").isNull(), "missing")
        .otherwise("junk")
    )
    return parsed_values.select(
        "table_name",
        "column_name",
        "raw_text",
        status.alias("status"),
        "parsed_value",
        "row_count",
    )


@query
def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw column with counts of blank, labelled-missing and usable cells."""
    return audit_missing_values(read_sources(spark, data_dir))


@query
def number_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's distinct strings to expose unparseable values like ``1,200``."""
    return audit_number_texts(read_sources(spark, data_dir))
