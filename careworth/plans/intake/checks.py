"""Validate each delivery's header against its dataset schema. Validation needs no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from careworth.catalog import query
from careworth.functions.csv_text import csv_count_wide_records, csv_records, csv_values
from careworth.functions.literals import sql_text, sql_string_list
from careworth.functions.text import trimmed
from careworth.operators.projection import with_columns_no_pushdown
from careworth.sources.datasets import (
    DATASETS,
    KEY_HEADER,
    UNNAMED_HEADER_PREFIX,
    Dataset,
)
from careworth.sources.tables import read_table


def case_by_dataset(sql_for: Callable[[Dataset], str]) -> str:
    """Build a SQL CASE expression on ``dataset`` that is null for unknown datasets."""
    branches = " ".join(
        f"WHEN '{dataset.name}' THEN {sql_for(dataset)}" for dataset in DATASETS
    )
    return f"CASE dataset {branches} END"


def repartition_for_parsing(deliveries: DataFrame) -> DataFrame:
    """Repartition inputs with too few partitions, since parsing costs far more than reading."""
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    if 2 * deliveries.rdd.getNumPartitions() > parallelism:
        return deliveries
    return deliveries.repartition(parallelism, "file_id")


def inspect_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add each file's repaired ``header``, data ``records`` and validation ``status``.

    ``status`` is the first match among ``unknown_dataset``, ``empty``, ``missing_columns``
    and ``ok``. Extra columns are allowed and column order is ignored.
    """
    records_df = deliveries.withColumn("records", csv_records("content"))
    split_columns = {
        "header": csv_values("get(records, 0)"),
        "records": expr("slice(records, 2, array_size(records))"),
    }
    is_unnamed = (trimmed("header[0]") == "") | expr("header[0]").startswith(
        UNNAMED_HEADER_PREFIX
    )
    is_repairable = expr(
        case_by_dataset(lambda dataset: str(dataset.repairs_key_header))
    )
    repaired_sql = (
        f"array({sql_text(KEY_HEADER)}) || slice(header, 2, array_size(header))"
    )
    required_sql = case_by_dataset(
        lambda dataset: f"array({sql_string_list(dataset.required_headers)})"
    )
    status_sql = f"""CASE WHEN {required_sql} IS NULL THEN 'unknown_dataset'
                      WHEN header IS NULL THEN 'empty'
                      WHEN missing_columns IS NOT NULL THEN 'missing_columns'
                      ELSE 'ok' END"""
    return (
        with_columns_no_pushdown(records_df, split_columns)
        .withColumn("key_repaired", (is_repairable & is_unnamed).eqNullSafe(True))
        .withColumn("header", expr(f"if(key_repaired, {repaired_sql}, header)"))
        .withColumn(
            "missing_columns",
            expr(f"array_join(array_except({required_sql}, header), '|')"),
        )
        .withColumn("missing_columns", expr("nullif(missing_columns, '')"))
        .withColumn("status", expr(status_sql))
    )


def check_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's metadata, validation status and, if ``ok``, record counts."""
    accepted_sql = "if(status = 'ok', records, NULL)"
    return inspect_deliveries(deliveries).select(
        *(name for name in deliveries.columns if name != "content"),
        "status",
        "key_repaired",
        "missing_columns",
        expr(f"bigint(array_size({accepted_sql})) AS record_count"),
        csv_count_wide_records(accepted_sql, "array_size(header)")
        .cast("bigint")
        .alias("overlong_records"),
    )


@query
def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivery with its validation status and any missing columns."""
    deliveries = repartition_for_parsing(read_table(spark, data_dir, "source_files"))
    return check_deliveries(deliveries).drop("dataset", "file_name")
