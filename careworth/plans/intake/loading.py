"""Load the records of accepted deliveries by header name, and quarantine the rest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, when

from careworth.catalog import query
from careworth.functions.csv_text import csv_fields, csv_values_at
from careworth.functions.literals import sql_text
from careworth.functions.text import blank_to_null, trimmed
from careworth.operators.projection import with_columns_no_pushdown
from careworth.operators.staging import stage
from careworth.plans.intake.checks import (
    case_by_dataset,
    inspect_deliveries,
    repartition_for_parsing,
)
from careworth.plans.scoring.measures import (
    is_scoring_measure,
    parse_measure_columns,
    with_clean_period,
)
from careworth.plans.scoring.roster import DESCRIPTIVE_COLUMNS
from careworth.session import new_scratch_path, run_concurrently
from careworth.sources.datasets import MEASURE_DATASETS, ROSTER, Dataset
from careworth.sources.sinks import overwrite_table
from careworth.sources.tables import RAW_MEASURE_COLUMNS, read_table

ROSTER_CELLS = ("facility_id", *DESCRIPTIVE_COLUMNS)

# SQL predicates for the output of ``parse_deliveries``.
IS_LOADED = "reason IS NULL AND record_no IS NOT NULL"
IS_QUARANTINED = "reason IS NOT NULL"


def _literal_or_null(value: str | None) -> str:
    return sql_text(value) if value else "string(NULL)"


def _header_literal(column: str, dataset: Dataset) -> str:
    is_measure_value = column == "score" and dataset in MEASURE_DATASETS
    return _literal_or_null(
        dataset.headers.get(dataset.value_column if is_measure_value else column)
    )


def _file_metadata_columns(deliveries: DataFrame) -> list[str]:
    return [name for name in deliveries.columns if name != "content"]


def parse_deliveries(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse accepted files into one row per record; an empty or rejected file yields one row.

    Each row has its file's ``status``, its ``record_no`` and the requested columns as strings.
    Blank or missing fields are null, and ``score`` maps to each measure dataset's value column.
    Rejected files and records with more fields than the header also have a quarantine ``reason``
    and their ``raw_text``.
    """
    file_columns = _file_metadata_columns(deliveries)
    headers_sql = case_by_dataset(
        lambda d: f"array({', '.join(_header_literal(name, d) for name in columns)})"
    )
    indices_sql = f"transform({headers_sql}, name -> int(array_position(header, name)) - 1) AS places"
    raw_records_sql = "if(status = 'ok', records, array(content)) AS pieces"
    records = (
        inspect_deliveries(deliveries)
        .selectExpr(
            *file_columns,
            "status",
            raw_records_sql,
            "array_size(header) AS width",
            indices_sql,
        )
        .selectExpr("* EXCEPT (pieces)", "posexplode_outer(pieces) AS (place, piece)")
        .withColumn("fields", when(expr("status = 'ok'"), csv_fields("piece")))
    )
    parsed_columns = {
        "texts": csv_values_at("fields", "places"),
        "size": array_size("fields"),
    }
    values = {
        name: blank_to_null(f"texts[{index}]") for index, name in enumerate(columns)
    }
    if "measure_id" in columns:
        has_column = expr(f"places[{columns.index('measure_id')}] >= 0")
        default_measure = expr(
            case_by_dataset(lambda dataset: _literal_or_null(dataset.implied_measure))
        )
        values["measure_id"] = when(has_column, values["measure_id"]).otherwise(
            default_measure
        )
    reason_sql = "CASE WHEN status <> 'ok' THEN status WHEN size > width THEN 'overlong_record' END"
    audit_columns = {
        "record_no": expr("if(status = 'ok', place + 1L, NULL)"),
        "reason": expr(reason_sql),
        "raw_text": expr(f"nvl2({reason_sql}, piece, NULL)"),
    }
    parsed_df = with_columns_no_pushdown(
        with_columns_no_pushdown(records, parsed_columns), audit_columns | values
    )
    return parsed_df.select(*file_columns, "status", *audit_columns, *columns)


def _parse_measure_records(records: DataFrame) -> DataFrame:
    """Parse the measure columns and drop records without a facility ID."""
    parsed_df = parse_measure_columns(
        with_columns_no_pushdown(records, {"measure_id": trimmed("measure_id")})
    )
    return with_clean_period(parsed_df).filter("facility_id IS NOT NULL")


def _read_deliveries(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset]
) -> DataFrame:
    names = [dataset.name for dataset in datasets]
    deliveries = read_table(spark, data_dir, "source_files")
    return repartition_for_parsing(deliveries.filter(col("dataset").isin(names)))


def _write_load_outputs(
    valid_df: DataFrame, parsed_df: DataFrame, output_dir: str | None
) -> DataFrame:
    spark = valid_df.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "ingested")
    quarantined_df = parsed_df.filter(IS_QUARANTINED).select(
        "file_id", "dataset", "file_name", "record_no", "reason", "raw_text"
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: overwrite_table(valid_df, f"{output_dir}/records"),
        lambda: overwrite_table(quarantined_df, f"{output_dir}/quarantine"),
    )
    return written_df


@query
def ingest_roster_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the records of accepted roster deliveries, with fields as strings.

    Rejected files and records with too many fields go to ``quarantine``.
    """
    parsed_df = stage(
        parse_deliveries(_read_deliveries(spark, data_dir, [ROSTER]), ROSTER_CELLS)
    )
    valid_df = parsed_df.filter(IS_LOADED).select("file_id", "record_no", *ROSTER_CELLS)
    return _write_load_outputs(valid_df, parsed_df, output_dir)


@query
def ingest_measure_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the typed scoring records of accepted measure deliveries.

    Rejected files and records with too many fields go to ``quarantine``.
    """
    deliveries = _read_deliveries(spark, data_dir, MEASURE_DATASETS)
    is_scoring_record = reduce(
        or_,
        ((col("dataset") == d.name) & is_scoring_measure(d) for d in MEASURE_DATASETS),
    )
    parsed_df = parse_deliveries(deliveries, RAW_MEASURE_COLUMNS)
    parsed_df = stage(parsed_df.filter(expr(IS_QUARANTINED) | is_scoring_record))
    valid_df = _parse_measure_records(parsed_df.filter(IS_LOADED))
    columns = ("file_id", "record_no", "dataset", *RAW_MEASURE_COLUMNS)
    return _write_load_outputs(valid_df.selectExpr(*columns), parsed_df, output_dir)
