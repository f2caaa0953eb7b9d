"""Read the Parquet tables in a data directory, each a file or directory named ``<table>.parquet``.

Schemas are declared explicitly, so opening a table does not trigger a schema inference job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from careworth.sources.datasets import DATASETS, ROSTER, Dataset

# Raw string DataFrames for a subset of the published datasets, each with a ``row_no`` column.
Sources = Mapping[Dataset, DataFrame]

# Raw columns used across the four measure datasets and their revisions.
RAW_MEASURE_COLUMNS = (
    "facility_id",
    "measure_id",
    "score",
    "completed_surveys",
    "compared_to_national",
    "start_date",
    "end_date",
)


def string_columns_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares each column as ``STRING``."""
    return ", ".join(f"{name} STRING" for name in columns)


_UNLIMITED_FILE_AGE = "3650000d"
_REVISION_DDL = (
    "revision_id BIGINT, received_at TIMESTAMP_NTZ, published_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    **{
        dataset.table: f"row_no BIGINT, {string_columns_ddl(dataset.headers)}"
        for dataset in DATASETS
    },
    "source_files": f"file_id BIGINT, {string_columns_ddl(['dataset', 'file_name', 'content'])}",
    "measure_revisions": f"{_REVISION_DDL}, {string_columns_ddl(['dataset', *RAW_MEASURE_COLUMNS])}",
    "roster_revisions": f"{_REVISION_DDL}, {string_columns_ddl(['change_type', *ROSTER.headers])}",
    "dashboard_views": (
        f"view_id BIGINT, {string_columns_ddl(['state', 'ownership', 'hospital_type', 'search_text'])}"
    ),
    "report_selections": f"selection_id BIGINT, {string_columns_ddl(['facility_id', 'state'])}",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_sources(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset] = DATASETS
) -> Sources:
    """Read the source table for each of the given datasets."""
    return {dataset: read_table(spark, data_dir, dataset.table) for dataset in datasets}


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's existing and new files, regardless of modification time."""
    # By default, Spark skips files over a week older than the newest, which can miss restored files.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    # A file stream requires a directory or glob; the braces turn a single file path into a glob.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")
