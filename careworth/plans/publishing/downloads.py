"""Read the publisher's five CSV downloads from a directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from careworth.functions.text import blank_to_null
from careworth.plans.scoring.measures import is_scoring_measure
from careworth.session import run_concurrently
from careworth.sources.csv_files import CsvFiles, require_headers
from careworth.sources.datasets import (
    DATASETS,
    KEY_HEADER,
    UNNAMED_HEADER_PREFIX,
    Dataset,
)
from careworth.sources.tables import RAW_MEASURE_COLUMNS, Sources


def read_downloads(spark: SparkSession, input_dir: str) -> Sources:
    """Parse the CSV downloads once and stage the rows and columns needed for scoring.

    Each download is a file or a directory of part files with the publisher's file name. All five
    headers are validated before any record is read.

    Raises:
        FileNotFoundError: a download is missing.
        LayoutError: a download is missing a required column.
    """
    downloads = run_concurrently(
        spark, *(partial(_open_download, spark, input_dir, d) for d in DATASETS)
    )
    tables = run_concurrently(
        spark,
        *(
            partial(_read_dataset, d, *download)
            for d, download in zip(DATASETS, downloads)
        ),
    )
    return dict(zip(DATASETS, tables))


def _scoring_columns(dataset: Dataset) -> list[str]:
    unused = set(dataset.optional) - set(RAW_MEASURE_COLUMNS)
    return [name for name in dataset.headers if name not in unused]


def _open_download(
    spark: SparkSession, input_dir: str, dataset: Dataset
) -> tuple[CsvFiles, dict[str, int]]:
    """Open a download and find its scoring column indices; duplicate headers use the first."""
    path = f"{input_dir}/{dataset.file_name}"
    files = CsvFiles.open(spark, path)
    header = list(files.header)
    if dataset.repairs_key_header and header and _is_unnamed_header(header[0]):
        header[0] = KEY_HEADER
    require_headers(path, header, dataset.required_headers)
    source_names = {name: dataset.headers[name] for name in _scoring_columns(dataset)}
    return files, {
        name: header.index(source_name)
        for name, source_name in source_names.items()
        if source_name in header
    }


def _is_unnamed_header(header: str) -> bool:
    return not header.strip() or header.startswith(UNNAMED_HEADER_PREFIX)


def _read_dataset(
    dataset: Dataset, files: CsvFiles, places: dict[str, int]
) -> DataFrame:
    df = files.read(
        places, keep=is_scoring_measure(dataset) if "measure_id" in places else None
    )
    default_columns = {
        name: lit(dataset.implied_measure if name == "measure_id" else None).cast(
            "string"
        )
        for name in _scoring_columns(dataset)
        if name not in places
    }
    return df.withColumns(
        {name: blank_to_null(name) for name in places} | default_columns
    )
