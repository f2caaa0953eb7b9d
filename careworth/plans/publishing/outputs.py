"""Publish the CSV files, the typed report bundle and the BI extract.

Each table is fully overwritten at a fixed path under the output directory, so rerunning an
interrupted publish leaves no stale or partially written data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from careworth.catalog import query
from careworth.operators.joins import union_all
from careworth.operators.ordering import POSITION_COLUMN, with_position
from careworth.plans.publishing.headers import get_published_headers
from careworth.plans.reports.benchmarks import rank_states
from careworth.plans.reports.focus import FOCUS_COLUMNS, list_for_review
from careworth.plans.scoring.master import (
    MASTER_COLUMNS,
    ORDERED_MASTER_COLUMNS,
    load_master,
)
from careworth.plans.scoring.roster import TEXT_COLUMNS
from careworth.session import get_warehouse_path, new_scratch_path, run_concurrently
from careworth.sources.csv_files import CsvFiles, require_headers
from careworth.sources.sinks import overwrite_csv, overwrite_table

MASTER_CSV = "csv/hospital_value_master"
EXTRACT_COLUMNS = (*FOCUS_COLUMNS, "city", "zip_code")

# Published column types. Columns not listed here are DOUBLE.
_COLUMN_TYPES = {
    **dict.fromkeys(("facility_id", *TEXT_COLUMNS), "STRING"),
    **dict.fromkeys(
        ("readmission_vs_national", "region", "size_proxy", "focus_flag"), "STRING"
    ),
    **dict.fromkeys(("hai_sir_count", "quality_components", "hospitals"), "BIGINT"),
}


@dataclass(frozen=True)
class Report:
    """The three tables from a scoring run, each staged in its published order."""

    hospitals: DataFrame
    states: DataFrame
    focus: DataFrame

    @classmethod
    def of(cls, master: DataFrame) -> Report:
        """Build a report from the master, sorting each table once for reuse across outputs."""
        tables = run_concurrently(
            master.sparkSession,
            lambda: with_position(master, ["row_no"]).drop("row_no"),
            lambda: rank_states(master),
            lambda: list_for_review(master),
        )
        return cls(*tables)

    def csv_files(self) -> dict[str, DataFrame]:
        return {
            MASTER_CSV: self.hospitals,
            "csv/state_benchmarks": self.states,
            "csv/focus_hospitals": self.focus,
        }

    def bundle(self) -> dict[str, DataFrame]:
        return self._typed_tables("bundle", self.hospitals)

    def extract(self) -> dict[str, DataFrame]:
        return self._typed_tables(
            "extract", self.hospitals.selectExpr(*EXTRACT_COLUMNS)
        )

    def everything(self) -> dict[str, DataFrame]:
        return self.csv_files() | self.bundle() | self.extract()

    def _typed_tables(self, subdir: str, hospitals: DataFrame) -> dict[str, DataFrame]:
        return {
            f"{subdir}/hospital_value": hospitals,
            f"{subdir}/state_benchmarks": self.states,
            f"{subdir}/focus_list": self.focus,
        }


def publish_outputs(
    spark: SparkSession, outputs: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write the given outputs concurrently, as CSV under ``csv/`` and as Parquet elsewhere."""

    def write_output(name: str, df: DataFrame) -> None:
        if name.startswith("csv/"):
            headers = get_published_headers(df.drop(POSITION_COLUMN).columns)
            overwrite_csv(df, f"{output_dir}/{name}", headers)
        else:
            overwrite_table(df, f"{output_dir}/{name}")

    run_concurrently(
        spark, *(partial(write_output, name, df) for name, df in outputs.items())
    )


def write_master_csv(master: DataFrame, path: str) -> None:
    """Write only the master table as CSV, in roster order."""
    overwrite_csv(master.orderBy("row_no"), path, get_published_headers(MASTER_COLUMNS))


def read_published_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read and cast the given columns of a published CSV, along with each record's ``row_no``.

    Types are declared, not inferred, so that IDs and ZIP codes keep their leading zeros.

    Raises:
        LayoutError: a requested column is missing.
    """
    files = CsvFiles.open(spark, path)
    headers = get_published_headers(columns)
    require_headers(path, files.header, headers.values())
    raw_df = files.read(
        {name: files.header.index(header) for name, header in headers.items()}
    )
    if "facility_id" in columns:
        # IDs are never null, but the raw ID ".0" is normalized to an empty string.
        raw_df = raw_df.fillna({"facility_id": ""})
    cast_exprs = [
        f"cast({name} AS {_COLUMN_TYPES.get(name, 'DOUBLE')}) AS {name}"
        for name in columns
    ]
    return raw_df.selectExpr("row_no", *cast_exprs)


@query
def publish_master_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master as CSV in roster order, and return it as a consumer would read it back."""
    path = f"{output_dir or new_scratch_path(spark, 'published')}/{MASTER_CSV}"
    write_master_csv(load_master(spark, data_dir, *ORDERED_MASTER_COLUMNS), path)
    return read_published_csv(spark, path, MASTER_COLUMNS).withColumnRenamed(
        "row_no", POSITION_COLUMN
    )


@query
def publish_report_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three report tables as Parquet, and return each row's key, position and score."""
    output_dir = output_dir or new_scratch_path(spark, "published")
    bundle = Report.of(load_master(spark, data_dir, *ORDERED_MASTER_COLUMNS)).bundle()
    publish_outputs(spark, bundle, output_dir)

    def read_row_index(name: str) -> DataFrame:
        output_df = spark.read.schema(bundle[name].schema).parquet(
            f"{output_dir}/{name}"
        )
        is_hospital_level = "facility_id" in output_df.columns
        return output_df.selectExpr(
            f"'{name.removeprefix('bundle/')}' AS table_name",
            f"{'facility_id' if is_hospital_level else 'state'} AS row_key",
            POSITION_COLUMN,
            f"{'value_score' if is_hospital_level else 'avg_value'} AS value_score",
        )

    return union_all(map(read_row_index, bundle))


@query
def publish_bi_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the BI extract tables and return the extract's hospital table.

    ``output_dir`` defaults to a stable warehouse path derived from ``data_dir``.
    """
    if output_dir is None:
        data_dir_hash = hashlib.sha256(str(data_dir).rstrip("/").encode()).hexdigest()[
            :16
        ]
        output_dir = get_warehouse_path(spark, f"reporting-{data_dir_hash}")
    extract = Report.of(
        load_master(spark, data_dir, "row_no", *EXTRACT_COLUMNS)
    ).extract()
    publish_outputs(spark, extract, output_dir)
    return spark.read.parquet(f"{output_dir}/extract/hospital_value")
