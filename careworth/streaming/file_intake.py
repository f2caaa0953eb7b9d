"""Validate and ingest CSV deliveries as they arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, sha2, to_json

from careworth.catalog import query
from careworth.operators.joins import lookup_join, union_all
from careworth.operators.staging import stage
from careworth.plans.intake.loading import (
    IS_LOADED,
    IS_QUARANTINED,
    ROSTER_CELLS,
    parse_deliveries,
)
from careworth.session import run_concurrently
from careworth.sources.tables import (
    RAW_MEASURE_COLUMNS,
    stream_table,
    string_columns_ddl,
)
from careworth.streaming.job import (
    BatchPartitionedTable,
    StreamingJob,
    running_aggregates_by_key,
)

_RAW_COLUMNS = tuple(dict.fromkeys(ROSTER_CELLS + RAW_MEASURE_COLUMNS))
_FILE_DDL = "fingerprint STRING, dataset STRING, file_name STRING"
_LOG_SCHEMA = f"""{_FILE_DDL}, file_id BIGINT, deliveries BIGINT, status STRING, records_loaded BIGINT,
           records_set_aside BIGINT"""
_RECORD_SCHEMA = f"{_FILE_DDL}, record_no BIGINT, {string_columns_ddl(_RAW_COLUMNS)}"
_QUARANTINE_SCHEMA = f"{_FILE_DDL}, record_no BIGINT, reason STRING, raw_text STRING"


@dataclass(frozen=True)
class _FileContentTable(BatchPartitionedTable):
    """Rows stored by file fingerprint, since a later delivery may lower the file's ``file_id``."""

    log: BatchPartitionedTable

    def read(self) -> DataFrame:
        """Read all rows, joined to the lowest ``file_id`` logged for their fingerprint."""
        file_ids_df = (
            self.log.read()
            .groupBy("fingerprint")
            .agg(F.min("file_id").alias("file_id"))
        )
        return lookup_join(
            super().read(), file_ids_df, ["fingerprint"], spread_by="record_no"
        )


class FileIngestionJob(StreamingJob):
    """Ingests each distinct file once into the ``records``, ``quarantine`` and ``log`` tables.

    Files are deduplicated by a fingerprint of their dataset, name and content, so the content
    stays out of the state store. New files are parsed once and duplicates are never parsed.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        base_dir = self.output_dir
        self.log = BatchPartitionedTable(spark, f"{base_dir}/log", _LOG_SCHEMA)
        self.records = _FileContentTable(
            spark, f"{base_dir}/records", _RECORD_SCHEMA, self.log
        )
        self.quarantine = _FileContentTable(
            spark, f"{base_dir}/quarantine", _QUARANTINE_SCHEMA, self.log
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Union the deliveries with a running delivery count for each distinct file."""
        fingerprint = sha2(to_json(array("dataset", "file_name", "content")), 256)
        counts_df = running_aggregates_by_key(
            stream_df.withColumn("fingerprint", fingerprint),
            "fingerprint",
            F.min("file_id").alias("file_id"),
            count("*").alias("deliveries"),
        )
        return union_all([stream_df, counts_df])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage(batch_df)
        counts_df = batch_df.filter("fingerprint IS NOT NULL")
        new_ids_df = counts_df.filter("is_new").select("fingerprint", "file_id")
        deliveries_df = batch_df.filter("fingerprint IS NULL").drop(
            "fingerprint", "deliveries", "is_new"
        )
        new_files_df = lookup_join(
            deliveries_df, new_ids_df, ["file_id"], spread_by="file_id"
        )
        # Repartition first: a batch may be a single split, and parsing costs far more than a shuffle.
        parsed_df = stage(
            parse_deliveries(new_files_df.repartition("file_id"), _RAW_COLUMNS)
        )
        load_stats_df = parsed_df.groupBy(
            "fingerprint", "dataset", "file_name", "status"
        ).agg(
            expr(f"count_if({IS_LOADED}) AS records_loaded"),
            expr(f"count_if({IS_QUARANTINED} AND status = 'ok') AS records_set_aside"),
        )
        run_concurrently(
            self.spark,
            lambda: self.records.append(parsed_df.filter(IS_LOADED), batch_id),
            lambda: self.quarantine.append(parsed_df.filter(IS_QUARANTINED), batch_id),
            lambda: self.log.append(union_all([counts_df, load_stats_df]), batch_id),
        )

    def read(self) -> DataFrame:
        log_cols = "dataset file_name deliveries status records_loaded records_set_aside".split()
        return (
            self.log.read()
            .groupBy("fingerprint")
            .agg(
                F.min("file_id").alias("file_id"),
                *(F.max(name).alias(name) for name in log_cols),
            )
            .drop("fingerprint")
        )


@query
def stream_file_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all available deliveries and return one log row per distinct file."""
    return FileIngestionJob(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "source_files")
    )
