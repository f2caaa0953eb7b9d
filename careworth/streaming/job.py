"""Base class and shared utilities for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from careworth.operators.staging import local_table
from careworth.session import new_scratch_path, settings_applied
from careworth.sources.sinks import overwrite_table
from careworth.sources.storage import exists

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def running_aggregates_by_key(
    stream_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Compute running ``aggregates`` and an ``is_new`` flag for each key in a micro-batch.

    In a stream, ``current_timestamp`` is the micro-batch timestamp, which Spark logs and reuses
    when a batch is replayed. A key is therefore new as long as all its rows share one timestamp.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(key).agg(*aggregates, is_new.alias("is_new"))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit the first row for each key, dropping duplicates no matter how late they arrive.

    Streaming ``dropDuplicates`` has no map-side combine, so all copies of a heavily replayed row
    would go to one task. An aggregation avoids that skew, at the cost of keeping the row in state.
    """
    first_rows_df = running_aggregates_by_key(
        stream_df, key, first(struct(*stream_df.columns)).alias("_row")
    )
    return first_rows_df.filter("is_new").select("_row.*")


class StreamingJob(ABC):
    """Base class for a stream transformation with an idempotent micro-batch sink."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark, "stream")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches written so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.foreachBatch(self.store)
            .trigger(**trigger)
        )
        checkpoint_dir = f"{self.output_dir}/checkpoint"
        missing_conf = {
            k: v
            for k, v in _ROCKSDB_STATE_CONF.items()
            if self.spark.conf.get(k, None) is None
        }
        with settings_applied(self.spark, missing_conf):
            return writer.start(outputMode="update", checkpointLocation=checkpoint_dir)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


@dataclass(frozen=True)
class BatchPartitionedTable:
    """An append-only table partitioned by micro-batch. A replayed batch overwrites its partition."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows to its partition."""
        df = df.selectExpr(*StructType.fromDDL(self.schema).names)
        overwrite_table(df, f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch BIGINT"
        if not exists(self.spark, self.path):
            return local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)
