"""A static, hash-bucketed lookup table that lets each micro-batch read only the buckets it needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from careworth.operators.joins import lookup_join
from careworth.operators.staging import local_table, stage_with_count
from careworth.sources.sinks import is_complete, overwrite_partitioned, overwrite_table
from careworth.sources.storage import exists

ROWS_PER_BUCKET = 50_000

_LAYOUT_SCHEMA = "buckets BIGINT"


@dataclass(frozen=True)
class BucketedTable:
    """A table with one row per ``key``, partitioned into hash buckets of bounded size.

    Attributes:
        schema: the table schema as a DDL string.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str

    def write_once(self, rows: DataFrame) -> None:
        """Write the rows, unless the table has already been fully written."""
        if is_complete(self.spark, f"{self.path}/layout"):
            return
        rows, row_count = stage_with_count(rows)
        num_buckets = row_count // ROWS_PER_BUCKET + 1
        overwrite_partitioned(
            rows.select("*", self._bucket(num_buckets)), f"{self.path}/rows", "bucket"
        )
        overwrite_table(
            local_table(self.spark, [(num_buckets,)], _LAYOUT_SCHEMA),
            f"{self.path}/layout",
        )

    def read(self) -> DataFrame:
        """Read the full table."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.path}/rows")
            .drop("bucket")
        )

    def rows_for(self, probe_df: DataFrame) -> DataFrame:
        """Return rows matching the keys in the staged ``probe_df``, scanning only their buckets."""
        (num_buckets,) = (
            self.spark.read.schema(_LAYOUT_SCHEMA)
            .parquet(f"{self.path}/layout")
            .first()
        )
        buckets = probe_df.select(self._bucket(num_buckets)).distinct().collect()
        paths = (f"{self.path}/rows/bucket={bucket}" for (bucket,) in buckets)
        if not (paths := [path for path in paths if exists(self.spark, path)]):
            return local_table(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        keys_df = probe_df.select(self.key)
        return lookup_join(
            df, keys_df.distinct(), [self.key], "left_semi", spread_by=self.key
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(num_buckets)).alias("bucket")
