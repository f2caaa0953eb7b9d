"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careworth.operators.picking import latest_per_key
from careworth.operators.staging import local_table
from careworth.sources.sinks import is_complete, overwrite_table
from careworth.sources.storage import exists, get_disk_usage, list_files

# Compaction is also triggered when change files outnumber snapshot files by this many.
_MAX_EXTRA_FILES = 1000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest version for each key.

    An upsert appends to the current generation's ``changes``. Once those reach the size of its
    ``snapshot``, the upsert compacts everything into a new generation's snapshot instead.
    The amortized cost of an upsert therefore scales with its own size, not the table's.

    Keeping the highest version is idempotent and order-independent, and incomplete snapshots are
    ignored, so late, replayed or interrupted upserts are safe. Older generations are retained for
    active readers. Concurrent writers are not supported.

    Attributes:
        schema: the table schema as a DDL string.
        version: the columns that order a key's rows; rows with equal versions must be identical.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str]

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, keeping the highest version for each key."""
        df = df.selectExpr(*StructType.fromDDL(self.schema).names)
        current_dir = self._current_generation()
        if current_dir and not self._is_outgrown(current_dir):
            self._latest(df).write.parquet(f"{current_dir}/changes", mode="append")
        else:
            for existing_df in self._stored(current_dir):
                df = df.union(existing_df)
            next_dir = self._generation(max(self._generation_numbers(), default=0) + 1)
            overwrite_table(self._latest(df), f"{next_dir}/snapshot")

    def read(self) -> DataFrame:
        """Read the current state of the table, with one row per key."""
        match self._stored(self._current_generation()):
            case [snapshot_df, changes_df]:
                return self._latest(snapshot_df.union(changes_df))
            case [snapshot_df]:
                return snapshot_df
        return local_table(self.spark, [], self.schema)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.version)

    def _generation(self, number: int) -> str:
        return f"{self.path}/generation-{number}"

    def _generation_numbers(self) -> list[int]:
        entries = list_files(self.spark, self.path)
        matches = (re.search(r"/generation-(\d+)$", entry.path) for entry in entries)
        return [int(match[1]) for match in matches if match]

    def _current_generation(self) -> str | None:
        for generation_dir in map(
            self._generation, reversed(self._generation_numbers())
        ):
            if is_complete(self.spark, f"{generation_dir}/snapshot"):
                return generation_dir
        return None

    def _stored(self, generation_dir: str | None) -> list[DataFrame]:
        paths = (
            [f"{generation_dir}/snapshot", f"{generation_dir}/changes"]
            if generation_dir
            else []
        )
        reader = self.spark.read.schema(self.schema)
        return [reader.parquet(path) for path in paths if exists(self.spark, path)]

    def _is_outgrown(self, generation_dir: str) -> bool:
        snapshot_files, snapshot_bytes = get_disk_usage(
            self.spark, f"{generation_dir}/snapshot"
        )
        change_files, change_bytes = get_disk_usage(
            self.spark, f"{generation_dir}/changes"
        )
        return (
            change_bytes >= snapshot_bytes
            or change_files >= snapshot_files + _MAX_EXTRA_FILES
        )
