"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from careworth.session import new_scratch_path, get_shared_dir


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _attach_observation(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_exprs), observation


def stage_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute global aggregates in the same pass."""
    rows, observation = _attach_observation(rows, aggregates)
    return stage(rows), observation.get


def stage_iteration(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` like ``stage_with_metrics``, but as Parquet, for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which for a join is the product of the input
    estimates. With repeated self-joins it reaches millions of digits within a dozen iterations,
    stalling query planning.
    """
    rows, observation = _attach_observation(rows, aggregates)
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count them in the same pass."""
    staged, metrics = stage_with_metrics(rows, count=expr("count(*)"))
    return staged, metrics["count"]


def stage_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Stage ``rows`` as Parquet partitioned by ``partition_col`` to allow partition pruning."""
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, that needs no Python worker to read."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in struct]
    return spark.createDataFrame(
        pa.table(dict(zip(struct.names, map(list, columns)))), struct
    )
