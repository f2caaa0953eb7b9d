"""Skew-resistant row numbering and running aggregates.

A partitioned window sends each group to a single task, and an unpartitioned window does so with
the whole table. This module range-partitions the rows evenly instead, so a large group spans many
partitions. Each partition is processed independently and gets the state it needs from the others
through a summary with one or two rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, count, expr

from careworth.operators.joins import null_safe_join
from careworth.operators.staging import stage_with_metrics

POSITION_COLUMN = "sort_position"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, the current row in its group.

    For an empty window frame, the sum is 0 and the minimum and maximum are null.
    """

    function: Literal["sum", "min", "max"]
    value: str
    side: Literal["before", "after"] = "before"

    def over(self, value: str, partition_by: Sequence[str], order_by: str) -> str:
        direction = "ASC" if self.side == "before" else "DESC"
        partition_clause = (
            f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
        )
        return f"""{self.function}({value}) OVER (
                       {partition_clause} ORDER BY {order_by} {direction}
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    def merged(self, left: str, right: str) -> str:
        if self.function == "sum":
            return f"coalesce({left}, 0) + coalesce({right}, 0)"
        return f"{'least' if self.function == 'min' else 'greatest'}({left}, {right})"


def _range_partition(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Range-partition and sort the rows, returning them with the number of partitions.

    Adds ``_slice`` (the partition ID) and ``_place`` (the row index within the partition). Range
    boundaries are sampled, so the result is staged to keep them consistent across reads.
    """
    indexed_df = rows.orderBy(*order_by).selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        f"monotonically_increasing_id() & {2**_ROW_BITS - 1} AS _place",
    )
    staged_df, metrics = stage_with_metrics(
        indexed_df, last=expr("coalesce(max(_slice), 0)")
    )
    return staged_df, metrics["last"] + 1


def with_position(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and prepend a one-based row number as ``sort_position``.

    The output partitions are also in sort order, so the result can be written without re-sorting.
    """
    partitioned_df, num_partitions = _range_partition(rows, order_by)
    row_counts = (
        dict(partitioned_df.groupBy("_slice").count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(num_partitions - 1)), initial=1
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return partitioned_df.selectExpr(
        f"{offset_expr} + _place AS {POSITION_COLUMN}", "* EXCEPT (_slice, _place)"
    )


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each ``by`` group, treating null as a regular key value."""
    partitioned_df, num_partitions = _range_partition(rows, [*by, *order_by])
    window_keys = ["_slice", *by]
    carry_exprs = dict.fromkeys(aggregates, "NULL")
    if num_partitions > 1:
        carry_exprs = {name: f"_carried_{name}" for name in aggregates}
        # Only a partition's first and last groups can span partitions, so this broadcasts at most
        # two rows per partition.
        carries_df = broadcast(
            _compute_partition_carries(partitioned_df, by, aggregates)
        )
        partitioned_df = null_safe_join(partitioned_df, carries_df, window_keys, "left")
    result_exprs = [
        f"{agg.merged(agg.over(agg.value, window_keys, '_place'), carry_exprs[name])} AS {name}"
        for name, agg in aggregates.items()
    ]
    return partitioned_df.selectExpr(*rows.columns, *result_exprs)


def _compute_partition_carries(
    partitioned_df: DataFrame,
    by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For groups that span partitions, aggregate over the partitions before or after each one."""
    total_exprs = [
        expr(f"{agg.function}({agg.value}) AS {name}")
        for name, agg in aggregates.items()
    ]
    carry_exprs = [
        f"{agg.over(name, by, '_slice')} AS _carried_{name}"
        for name, agg in aggregates.items()
    ]
    return (
        partitioned_df.groupBy("_slice", *by)
        .agg(*total_exprs)
        .withColumn("_pieces", count("*").over(Window.partitionBy(*by)))
        .filter("_pieces > 1")
        .selectExpr("_slice", *by, *carry_exprs)
    )


def with_group_position(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a one-based row number within each group as ``sort_position``."""
    counted_df = with_running_aggregates(
        rows, by, order_by, _earlier=RunningAggregate("sum", "1")
    )
    return counted_df.selectExpr(*rows.columns, f"_earlier + 1 AS {POSITION_COLUMN}")
