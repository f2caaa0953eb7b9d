"""Add expensive columns without Spark re-evaluating their expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns while blocking predicate pushdown through them.

    Spark pushes a filter through a projection by inlining a column's expression at every reference
    in the filter, so a predicate on a parsed field may parse its record dozens of times. Wrapping
    the columns in a generator prevents this, at the cost of disabling column pruning for them.
    """
    struct_column = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(struct_column)))
