"""Exact distinct counts for many groups with overlapping values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from careworth.operators.joins import lookup_join
from careworth.operators.ordering import POSITION_COLUMN, with_position

_WORD_BITS = 64


def with_distinct_count(
    groups: DataFrame,
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add each group's count of distinct non-null ``value_column`` values in ``df`` to ``groups``.

    ``count(DISTINCT ...)`` shuffles one row per group and value, which is every row of a
    long-format table. Instead, this numbers the groups and encodes each value's group membership
    as a bitmask.
    """
    numbered_groups = with_position(groups, by)
    bit_positions = numbered_groups.selectExpr(
        *by,
        f"{POSITION_COLUMN} div {_WORD_BITS} AS word",
        f"{POSITION_COLUMN} % {_WORD_BITS} AS bit",
    )
    counts = (
        lookup_join(
            df.select(*by, value_column), bit_positions, by, spread_by=value_column
        )
        .groupBy(value_column, "word")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .groupBy("word", "bits")
        .agg(count(value_column).alias("members"))
        .selectExpr("*", f"explode(sequence(0, {_WORD_BITS - 1})) AS bit")
        .filter("bit_get(bits, bit) = 1")
        .groupBy(expr(f"word * {_WORD_BITS} + bit AS {POSITION_COLUMN}"))
        .agg(F.sum("members").alias(output_column))
    )
    return numbered_groups.join(counts, POSITION_COLUMN).drop(POSITION_COLUMN)
