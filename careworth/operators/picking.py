"""Deduplication and top-N selection per key, with map-side limits applied before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number

from careworth.operators.ordering import POSITION_COLUMN, with_group_position

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each key's row with the smallest ``order_by``, which must be unique within the key."""
    return top_n_per_group(df, keys, [order_by], 1).drop(POSITION_COLUMN)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Rows tied on version must be exact duplicates."""
    return top_n_per_group(df, keys, [desc(name) for name in version_columns], 1).drop(
        POSITION_COLUMN
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``sort_position``.

    Below the window group limit threshold, Spark applies the rank limit in each task before the
    shuffle. For larger ``n``, rows are ranked using range partitioning instead.
    """
    if n < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*by).orderBy(*order_by)
        ranked_df = df.withColumn(POSITION_COLUMN, row_number().over(window))
    else:
        ranked_df = with_group_position(df, by, order_by)
    return ranked_df.filter(f"{POSITION_COLUMN} <= {n:d}").selectExpr(
        f"* EXCEPT ({POSITION_COLUMN})",
        f"bigint({POSITION_COLUMN}) AS {POSITION_COLUMN}",
    )
