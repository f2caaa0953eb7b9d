"""Recover the original record order of files, since Spark reads their splits in arbitrary order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from careworth.operators.staging import local_table, stage
from careworth.sources.storage import natural_sort_key


def with_file_row_numbers(scan_df: DataFrame) -> DataFrame:
    """Stage a file scan and add a 1-based ``row_no``, ordered by file name and position in the file.

    ``scan_df`` may be filtered and projected, but must not be shuffled.
    """
    indexed_df = scan_df.selectExpr(
        "*",
        "_metadata.file_name AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _id",
    )
    return assign_row_numbers_by_run(
        stage(indexed_df),
        ["_file", "_block"],
        lambda run: (natural_sort_key(run[0]), run[1]),
    )


def assign_row_numbers_by_run(
    staged_df: DataFrame,
    run_cols: Sequence[str],
    sort_key: Callable[[Row], Any] = tuple,
) -> DataFrame:
    """Replace ``run_cols`` and ``_id`` with a global, 1-based ``row_no``.

    A run is a group of rows with the same ``run_cols``, and ``_id`` must be consecutive within it.
    Only the run keys are sorted; a per-run offset converts IDs to row numbers. A scan has roughly
    as many runs as the input splits Spark has already listed for it.
    """
    run_stats = staged_df.groupBy(*run_cols).agg(F.min("_id"), F.count("*")).collect()
    offsets, next_row_no = [], 1
    for *key, first_id, count in sorted(run_stats, key=sort_key):
        offsets.append((*key, next_row_no - first_id))
        next_row_no += count
    key_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in staged_df.select(*run_cols).dtypes
    )
    offsets_df = local_table(
        staged_df.sparkSession, offsets, f"{key_ddl}, _offset BIGINT"
    )
    return staged_df.join(broadcast(offsets_df), list(run_cols)).selectExpr(
        "_id + _offset AS row_no", *staged_df.drop(*run_cols, "_id").columns
    )
