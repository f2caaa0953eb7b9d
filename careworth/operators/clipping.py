"""Iterative sigma clipping: remove outliers until none remain."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from careworth.functions.literals import sql_double
from careworth.operators.staging import local_table

_SCHEMA = """metric STRING, rounds BIGINT, kept BIGINT, removed BIGINT,
             min_value DOUBLE, max_value DOUBLE, mean_value DOUBLE"""


@dataclass
class _ClipRange:
    column: str
    low: float = -math.inf
    high: float = math.inf
    cuts: int = 0

    def summary(self) -> str:
        in_range = (
            f"{self.column} BETWEEN {sql_double(self.low)} AND {sql_double(self.high)}"
        )
        inlier = f"if({in_range}, {self.column}, NULL)"
        return f"""struct(count({inlier}) AS kept, count_if(NOT ({in_range})) AS removed,
                          min({inlier}) AS lowest, max({inlier}) AS highest,
                          avg({inlier}) AS mean, stddev_pop({inlier}) AS spread)"""

    def cut(self, summary: Row, sigmas: float, tolerance: float) -> bool:
        """Tighten the bounds around the mean and return whether any values were excluded."""
        max_deviation = sigmas * summary.spread + tolerance
        low = summary.mean - max_deviation
        high = summary.mean + max_deviation
        if not (summary.lowest < low or summary.highest > high):
            return False
        self.low, self.high, self.cuts = (
            max(self.low, low),
            min(self.high, high),
            self.cuts + 1,
        )
        return True


def iterative_sigma_clip(
    df: DataFrame, columns: Sequence[str], sigmas: float = 3.0, tolerance: float = 1e-9
) -> DataFrame:
    """Sigma-clip each non-empty column until convergence and return its summary statistics.

    Each iteration excludes values more than ``sigmas`` standard deviations from the mean. The
    inliers always form a range, so the data is never rewritten: an iteration is one aggregation
    of ``df``, which should be staged, over all columns that have not yet converged.
    """
    active_ranges = [_ClipRange(column) for column in columns]
    results = []
    while active_ranges:
        (summaries,) = df.selectExpr(
            *(bounds.summary() for bounds in active_ranges)
        ).collect()
        current_ranges, active_ranges = active_ranges, []
        for bounds, summary in zip(current_ranges, summaries):
            if not summary.kept:
                continue
            if bounds.cut(summary, sigmas, tolerance):
                active_ranges.append(bounds)
            else:
                stats = (summary.lowest, summary.highest, summary.mean)
                results.append(
                    (bounds.column, bounds.cuts, summary.kept, summary.removed, *stats)
                )
    return local_table(df.sparkSession, results, _SCHEMA)
