"""Exact, linearly interpolated quantiles that scale to large tables.

Spark's ``percentile`` collects all of a group's distinct values in one task, and
``percentile_approx`` does not interpolate, so neither gives an exact cutoff for a large table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from careworth.functions.literals import sql_double
from careworth.operators.ordering import RunningAggregate, with_running_aggregates

# Maximum number of values to sort in a single task.
SORT_LIMIT = 100_000

# Each pass splits the search range into equal-frequency buckets and retains those around the
# target rank. The margin covers the sketch error, which is at most a quarter of a bucket.
_NUM_BUCKETS = 500
_MARGIN_BUCKETS = 1
_RETAINED_BUCKETS = 2 * _MARGIN_BUCKETS + 3


def _as_fraction(probability: float) -> Fraction:
    """Convert a probability to a fraction for exact rank arithmetic, e.g. 0.3 * 10 is exactly 3."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {probability}")
    return Fraction(probability).limit_denominator(1_000_000)


@dataclass(frozen=True)
class _QuantileBounds:
    """Inclusive bounds on the two neighbouring values used to interpolate a quantile."""

    column: str
    share: Fraction
    low: float = -math.inf
    high: float = math.inf

    @property
    def _inside(self) -> str:
        value = self.column
        low = sql_double(self.low)
        high = sql_double(self.high)
        return f"if({value} > {low} AND {value} < {high}, {value}, NULL)"

    @property
    def _rank_inside(self) -> str:
        """SQL for the lower neighbour's zero-based rank among values strictly within the bounds."""
        rank = f"(count({self.column}) - 1) * {self.share.numerator} div {self.share.denominator}"
        return f"{rank} - count_if({self.column} <= {sql_double(self.low)})"

    def sketch(self) -> str:
        """Return aggregate SQL for the bucket edges, count and target rank within the bounds."""
        probabilities = ", ".join(
            f"{bucket / _NUM_BUCKETS}D" for bucket in range(_NUM_BUCKETS + 1)
        )
        edges = f"percentile_approx({self._inside}, array({probabilities}), {4 * _NUM_BUCKETS})"
        size = f"count({self._inside})"
        return f"struct({edges} AS edges, {size} AS size, {self._rank_inside} AS rank)"

    def narrowed(self, sketch: Row) -> _QuantileBounds:
        """Return bounds narrowed to the buckets that may contain either neighbour."""
        if not sketch.size:
            return self
        low_idx = math.floor(sketch.rank / sketch.size * _NUM_BUCKETS) - _MARGIN_BUCKETS
        high_idx = (
            math.ceil((sketch.rank + 2) / sketch.size * _NUM_BUCKETS) + _MARGIN_BUCKETS
        )
        return replace(
            self,
            low=sketch.edges[min(low_idx, _NUM_BUCKETS)] if low_idx >= 0 else self.low,
            high=(
                sketch.edges[max(high_idx, 0)]
                if high_idx <= _NUM_BUCKETS
                else self.high
            ),
        )

    def neighbours(self) -> str:
        """Return aggregate SQL that sorts the values within the bounds to find both neighbours.

        An out-of-range rank corresponds to a value equal to one of the bounds.
        """
        low = sql_double(self.low)
        high = sql_double(self.high)
        values = f"concat(array({low}), sort_array(collect_list({self._inside})), array({high}))"
        max_idx = f"count({self._inside}) + 1"
        below, above = (
            f"{values}[int(least(greatest({self._rank_inside} + {offset}, 0), {max_idx}))]"
            for offset in (1, 2)
        )
        return (
            f"struct(count({self.column}) AS size, {below} AS below, {above} AS above)"
        )

    def quantile(self, neighbours: Row) -> float | None:
        """Interpolate linearly between the neighbours, or return None if there are no values."""
        if not neighbours.size:
            return None
        weight = float((neighbours.size - 1) * self.share % 1)
        if not weight or neighbours.below == neighbours.above:
            return neighbours.below
        return neighbours.below + (neighbours.above - neighbours.below) * weight


def exact_quantiles(
    rows: DataFrame,
    quantile_specs: Sequence[tuple[str, float]],
    row_count: int | None = None,
) -> list[float | None]:
    """Return the global quantile for each ``(column, probability)``, or None if it has no values.

    Only sketches are shuffled. Each pass reduces the candidate values by a factor of 100 until
    one task can sort the rest, so a billion rows take three passes. ``rows`` should be staged.
    """
    bounds = [
        _QuantileBounds(column, _as_fraction(prob)) for column, prob in quantile_specs
    ]
    num_candidates = rows.count() if row_count is None else row_count
    while num_candidates > SORT_LIMIT:
        (sketches,) = rows.selectExpr(*(bound.sketch() for bound in bounds)).collect()
        bounds = [bound.narrowed(sketch) for bound, sketch in zip(bounds, sketches)]
        num_candidates = (
            max(sketch.size for sketch in sketches) * _RETAINED_BUCKETS // _NUM_BUCKETS
        )
    (result_row,) = rows.selectExpr(*(bound.neighbours() for bound in bounds)).collect()
    return [bound.quantile(neighbours) for bound, neighbours in zip(bounds, result_row)]


def quantiles_by_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group, with a quantile column for each entry in ``probabilities``.

    Groups with only null values are omitted. Rows are first counted per distinct value, then
    ranked using running totals over range partitions.
    """
    value_counts = (
        rows.filter(f"{column} IS NOT NULL").groupBy(*group_cols, column).count()
    )
    ranked = with_running_aggregates(
        value_counts,
        group_cols,
        [column],
        _lower=RunningAggregate("sum", "count"),
        _higher=RunningAggregate("sum", "count", "after"),
    )

    def quantile_sql(prob: Fraction) -> str:
        rank_numerator = f"(_lower + count + _higher - 1) * {prob.numerator}"
        below = f"max(if(_lower <= {rank_numerator} div {prob.denominator}, {column}, NULL))"
        above = f"max(if(_lower <= {rank_numerator} div {prob.denominator} + 1, {column}, NULL))"
        weight = f"max({rank_numerator} % {prob.denominator}) / {prob.denominator}"
        return f"{below} + ({above} - {below}) * ({weight})"

    return ranked.groupBy(*group_cols).agg(
        *(
            expr(f"{quantile_sql(_as_fraction(prob))} AS {name}")
            for name, prob in probabilities.items()
        )
    )
