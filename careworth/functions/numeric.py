"""Null-aware arithmetic for scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from careworth.functions.literals import sql_double


def scale_to_percent(column: str, max_value: float) -> Column:
    """Scale the value to a percentage of a fixed maximum, without clamping."""
    return expr(f"{column} / {sql_double(max_value)} * 100")


def scale_inverted(column: str, min_value: str, max_value: str) -> Column:
    """Min-max scale from 100 at the minimum to 0 at the maximum; null if the two are equal."""
    return expr(f"try_divide({max_value} - {column}, {max_value} - {min_value}) * 100")


def row_mean(columns: Sequence[str], weights: Sequence[float] | None = None) -> Column:
    """Return the (weighted) mean of a row's non-null values, or null if their total weight is 0."""
    terms = list(
        zip(columns, map(sql_double, weights or [1] * len(columns)), strict=True)
    )
    weighted_sum = " + ".join(
        f"coalesce({column} * {weight}, 0)" for column, weight in terms
    )
    total_weight = " + ".join(
        f"if({column} IS NULL, 0, {weight})" for column, weight in terms
    )
    return expr(f"try_divide({weighted_sum}, {total_weight})")


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return expr(" + ".join(f"bigint({column} IS NOT NULL)" for column in columns))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return expr(f"if({denominator} > 0, {numerator} / {denominator}, NULL)")


def round_scaled(column: str, places: int) -> Column:
    """Round to match the published values: scale the double, round half to even, scale back.

    ``round`` and ``bround`` use the decimal representation instead, and round 0.5015 to 0.502.
    """
    return expr(f"rint({column} * {10**places}) / {10**places}")


def exact_mean(column: str, places: int | None = None) -> Column:
    """Aggregate three-decimal values to their mean, rounded half to even if ``places`` is given.

    Values are summed as integer thousandths, so neither row order nor floating-point error affects
    how ties round. Groups with a value too large for this fall back to the floating-point mean.
    """
    if places not in (None, 0, 1, 2, 3):
        raise ValueError("places must lie between 0 and 3")
    thousandths = f"if(abs({column}) < 1e15, bigint(rint({column} * 1000)), NULL)"
    # Two long sums cover the range of one wide decimal sum at a much lower per-row cost.
    high_sum, low_sum = (
        f"sum({thousandths} {operator} {10**9})" for operator in ("div", "%")
    )
    total = f"cast({high_sum} AS DECIMAL(19)) * {10**9} + {low_sum}"
    sums = f"struct({total} AS total, nullif(count({column}), 0) AS count)"
    if places is None:
        mean = "double(sums.total) / (sums.count * 1000)"
    else:
        divisor = f"(sums.count * {10 ** (3 - places)})"
        remainder = f"pmod(sums.total, {divisor})"
        quotient = f"((sums.total - {remainder}) div {divisor})"
        mean = f"({quotient} + int(2 * {remainder} + pmod({quotient}, 2) > {divisor})) / {10**places}"
    exact_result = f"transform(array({sums}), sums -> {mean})[0]"
    return expr(
        f"if(count({thousandths}) = count({column}), {exact_result}, avg({column}))"
    )


def correlation(x: str, y: str) -> Column:
    """Aggregate two columns to their Pearson correlation. Both must be null in the same rows.

    Returns null for fewer than three pairs or a constant column, where ``corr`` fails or is
    unreliable.
    """
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    is_defined = f"count({x}) >= 3 AND {both_vary}"
    stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
    return expr(
        f"if({is_defined}, try_divide(covar_pop({x}, {y}), {stddev_product}), NULL)"
    )
