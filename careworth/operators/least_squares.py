"""Exact least-squares regression with one numeric covariate and categorical fixed effects.

The design matrix is always rank-deficient, so MLlib's solvers return an approximate fit. The
fitted values are still unique: they are an orthogonal projection, which this module computes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr

from careworth.functions.literals import sql_double
from careworth.operators.joins import lookup_join, null_safe_join
from careworth.operators.staging import local_table, stage_iteration, stage_with_metrics

# Solve the normal equations directly for up to this many effects, and iteratively otherwise.
DIRECT_EFFECTS = 1000
_TOLERANCE = 1e-12
# The residual may not decrease monotonically; fail after this many iterations with no new minimum.
_PATIENCE = 20


def with_fitted_values(
    rows: DataFrame, target: str, covariate: str, factors: Sequence[str], id_column: str
) -> DataFrame:
    """Add the least-squares predictions of ``target`` as a ``fitted`` column.

    Factors are string columns, with null treated as its own level. ``rows`` should be staged.
    """
    marginals, metrics = stage_with_metrics(
        _aggregate_marginal_sums(rows, target, covariate, factors),
        effects=expr("count_if(size(levels) = 1)"),
    )
    if metrics["effects"] > DIRECT_EFFECTS:
        return _fit_by_conjugate_gradients(rows, target, covariate, factors, id_column)

    slope, effects = _solve_normal_equations(marginals.collect())
    fitted_df = rows.selectExpr("*", f"{covariate} * {sql_double(slope)} AS fitted")
    for factor in factors:
        factor_effects = [
            (level, effect)
            for (name, level), effect in effects.items()
            if name == factor
        ]
        effects_df = local_table(
            rows.sparkSession, factor_effects, f"{factor} STRING, _effect DOUBLE"
        )
        fitted_df = null_safe_join(fitted_df, broadcast(effects_df), [factor], "left")
        fitted_df = fitted_df.selectExpr(*rows.columns, "fitted + _effect AS fitted")
    return fitted_df


def _aggregate_marginal_sums(
    rows: DataFrame, target: str, covariate: str, factors: Sequence[str]
) -> DataFrame:
    """Aggregate the normal-equation sums for each level and each co-occurring pair of levels."""
    terms = {"n": "1", "x": covariate, "y": target}
    terms |= {"xx": f"{covariate} * {covariate}", "xy": f"{covariate} * {target}"}
    levels = [f"named_struct('factor', '{name}', 'level', {name})" for name in factors]
    grouping_sets = [
        f"array({', '.join(subset)})"
        for n in (1, 2)
        for subset in combinations(levels, n)
    ]
    return (
        rows.groupBy(*factors)
        .agg(*(expr(f"sum({term}) AS {name}") for name, term in terms.items()))
        .selectExpr(f"explode(array({', '.join(grouping_sets)})) AS levels", *terms)
        .groupBy("levels")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )


def _solve_normal_equations(marginals: list[Row]) -> tuple[float, dict[Row, float]]:
    """Return the slope and per-level effects from the scaled system's minimum-norm solution."""
    levels = [marginal.levels[0] for marginal in marginals if len(marginal.levels) == 1]
    level_index = {level: index for index, level in enumerate(levels, start=1)}
    gram = np.zeros((len(level_index) + 1,) * 2)
    moments = np.zeros(len(level_index) + 1)
    for marginal in marginals:
        i = level_index[marginal.levels[0]]
        j = level_index[marginal.levels[-1]]
        gram[i, j] = gram[j, i] = marginal.n
        if i == j:
            gram[0, i] = gram[i, 0] = marginal.x
            moments[i] = marginal.y
            if marginal.levels[0].factor == levels[0].factor:
                gram[0, 0] += marginal.xx
                moments[0] += marginal.xy
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    scaled_coefs = np.linalg.lstsq(
        gram / np.outer(scale, scale), moments / scale, rcond=_TOLERANCE
    )[0]
    slope, *effects = (scaled_coefs / scale).tolist()
    return slope, dict(zip(levels, effects))


def _fit_by_conjugate_gradients(
    rows: DataFrame, target: str, covariate: str, factors: Sequence[str], id_column: str
) -> DataFrame:
    """Solve ``A fitted = A target`` using the conjugate gradient method.

    ``A`` is the sum of the projections onto each factor and the covariate. Projecting onto a
    factor amounts to taking group means, so every vector remains a DataFrame column.

    Raises:
        ArithmeticError: the residual stopped decreasing before it reached the tolerance.
    """
    ((mean, stddev),) = rows.selectExpr(
        f"avg({covariate})", f"stddev_pop({covariate})"
    ).collect()
    z_score = f"({covariate} - {sql_double(mean)}) / {sql_double(stddev or 1)}"

    def apply_operator(state: DataFrame, vector: str) -> DataFrame:
        ((weight,),) = state.selectExpr(f"avg({z_score} * {vector})").collect()
        result_df = state.selectExpr("*", f"{z_score} * {sql_double(weight)} AS _image")
        for factor in factors:
            means = state.groupBy(factor).agg(avg(vector).alias("_mean"))
            result_df = lookup_join(result_df, means, [factor], spread_by=id_column)
            result_df = result_df.selectExpr(*state.columns, "_image + _mean AS _image")
        return result_df

    def sum_squared_residuals(state: DataFrame) -> float:
        return state.selectExpr("sum(_residual * _residual)").collect()[0][0]

    state = apply_operator(rows, target).selectExpr(
        *rows.columns, "0D AS fitted", "_image AS _residual", "_image AS _direction"
    )
    errors = [sum_squared_residuals(state)]
    while not (error := errors[-1]) <= errors[0] * _TOLERANCE**2:
        if not math.isfinite(error) or len(errors) - np.argmin(errors) > _PATIENCE:
            raise ArithmeticError(f"the fit stalled after {len(errors) - 1} steps")
        state, metrics = stage_iteration(
            apply_operator(state, "_direction"),
            curvature=expr("sum(_direction * _image)"),
        )
        step_size = sql_double(error / metrics["curvature"])
        state = state.selectExpr(
            *rows.columns,
            f"fitted + {step_size} * _direction AS fitted",
            f"_residual - {step_size} * _image AS _residual",
            "_direction",
        )
        errors.append(sum_squared_residuals(state))
        next_direction = f"_residual + {sql_double(errors[-1] / error)} * _direction"
        state = state.withColumn("_direction", expr(next_direction))
    return state.drop("_residual", "_direction")
