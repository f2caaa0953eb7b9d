"""Resample sources to target weights by entropy balancing, using only DataFrame functions.

Among the sampling rates that meet each source's target word count, those closest in relative
entropy to one copy per document are ``min(max_copies, exp(tilt * size))`` (Hainmueller, 2012). The
per-source tilts minimise the convex dual and are found with Newton's method. A downsampled source
therefore drops its long documents first, retaining as many distinct documents as possible, and an
upsampled source repeats its long documents first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    least,
    lit,
    regexp_count,
    when,
)

from careworth.llm.corpus import (
    replicate_documents,
    document_id,
    row_hash,
    row_tag,
    required_task_count,
    text_or_empty,
)
from careworth.operators.joins import lookup_join, null_safe_join
from careworth.operators.ordering import (
    POSITION_COLUMN,
    RunningAggregate,
    with_position,
    with_running_aggregates,
)
from careworth.operators.staging import stage, stage_with_count, stage_with_metrics

SIZES_PER_TASK = 10_000
_MAX_NEWTON_STEPS = 100
# Fractional word counts are summed as fixed-point integers, so the sum is exact in any order.
_FIXED_POINT_SCALE = 2**12


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin by code point, nulls last."""
    sources = with_position(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[(col(POSITION_COLUMN) - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute the number of ``copies`` of each row in the mix, without shuffling any text.

    The other columns are ``doc_id``, ``row_hash``, ``source``, ``size`` in words, ``source_size``,
    the source's ``target`` and the row's sampling ``rate``. Each source deviates from its target by
    at most about half its longest document, and the result is deterministic regardless of
    partitioning. Null is treated as a regular source, duplicate rows are counted separately, and
    texts with no words get zero copies.

    Args:
        weights: ``(source, weight)`` rows. Sources without a positive weight are excluded, and
            multiple weights for the same source are summed.
        budget: the word count of the mix as a multiple of the corpus's, allocated by weight. Each
            source is capped at ``max_copies`` times its size, and the excess is redistributed.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError("max_copies must be at least 1, and the budget not negative")
    word_count = (
        regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size")
    )
    rows = stage(
        documents.select(
            document_id(), row_hash("source"), row_tag(), "source", word_count
        )
    )
    # Rates depend only on source and size, so work with aggregated counts until the rounding step.
    sizes, size_count = stage_with_count(rows.groupBy("source", "size").count())
    num_tasks = required_task_count(size_count, SIZES_PER_TASK)
    sizes = sizes.coalesce(num_tasks)
    tilts = _solve_tilts(
        sizes,
        _compute_source_targets(sizes, weights, budget, max_copies),
        max_copies,
        num_tasks,
    )
    joined = lookup_join(rows, tilts, ["source"], spread_by="tag")
    return _round_sampling_rates(
        joined.select(
            *rows.columns, "source_size", "target", _sampling_rate(max_copies)
        )
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Resample documents according to ``plan_mix``. Copies retain all columns, including the ID."""
    return replicate_documents(
        documents, plan_mix(documents, weights, budget, max_copies), "source"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(weight * level, cap)``.

    Sources reach their caps in order of size divided by weight. Assuming that all preceding sources
    are capped gives a lower bound on the shared level. The bound is tight for one source, so the
    level is the maximum of these bounds.
    """
    totals = sizes.groupBy("source").agg(expr("sum(size * count) AS source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources, metrics = stage_with_metrics(
        null_safe_join(totals, positive_weights, ["source"], "left").fillna(
            {"weight": 0}
        ),
        size=expr("coalesce(sum(source_size), 0)"),
    )
    running_totals = with_running_aggregates(
        sources.filter("weight > 0"),
        [],
        [expr("source_size / weight"), "source"],
        size_before=RunningAggregate("sum", "source_size"),
        weight_after=RunningAggregate("sum", "weight", "after"),
    )
    remaining_budget = budget * metrics["size"] - max_copies * col("size_before")
    (level,) = running_totals.agg(
        F.max(remaining_budget / expr("weight + weight_after"))
    ).first()
    target = least(max_copies * col("source_size"), (level or 0.0) * col("weight"))
    return sources.select(
        "source", "source_size", target.cast("double").alias("target")
    )


def _sampling_rate(max_copies: int) -> Column:
    rate = f"if(size = 0 OR target = 0, 0, least({max_copies}, exp(tilt * size)))"
    return expr(rate).alias("rate")


def _exact_sum(value: str) -> Column:
    """Sum ``value`` as a decimal so that the result does not depend on row order."""
    return expr(f"double(sum(CAST({value} AS DECIMAL(38, 6))))")


def _solve_tilts(
    sizes: DataFrame, targets: DataFrame, max_copies: int, num_tasks: int
) -> DataFrame:
    """Solve for every source's ``tilt``, with one aggregation over ``sizes`` per Newton step.

    The dual's gradient is ``taken - target`` and its Hessian is diagonal. Steps use the logarithm
    of ``taken``, which is nearly linear in the tilt. If a step leaves the interval that brackets
    the solution, the solver falls back to bisection.
    """
    max_tilt = lit(math.log(max_copies))
    is_capped = col("target") >= max_copies * col("source_size")
    state = targets.withColumns(
        {
            "tilt": when(is_capped, max_tilt).otherwise(0.0),
            "low": expr("least(0, ln(try_divide(target, source_size))) - 1"),
            "high": max_tilt,
        }
    )
    newton_update = (
        "tilt + ln(try_divide(target, taken)) * try_divide(taken, curvature)"
    )
    for _ in range(_MAX_NEWTON_STEPS):
        next_state = (
            lookup_join(sizes, state, ["source"], spread_by="size")
            .select("*", _sampling_rate(max_copies))
            .groupBy(*state.columns)
            .agg(
                _exact_sum("rate * count * size").alias("taken"),
                _exact_sum(
                    f"if(tilt * size <= ln({max_copies}), rate * count * size * size, 0)"
                ).alias("curvature"),
            )
            .withColumns(
                {
                    "solved": expr(
                        "abs(taken - target) <= greatest(0.25, 1e-9 * target)"
                    ),
                    "low": expr("if(taken < target, tilt, low)"),
                    "high": expr("if(taken < target, high, tilt)"),
                    "step": expr(newton_update),
                }
            )
            .withColumn(
                "tilt",
                expr(
                    "if(solved, tilt, if(low < step AND step < high, step, (low + high) / 2))"
                ),
            )
        )
        next_state, metrics = stage_with_metrics(
            next_state.coalesce(num_tasks), unsolved=expr("count_if(NOT solved)")
        )
        state = next_state.select(*state.columns)
        if not metrics["unsolved"]:
            return state.drop("low", "high")
    raise ArithmeticError(
        f"the rates of {metrics['unsolved']} sources did not converge"
    )


def _round_sampling_rates(rates: DataFrame) -> DataFrame:
    """Round all rates down, then round rows up while that moves the source closer to its target.

    Rows are ranked as in Pareto sampling (Rosen, 1997), so the probability of rounding up is about
    the fractional part of the rate. The random draw is derived from a hash of the row.
    """
    draw = f"(shiftrightunsigned(xxhash64(doc_id, row_hash), 12) + 0.5D) / {2**52}"
    fractions = rates.withColumns(
        {
            "turn": expr(
                f"try_divide({draw} * (1 - rate % 1), (1 - {draw}) * (rate % 1))"
            ),
            "owed": expr(f"bigint(rint(rate % 1 * size * {_FIXED_POINT_SCALE}))"),
        }
    )
    ranked = with_running_aggregates(
        fractions,
        ["source"],
        [asc_nulls_last("turn"), "doc_id", "row_hash", "tag"],
        words_before=RunningAggregate("sum", "size"),
        owed_before=RunningAggregate("sum", "owed"),
        owed_after=RunningAggregate("sum", "owed", "after"),
    )
    reduces_error = f"words_before + size / 2 < (owed_before + owed + owed_after) / {_FIXED_POINT_SCALE}"
    copies = f"floor(rate) + int(turn IS NOT NULL AND {reduces_error})"
    return ranked.selectExpr(*rates.columns, f"{copies} AS copies").drop("tag")
