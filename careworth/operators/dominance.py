"""Two-dimensional Pareto tiers (non-dominated sorting) for groups of any size.

A point's tier is the length of the longest dominance chain ending at that point, so it depends on
every point with lower cost and higher merit. Large groups are therefore partitioned into a grid of
tiles by cost and merit. A tile needs only one point per tier from each of its two predecessors, so
the grid is processed as a wavefront, with the tiles of each diagonal running in parallel. A group
that fits in one tile completes in the first wave.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from careworth.operators.joins import union_all
from careworth.operators.kernels import sweep_tile
from careworth.operators.ordering import RunningAggregate, with_running_aggregates
from careworth.operators.staging import stage, stage_partitioned

# Maximum number of distinct points per tile, and therefore per task.
POINTS_PER_TILE = 250_000

_TILE_KEYS = ("grid", "cost_tile", "merit_tile")


def compute_dominance_tiers(
    rows: DataFrame, by: str, cost: str, merit: str
) -> DataFrame:
    """Return the ``tier`` of each distinct ``(by, cost, merit)``. Cost and merit must not be null.

    A point dominates another in its group if it has both strictly lower cost and strictly higher
    merit. Non-dominated points are tier 1. Any other point's tier is one more than the highest
    tier among the points that dominate it.
    """
    points = stage(
        rows.select(by, cost, merit).distinct().toDF("grid", "cost", "merit")
    )
    max_group_size = _max_group_size(points, ["grid"])
    if max_group_size <= POINTS_PER_TILE:
        tiers = _sweep_tiles(
            _init_sweep_state(points.selectExpr("*", "1L AS bands"), "0L", "0L")
        )
    else:
        tiers = _wavefront_sweep(*_partition_into_tiles(points, max_group_size))
    return tiers.selectExpr(
        f"grid AS {by}", f"cost AS {cost}", f"merit AS {merit}", "tier"
    )


def _max_group_size(points: DataFrame, keys: list[str]) -> int:
    ((size,),) = points.groupBy(*keys).count().agg(F.max("count")).collect()
    return size or 0


def _init_sweep_state(points: DataFrame, cost_band: str, merit_band: str) -> DataFrame:
    """Project points to the schema exchanged between tiles.

    The ``*_band`` columns locate a point in the grid; the ``*_tile`` columns route it to a tile.
    """
    return points.selectExpr(
        "grid",
        "cost",
        "merit",
        "bands",
        f"{cost_band} AS cost_band",
        f"{merit_band} AS merit_band",
        f"{cost_band} AS cost_tile",
        f"{merit_band} AS merit_tile",
        "0L AS tier",
        "false AS settled",
    )


def _sweep_tiles(points: DataFrame) -> DataFrame:
    schema = points.schema.toNullable()
    return points.groupBy(*_TILE_KEYS).applyInPandas(sweep_tile, schema)


def _partition_into_tiles(
    points: DataFrame, max_group_size: int
) -> tuple[DataFrame, int]:
    """Split large groups into equal-frequency bands on both axes, refining until every tile fits.

    Ties are broken so that a point dominates another if and only if it comes first in both orders.
    """
    count_before = RunningAggregate("sum", "1")
    count_after = RunningAggregate("sum", "1", "after")
    ranked_df = with_running_aggregates(
        points, ["grid"], ["cost", "merit"], cheaper=count_before, dearer=count_after
    )
    ranked_df = with_running_aggregates(
        ranked_df, ["grid"], [desc("merit"), desc("cost")], better=count_before
    )
    ranked_df = stage(
        ranked_df.selectExpr("* EXCEPT (dearer)", "cheaper + 1 + dearer AS size")
    )

    bands = math.ceil(math.sqrt(2 * max_group_size / POINTS_PER_TILE))
    while True:
        tiles = _init_sweep_state(
            ranked_df.selectExpr(
                "*", f"if(size > {POINTS_PER_TILE}, {bands}L, 1L) AS bands"
            ),
            "cheaper * bands div size",
            "better * bands div size",
        )
        if _max_group_size(tiles, list(_TILE_KEYS)) <= POINTS_PER_TILE:
            return tiles, bands
        bands *= 2


def _wavefront_sweep(tiles: DataFrame, bands: int) -> DataFrame:
    staged_df = stage_partitioned(
        tiles.selectExpr("*", "cost_band + merit_band AS wave"), "wave"
    )
    result_dfs, boundary_dfs = [], []
    for wave in range(2 * bands - 1):
        wave_df = staged_df.where(f"wave = {wave}").drop("wave")
        swept_df = stage(_sweep_tiles(union_all([wave_df, *boundary_dfs])))
        result_dfs.append(swept_df.where("settled"))
        boundary_dfs = [swept_df.where("NOT settled")]
    return union_all(result_dfs)
