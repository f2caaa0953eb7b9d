"""Deterministic k-means clustering that is independent of partitioning.

MLlib initialises its centres by sampling per partition, so repartitioning changes its clusters.
Here k-means++ sampling is driven by hashes of the row IDs. Each sample, and each subsequent Lloyd
iteration, is an aggregation over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careworth.functions.literals import sql_double

_SEEDING_TRIALS = 6


def _squared_distances_sql(features: Sequence[str], centres: np.ndarray) -> str:
    """Build SQL for the array of squared Euclidean distances from a row to each centre."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {sql_double(x)}, 2)" for name, x in zip(features, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(distance_exprs)})"


def _with_nearest_centre(
    rows: DataFrame, features: Sequence[str], centres: np.ndarray, name: str
) -> DataFrame:
    return rows.selectExpr(
        "*", f"{_squared_distances_sql(features, centres)} AS _all"
    ).selectExpr(
        "* EXCEPT (_all)", f"int(array_position(_all, array_min(_all))) - 1 AS {name}"
    )


def k_means(
    rows: DataFrame,
    features: Sequence[str],
    k: int,
    id_column: str,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its ``distance`` to that cluster's mean.

    Produces ``k`` non-empty clusters, or one per distinct feature vector if there are fewer.
    Fitting stops once the fraction of rows closer to another cluster's mean is at most
    ``tolerance``. ``rows`` should be staged and have no null features.
    """
    centres = _seed_centres(rows, features, k, id_column)
    if not len(centres):
        return rows.selectExpr("*", "0 AS cluster", "0D AS distance")
    prev_centres = None
    while True:
        means, reassigned_fraction = _lloyd_step(rows, features, centres, prev_centres)
        if reassigned_fraction <= tolerance:
            # Return the previous assignments, since the current centres are their means.
            distance = f"sqrt({_squared_distances_sql(features, centres)}[cluster]) AS distance"
            return _with_nearest_centre(
                rows, features, prev_centres, "cluster"
            ).selectExpr("*", distance)
        if len(means) < len(centres):
            prev_centres = None
            centres = _reseed_empty_clusters(rows, features, means, len(centres))
        else:
            prev_centres, centres = centres, means


def _lloyd_step(
    rows: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    prev_centres: np.ndarray | None,
) -> tuple[np.ndarray, float]:
    """Run one Lloyd iteration and return the cluster means and the fraction of rows reassigned."""
    assigned_df = _with_nearest_centre(rows, features, centres, "cluster")
    if prev_centres is None:
        assigned_df = assigned_df.selectExpr("*", "-1 AS _was")
    else:
        assigned_df = _with_nearest_centre(assigned_df, features, prev_centres, "_was")
    summary_df = assigned_df.groupBy("cluster").agg(
        expr("count(*) AS members"),
        expr("count_if(cluster <> _was) AS moved"),
        expr(f"array({', '.join(f'avg({name})' for name in features)}) AS mean"),
    )
    _, cluster_sizes, reassigned_counts, means = zip(*sorted(summary_df.collect()))
    return np.array(means), sum(reassigned_counts) / sum(cluster_sizes)


def _reseed_empty_clusters(
    rows: DataFrame, features: Sequence[str], centres: np.ndarray, k: int
) -> np.ndarray:
    """Reinitialise empty clusters at the points farthest from their nearest centre."""
    while len(centres) < k:
        sq_distance = f"array_min({_squared_distances_sql(features, centres)})"
        features_sql = ", ".join(features)
        (((sq_distance, farthest),),) = rows.selectExpr(
            f"max(struct({sq_distance}, array({features_sql})))"
        ).collect()
        if not sq_distance:
            break
        centres = np.vstack([centres, farthest])
    return centres


def _seed_centres(
    rows: DataFrame, features: Sequence[str], k: int, id_column: str
) -> np.ndarray:
    """Run several k-means++ initialisations and return the one with the lowest inertia.

    All trials sample their next centre in the same pass over the data.
    """
    trials = [np.empty((0, len(features)))] * _SEEDING_TRIALS
    for _ in range(k):
        sample_exprs = [
            _sample_centre_sql(features, centres, id_column, seed)
            for seed, centres in enumerate(trials)
        ]
        (samples,) = rows.selectExpr(*sample_exprs).collect()
        if samples[0] is None:
            # Every distinct feature vector is already a centre.
            return trials[0]
        trials = [
            np.vstack([centres, point]) for centres, point in zip(trials, samples)
        ]
    inertia_exprs = (
        f"round(avg(array_min({_squared_distances_sql(features, centres)})), 9)"
        for centres in trials
    )
    return trials[np.argmin(rows.selectExpr(*inertia_exprs).first())]


def _sample_centre_sql(
    features: Sequence[str], centres: np.ndarray, id_column: str, seed: int
) -> str:
    """Build aggregate SQL to sample a point, weighted by squared distance to its nearest centre.

    Each row gets an exponentially distributed key with its weight as the rate, and the row with
    the smallest key is selected.
    """
    hash_bits = f"shiftrightunsigned(xxhash64({seed}, {len(centres)}, {id_column}), 12)"
    rate = (
        f"array_min({_squared_distances_sql(features, centres)})"
        if len(centres)
        else "1"
    )
    sampling_key = f"try_divide(-ln(({hash_bits} + 0.5D) / {2**52}), {rate})"
    return f"min_by(array({', '.join(features)}), {sampling_key})"
