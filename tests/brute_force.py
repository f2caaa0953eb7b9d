"""Brute-force reference implementations for verifying the distributed iterative operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np


def group_by_key(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def compute_pareto_tiers(points: Iterable[tuple]) -> dict[tuple, int]:
    """Return the Pareto tier of each (group, cost, merit) point by pairwise comparison."""
    tiers = {}
    for members in group_by_key(set(points), lambda point: point[0]).values():
        for point in sorted(members, key=lambda point: point[1]):
            dominating_tiers = [
                tiers[p] for p in members if p[1] < point[1] and p[2] > point[2]
            ]
            tiers[point] = 1 + max(dominating_tiers, default=0)
    return tiers


def components(edges: Iterable[tuple]) -> set[frozenset]:
    groups = {}
    for src, dst in edges:
        merged = groups.get(src, {src}) | groups.get(dst, {dst})
        groups.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, groups.values()))


def compute_clipped_stats(values: list[float]) -> tuple:
    """Sigma-clip the values and return (passes, kept count, removed count, min, max, mean).

    Only passes that removed a value are counted. The min, max and mean cover the kept values.
    """
    inliers, passes = np.array(values), 0
    while (
        is_outlier := abs(inliers - inliers.mean()) - 3 * inliers.std() > 1e-9
    ).any():
        inliers, passes = inliers[~is_outlier], passes + 1
    return (
        passes,
        len(inliers),
        len(values) - len(inliers),
        inliers.min(),
        inliers.max(),
        inliers.mean(),
    )


def least_squares(
    target: list[float], covariate: list[float], factors: list[list]
) -> np.ndarray:
    """Return least-squares fitted values computed from the full design matrix."""
    dummies = [
        [value == level for value in factor]
        for factor in factors
        for level in set(factor)
    ]
    design_matrix = np.array([covariate, *dummies], dtype=float).T
    return design_matrix @ np.linalg.lstsq(design_matrix, np.array(target))[0]
