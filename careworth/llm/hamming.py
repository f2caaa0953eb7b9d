"""Link 64-bit fingerprints within a Hamming distance, using deletion-variant signatures.

When split into ``d // 2 + 1`` segments, two fingerprints within distance ``d`` have a segment that
differs in at most one bit. Each fingerprint is indexed under 64 segment variants, each with one bit
masked as a wildcard, so every such pair shares a variant. Candidates are grouped by variant, and
each group is verified within its task, which emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, explode, expr, sequence

from careworth.operators.joins import lookup_join

# Skewed variants with more fingerprints than this are sliced, with one tile per pair of slices.
FINGERPRINTS_PER_SLICE = 25_000
# Approximate number of group members verified per chunk.
_MEMBERS_AT_ONCE = 250_000


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(source, target)`` edges that connect fingerprints within ``max_distance``.

    The edges form the same connected components as the full set of matching pairs.

    Args:
        fingerprints: a staged DataFrame with distinct longs in its ``fingerprint`` column.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance lies between 0 and 63")
    groups = _build_candidate_groups(
        _split_into_segments(fingerprints, max_distance // 2 + 1)
    )
    verify = partial(_verify_batches, max_distance=max_distance)
    return groups.mapInArrow(verify, "source LONG, target LONG")


def _split_into_segments(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Explode each fingerprint into segments, with bits ``low`` to ``high`` as ``value``."""
    bounds = [64 * segment // num_segments for segment in range(num_segments + 1)]
    spans = ", ".join(
        f"({low} AS low, {end - 1} AS high)" for low, end in pairwise(bounds)
    )
    return fingerprints.selectExpr("fingerprint", f"inline(array({spans}))").withColumn(
        "value",
        expr("shiftrightunsigned(shiftleft(fingerprint, 63 - high), 63 - high + low)"),
    )


def _with_variants(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per ``wildcard`` bit, with that bit cleared in ``variant``."""
    return segments.withColumn("wildcard", explode(sequence("low", "high"))).withColumn(
        "variant", expr("value & ~shiftleft(1L, wildcard - low)")
    )


def _build_candidate_groups(segments: DataFrame) -> DataFrame:
    """Collect ``members`` per variant (per tile if skewed), keeping groups that may add an edge."""
    signature_cols = ["wildcard", "variant"]
    value_counts = segments.groupBy("low", "high", "value").count()
    skewed = (
        _with_variants(value_counts.filter(col("count") > FINGERPRINTS_PER_SLICE))
        .groupBy(*signature_cols)
        .agg(ceil(F.sum("count") / FINGERPRINTS_PER_SLICE).alias("slices"))
    )
    tiled = (
        lookup_join(
            _with_variants(segments),
            skewed,
            signature_cols,
            "left",
            spread_by="fingerprint",
        )
        .fillna({"slices": 1})
        .withColumn("own", expr("pmod(xxhash64(fingerprint), slices)"))
        .withColumn("other", explode(expr("sequence(0L, slices - 1)")))
        .selectExpr(
            *signature_cols,
            "least(own, other) * slices + greatest(own, other) AS tile",
            "wildcard = low AS is_first",
            "fingerprint",
        )
    )
    # Identical segments collide in every variant, so verify them only in the first.
    wildcard_varies = "getbit(bit_or(fingerprint) ^ bit_and(fingerprint), wildcard) = 1"
    return (
        tiled.repartition(*signature_cols, "tile")
        .groupBy(*signature_cols, "tile", "is_first")
        .agg(
            collect_list("fingerprint").alias("members"),
            expr(f"count(*) > 1 AND (is_first OR {wildcard_varies})").alias("may_link"),
        )
        .filter("may_link")
        .select("members")
    )


def _verify_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["members"]
        chunk_ids = groups.offsets.to_numpy()[:-1] // _MEMBERS_AT_ONCE
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(groups)]
        ):
            yield _verify_candidates(groups[start:end], max_distance)


def _verify_candidates(groups: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return an edge from each fingerprint to the smallest in its component within ``groups``.

    If the bits are split across ``max_distance + 1`` interleaved masks, two matching fingerprints
    are equal under at least one mask. Each group is therefore sorted by each masked value in turn,
    and only members of the same run of equal values are compared.
    """
    members = groups.flatten().to_numpy().view(np.uint64)
    group_ids = groups.value_parent_indices().to_numpy()
    fingerprints, node = np.unique(members, return_inverse=True)
    root = np.arange(len(fingerprints))
    for first_bit in range(max_distance + 1):
        masked = members & np.uint64(
            sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        )
        component_size = np.bincount(root[node])[root[node]]
        order = np.lexsort((-component_size, masked, group_ids))
        ends = (
            np.flatnonzero(
                (np.diff(group_ids[order]) != 0) | (np.diff(masked[order]) != 0)
            )
            + 1
        )
        _link_runs(
            fingerprints, root, node[order], np.r_[0, ends, len(order)], max_distance
        )
    non_root = fingerprints != fingerprints[root]
    signed = fingerprints.view(np.int64)
    return pa.record_batch(
        {"source": signed[non_root], "target": signed[root[non_root]]}
    )


def _link_runs(
    fingerprints: np.ndarray,
    root: np.ndarray,
    node: np.ndarray,
    bounds: np.ndarray,
    max_distance: int,
) -> None:
    """Union the matching members of each run, comparing them at increasing cyclic offsets.

    A member stops early once it is connected to the run's first member. This preserves
    connectivity: for any matching pair, either one member scans the whole run or both are connected
    to the first. A dense cluster of near duplicates thus takes a few iterations, not one per member.
    """
    sizes = np.diff(bounds)
    run_start = np.repeat(bounds[:-1], sizes)
    run_size = np.repeat(sizes, sizes)
    active = np.arange(len(node))
    for offset in count(1):
        unconnected = root[node[active]] != root[node[run_start[active]]]
        active = active[unconnected & (run_size[active] > offset)]
        if not len(active):
            return
        candidates = (
            run_start[active] + (active - run_start[active] + offset) % run_size[active]
        )
        left, right = node[active], node[candidates]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        _union_components(root, left[is_match], right[is_match])


def _union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair in place, pointing every node at the smallest member of its component."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root[:] = root[root]
