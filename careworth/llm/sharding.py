"""Assign documents to shards of nearly equal byte size, keeping identical texts in one shard.

Groups of identical texts are balanced by Karmarkar-Karp differencing, one block of groups per task.
Large groups are assigned first. Each block is then seeded with a partial partition holding its
share of the existing shard loads, so together the blocks offset the skew from the large groups.
A final block uses the exact loads to correct the remaining imbalance.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import count
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, pmod, xxhash64

from careworth.llm.corpus import (
    document_id,
    row_tag,
    required_task_count,
    text_or_empty,
)
from careworth.operators.joins import lookup_join
from careworth.operators.ordering import POSITION_COLUMN, with_group_position
from careworth.operators.quantiles import exact_quantiles
from careworth.operators.staging import stage, stage_with_count

GROUPS_PER_TASK = 20_000
# Bytes that a document occupies in a shard in addition to its text.
RECORD_OVERHEAD = 8

# One subset of a partial partition: (load, member indices).
_Subset = tuple[int, list[int]]


def difference(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Assign each of ``sizes`` to a shard by Karmarkar-Karp differencing, given initial ``loads``.

    Each size starts as its own partial partition. The loads form one more, with shard ``s`` encoded
    as member ``~s``. The two partitions with the largest spread are merged until one remains.
    """
    num_shards, tiebreaker = len(loads), count()

    def make_heap_entry(subsets: list[_Subset]) -> tuple[int, int, list[_Subset]]:
        """Build a heap entry with subsets in descending load order. Empty subsets are implicit."""
        subsets.sort(key=itemgetter(0), reverse=True)
        min_load = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_load - subsets[0][0], next(tiebreaker), subsets

    heap = [make_heap_entry([(size, [index])]) for index, size in enumerate(sizes)]
    heap.append(make_heap_entry([(load, [~shard]) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        first = heapq.heappop(heap)[-1]
        second = heapq.heappop(heap)[-1]
        # Pair subsets in reverse order, so each partition's largest match the other's empty ones.
        first_unpaired = num_shards - len(second)
        second_unpaired = num_shards - len(first)
        merged = map(
            _merge_subsets, first[first_unpaired:], reversed(second[second_unpaired:])
        )
        heapq.heappush(
            heap,
            make_heap_entry(
                [*first[:first_unpaired], *second[:second_unpaired], *merged]
            ),
        )

    shard_by_index = {}
    for _, members in heap[0][-1]:
        shard_by_index.update(dict.fromkeys(members, ~min(members)))
    return [shard_by_index[index] for index in range(len(sizes))]


def _merge_subsets(first: _Subset, second: _Subset) -> _Subset:
    smaller, larger = sorted((first[1], second[1]), key=len)
    larger.extend(smaller)
    return first[0] + second[0], larger


def balance_groups(groups: DataFrame, num_shards: int) -> DataFrame:
    """Assign a ``shard`` to each ``(group, size)`` row. Both are longs, and ``group`` is unique."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    groups, num_groups = stage_with_count(groups)
    num_blocks = required_task_count(num_groups, max(GROUPS_PER_TASK, 8 * num_shards))
    if num_blocks == 1:
        return _difference_blocks(groups, lit(0), [0] * num_shards)

    # Assign the largest groups first (two per block per shard), as they could skew their blocks.
    # They make up at most half of all groups, so the recursion terminates.
    sizes = groups.selectExpr("double(size) size")
    large_share = 2 * num_blocks * num_shards / num_groups
    (size_threshold,) = exact_quantiles(sizes, [("size", 1 - large_share)], num_groups)
    is_large = col("size") > size_threshold
    block = pmod(xxhash64("group"), lit(num_blocks))
    large_groups = balance_groups(groups.filter(is_large), num_shards)
    loads_per_block = [
        load // num_blocks for load in _compute_shard_loads(large_groups, num_shards)
    ]
    assignments = large_groups.union(
        _difference_blocks(
            groups.filter(~is_large & (block > 0)), block, loads_per_block
        )
    )
    final_block = groups.filter(~is_large & (block == 0))
    return assignments.union(
        _difference_blocks(
            final_block, block, _compute_shard_loads(assignments, num_shards)
        )
    )


def _difference_blocks(groups: DataFrame, block: Column, loads: list[int]) -> DataFrame:
    def assign_shards(table: pa.Table) -> pa.Table:
        table = table.select(["group", "size"]).sort_by("group")
        shard_ids = difference(table["size"].to_pylist(), loads)
        return table.append_column("shard", pa.array(shard_ids, pa.int32()))

    blocks = groups.withColumn("block", block).groupBy("block")
    return stage(blocks.applyInArrow(assign_shards, "group LONG, size LONG, shard INT"))


def _compute_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _group_and_size() -> tuple[Column, Column]:
    """Return the ``group`` (text hash) and ``size`` (bytes) columns.

    A 64-bit hash is enough, since a collision only puts different texts in the same shard.
    """
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD
    return xxhash64(text_or_empty()).alias("group"), size.alias("size")


def _with_shard(rows: DataFrame, num_shards: int, spread_by: str) -> DataFrame:
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    assignments = balance_groups(groups, num_shards).drop("size")
    return lookup_join(rows, assignments, ["group"], spread_by=spread_by)


def build_shard_manifest(documents: DataFrame, num_shards: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` without shuffling text.

    A row's size is its text's UTF-8 byte length plus ``RECORD_OVERHEAD``. Null and empty texts form
    one group with checksum 0. Slots are 0-based row numbers within a shard, ordered by ID with
    nulls first; duplicate rows each get their own slot. Size ties are broken by text hash, so the
    result is deterministic. A group larger than the average shard size gets its own shard.
    """
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    rows = stage(
        documents.select(document_id(), row_tag(), *_group_and_size(), checksum)
    )
    sharded = _with_shard(rows, num_shards, spread_by="tag")
    numbered = with_group_position(sharded, ["shard"], ["doc_id", "group", "tag"])
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", f"{POSITION_COLUMN} - 1 AS slot"
    )


def write_shards(documents: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write ``doc_id`` and ``text`` as Parquet to ``output_dir/shard=<n>``.

    ``output_dir`` must not already exist.
    """
    rows = documents.select(document_id(), "text", *_group_and_size())
    sharded = _with_shard(rows, num_shards, spread_by="doc_id").select(
        "doc_id", "text", "shard"
    )
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
