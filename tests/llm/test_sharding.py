"""Tests for shard invariants and Karmarkar-Karp differencing against a reference implementation."""

import random
import zlib

import pytest

from careworth.llm import queries, sharding
from careworth.llm.sharding import (
    balance_groups,
    difference,
    build_shard_manifest,
    write_shards,
)
from careworth.operators.staging import local_table
from tests.comparing import assert_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_edge_case_df,
    generate_text,
)


def compute_shard_loads(sizes, assignments, loads):
    loads = list(loads)
    for size, shard in zip(sizes, assignments, strict=True):
        loads[shard] += size
    return loads


def reference_shard_loads(sizes, num_shards):
    partials = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partials) > 1:
        first, second, *others = sorted(
            partials, key=lambda loads: min(loads) - max(loads)
        )
        partials = [
            *others,
            sorted(map(sum, zip(first, reversed(second))), reverse=True),
        ]
    return sorted(partials[0])


@pytest.mark.parametrize("shards", [1, 2, 3, 7])
def test_differencing_matches_reference_loads(shards):
    rng = random.Random(shards)
    initial_loads = [0] * shards
    for count in range(1, 40):
        sizes = [rng.randrange(1, 10**9) for _ in range(count)]
        loads = compute_shard_loads(
            sizes, difference(sizes, initial_loads), initial_loads
        )
        assert sorted(loads) == reference_shard_loads(sizes, shards)


def test_differencing_outperforms_greedy_and_respects_initial_loads():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(compute_shard_loads(sizes, difference(sizes, [0, 0]), [0, 0])) == [
        14,
        16,
    ]
    assert difference([5, 9], [1, 10, 5]) == [2, 0]


@pytest.mark.parametrize("giant", [0, 10**8])
def test_balances_skewed_groups_across_multiple_blocks(spark, monkeypatch, giant):
    monkeypatch.setattr(sharding, "GROUPS_PER_TASK", 500)
    rng = random.Random(0)
    sizes = [
        giant,
        600_000,
        400_000,
        *(int(rng.lognormvariate(6, 1)) + 8 for _ in range(8000)),
    ]
    groups_df = local_table(spark, list(enumerate(sizes)), "group LONG, size LONG")
    assignments = balance_groups(groups_df, 6).toPandas()
    assert sorted(assignments.group) == list(range(len(sizes)))
    loads = [
        load for load in assignments.groupby("shard")["size"].sum() if load != giant
    ]
    assert len(loads) == (5 if giant else 6) and max(loads) - min(loads) <= 50


def test_duplicates_share_a_shard_regardless_of_partitioning(spark, as_if_large):
    texts = [
        generate_text(0, 3) if doc_id % 3 == 0 else generate_text(doc_id, doc_id)
        for doc_id in range(240)
    ]
    docs_df = make_docs_df(spark, texts)
    manifest = build_shard_manifest(docs_df, 5).collect()
    assert len({row.shard for row in manifest if row.doc_id % 3 == 0}) == 1
    for shard in range(5):
        slots = [row.slot for row in sorted(manifest) if row.shard == shard]
        assert slots and slots == list(range(len(slots)))
    assert_rows(build_shard_manifest(docs_df.repartition(3), 5), manifest)


def test_edge_case_rows_appear_in_manifest_and_written_shards(spark, tmp_path):
    manifest_df = build_shard_manifest(make_edge_case_df(spark), 3)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert_rows(manifest_df.select("doc_id", "size", "text_crc32"), expected)
    assert manifest_df.select("shard", "slot").distinct().count() == len(EDGE_CASE_ROWS)
    write_shards(make_edge_case_df(spark), 3, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows(
        written_df.select("doc_id", "text"), [row[:2] for row in EDGE_CASE_ROWS]
    )
    assert_rows(
        written_df.select("doc_id", "shard"),
        manifest_df.select("doc_id", "shard").collect(),
    )


def test_empty_input_returns_empty_manifest(spark):
    assert build_shard_manifest(make_docs_df(spark, []), 3).collect() == []


def test_query_balances_bytes_across_all_shards(spark, data_dir):
    manifest_df = queries.byte_balanced_shards(spark, data_dir)
    loads = dict(manifest_df.groupBy("shard").sum("size").collect())
    assert sorted(loads) == list(range(24))
    assert max(loads.values()) <= 1.001 * min(loads.values())
