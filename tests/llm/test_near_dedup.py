"""Test SimHash against a bitwise majority vote, and clusters against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from careworth.llm import hamming, queries
from careworth.llm.corpus import read_documents
from careworth.llm.hamming import find_spanning_edges
from careworth.llm.near_dedup import drop_near_duplicates, find_near_duplicates, simhash
from careworth.operators.staging import local_table
from tests.comparing import assert_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_edge_case_df,
    generate_text,
)

MASK_64_BITS = 2**64 - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    offsets = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in offsets
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def reference_near_pairs(fingerprints, max_distance):
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) & MASK_64_BITS
        ).bit_count() <= max_distance:
            yield left, right


def flip_random_bits(rng, value, count):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_simhash_matches_majority_vote_of_shingle_hashes():
    texts = [
        "One",
        "a b c",
        "a b c d",
        "A\tb\vc\r\nd É",
        "x " * 50,
        "a\x1cb\x85c d e f",
    ]
    for text in texts + [text or "" for _, text, _ in EDGE_CASE_ROWS]:
        assert simhash(text, 4) & MASK_64_BITS == reference_simhash(text)


@pytest.mark.parametrize(
    "distance, per_slice", [(4, 25_000), (4, 15), (1, 25_000), (7, 25_000)]
)
def test_spanning_edges_preserve_connected_components(
    spark, monkeypatch, distance, per_slice
):
    monkeypatch.setattr(hamming, "FINGERPRINTS_PER_SLICE", per_slice)
    monkeypatch.setattr(hamming, "_MEMBERS_AT_ONCE", 500)
    rng, values = random.Random(distance), [0, MASK_64_BITS]
    for _ in range(700):
        values.append(flip_random_bits(rng, values[-1], distance + rng.randrange(2)))
    cluster_center = rng.getrandbits(64)
    values += [
        flip_random_bits(rng, cluster_center, rng.randrange(distance + 4))
        for _ in range(700)
    ]
    signed_values = {value - (value >> 63 << 64) for value in values}
    fingerprints_df = local_table(
        spark, [(value,) for value in signed_values], "fingerprint LONG"
    )
    expected = components(
        signed_values,
        reference_near_pairs(dict(zip(signed_values, signed_values)), distance),
    )
    assert (
        components(
            signed_values, find_spanning_edges(fingerprints_df, distance).collect()
        )
        == expected
    )


def test_keeps_one_document_from_large_near_duplicate_cluster(spark, as_if_large):
    texts = [
        f"{generate_text(0, 4000)} tail{n % 40}" if n % 2 else generate_text(n + 1)
        for n in range(160)
    ]
    fingerprints = {doc_id: simhash(text, 4) for doc_id, text in enumerate(texts)}
    expected = set(
        components(fingerprints, reference_near_pairs(fingerprints, 4)).values()
    )
    assert len(expected) == 81
    deduplicated_rows = drop_near_duplicates(make_docs_df(spark, texts)).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(expected)


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_df(spark)
    max_doc_id = 2**62 + 1
    groups_df = find_near_duplicates(edge_case_df).select(
        "doc_id", "component_id", "kept"
    )
    canonical_rows = [
        (doc_id, doc_id, True) for doc_id in (1, 1, 3, 3, None, -4, 7, max_doc_id)
    ]
    duplicate_rows = [(2, 1), (None, 1), (None, -4), (5, -4), (6, -4)]
    assert_rows(groups_df, canonical_rows + [(*row, False) for row in duplicate_rows])
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in canonical_rows[1:]]
    )
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_query_matches_all_pairs_reference(spark, data_dir):
    docs = read_documents(spark, data_dir).select("doc_id", "text").collect()
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    component_ids = components(fingerprints, reference_near_pairs(fingerprints, 4))
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.near_copies(spark, data_dir), expected)
