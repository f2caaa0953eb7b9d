"""Test merge-tree exact deduplication against dictionary-based and SQL references."""

import random
from collections import defaultdict

import pytest

from careworth.llm import exact_dedup, queries
from careworth.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    text_signature,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.documents import (
    make_docs_df,
    make_edge_case_df,
    get_executed_plan,
    generate_text,
)

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def make_whitespace_duplicates(count):
    """Yield texts with randomized whitespace, a third of which share the same base text."""
    rng = random.Random(0)
    for i in range(count):
        text = generate_text(rng.randrange(count // 2) if i % 3 else -1, 4)
        yield text.replace(" ", rng.choice(["", " ", "\t\n", "\v\f\r", " "]))


def reference_duplicate_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    for members in groups.values():
        _, keep_id = min(members)
        yield from (
            (doc_id, keep_id, len(members), doc_id == keep_id) for _, doc_id in members
        )


@pytest.mark.parametrize("partitions, fan_in", [(1, 8), (11, 2), (11, 3)])
def test_groups_are_independent_of_merge_tree_shape(
    spark, as_if_large, monkeypatch, partitions, fan_in
):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_LEAF", 60)
    texts = list(make_whitespace_duplicates(600))
    groups_df = find_exact_duplicates(
        make_docs_df(spark, texts).repartition(partitions), fan_in
    )
    assert_rows(
        groups_df.select(*DEDUP_RESULT_COLUMNS), reference_duplicate_groups(texts)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    def colliding_signature(text):
        return bytes(32), *text_signature(text)[1:]

    monkeypatch.setattr(exact_dedup, "text_signature", colliding_signature)
    texts = list(make_whitespace_duplicates(60))
    assert_rows(
        find_exact_duplicates(make_docs_df(spark, texts), 2).select(
            *DEDUP_RESULT_COLUMNS
        ),
        reference_duplicate_groups(texts),
    )


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_df(spark)
    duplicate_rows = [
        (1, 1, 4, True),
        (1, 1, 4, False),
        (2, 1, 4, False),
        (None, 1, 4, False),
    ]
    blank_rows = [
        (6, 6, 4, True),
        (5, 6, 4, False),
        (-4, 6, 4, False),
        (None, 6, 4, False),
    ]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 3, None, 7, 2**62 + 1)]
    assert_rows(
        find_exact_duplicates(edge_case_df).select(*DEDUP_RESULT_COLUMNS),
        duplicate_rows + blank_rows + unique_rows,
    )
    deduplicated_df = drop_exact_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(1,), (6,), *(row[:1] for row in unique_rows)],
    )
    assert drop_exact_duplicates(make_docs_df(spark, [])).collect() == []


def test_retained_texts_are_shuffled_once(spark):
    plan = get_executed_plan(
        drop_exact_duplicates(make_docs_df(spark, make_whitespace_duplicates(20)))
    )
    plan_above_scan = plan[: plan.index("LocalTableScan")]
    assert plan_above_scan.count("Exchange") == 1


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), data_dir, "FROM exact_copies"
    )
