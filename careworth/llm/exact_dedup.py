"""Find exact duplicate texts, ignoring whitespace, with a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In round ``r``, merge groups of ``fan_in ** r``
partitions (identified by ``team``) exchange runs, and each partition merges one digest range. Each
range is therefore reduced along its own binomial tree, no task holds much more than one partition
of data, and even a text with a billion duplicates takes one entry per run from the first round on.

Entries are merged only if both their SHA-256 digest and a secondary fingerprint (``witness``: the
text length plus an independent hash) match. Each level passes on only the top-ranked row of each
duplicate group.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from careworth.llm.corpus import (
    document_id,
    filter_kept_documents,
    map_texts,
    row_hash,
    row_tag,
    required_task_count,
)
from careworth.operators.joins import lookup_join
from careworth.operators.staging import stage_with_metrics

# A partition with more rows than this is split into multiple leaves of the merge tree.
ROWS_PER_LEAF = 100_000

_TAGS_PER_PARTITION = 2**33
_WHITESPACE = b" \t\n\v\f\r"
# Fields of a run entry, in sort order. The row to keep sorts first within its duplicate group.
_ENTRY_FIELDS = {
    "digest": ("V32", "digest"),
    "witness": ("V16", "witness"),
    "shortness": ("i8", "-code_points"),
    "unnamed": ("?", "doc_id IS NULL"),
    "doc_id": ("i8", "coalesce(doc_id, 0)"),
    "row_hash": ("i8", "row_hash"),
    "tag": ("i8", "tag"),
    "rows": ("i8", "1L"),
}
_ENTRY_DTYPE = np.dtype([(name, dtype) for name, (dtype, _) in _ENTRY_FIELDS.items()])
_RUNS_SCHEMA = "team LONG, digests LONG, run BINARY"
_GROUPS_SCHEMA = (
    "digest BINARY, witness BINARY, keep_id LONG, keep_tag LONG, group_size LONG"
)


def text_signature(text: str) -> tuple[bytes, bytes, int]:
    """Return the text's SHA-256 digest, secondary fingerprint and code point count.

    The digest and fingerprint ignore ASCII whitespace; the count includes it.
    """
    normalized = text.encode().translate(None, _WHITESPACE)
    fingerprint = len(normalized).to_bytes(8) + xxhash.xxh3_64_digest(normalized)
    return hashlib.sha256(normalized).digest(), fingerprint, len(text)


def find_exact_duplicates(documents_df: DataFrame, fan_in: int = 8) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns ``doc_id``, ``row_hash``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every
    input row. Texts are compared with all ASCII whitespace removed, so null, empty and blank texts
    form one group. The row with the most code points is kept, with ties broken by smallest ID
    (nulls last), then smallest text hash. Exactly one row per group is kept, even among identical
    rows.

    Args:
        fan_in: the number of runs merged in each round; 2 gives the classic binomial tree.
    """
    if fan_in < 2:
        raise ValueError("at least two runs must meet in a round")
    signature = map_texts(
        text_signature, "digest BINARY, witness BINARY, code_points LONG"
    )
    signatures_df = documents_df.select(
        document_id(), row_hash(), signature.alias("signature")
    )
    staged_df, metrics = stage_with_metrics(
        signatures_df.select("doc_id", "row_hash", "signature.*", row_tag()),
        count=count("*"),
        partitions=F.expr(f"coalesce(max(tag) div {_TAGS_PER_PARTITION}, 0) + 1"),
    )
    leaf_count = max(
        metrics["partitions"], required_task_count(metrics["count"], ROWS_PER_LEAF)
    )
    groups_df = _tree_merge(staged_df, leaf_count, fan_in)
    return lookup_join(
        staged_df, groups_df, ["digest", "witness"], "left", spread_by="tag"
    ).selectExpr(
        "doc_id",
        "row_hash",
        "digest",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_tag = tag, true) AS kept",
    )


def drop_exact_duplicates(documents_df: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps for each group, with all its columns."""
    return filter_kept_documents(
        documents_df, find_exact_duplicates(documents_df, fan_in)
    )


def _tree_merge(rows: DataFrame, leaf_count: int, fan_in: int) -> DataFrame:
    """Return the duplicate groups (two or more rows), shuffling the runs once per round."""
    partition_id = f"tag div {_TAGS_PER_PARTITION}"
    row_index = f"tag % {_TAGS_PER_PARTITION}"
    leaf_id = (
        f"pmod(xxhash64({partition_id}, {row_index} div {ROWS_PER_LEAF}), {leaf_count})"
    )
    entries_df = rows.selectExpr(
        f"{leaf_id} div {fan_in} AS team",
        *(f"{expr} AS {name}" for name, (_, expr) in _ENTRY_FIELDS.items()),
    )
    merge_group_size = fan_in
    runs_df = entries_df.mapInArrow(
        partial(_build_initial_runs, ranges=min(merge_group_size, leaf_count)),
        _RUNS_SCHEMA,
    )
    while merge_group_size < leaf_count:
        merge_group_size *= fan_in
        runs_df = _run_merge_round(
            runs_df, fan_in, ranges=min(merge_group_size, leaf_count)
        )
    return runs_df.groupBy("team", "digests").applyInArrow(
        _merge_final_groups, _GROUPS_SCHEMA
    )


def _build_initial_runs(
    batches: Iterator[pa.RecordBatch], ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = sorted(zip(*batch.to_pydict().values()))
        for merge_group_id, entries in groupby(rows, itemgetter(0)):
            run = _merge_sorted_runs([(row[1:] for row in entries)])
            yield from _partition_run(run, merge_group_id, ranges).to_batches()


def _run_merge_round(runs_df: DataFrame, fan_in: int, ranges: int) -> DataFrame:
    def merge_runs(received: pa.Table) -> pa.Table:
        parent_group_id = received["team"][0].as_py() // fan_in
        return _partition_run(
            _merge_sorted_runs(_deserialize_runs(received)), parent_group_id, ranges
        )

    return runs_df.groupBy("team", "digests").applyInArrow(merge_runs, _RUNS_SCHEMA)


def _merge_final_groups(received: pa.Table) -> pa.Table:
    entries = np.fromiter(_merge_sorted_runs(_deserialize_runs(received)), _ENTRY_DTYPE)
    groups = entries[entries["rows"] > 1]
    return pa.table(
        {
            "digest": pa.array(groups["digest"].tolist(), pa.binary()),
            "witness": pa.array(groups["witness"].tolist(), pa.binary()),
            "keep_id": pa.array(groups["doc_id"], mask=groups["unnamed"].copy()),
            "keep_tag": groups["tag"].copy(),
            "group_size": groups["rows"].copy(),
        }
    )


def _deserialize_runs(received: pa.Table) -> list[Iterator[tuple]]:
    return [
        map(np.void.item, np.frombuffer(run.as_py(), _ENTRY_DTYPE))
        for run in received["run"]
    ]


def _merge_sorted_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs, yielding each duplicate group's top-ranked entry and total row count."""
    for _, group in groupby(heapq.merge(*runs), itemgetter(0, 1)):
        *best_entry, row_count = next(group)
        yield *best_entry, row_count + sum(entry[-1] for entry in group)


def _partition_run(entries: Iterable[tuple], team: int, ranges: int) -> pa.Table:
    """Partition a run into equal-width digest ranges, one per member of merge group ``team``."""
    partitions = groupby(
        entries, lambda entry: int.from_bytes(entry[0][:8]) * ranges >> 64
    )
    return pa.Table.from_pylist(
        [
            {
                "team": team,
                "digests": range_id,
                "run": np.fromiter(partition, _ENTRY_DTYPE).tobytes(),
            }
            for range_id, partition in partitions
        ]
    )
