"""Helpers for reading a corpus, mapping UDFs over texts, and filtering or replicating documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from careworth.operators.picking import first_per_key

# Large enough to amortize array operation overhead, but small relative to an Arrow batch.
GROUP_BYTES = 256 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    return spark.read.schema(schema).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the ``labels`` table in ``data_dir`` as ``(doc_id, label)``."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels_df.select("doc_id", col(column).alias("label"))


def clean_labels(labels_df: DataFrame) -> DataFrame:
    """Return one 0/1 label per ID, dropping nulls, other values and IDs with conflicting labels."""
    return (
        labels_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy(document_id())
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
        .selectExpr("doc_id", "int(label) AS label")
    )


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def row_hash(*columns: str) -> Column:
    """Hash the text and ``columns`` to distinguish rows that share an ID."""
    return xxhash64("text", *columns).alias("row_hash")


def row_tag() -> Column:
    """Return a unique row ID so that even identical rows can be distributed across tasks.

    The ID is nondeterministic, so stage the DataFrame before using it.
    """
    return monotonically_increasing_id().alias("tag")


def map_texts(func: Callable[[str], Any], return_type: str) -> Column:
    """Apply ``func`` to each full text and return a column of the DDL type ``return_type``.

    Texts are sent to Python in Arrow batches and decoded one at a time, so a worker holds one batch
    plus the working memory for one document. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        results = [func(text.as_py().decode(errors="replace")) for text in texts]
        return pa.array(results, arrow_type)

    return arrow_udf(apply_to_texts, spark_type)(text_or_empty().cast("binary"))


def map_text_batches(func: Callable[[list[str]], Iterable], return_type: str) -> Column:
    """Like ``map_texts``, but ``func`` takes a batch of texts and returns one result per text.

    Each batch holds up to ``GROUP_BYTES`` of consecutive texts, or a single longer text.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batches(texts: pa.Array) -> pa.Array:
        results = [result for batch in _batch_texts(texts) for result in func(batch)]
        return pa.array(results, arrow_type)

    return arrow_udf(apply_to_batches, spark_type)(text_or_empty().cast("binary"))


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    batch, batch_bytes = [], 0
    for text in (value.as_py() for value in texts):
        if batch and batch_bytes + len(text) > GROUP_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(text.decode(errors="replace"))
        batch_bytes += len(text)
    if batch:
        yield batch


def required_task_count(row_count: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with a minimum of one."""
    return max(1, math.ceil(row_count / rows_per_task))


def replicate_documents(
    documents_df: DataFrame, copy_counts_df: DataFrame, *hash_columns: str
) -> DataFrame:
    """Replicate each document, with all its columns, as specified by ``copy_counts_df``.

    Each row of ``copy_counts_df`` gives the number of ``copies`` for a ``(doc_id, row_hash)`` key;
    unmatched documents are dropped. Input rows are deduplicated on that key, first within each
    task to reduce the data in the single shuffle of the texts.

    Args:
        hash_columns: the columns, other than the text, used to compute ``row_hash``.
    """
    # A struct join key matches null fields and, unlike a null-safe join, reuses the partitioning
    # from the deduplication step.
    row = struct("*")
    keyed_df = documents_df.select(
        struct(document_id(), row_hash(*hash_columns)).alias("identity"),
        xxhash64(to_json(row.dropFields("text"))).alias("tie_break"),
        row.alias("row"),
    )
    selected_df = copy_counts_df.where("copies > 0").selectExpr(
        "struct(doc_id, row_hash) identity", "copies"
    )
    return (
        first_per_key(keyed_df, ["identity"], "tie_break")
        .join(selected_df.hint("merge"), "identity")
        .selectExpr("row", "explode(sequence(1, copies))")
        .select("row.*")
    )


def filter_kept_documents(
    documents_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return one copy of each document marked ``kept`` in ``decisions_df``, with all columns."""
    kept_keys_df = decisions_df.where("kept").select("doc_id", "row_hash").distinct()
    return replicate_documents(documents_df, kept_keys_df.withColumn("copies", lit(1)))
