"""Turn raw documents into training sequences: filter toxic content, deduplicate, mix and pack.

Each stage consumes the full output of the previous one, and all but the last preserve the document
schema. Edge cases follow the ``careworth.llm`` operators: null text is treated as empty, a null ID
or source is treated as a regular value, duplicate rows are collapsed by the first deduplication
stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careworth.llm.corpus import read_documents
from careworth.llm.exact_dedup import drop_exact_duplicates
from careworth.llm.mixing import mix_sources, assign_round_robin_weights
from careworth.llm.near_dedup import drop_near_duplicates
from careworth.llm.queries import (
    SOURCE_WEIGHTS,
    THRESHOLD,
    build_piece_manifest,
    toxicity_model,
)
from careworth.llm.toxicity import drop_toxic
from careworth.session import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep their ID."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return the piece manifest."""
    return build_piece_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    df = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        result_df = stage_fn(spark, df, sf_dir)
        output_path = new_scratch_path(spark, stage_name)
        result_df.write.parquet(output_path)
        df = spark.read.schema(result_df.schema).parquet(output_path)
    return df
