"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    exp,
    inline,
    sha2,
    size,
    sort_array,
    substring,
    transform,
)

from careworth.llm.compression_rules import with_quality_rules
from careworth.llm.corpus import read_documents, read_labels
from careworth.llm.exact_dedup import find_exact_duplicates
from careworth.llm.license_scan import find_licenses, notice_templates
from careworth.llm.mixing import plan_mix, assign_round_robin_weights
from careworth.llm.near_dedup import find_near_duplicates
from careworth.llm.packing import balance_steps, pack_documents
from careworth.llm.quality_ranking import rank_by_quality
from careworth.llm.secret_scan import BASE_RULES, with_secrets
from careworth.llm.sharding import build_shard_manifest
from careworth.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from careworth.operators.joins import null_safe_join

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3
# Holdout split for each classifier: (number of folds, fold excluded from training).
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _build_predictions(
    scored: DataFrame, score: Column, fold: tuple[int, int]
) -> DataFrame:
    scores = scored.select(
        "doc_id", _is_held_out(*fold).alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest for base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out fold."""
    labels = read_labels(spark, data_dir, "toxic").filter(~_is_held_out(*TOXICITY_FOLD))
    return fit_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scored = with_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _build_predictions(scored, col("toxicity"), TOXICITY_FOLD)


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size."""
    return build_shard_manifest(read_documents(spark, data_dir), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, and its source's target."""
    documents = read_documents(spark, data_dir)
    return plan_mix(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document as a sorted, comma-separated string."""
    documents = read_documents(spark, data_dir)
    licenses_by_doc = (
        find_licenses(documents, notice_templates(spark))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_licenses"),
            array_join(sort_array(collect_list("license")), ",").alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )
    joined = null_safe_join(
        documents.select("doc_id"), licenses_by_doc, ["doc_id"], "left"
    )
    return joined.fillna({"n_licenses": 0, "licenses": ""})


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate component."""
    return find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def build_piece_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return one row per piece, with a checksum in place of its token IDs.

    Args:
        tokenizer_dir: the directory containing ``TOKENIZER_FILE``. Defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )

    def with_checksum(piece: Column) -> Column:
        start = (4 * piece["offset"] + 1).cast("int")
        length = (4 * piece["length"]).cast("int")
        return piece.withField("ids_crc32", crc32(substring("ids", start, length)))

    sequences = pack_documents(documents, tokenizer_file)
    summaries = sequences.withColumn("pieces", transform("pieces", with_checksum)).drop(
        "ids"
    )
    pieces = balance_steps(summaries).select("*", inline("pieces"))
    piece_columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    return pieces.select(
        *piece_columns, "sequence_id", "offset", "window", "step", "rank"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_piece_manifest(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document quality scores, scaled so that the cutoff quantile maps to ``THRESHOLD``."""
    labels = read_labels(spark, data_dir, "quality").filter(
        ~_is_held_out(*QUALITY_FOLD)
    )
    ranked = rank_by_quality(read_documents(spark, data_dir), labels)
    score = THRESHOLD / (THRESHOLD + (1 - THRESHOLD) * exp(-col("margin")))
    return _build_predictions(ranked, score, QUALITY_FOLD)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and whether it passes the rules."""
    return with_quality_rules(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its duplicates, up to whitespace differences."""
    return find_exact_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )
