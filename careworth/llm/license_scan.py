"""Detect license notices using only DataFrame functions, without shuffling document text.

Each sliding window of word shingles gets a MinHash signature, whose bands are looked up in a
broadcast index of the templates. A collision locates a candidate passage, which is verified by
computing the exact containment of the template's shingles.

Each band is a single MinHash value. Longer bands would need several of a template's minima to fall
in one window, which requires windows as long as the templates. With one value per band, the same
small windows retrieve both a three-word notice and a full license text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from careworth.llm.corpus import document_id, required_task_count, text_or_empty
from careworth.llm.license_notices import NOTICES
from careworth.operators.joins import union_all
from careworth.operators.staging import stage_with_metrics

# Maximum index size per broadcast. A larger index is split across several passes.
INDEX_BYTES = 64 * 1024**2


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings for a license scan, which determine the number of bands.

    Attributes:
        window: the number of shingles per window. A new window starts every ``stride`` shingles.
        containment: the minimum fraction of a template's shingles that a passage must contain.
        miss_probability: the maximum probability that a matching passage collides in no band.
    """

    shingle_words: int = 3
    window: int = 6
    stride: int = 3
    containment: float = 0.8
    miss_probability: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError("windows must overlap: 0 < stride < window")
        if not (0 < self.containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("containment and miss_probability lie between 0 and 1")

    def bands_for(self, num_shingles: Column) -> Column:
        """Return the band count needed for a template with ``num_shingles`` distinct shingles.

        A band collides if a shared shingle has the minimum hash in both the template and a window
        containing it. Their union has at most ``num_shingles + window - 1`` shingles, and these
        events are mutually exclusive across the shared shingles, so their probabilities add up.
        """
        p_collision = ceil(num_shingles * self.containment - 1e-9) / (
            num_shingles + self.window - 1
        )
        return ceil(math.log(self.miss_probability) / log1p(-p_collision)).cast("int")


def notice_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]] = NOTICES
) -> DataFrame:
    """Return ``notices`` as a DataFrame of ``(license, text)`` rows."""
    rows = [
        struct(lit(name).alias("license"), lit(text).alias("text"))
        for name, texts in notices.items()
        for text in texts
    ]
    return spark.range(0, 1, 1, 1).select(inline(array(*rows)))


def find_licenses(
    documents: DataFrame, templates: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with its highest ``containment``.

    ``near_word`` is the word offset of the first matching window. Rows with the same ID, including
    null, are aggregated together. Words are lowercased runs of letters and digits; a text or
    template that is empty or shorter than one shingle never matches.

    Args:
        templates: ``(license, text)`` rows. A license may have any number of templates.
    """
    index, metrics = stage_with_metrics(
        _build_template_index(templates, config),
        bands=expr("coalesce(max(band) + 1, 1)"),
        size=expr(
            "coalesce(sum(8 * size(template) + length(concat_ws('', license)) + 64), 0)"
        ),
    )
    signatures = _window_signatures(documents, config, metrics["bands"])
    num_passes = required_task_count(metrics["size"], INDEX_BYTES)
    collisions = union_all(
        signatures.join(
            broadcast(index.filter(f"pmod(minimum, {num_passes}) = {shard}")), "minimum"
        )
        for shard in range(num_passes)
    )
    # Align the candidate passage with the template, padding both sides to allow for inserted words.
    passage = f"""slice(shingles, int(greatest(start - place - extent div 4, 0)) + 1,
                        int(extent + extent div 2) + {config.window})"""
    containment = expr(f"size(array_intersect(template, {passage})) / size(template)")
    return (
        collisions.select(
            "doc_id", "license", "start", containment.alias("containment")
        )
        .filter(col("containment") >= config.containment)
        .groupBy("doc_id", "license")
        .agg(
            F.max("containment").alias("containment"), F.min("start").alias("near_word")
        )
    )


def _hash_shingles(rows: DataFrame, key: Column, width: int) -> DataFrame:
    """Return ``key``, the text's ``words`` and its hashed ``shingles``, in text order."""
    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}]+"), 0)
    prefix = "".join(f"words[i + {offset}], " for offset in range(width - 1))
    hashes = f"transform(slice(words, {width}, size(words)), (word, i) -> xxhash64({prefix}word))"
    return rows.select(key, words.alias("words")).withColumn("shingles", expr(hashes))


def _permutation_hash(shingle: Column, salt: Column) -> Column:
    """Hash a shingle with a band's salt to simulate a random MinHash permutation."""
    return xxhash64(shingle.bitwiseXOR(salt))


def _build_template_index(templates: DataFrame, config: LshConfig) -> DataFrame:
    """Compute each template's per-band MinHash (``minimum``) and its shingle offset (``place``)."""
    hashes = transform(
        "shingles", lambda shingle: _permutation_hash(shingle, xxhash64("band"))
    )
    last_band = config.bands_for(size("template")) - 1
    return (
        _hash_shingles(templates, col("license"), config.shingle_words)
        .filter("size(shingles) > 0")
        .withColumn("template", array_distinct("shingles"))
        .withColumn("band", explode(sequence(lit(0), last_band)))
        .select(
            "license",
            "template",
            "band",
            size("shingles").alias("extent"),
            array_min(hashes).alias("minimum"),
            (array_position(hashes, array_min(hashes)) - 1).alias("place"),
        )
    )


def _window_signatures(
    documents: DataFrame, config: LshConfig, bands: int
) -> DataFrame:
    """Compute the MinHash (``minimum``) of each window for each band.

    Whole-stage codegen turns the windows and bands into nested loops over shingles held in scalar
    columns, so these rows are never materialised.
    """
    last_start = f"greatest(size(shingles) - {config.window - config.stride} - 1, 0)"
    starts = f"if(size(shingles) > 0, sequence(0, {last_start}, {config.stride}), NULL)"
    shingle_cols = {
        f"member_{offset}": expr(
            f"shingles[least(start + {offset}, size(shingles) - 1)]"
        )
        for offset in range(config.window)
    }
    salts = array(*(xxhash64(lit(band)) for band in range(bands)))
    minhash = least(
        *(_permutation_hash(col(name), col("salt")) for name in shingle_cols)
    )
    return (
        _hash_shingles(documents, document_id(), config.shingle_words)
        .withColumn("start", explode(expr(starts)))
        .withColumns(shingle_cols)
        .withColumn("salt", explode(salts))
        .select("doc_id", "shingles", "start", minhash.alias("minimum"))
    )
