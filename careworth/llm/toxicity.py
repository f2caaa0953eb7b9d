"""Score toxicity with a sparse linear model over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal on a bounded sample of the labelled documents. The L1
penalty keeps it small enough to send to every task, so scoring is a single pass without a shuffle.

Word stems are also features, so a rare inflection of an insult shares a weight with its common
forms. Stemming uses prefix truncation, which is language-independent.

N-gram features are binary, so the document-level signal is diluted as a text grows. Each text is
therefore also scored in fixed-size sliding windows that cover all of it. The final score is the
higher of the full-text score and the maximum window score.

Deduplicating n-grams dominates the cost of scoring. It is skipped for passages with no weighted
n-gram, since their log-odds equal the intercept.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    size,
    struct,
    xxhash64,
)

from careworth.llm.corpus import (
    document_id,
    map_texts,
    map_text_batches,
    required_task_count,
    clean_labels,
)
from careworth.llm.ftrl import FtrlConfig, fit_ftrl
from careworth.operators.joins import union_all
from careworth.operators.picking import first_per_key
from careworth.operators.staging import stage_with_metrics

# Offsets of an n-gram's remaining words from its first word: unigram, bigram and skip-bigram.
GRAM_SHAPES = ((), (1,), (2,))
# Stem prefix lengths. A word only gets the stems that are shorter than the word itself.
STEM_LENGTHS = (3, 5)
# Windows overlap by 50%, so any passage of up to half this many words fits within one window.
WINDOW_WORDS = 128

# Target rows per training shard. Shards grow beyond this once there are _MAX_SHARDS of them.
ROWS_PER_SHARD = 2_500
_MAX_SHARDS = 32

# Lookup table of word characters by code point: letters, digits and the underscore.
_IS_WORD_CHAR = np.strings.isalnum(
    np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
)
_IS_WORD_CHAR[ord("_")] = True
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Additive smoothing for per-label counts, in pseudo-documents of average toxicity.
_SMOOTHING = 4
# Sentinel for empty entries in a hash array.
_NO_HASH = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: log-odds are ``intercept`` plus the scaled ``weights`` of matched ``features``.

    The maximum over several windows is biased upwards, so ``window_discount`` is subtracted from
    it. The discount does not depend on length, so no amount of clean text can mask a toxic window.
    """

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    window_discount: float = 0.0

    def probability(self, text: str | Sequence[str]) -> float | list[float]:
        """Score one text or a batch of texts. Batching is much faster for short texts."""
        if isinstance(text, str):
            return self.probability([text])[0]
        text_log_odds, max_log_odds = self.highest_log_odds(_HashedText(*text))
        return _sigmoid(
            np.maximum(text_log_odds, max_log_odds - self.window_discount)
        ).tolist()

    def highest_log_odds(self, hashed: _HashedText) -> tuple[np.ndarray, np.ndarray]:
        """Return the full-text log-odds and the maximum window log-odds for each text.

        The window maximum is ``-inf`` for texts that fit in a single window.
        """
        text_indices, starts = hashed.window_starts()
        sizes = np.r_[hashed.words, np.full(len(starts), WINDOW_WORDS)]
        log_odds = self._log_odds(hashed, np.r_[hashed.starts, starts], sizes)
        text_log_odds, window_log_odds = np.split(log_odds, [len(hashed.words)])
        max_log_odds = np.full(len(text_log_odds), -np.inf)
        np.maximum.at(max_log_odds, text_indices, window_log_odds)
        return text_log_odds, max_log_odds

    def _log_odds(
        self, hashed: _HashedText, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute log-odds for variable-size windows, scoring each as an independent text."""
        log_odds = np.full(len(starts), float(self.intercept))
        match_positions = hashed.words_with(self._telling_hashes)
        has_weight = np.searchsorted(match_positions, starts) < np.searchsorted(
            match_positions, starts + sizes
        )
        # Bucket windows by size, because each batch is padded to its longest window.
        size_buckets = np.ceil(2 * np.log2(sizes + 1))
        for bucket in np.unique(size_buckets[has_weight]):
            in_bucket = has_weight & (size_buckets == bucket)
            grams, counts = hashed.windows(starts[in_bucket], sizes[in_bucket])
            feature_indices = self._feature_index.get_indexer(grams)
            matched = np.flatnonzero(feature_indices >= 0)
            window_indices = np.searchsorted(counts.cumsum(), matched, side="right")
            weight_sums = np.bincount(
                window_indices, self.weights[feature_indices[matched]], len(counts)
            )
            log_odds[in_bucket] += weight_sums * _length_norm(counts)
        return log_odds

    @cached_property
    def _feature_index(self) -> pd.Index:
        return pd.Index(self.features)

    @cached_property
    def _telling_hashes(self) -> pd.Index:
        """Feature hashes and their complements, since a repeated stem also emits ``~hash``."""
        return pd.Index(np.r_[self.features, ~self.features]).unique()


def _sigmoid(log_odds: float | np.ndarray) -> float | np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _length_norm(num_grams: np.ndarray | Column) -> np.ndarray | Column:
    """Return the pivoted length normalisation factor, which weights words more in shorter texts."""
    return (900 / (num_grams + 300)) ** 0.5


class _HashedText:
    """N-gram and stem hashes at each word position, computed once and shared by all windows.

    The input texts are concatenated, and word positions are global across the batch.

    Attributes:
        starts: the position of each text's first word.
        words: the word count of each text.
    """

    def __init__(self, *texts: str) -> None:
        code_points, word_bounds, text_bounds = _find_words(
            [text.lower() for text in texts]
        )
        self.starts = text_bounds[:-1]
        self.words = np.diff(text_bounds)
        self._stems = _hash_stems(code_points, word_bounds[::2], word_bounds[1::2])
        tokens = code_points.view(f"U{len(code_points)}").item().encode().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )
        self._grams = []
        for shape in GRAM_SHAPES:
            max_offset = max(shape, default=0)
            grams = word_hashes[: max(len(word_hashes) - max_offset, 0)]
            for offset in shape:
                grams = (grams + np.uint64(offset)) * _HASH_MULTIPLIER + word_hashes[
                    offset : offset + len(grams)
                ]
            self._grams.append((grams.astype(np.int32), max_offset))

    def words_with(self, target_hashes: pd.Index) -> np.ndarray:
        """Return the word positions at which an n-gram or stem in ``target_hashes`` starts."""
        is_match = np.zeros(self.words.sum(), bool)
        for hashes in (*self._stems, *(grams for grams, _ in self._grams)):
            is_match[: len(hashes)] |= target_hashes.get_indexer(hashes) >= 0
        return np.flatnonzero(is_match)

    def window_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of each sliding window.

        Only texts longer than one window are included. The last window is aligned to the text's end.
        """
        stride = WINDOW_WORDS // 2
        last_starts = self.words - WINDOW_WORDS
        counts = np.where(last_starts > 0, (last_starts + stride - 1) // stride + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        window_indices = (
            np.arange(len(text_indices)) - (counts.cumsum() - counts)[text_indices]
        )
        return text_indices, self.starts[text_indices] + np.minimum(
            window_indices * stride, last_starts[text_indices]
        )

    def windows(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's sorted distinct hashes, concatenated, and the count per window.

        A stem repeated within a window emits a second hash, since a single occurrence may be noise.
        """
        offsets = np.arange(sizes.max())
        positions = starts[:, None] + offsets
        in_window = offsets < sizes[:, None]

        def gather_hashes(hashes: np.ndarray, max_offset: int = 0) -> np.ndarray:
            fits = in_window[:, max_offset:]
            return np.where(
                fits, hashes.take(positions[:, : fits.shape[1]], mode="clip"), _NO_HASH
            )

        stems = np.hstack([gather_hashes(stems) for stems in self._stems])
        stems.sort()
        next_stems = stems[:, 1:]
        repeated_stems = np.where(
            (next_stems == stems[:, :-1]) & (next_stems != _NO_HASH),
            ~next_stems,
            _NO_HASH,
        )
        hashes = np.hstack(
            [stems, repeated_stems, *(gather_hashes(*grams) for grams in self._grams)]
        )
        hashes.sort()
        is_distinct = hashes != _NO_HASH
        is_distinct[:, 1:] &= hashes[:, 1:] != hashes[:, :-1]
        return hashes[is_distinct], is_distinct.sum(axis=1)


def hashed_grams(text: str) -> np.ndarray:
    """Return the sorted, distinct 32-bit hashes of the text's lowercased n-grams and stems."""
    hashed = _HashedText(text)
    return hashed.windows(hashed.starts, hashed.words)[0]


def _find_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts and find their word boundaries.

    Returns:
        The code points, with non-word characters replaced by spaces; the interleaved start and end
        offsets of the words; and the cumulative word count before each text and after the last.
    """
    code_points = np.array([" ".join(["", *texts, ""])]).view(np.uint32)
    in_word = _IS_WORD_CHAR[code_points]
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    text_bounds = np.searchsorted(
        word_bounds[::2], np.cumsum([1, *(len(text) + 1 for text in texts)])
    )
    return np.where(in_word, code_points, ord(" ")), word_bounds, text_bounds


def _hash_stems(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Return one hash array per stem length, with ``_NO_HASH`` for words that are too short."""
    stems = []
    prefix_hashes = np.zeros(len(starts), np.uint64)
    for length, factor in enumerate(
        np.cumprod(np.full(max(STEM_LENGTHS), _HASH_MULTIPLIER)), start=1
    ):
        prefix_hashes += code_points.take(starts + (length - 1), mode="clip") * factor
        if length in STEM_LENGTHS:
            stems.append(
                np.where(
                    ends - starts > length, prefix_hashes.astype(np.int32), _NO_HASH
                )
            )
    return stems


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 5_000,
    max_features: int = 2**18,
    settings: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (1) or clean (0).

    Null, conflicting and unmatched labels are ignored, and identical texts are deduplicated. Unless
    both classes are present, the model predicts a constant: the smoothed toxic share if all labels
    are toxic, otherwise 0.

    Args:
        labels: ``(doc_id, label)``.
        rows_per_label: the maximum sample size per class, sampled by a hash of the ID. The
            intercept is corrected for the resulting change in class balance.
        max_features: the maximum vocabulary size. The sample's most frequent features are used.
    """
    texts = documents.select(document_id(), "text")
    labels, counts = stage_with_metrics(
        clean_labels(labels).join(texts, "doc_id", "left_semi"),
        toxic=expr("count_if(label = 1)"),
        clean=expr("count_if(label = 0)"),
    )
    num_toxic = counts["toxic"]
    num_clean = counts["clean"]
    if not num_toxic or not num_clean:
        intercept = math.log(num_toxic + 1) if num_toxic else -math.inf
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), intercept)

    sampled_toxic = min(num_toxic, rows_per_label)
    sampled_clean = min(num_clean, rows_per_label)
    num_shards = min(
        required_task_count(sampled_toxic + sampled_clean, ROWS_PER_SHARD), _MAX_SHARDS
    )
    examples, metrics = stage_with_metrics(
        _build_training_examples(texts, labels, rows_per_label, num_shards),
        toxic_share=avg("label"),
    )
    vocabulary, log_ratios = _build_vocabulary(
        examples, metrics["toxic_share"], max_features
    )
    weights, intercept = fit_ftrl(
        examples.drop("text"), vocabulary, log_ratios, settings
    )
    model = ToxicityModel(
        vocabulary[weights != 0], (weights * log_ratios)[weights != 0], intercept
    )
    discount = _fit_window_discount(examples, model)
    intercept += math.log(num_toxic / sampled_toxic) - math.log(
        num_clean / sampled_clean
    )
    return replace(model, intercept=intercept, window_discount=discount)


def _build_training_examples(
    texts: DataFrame, labels: DataFrame, rows_per_label: int, num_shards: int
) -> DataFrame:
    """Sample and featurise examples, sharded and sorted by text hash, one partition per shard."""
    sampled_labels = union_all(
        labels.where(f"label = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    sample = first_per_key(
        texts.join(broadcast(sampled_labels), "doc_id"), ["doc_id"], "text"
    )
    return (
        sample.selectExpr(
            "text", "label", f"int(pmod(xxhash64(text), {num_shards})) AS shard"
        )
        .repartitionById(num_shards, "shard")
        .distinct()
        .sortWithinPartitions("shard", xxhash64("text"), "label")
        .select(
            "shard",
            "text",
            map_texts(hashed_grams, "ARRAY<INT>").alias("features"),
            "label",
        )
        .withColumn("scale", _length_norm(size("features")))
    )


def _build_vocabulary(
    examples: DataFrame, toxic_share: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that occur in at least two examples, and their values.

    A feature's value is its log-count ratio between the two classes (Wang and Manning, 2012). It is
    near zero for common words, whose many small gradients would otherwise exceed the L1 threshold.
    """
    feature_counts = (
        examples.select(explode("features").alias("feature"), "label")
        .groupBy("feature")
        .agg(count("*").alias("rows"), F.sum("label").alias("toxic"))
        .where("rows > 1")
        .orderBy(desc("rows"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    features, doc_counts, toxic_counts = (
        column.to_numpy() for column in feature_counts.columns
    )
    toxic_freq = toxic_counts / toxic_share
    clean_freq = (doc_counts - toxic_counts) / (1 - toxic_share)
    return features, np.log((toxic_freq + _SMOOTHING) / (clean_freq + _SMOOTHING))


def _fit_window_discount(examples: DataFrame, model: ToxicityModel) -> float:
    """Estimate the upward bias of the maximum window log-odds on multi-window examples.

    Uses Platt scaling with a slope of 1 and a standard normal prior. The result is never negative,
    and is 0 if no example is longer than a window.
    """
    max_log_odds_col = map_text_batches(
        lambda texts: model.highest_log_odds(_HashedText(*texts))[1], "DOUBLE"
    )
    scored = examples.select(max_log_odds_col.alias("worst"), "label").collect()
    long_examples = [row for row in scored if row.worst > -math.inf]
    max_log_odds = np.sort([row.worst for row in long_examples])
    num_toxic = sum(row.label for row in long_examples)
    low, high = 0.0, float(len(long_examples))
    while high - low > 1e-6:
        middle = (low + high) / 2
        is_too_small = _sigmoid(max_log_odds - middle).sum() - num_toxic > middle
        low, high = (middle, high) if is_too_small else (low, middle)
    return low


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. Null or empty texts get the intercept-only score."""
    return documents.withColumn(
        "toxicity", map_text_batches(model.probability, "DOUBLE")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows whose toxicity is below ``threshold``, with their columns unchanged."""
    scored = with_toxicity(documents.select("text", struct("*").alias("row")), model)
    return scored.where(col("toxicity") < threshold).select("row.*")
