"""Rank documents by quality with a Bradley-Terry model and apply a quantile cutoff.

A document's strength is a linear function of its text features, and document A is preferred to B
with probability ``sigmoid(strength_a - strength_b)``. The weights therefore minimise the logistic
loss on the feature differences of preference pairs. They are fitted with full-batch Newton steps.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, xxhash64

from careworth.llm.corpus import (
    document_id,
    map_texts,
    required_task_count,
    clean_labels,
)
from careworth.operators.joins import lookup_join
from careworth.operators.ordering import POSITION_COLUMN, with_position
from careworth.operators.picking import first_per_key
from careworth.operators.quantiles import exact_quantiles
from careworth.operators.staging import stage, stage_with_count, stage_with_metrics

PAIRS_PER_TASK = 50_000
_MAX_NEWTON_STEPS = 50

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " ",
    "line_breaks": "\n",
    "sentence_marks": ".,;:?",
    "exclamations": "!",
    "symbols": "#*$%&<>=~^_\\{}",
    "bars": "|",
}
_BYTE_CLASS_MASKS = np.array(
    [[chr(code) in chars for code in range(256)] for chars in _BYTE_CLASSES.values()],
    float,
)
_SHARE_FEATURES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_trigrams",
    "repeated_lines",
)
# Each share also has a square-root feature, so that its first few percent can have the most effect.
FEATURES = (
    *_SHARE_FEATURES,
    *(f"root_{name}" for name in _SHARE_FEATURES),
    "log_words",
    "log_word_length",
)


def text_features(text: str) -> np.ndarray:
    """Return the feature vector in ``FEATURES`` order. An empty text gives all zeros."""
    text_bytes = text.encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    repetition_counts = [
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
        sum(map(eq, words, words[1:])),
        len(words[2:]) - len(set(zip(words, words[1:], words[2:]))),
    ]
    byte_counts = np.bincount(np.frombuffer(text_bytes, np.uint8), minlength=256)
    shares = np.concatenate(
        [
            _BYTE_CLASS_MASKS @ byte_counts / max(len(text_bytes), 1),
            np.divide(repetition_counts, max(len(words), 1)),
            [(len(lines) - len(set(lines))) / max(len(lines), 1)],
        ]
    )
    log_lengths = np.log1p([len(words), len(text) / max(len(words), 1)])
    return np.concatenate([shares, np.sqrt(shares), log_lengths])


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Stage ``doc_id`` and ``features`` for every row, so later steps never reread the text."""
    features = map_texts(text_features, "ARRAY<DOUBLE>")
    return stage(documents.select(document_id(), features.alias("features")))


def build_preference_pairs(labels: DataFrame, opponents: int = 4) -> DataFrame:
    """Build ``(winner, loser)`` pairs of an ID labelled 1 and an ID labelled 0.

    Each document is paired with at least ``opponents`` others, chosen by hash, so the pair count is
    linear in the label count. Null and conflicting labels are ignored. The result is empty unless
    both classes are present.
    """
    ranked_labels = with_position(clean_labels(labels), ["label", xxhash64("doc_id")])
    label_counts = dict(ranked_labels.groupBy("label").count().collect())
    num_losers = label_counts.get(0, 0)
    num_winners = label_counts.get(1, 0)
    if not num_losers or not num_winners:
        return ranked_labels.selectExpr("doc_id AS winner", "doc_id AS loser").limit(0)
    majority_count = max(num_losers, num_winners)
    num_tasks = required_task_count(majority_count * opponents, PAIRS_PER_TASK)
    # Each round pairs the two classes by position, offset by a hash of the round number.
    pairs = labels.sparkSession.range(
        0, majority_count * opponents, 1, num_tasks
    ).selectExpr(
        "id",
        f"1 + {num_losers} + id % {majority_count} % {num_winners} AS winner_place",
        f"1 + (id % {majority_count} + pmod(xxhash64(id div {majority_count}), {num_losers})) % {num_losers} AS loser_place",
    )
    for side in ("winner", "loser"):
        id_lookup = ranked_labels.selectExpr(
            f"{POSITION_COLUMN} AS {side}_place", f"doc_id AS {side}"
        )
        pairs = lookup_join(pairs, id_lookup, [f"{side}_place"], spread_by="id")
    return pairs.select("winner", "loser")


def fit_bradley_terry(
    doc_features: DataFrame, pairs: DataFrame, ridge: float = 1e-4
) -> np.ndarray:
    """Fit one weight per entry in ``FEATURES``. Return all zeros if there are no valid pairs.

    Args:
        pairs: ``(winner, loser)`` IDs. Pairs with a null or unknown ID are ignored, and duplicate
            pairs count each time. If an ID has several feature rows, the smallest vector is used.
        ridge: the L2 penalty on the weights, per pair and scaled by each feature's spread.
    """
    pairs = stage(
        pairs.selectExpr("bigint(winner) AS winner", "bigint(loser) AS loser")
    )
    paired_docs = pairs.selectExpr("explode(array(winner, loser)) AS doc_id").distinct()
    paired_docs = stage(
        first_per_key(doc_features.join(paired_docs, "doc_id"), ["doc_id"], "features")
    )
    for side, other_side in (("winner", "loser"), ("loser", "winner")):
        pairs = lookup_join(
            pairs, paired_docs.toDF(side, f"of_{side}"), [side], spread_by=other_side
        )
    differences, num_pairs = stage_with_count(
        pairs.selectExpr(
            "zip_with(of_winner, of_loser, (won, lost) -> won - lost) AS difference"
        )
    )
    differences = differences.coalesce(required_task_count(num_pairs, PAIRS_PER_TASK))

    weights = step = np.zeros(len(FEATURES))
    if not num_pairs:
        return weights
    penalty, best_loss = None, math.inf
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = weights + step
        loss, gradient, hessian = (
            total / num_pairs
            for total in _compute_loss_and_derivatives(differences, candidate)
        )
        if penalty is None:
            penalty = ridge * (4 * hessian.diagonal() + 1e-4)
        loss = loss + penalty @ candidate**2 / 2
        gradient = gradient + penalty * candidate
        if loss > best_loss:
            step = step / 2
            continue
        weights, best_loss = candidate, loss
        step = -np.linalg.solve(hessian + np.diag(penalty), gradient)
        if -gradient @ step <= 1e-5 * loss:
            return weights + step
    raise ArithmeticError("the Bradley-Terry weights did not converge")


def _compute_loss_and_derivatives(
    differences: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the logistic loss, gradient and Hessian, summed over all pairs."""
    num_features = len(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["difference"].flatten().to_numpy().reshape(-1, num_features)
            losses = np.logaddexp(0, -rows @ weights)
            misrank_prob = -np.expm1(-losses)
            hessian = (rows.T * misrank_prob * (1 - misrank_prob)) @ rows
            sums = np.concatenate(
                [[losses.sum()], -misrank_prob @ rows, hessian.ravel()]
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    partial_sums = differences.mapInArrow(
        compute_partial_sums, "place LONG, value DOUBLE"
    )
    totals = sorted(partial_sums.groupBy("place").sum("value").collect())
    sums = np.array([value for _, value in totals])
    return (
        sums[0],
        sums[1 : 1 + num_features],
        sums[1 + num_features :].reshape(num_features, num_features),
    )


def compute_document_strengths(
    doc_features: DataFrame, weights: np.ndarray
) -> DataFrame:
    """Score every row and return the staged ``doc_id`` and ``strength`` columns."""
    terms = (
        col("features")[index] * weight for index, weight in enumerate(weights.tolist())
    )
    return stage(doc_features.select("doc_id", sum(terms).alias("strength")))


def estimate_low_quality_share(strengths: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of the corpus that would be labelled 0, or return 0 if no label is 0.

    The strength threshold is chosen so that the number of labelled documents below it equals the
    number labelled 0. The estimate is the fraction of all rows below that threshold.
    """
    labelled, counts = stage_with_metrics(
        strengths.join(clean_labels(labels), "doc_id"),
        all=count("*"),
        low=expr("count_if(label = 0)"),
    )
    if counts["low"] in (0, counts["all"]):
        return float(counts["low"] > 0)
    quantile = (counts["low"] - 0.5) / (counts["all"] - 1)
    (threshold,) = exact_quantiles(labelled, [("strength", quantile)], counts["all"])
    return strengths.agg(avg((col("strength") < threshold).cast("int"))).first()[0]


def with_quantile_cutoff(strengths: DataFrame, drop_share: float) -> DataFrame:
    """Add ``margin`` (strength minus the exact ``drop_share`` quantile) and a ``kept`` flag.

    Rows tied with the cutoff are kept, so every row is kept if all strengths are equal.
    """
    (cutoff,) = exact_quantiles(strengths, [("strength", drop_share)])
    margin = col("strength") - lit(cutoff).cast("double")
    return strengths.withColumns({"margin": margin, "kept": margin >= 0})


def rank_by_quality(
    documents: DataFrame, labels: DataFrame, drop_share: float | None = None
) -> DataFrame:
    """Train on ``labels`` and return ``doc_id``, ``strength``, ``margin`` and ``kept`` per row.

    Null or empty texts have strength 0. If there are no preference pairs, all strengths are 0.

    Args:
        labels: ``(doc_id, label)``, with 1 for high quality and 0 for low quality.
        drop_share: the cutoff quantile. Defaults to the estimated share of low-quality documents.
    """
    doc_features = extract_text_features(documents)
    labels = stage(labels.join(doc_features, "doc_id", "left_semi"))
    weights = fit_bradley_terry(doc_features, build_preference_pairs(labels))
    strengths = compute_document_strengths(doc_features, weights)
    if drop_share is None:
        drop_share = estimate_low_quality_share(strengths, labels)
    return with_quantile_cutoff(strengths, drop_share)
