"""Tests for Bradley-Terry ranking on simulated preferences, synthetic spam and held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pytest

from careworth.llm import quality_ranking, queries
from careworth.llm.corpus import read_labels
from careworth.llm.quality_ranking import (
    FEATURES,
    with_quantile_cutoff,
    fit_bradley_terry,
    build_preference_pairs,
    rank_by_quality,
    text_features,
)
from careworth.operators.staging import local_table
from tests.comparing import assert_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_labels_df,
    make_docs_df,
    make_edge_case_df,
    generate_text,
)


def test_text_features_match_hand_computed_values():
    features = dict(zip(FEATURES, text_features("A A A A\nA A A A\nb!#|"), strict=True))
    expected = {"upper_case": 8 / 20, "bars": 1 / 20, "repeated_lines": 1 / 3}
    expected |= {
        "repeated_words": 7 / 9,
        "stuttered_words": 7 / 9,
        "repeated_trigrams": 5 / 9,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not text_features("").any()


def test_fit_recovers_weights_from_simulated_preferences(spark, monkeypatch):
    monkeypatch.setattr(quality_ranking, "PAIRS_PER_TASK", 8_000)
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, len(FEATURES)))
    weights = rng.normal(0, 0.3, len(FEATURES))
    pairs = rng.integers(500, size=(20_000, 2))
    swap_mask = (
        features[pairs[:, 0]] - features[pairs[:, 1]]
    ) @ weights < rng.logistic(size=20_000)
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    feature_rows = list(enumerate(features.tolist()))
    fitted_weights = fit_bradley_terry(
        local_table(spark, feature_rows, "doc_id LONG, features ARRAY<DOUBLE>"),
        local_table(
            spark, [*pairs.tolist(), (None, 1), (1, 999)], "winner LONG, loser LONG"
        ),
    )
    assert fitted_weights == pytest.approx(weights, abs=0.06)


def test_preference_pairs_cover_labelled_documents_with_bounded_fan_out(
    spark, as_if_large
):
    labels = [(doc_id, int(doc_id >= 7)) for doc_id in range(100)]
    edge_case_labels = [(None, 1), (200, None), (201, 0), (201, 1), (0, 0)]
    pairs = build_preference_pairs(
        make_labels_df(spark, labels + edge_case_labels), opponents=3
    ).collect()
    assert Counter(pair.winner for pair in pairs) == dict.fromkeys(range(7, 100), 3)
    assert {pair.loser for pair in pairs} == set(range(7))


def test_quantile_cutoff_is_exact_and_includes_ties(spark):
    strengths = list(enumerate([1.0, 2.0, 2.0, 2.0, 9.0]))
    strengths = local_table(spark, strengths, "doc_id LONG, strength DOUBLE")
    expected = [(-1, False), (0, True), (0, True), (0, True), (7, True)]
    assert_rows(with_quantile_cutoff(strengths, 0.5).select("margin", "kept"), expected)


def test_drops_unlabelled_spam_when_spam_rate_exceeds_training_rate(spark):
    def is_spam(doc_id):
        return doc_id % (5 if doc_id < 100 else 2) == 0

    def make_text(doc_id):
        text = generate_text(doc_id, 20 + doc_id)
        spam = [text.upper(), text.replace(" ", " $$ "), f"{text[:40]} " * 9][
            doc_id % 3
        ]
        return spam if is_spam(doc_id) else text

    labels_df = make_labels_df(
        spark, [(doc_id, int(not is_spam(doc_id))) for doc_id in range(100)]
    )
    ranked_df = rank_by_quality(
        make_docs_df(spark, map(make_text, range(300))), labels_df
    )
    assert_rows(
        ranked_df.select("doc_id", "kept"), [(n, not is_spam(n)) for n in range(300)]
    )


def test_handles_edge_case_rows(spark):
    labels_df = make_labels_df(
        spark, [(1, 1), (3, 1), (7, 0), (-4, 0), (None, 0), (2, None), (99, 0)]
    )
    ranked = rank_by_quality(make_edge_case_df(spark), labels_df).collect()
    assert (
        len(ranked) == len(EDGE_CASE_ROWS)
        and np.isfinite([row.margin for row in ranked]).all()
    )
    assert {row.strength for row in ranked if row.doc_id in (-4, 5)} == {0}
    assert {(row.doc_id, row.kept) for row in ranked} >= {
        (1, True),
        (2, True),
        (7, False),
    }


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_keeps_all_documents_without_preference_pairs(spark, texts):
    ranked_df = rank_by_quality(
        make_docs_df(spark, texts), make_labels_df(spark, [(0, 1)])
    )
    assert_rows(ranked_df.drop("doc_id"), [(0, 0, True)] * len(texts))


def test_query_predicts_held_out_labels(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    holdout = scores[scores.held_out].merge(
        read_labels(spark, data_dir, "quality").toPandas()
    )
    assert (holdout.predicted == holdout.label).mean() >= 0.97
