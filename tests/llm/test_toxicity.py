"""Tests for the toxicity model on held-out data. The toxic terms are placeholder words."""

import math
import random
import re
import sys
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from careworth.llm import queries, toxicity
from careworth.llm.corpus import map_text_batches, read_labels
from careworth.llm.ftrl import FtrlConfig, fit_ftrl
from careworth.llm.toxicity import drop_toxic, fit_toxicity, hashed_grams, with_toxicity
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_labels_df,
    make_docs_df,
    make_edge_case_df,
    get_executed_plan,
    generate_text,
)

TRAIN_SIZE = 900


def sentence(number):
    """Generate a sentence, with a toxic unigram or skip-gram if ``number`` is a multiple of 4."""
    words = generate_text(number, 40).split()
    rng = random.Random(number)
    position = rng.randrange(30)
    if number % 8 == 0:
        words[position] = rng.choice(["Grawlix!", "nittle"])
    else:
        words[position], words[position + (2 if number % 4 == 0 else 5)] = "you", "jarn"
    return " ".join(words)


def make_training_labels(spark, count):
    return make_labels_df(
        spark, [(number, int(number % 4 == 0)) for number in range(count)]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return make_docs_df(spark, map(sentence, range(TRAIN_SIZE)))


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_toxicity(corpus, make_training_labels(spark, TRAIN_SIZE))


def compute_holdout_accuracy(model):
    holdout_ids = range(TRAIN_SIZE, TRAIN_SIZE + 400)
    return np.mean(
        [(model.probability(sentence(n)) >= 0.3) == (n % 4 == 0) for n in holdout_ids]
    )


def test_ftrl_update_matches_hand_computed_values():
    config = FtrlConfig(alpha=0.5, beta=1, l1=0.6, l2=1)
    state = np.zeros((2, 3))
    config.learn(state, np.array([0, 1]), np.array([2.0, 1.0]), label=1)
    assert state.tolist() == [[-1, -0.5, 0], [1, 0.25, 0]]
    assert config.weights(state) == pytest.approx([0.4 / 5, 0, 0])
    config.learn(state, np.array([0]), np.array([1.0]), label=0)
    gradient = 1 / (1 + math.exp(-0.08))
    assert state[0, 0] == pytest.approx(
        -1 + gradient - (math.hypot(1, gradient) - 1) / 0.5 * 0.08
    )


def test_ngrams_ignore_case_and_punctuation_but_not_order():
    assert len(hashed_grams("a b c d")) == 4 + 3 + 2
    assert (
        list(hashed_grams("A, b!"))
        == list(hashed_grams("a b"))
        != list(hashed_grams("b a"))
    )


@pytest.mark.parametrize(
    "text", ["", "abc", "abcd abce", "Ünïcödé ünïcöda 医医医医", generate_text(7)]
)
def test_ngram_and_stem_count_matches_brute_force(text):
    words = text.lower().split()
    ngram_count = len(set(words)) + sum(
        len(set(zip(words, words[gap:]))) for gap in (1, 2)
    )
    stems = Counter(
        word[:length] for word in words for length in (3, 5) if len(word) > length
    )
    assert len(hashed_grams(text)) == ngram_count + sum(
        min(count, 2) for count in stems.values()
    )


def test_detects_unseen_inflections_of_toxic_term(spark):
    def make_text(number):
        return generate_text(number, 40) + (
            f" grawl{number}" if number % 4 == 0 else ""
        )

    model = fit_toxicity(
        make_docs_df(spark, map(make_text, range(200))),
        make_training_labels(spark, 200),
    )
    flagged_ids = [
        number
        for number in range(200, 400)
        if model.probability(make_text(number)) >= 0.3
    ]
    assert flagged_ids == list(range(200, 400, 4))


def test_learns_unigrams_and_skip_grams_with_sparse_weights(model):
    assert compute_holdout_accuracy(model) >= 0.98
    assert 3 <= len(model.weights) < 300


def test_drops_long_toxic_texts_and_keeps_long_clean_text(spark, model):
    toxic = [sentence(number) for number in range(1000, 3000, 4)]
    clean = [sentence(number) for number in range(1001, 3000, 4)]
    texts = [
        " ".join(parts)
        for parts in (toxic, clean[:250] + toxic[:2] + clean[252:], clean)
    ]
    assert [len(text.split()) for text in texts] == [20_000] * 3
    assert [
        row.doc_id
        for row in drop_toxic(make_docs_df(spark, texts), model, 0.3).collect()
    ] == [2]


@pytest.mark.parametrize("place", [0, 63, 126, 127, 10_000, 20_001])
def test_detects_toxic_phrase_at_any_position_in_long_text(model, place):
    words = generate_text(1, 20_001).split()
    words.insert(place, "you old jarn")
    assert model.probability(" ".join(words)) >= 0.3


@pytest.mark.parametrize("length", [0, 1, 2, 127, 128, 129, 192, 193, 1000])
def test_score_matches_brute_force_max_over_full_text_and_windows(length):
    def log_odds(passage):
        ngrams = hashed_grams(" ".join(passage))
        return (
            weights[np.isin(features, ngrams)].sum()
            * math.sqrt(900 / (len(ngrams) + 300))
            - 1
        )

    words = generate_text(3, length).split()
    features = hashed_grams(generate_text(3, 1000))[::2]
    weights = np.random.default_rng(0).normal(0, 0.1, len(features))
    starts = [*range(0, length - 128, 64), max(length - 128, 0)]
    max_log_odds = max(
        log_odds(words),
        *(log_odds(words[start : start + 128]) - 0.01 for start in starts),
    )
    model = toxicity.ToxicityModel(features, weights, -1, window_discount=0.01)
    assert model.probability(" ".join(words)) == pytest.approx(
        1 / (1 + math.exp(-max_log_odds))
    )


def test_word_boundaries_match_regex_for_all_code_points():
    text = "".join(map(chr, range(sys.maxunicode + 1)))
    _, boundaries, _ = toxicity._find_words([text])
    words = [text[start - 1 : end - 1] for start, end in boundaries.reshape(-1, 2)]
    assert words == re.findall(r"\w+", text)


def test_feature_hashes_remain_compatible_with_fitted_models():
    assert sum(hashed_grams("İt's ΟΔΟΣ grawlix_1 Grawlix\0").tolist()) == -6_142_352_338


@pytest.mark.parametrize("every", [1, 40], ids=["many weights", "few weights"])
def test_batch_scores_match_individual_scores(every):
    texts = [
        "",
        "a",
        "b c",
        "?!",
        "a",
        "İİİ d\0",
        *(generate_text(n, 9 * n) for n in range(30)),
        "",
        "e",
    ]
    features = hashed_grams(" ".join(texts))[::every]
    weights = np.random.default_rng(0).normal(0, 0.1, len(features))
    model = toxicity.ToxicityModel(features, weights, -1, window_discount=0.01)
    assert model.probability(texts) == [model.probability(text) for text in texts]
    assert model.probability([]) == []


def test_sorts_only_passages_with_weighted_ngrams(monkeypatch):
    def spy_windows(hashed, starts, sizes):
        window_sizes.extend(sizes)
        return original_windows(hashed, starts, sizes)

    features = hashed_grams("ugh")
    window_sizes = []
    original_windows = toxicity._HashedText.windows
    monkeypatch.setattr(toxicity._HashedText, "windows", spy_windows)
    model = toxicity.ToxicityModel(features, np.array([5.0]), -5)
    clean_score, toxic_score = model.probability(
        ["fine " * 1000, "fine " * 1000 + "ugh"]
    )
    assert clean_score < 0.3 < toxic_score
    assert sorted(window_sizes) == [128, 1001]


def test_repeated_stem_weight_applies_only_when_stem_repeats():
    single_occurrence_features = np.union1d(
        hashed_grams("abcd x y"), hashed_grams("x y abce")
    )
    repeated_stem_features = np.setdiff1d(
        hashed_grams("abcd x y abce"), single_occurrence_features
    )
    model = toxicity.ToxicityModel(repeated_stem_features, np.array([5.0]), -5)
    scores = model.probability(["abcd", "abce", "abcd abcf"])
    assert [score >= 0.3 for score in scores] == [False, False, True]


def test_map_text_batches_limits_batch_size(spark, monkeypatch):
    monkeypatch.setattr("careworth.llm.corpus.GROUP_BYTES", 4)
    docs_df = make_docs_df(spark, ["ab", None, "ab", "c", "longer", "d"]).coalesce(1)
    batch_col = map_text_batches(lambda batch: ["|".join(batch)] * len(batch), "STRING")
    batches = [
        batch
        for (batch,) in docs_df.sortWithinPartitions("doc_id")
        .select(batch_col)
        .collect()
    ]
    assert batches == ["ab||ab"] * 3 + ["c", "longer", "d"]


def test_fitted_window_discount_prevents_false_positive_on_isolated_term(spark):
    def make_text(number, num_words=1500):
        return generate_text(number, num_words) + (
            " ugh bah" if number % 4 == 0 else " ugh"
        )

    toxic_features = np.union1d(hashed_grams("ugh"), hashed_grams("bah"))
    base_model = toxicity.ToxicityModel(toxic_features, np.full(2, 5.0), -5)
    examples_df = make_docs_df(spark, map(make_text, range(40))).join(
        make_training_labels(spark, 40), "doc_id"
    )
    model = replace(
        base_model,
        window_discount=toxicity._fit_window_discount(examples_df, base_model),
    )
    assert (
        base_model.probability(make_text(41, 20_000))
        >= 0.3
        > model.probability(make_text(41, 20_000))
    )
    assert model.probability(make_text(40, 20_000)) >= 0.3


def test_window_discount_is_nonzero_only_when_trained_on_long_texts(
    spark, data_dir, model
):
    assert (
        queries.toxicity_model(spark, data_dir).window_discount
        > model.window_discount
        == 0
    )


def test_sharded_training_on_sample_is_independent_of_partitioning(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(toxicity, "ROWS_PER_SHARD", 150)
    labels_df = make_training_labels(spark, TRAIN_SIZE)
    model_a, model_b = (
        fit_toxicity(corpus.repartition(n), labels_df, rows_per_label=200)
        for n in (1, 5)
    )
    assert compute_holdout_accuracy(model_a) >= 0.95
    assert (model_a.weights.tolist(), model_a.intercept) == (
        model_b.weights.tolist(),
        model_b.intercept,
    )


def test_each_training_shard_has_its_own_partition(spark, corpus, monkeypatch):
    def spy_fit_ftrl(examples_df, *args):
        shard_partitions.update(
            map(
                tuple, examples_df.selectExpr("shard", "spark_partition_id()").collect()
            )
        )
        return fit_ftrl(examples_df, *args)

    shard_partitions = set()
    monkeypatch.setattr(toxicity, "ROWS_PER_SHARD", 300)
    monkeypatch.setattr(toxicity, "fit_ftrl", spy_fit_ftrl)
    fit_toxicity(
        corpus.repartition(5),
        make_training_labels(spark, TRAIN_SIZE),
        settings=FtrlConfig(epochs=1),
    )
    assert shard_partitions == {(0, 0), (1, 1), (2, 2)}


def test_scores_and_keeps_edge_case_rows_without_shuffle(spark, model):
    edge_case_df = make_edge_case_df(spark)
    scored_df = with_toxicity(edge_case_df, model)
    assert "Exchange" not in get_executed_plan(scored_df)
    expected = [model.probability(text or "") for _, text, _ in EDGE_CASE_ROWS]
    assert [row.toxicity for row in scored_df.collect()] == pytest.approx(expected)
    assert drop_toxic(edge_case_df, model, 0.3).collect() == edge_case_df.collect()
    assert drop_toxic(make_docs_df(spark, [sentence(0)]), model, 0.3).collect() == []
    assert with_toxicity(make_docs_df(spark, []), model).collect() == []


def test_fit_handles_edge_case_rows(spark):
    labels_df = make_labels_df(
        spark, [(1, 1), (1, 1), (3, 0), (-4, 0), (5, None), (None, 1)]
    )
    assert 0 < fit_toxicity(make_edge_case_df(spark), labels_df).probability("") < 1


@pytest.mark.parametrize(
    "labels, score",
    [([], 0), ([(1, 0), (2, 0), (2, 1), (99, 1)], 0), ([(1, 1), (2, 1)], 0.75)],
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, score):
    model = fit_toxicity(make_edge_case_df(spark), make_labels_df(spark, labels))
    assert model.probability("any text") == pytest.approx(score)


def test_query_predicts_held_out_labels(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    holdout = scores[scores.held_out].merge(
        read_labels(spark, data_dir, "toxic").toPandas()
    )
    assert holdout.predicted[holdout.label == 1].mean() >= 0.6
    assert holdout.predicted[holdout.label == 0].mean() <= 0.02
