"""Test source mixing: targets against iterative redistribution, rate constraints and rounding."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from careworth.llm import mixing, queries
from careworth.llm.corpus import read_documents
from careworth.llm.mixing import mix_sources, plan_mix, assign_round_robin_weights
from careworth.operators.staging import local_table
from tests.comparing import assert_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_edge_case_df,
    get_executed_plan,
    generate_text,
    table,
)


def reference_mixing_targets(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


def assert_balanced(plan_pdf):
    sizes = plan_pdf.groupby("source")["size"].sum().to_dict()
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in reference_mixing_targets(sizes, weights).items():
        source_pdf = plan_pdf[plan_pdf.source == source]
        assert set(source_pdf.source_size) == {sizes[source]}
        assert source_pdf.target.to_numpy() == pytest.approx(target)
        assert source_pdf.rate @ source_pdf["size"] == pytest.approx(target, abs=0.3)
        assert (
            abs(source_pdf.copies @ source_pdf["size"] - target)
            <= source_pdf["size"].max() / 2 + 1
        )
        unclipped_pdf = source_pdf[
            (source_pdf.rate > 1e-100) & (source_pdf.rate < 2.999)
        ]
        tilts = (np.log(unclipped_pdf.rate) / unclipped_pdf["size"]).to_numpy()
        assert tilts == pytest.approx(tilts[::-1])
    assert (
        (plan_pdf.copies - plan_pdf.rate).abs() < 1
    ).all() and plan_pdf.copies.between(0, 3).all()


def test_balances_skewed_sources_with_cascading_caps(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(mixing, "SIZES_PER_TASK", 100)
    rng = random.Random(0)
    counts = {"a": 3, "b": 28, "c": 400, "d": 110, "e": 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, int(rng.lognormvariate(3, 1)) + 1), s)
        for n, s in enumerate(sources)
    ]
    docs_df = table(spark, rows)
    plan_pdf = plan_mix(
        docs_df, assign_round_robin_weights(docs_df, (5, 2, 1))
    ).toPandas()
    assert_balanced(plan_pdf)
    assert set(plan_pdf.copies[plan_pdf.source < "c"]) == {3}


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = [None, "\N{HOSPITAL}", "Ａ", "b", "Z"]
    weights_df = assign_round_robin_weights(
        table(spark, [(1, "", source) for source in sources]), (5, 2, 1)
    )
    assert_rows(weights_df, zip(reversed(sources), [5, 2, 1, 5, 2]))


def test_resamples_edge_case_rows_as_planned_regardless_of_partitioning(spark):
    edge_case_df = make_edge_case_df(spark)
    weights = [
        ("web", 1.0),
        (None, 1.0),
        ("blank", 1.0),
        ("books", None),
        ("absent", 9.0),
    ]
    weights = local_table(spark, weights, "source STRING, weight DOUBLE")
    plan_rows = plan_mix(edge_case_df, weights, budget=0.01).collect()
    assert sorted(row.size for row in plan_rows) == sorted(
        len((text or "").encode().split()) for _, text, _ in EDGE_CASE_ROWS
    )
    assert {row.source for row in plan_rows if row.copies} == {"web", None}
    assert all(row.size for row in plan_rows if row.copies)
    mixed_df = mix_sources(edge_case_df.repartition(3), weights, budget=0.01)
    assert mixed_df.columns == edge_case_df.columns
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_produces_no_copies(spark, texts):
    docs_df = make_docs_df(spark, texts)
    plan_df = plan_mix(docs_df, assign_round_robin_weights(docs_df, (1,)))
    assert_rows(plan_df.select("target", "copies"), [(0, 0)] * len(texts))


def test_query_meets_targets_without_python_udfs(spark, data_dir, monkeypatch):
    df_class = type(spark.range(0))
    executed_plans = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: executed_plans.append(get_executed_plan(df))
        or original_checkpoint(df),
    )
    mix_df = queries.source_mix(spark, data_dir)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*executed_plans, get_executed_plan(mix_df)])
    )
    plan_pdf = mix_df.join(
        read_documents(spark, data_dir).select("doc_id", "source"), "doc_id"
    ).toPandas()
    assert_balanced(plan_pdf)
    assert (plan_pdf.taken == plan_pdf.copies * plan_pdf["size"]).all()
