"""Test the license scan against brute-force shingle containment for all text-template pairs."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col

from careworth.llm import license_scan, queries
from careworth.llm.corpus import read_documents
from careworth.llm.license_notices import NOTICES
from careworth.llm.license_scan import LshConfig, find_licenses, notice_templates
from careworth.operators.staging import local_table
from tests.comparing import assert_rows
from tests.llm.documents import (
    make_docs_df,
    make_edge_case_df,
    get_executed_plan,
    generate_text,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def reference_license_matches(docs, notices=NOTICES):
    templates = {
        name: list(map(shingles, variants)) for name, variants in notices.items()
    }
    for doc_id, text in docs:
        doc_shingles = shingles(text)
        for name, variants in templates.items():
            containment = max(
                len(doc_shingles & template) / len(template) for template in variants
            )
            if containment >= 0.8:
                yield doc_id, name, containment


def test_finds_every_notice_at_any_offset_and_with_minor_edits(spark):
    rng, texts = random.Random(0), []
    for notice in (text for variants in NOTICES.values() for text in variants):
        texts += [
            f"{generate_text(n, n)}\n# {notice.upper()} {generate_text(n, n % 3 * 20)}"
            for n in range(7)
        ]
        words = notice.split()
        words[rng.randrange(len(words))] = "altered"
        texts += [
            f"{generate_text(1)} {' '.join(words)}",
            " ".join(words[: len(words) // 2]),
        ]
    matches_df = find_licenses(make_docs_df(spark, texts), notice_templates(spark))
    assert_rows(
        matches_df.drop("near_word"), reference_license_matches(enumerate(texts))
    )


def test_finds_long_template_when_index_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "INDEX_BYTES", 40_000)
    words = generate_text(1, 2000).split()
    edited_words = ["other" if i % 20 == 0 else word for i, word in enumerate(words)]
    fragmented_text = (
        f"{' '.join(words[:1000])} {generate_text(3, 9000)} {' '.join(words[1000:])}"
    )
    docs_df = make_docs_df(
        spark, [f"{generate_text(2, 5000)} {' '.join(edited_words)}", fragmented_text]
    )
    templates_df = notice_templates(spark, {"Long": [generate_text(1, 2000)]})
    (match,) = find_licenses(docs_df, templates_df).collect()
    assert match.doc_id == 0 and match.containment == pytest.approx(0.85, abs=0.005)
    assert 4990 <= match.near_word < 7000


def test_uses_fewest_lsh_bands_that_bound_miss_probability(spark):
    config = LshConfig()
    for size, bands in (
        spark.range(1, 300).select("id", config.bands_for(col("id"))).collect()
    ):
        collision_prob = math.ceil(size * 4 / 5) / (size + config.window - 1)
        assert (
            (1 - collision_prob) ** bands
            <= config.miss_probability
            < (1 - collision_prob) ** (bands - 1)
        )


def test_handles_edge_case_documents_and_templates(spark):
    suffix = " ".join(generate_text(6, 70_000).split()[-9:])
    rows = [
        ("A", generate_text(1)),
        ("A", generate_text(1)),
        ("End", suffix),
        ("Short", "ka lo"),
        ("None", None),
    ]
    templates_df = local_table(
        spark, [*rows, (None, generate_text(4))], "license STRING, text STRING"
    )
    matches_df = find_licenses(make_edge_case_df(spark), templates_df).select(
        "doc_id", "license"
    )
    assert_rows(
        matches_df, [(1, "A"), (2, "A"), (None, "A"), (2**62 + 1, "End"), (3, None)]
    )
    assert find_licenses(make_docs_df(spark, []), templates_df).collect() == []
    assert (
        find_licenses(make_edge_case_df(spark), templates_df.limit(0)).collect() == []
    )


def test_query_returns_every_document_without_python_udfs(spark, data_dir):
    docs = read_documents(spark, data_dir).select("doc_id", "text").collect()
    licenses_by_doc = {doc_id: [] for doc_id, _ in docs}
    for doc_id, name, _ in sorted(reference_license_matches(docs)):
        licenses_by_doc[doc_id].append(name)
    result_df = queries.document_licenses(spark, data_dir)
    assert any(licenses_by_doc.values()) and not re.search(
        "Python|Pandas|Arrow", get_executed_plan(result_df)
    )
    expected = [
        (doc_id, len(names), ",".join(names))
        for doc_id, names in licenses_by_doc.items()
    ]
    assert_rows(result_df.drop("containment"), expected)
