"""Tests for the secret scanner against a regex reference implementation. All keys are fake."""

import hashlib
import random
import re
import zlib

from careworth.llm import queries
from careworth.llm.checksums import BASE58, BASE62, is_base58check, is_bech32
from careworth.llm.corpus import read_documents
from careworth.llm.secret_scan import redact_secrets, with_secrets
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_edge_case_df,
    get_executed_plan,
    generate_text,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# (kind, pattern, capture group to check, minimum length of that group)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
# Dummy age identity encoding 32 "B" bytes; not a real credential.
AGE_IDENTITY = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts):
    rows = with_secrets(make_docs_df(spark, texts)).collect()
    return [list(map(tuple, row.secrets)) for row in sorted(rows)]


def digits(value, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[value // base**exponent % base] for exponent in reversed(range(width))
    )


def test_spans_match_reference_on_fuzzed_input(spark):
    parts = [
        "Token",
        "secre",
        "token",
        "API_key",
        "apikey",
        "passwd",
        "paſſword",
        "AKIA",
    ]
    parts += [
        "akia",
        "A1" * 8,
        "0f" * 6,
        "abcde",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "é",
        "\N{KEY}",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]
    expected = [reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_secret_spans(spark, texts) == expected


def test_handles_min_length_overlaps_and_secret_at_end_of_long_text(spark):
    long_text = generate_text(0, 200_000) + " "
    cases = {
        "a" * 23: [],
        "a" * 24: [("hex", 0, 24)],
        "token=token :abcdefg": [],
        "\N{KEY}secret=" + "0" * 24: [("assign", 1, 32), ("hex", 8, 32)],
        long_text
        + "AKIA"
        + "X" * 16: [("access", len(long_text), len(long_text) + 20)],
    }
    assert collect_secret_spans(spark, cases) == list(cases.values())


def test_detects_keys_only_with_valid_checksum(spark):
    body = "MadeUpForTheTest".ljust(30, "x")
    payload = bytes.fromhex("0488ade4") + bytes(9) + b"made up for the test".ljust(65)
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    keys = {
        "crc32_token": "npm_" + body + digits(zlib.crc32(body.encode()), BASE62, 6),
        "wallet_key": digits(int.from_bytes(payload), BASE58, 111),
        "age_identity": AGE_IDENTITY,
    }
    valid_key_spans = collect_secret_spans(
        spark, [f"é {key}." for key in keys.values()]
    )
    assert valid_key_spans == [[(kind, 2, 2 + len(key))] for kind, key in keys.items()]
    assert collect_secret_spans(
        spark, [key[:-8] + "77" + key[-6:] for key in keys.values()]
    ) == [[], [], []]


def test_published_checksum_vectors():
    assert is_bech32("A12UEL5L") and not is_bech32("A12UEL5X")
    assert is_base58check("1111111111111111111114oLvT2")


def test_redaction_merges_overlapping_secrets(spark):
    texts = [f"a token={'0' * 30} b AKIA{'X' * 16}", "clean", None]
    redacted = [
        row.text for row in sorted(redact_secrets(make_docs_df(spark, texts)).collect())
    ]
    assert redacted == ["a [SECRET] b [SECRET]", "clean", ""]


def test_handles_edge_case_rows_and_empty_input(spark):
    assert [
        row.secrets for row in with_secrets(make_edge_case_df(spark)).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert with_secrets(make_docs_df(spark, [])).collect() == []


def test_query_scans_each_text_once_without_shuffle(spark, data_dir):
    texts = dict(read_documents(spark, data_dir).select("doc_id", "text").collect())
    result_df = queries.secret_spans(spark, data_dir)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("each_text(") == 1
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = reference_secret_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
