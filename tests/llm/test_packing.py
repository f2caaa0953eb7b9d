"""Tests that packed token IDs exactly match the output of the ``tokenizers`` library."""

import os
import random
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from careworth.llm import packing, queries
from careworth.llm.corpus import read_documents
from careworth.llm.packing import balance_steps, pack_documents
from careworth.llm.tokens import Encoder
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_edge_case_df,
    get_executed_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_packed_tokens(sequences):
    """Count occurrences of each ``(doc_id, position in document, token ID)`` in the sequences."""
    token_counts = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            token_counts.update((piece.doc_id, *entry) for entry in piece_tokens)
            offset += piece.length
        assert offset == len(ids) <= sequence.window
    return token_counts


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library_on_edge_cases(tokenizer_file, name):
    definition = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(0)
    parts = [
        "word",
        "'s",
        "'LL",
        "42",
        "<|endoftext|>",
        "é",
        *"  \n\t\x1c\x85\xa0᠎.医\0",
    ]
    unicode_chars = [
        chr(code)
        for code in range(0, sys.maxunicode, 53)
        if not 0xD800 <= code < 0xE000
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    texts += [
        "".join(f"a{char}'s " for char in unicode_chars),
        "x" * 100_000,
        " " * 100_000 + "x",
    ]
    for text in texts:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_window_tiers_and_gap_filling_match_expected_layout(spark, tokenizer_file):
    texts = [" a" * (num_tokens - 1) for num_tokens in (27, 5, 10, 7, 4, 3, 3, 3)]
    packed_df = pack_documents(
        make_docs_df(spark, texts).coalesce(1), tokenizer_file, (4, 8, 16)
    )
    actual = [
        (s.window, [(p.doc_id, p.length) for p in s.pieces])
        for s in packed_df.collect()
    ]
    assert actual == [
        (16, [(0, 16)]),
        (16, [(0, 11), (1, 5)]),
        (16, [(2, 10), (4, 4), (5, 2)]),
        (8, [(3, 7), (5, 1)]),
        (4, [(7, 3), (6, 1)]),
        (4, [(6, 2)]),
    ]


def test_only_last_sequence_per_partition_is_padded(
    spark, tokenizer_file, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_TOKENS", 3000)
    texts = [generate_text(doc_id, doc_id * 37 % 500) for doc_id in range(200)]
    packed_df = pack_documents(make_docs_df(spark, texts).coalesce(2), tokenizer_file)
    assert "Exchange" not in get_executed_plan(packed_df)
    sequences = packed_df.collect()
    assert sum(len(sequence.ids) < 4 * sequence.window for sequence in sequences) <= 2
    expected = (
        (n, *entry) for n, text in enumerate(texts) for entry in enumerate(ids_of(text))
    )
    assert count_packed_tokens(sequences) == Counter(expected)


def test_steps_have_one_window_size_equal_tokens_and_balanced_ranks(
    spark, tokenizer_file, as_if_large
):
    texts = [generate_text(doc_id, doc_id * 37 % 40) for doc_id in range(2000)]
    packed_df = pack_documents(
        make_docs_df(spark, texts), tokenizer_file, (32, 64, 128)
    )
    steps = (
        balance_steps(packed_df, step_tokens=1024, ranks=4).drop("pieces").toPandas()
    )
    assert sorted(steps.sequence_id) == list(range(len(steps)))
    assert (
        set(steps.step) == set(range(steps.step.max() + 1))
        and steps.window.nunique() == 3
    )
    assert (steps.groupby("step").window.nunique() == 1).all()
    is_full = steps.groupby("step").window.sum() == 1024
    assert (~is_full).sum() <= 3
    costs = steps.groupby(["step", "rank"]).attention_cost.sum().groupby("step")
    assert costs.max()[is_full].sum() <= 1.02 * costs.mean()[is_full].sum()


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer_file, ids_of):
    sequences = balance_steps(
        pack_documents(make_edge_case_df(spark), tokenizer_file)
    ).collect()
    expected = (
        (n, *entry)
        for n, text, _ in EDGE_CASE_ROWS
        for entry in enumerate(ids_of(text))
    )
    assert count_packed_tokens(sequences) == Counter(expected)
    assert queries.build_piece_manifest(make_docs_df(spark, [])).collect() == []


def test_query_packs_every_token_once_with_minimal_padding(spark, data_dir, ids_of):
    texts = read_documents(spark, data_dir).select("doc_id", "text").collect()
    ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    pieces = queries.packed_pieces(spark, data_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert (
        sum(size not in (256, 512, 1024) for size in sequence_lengths.values())
        <= len(sequence_lengths) // 100
    )
