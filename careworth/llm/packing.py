"""Pack tokenized documents into sequences of several lengths and batch them into balanced steps.

Based on hierarchical balance packing (Yao et al., 2025). Each document is assigned to the shortest
context window that fits it. Tiers are packed from longest to shortest, with leftover space filled
from shorter tiers. Each task packs its own partition one pool at a time, so texts are tokenized
once and never shuffled. The packed sequences are then sorted globally into training steps.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careworth.llm.corpus import document_id, required_task_count, text_or_empty
from careworth.llm.tokens import Encoder
from careworth.operators.ordering import POSITION_COLUMN, with_position
from careworth.operators.staging import local_table, stage

# Number of tokens a task buffers before packing.
POOL_TOKENS = 2_000_000

_SEQUENCES_SCHEMA = """window INT, attention_cost LONG, ids BINARY,
    pieces ARRAY<STRUCT<doc_id: LONG, start: LONG, length: LONG, doc_tokens: LONG, offset: LONG>>"""


@dataclass
class _Piece:
    """A contiguous slice of a document's token IDs, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def part(self, start: int, end: int | None = None) -> _Piece:
        return _Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end]
        )


class _PiecePool:
    """A buffer of pieces to pack, sorted by length so that each tier is a contiguous range."""

    def __init__(self, windows: Sequence[int]) -> None:
        self._windows = sorted(windows, reverse=True)
        self._waiting: list[_Piece] = []
        self.tokens = 0

    def route(self, document: _Piece) -> None:
        """Add a document to its tier, splitting oversized ones into full windows and a remainder."""
        max_window = self._windows[0]
        for start in range(0, len(document), max_window):
            insort(self._waiting, document.part(start, start + max_window), key=len)
        self.tokens += len(document)

    def pack(self, is_last: bool) -> Iterator[tuple[int, list[_Piece]]]:
        """Yield full windows tier by tier. Leftover pieces stay buffered unless ``is_last``."""
        for window, next_window in zip(self._windows, [*self._windows[1:], 0]):
            while self._waiting and len(self._waiting[-1]) > next_window:
                if self.tokens < window and not is_last:
                    return
                yield window, self._fill(min(window, self.tokens))

    def _fill(self, capacity: int) -> list[_Piece]:
        """Fill ``capacity`` tokens by greedily taking the longest piece that fits, from any tier.

        If no piece fits, split the shortest to fill the space and return its remainder to the pool.
        """
        self.tokens -= capacity
        pieces = []
        while capacity:
            num_fitting = bisect_right(self._waiting, capacity, key=len)
            piece = self._waiting.pop(max(num_fitting - 1, 0))
            if not num_fitting:
                insort(self._waiting, piece.part(capacity), key=len)
            pieces.append(piece.part(0, capacity))
            capacity -= len(pieces[-1])
        return pieces


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    windows: Sequence[int] = (256, 512, 1024),
    separator: int = 0,
) -> DataFrame:
    """Pack documents into sequences, one ``(window, attention_cost, ids, pieces)`` row each.

    Each document is encoded as its token IDs followed by ``separator``, so a null or empty text
    yields only the separator. Every token belongs to exactly one piece, and duplicate rows are each
    packed. ``ids`` holds unpadded little-endian 32-bit integers, and ``attention_cost`` is the sum
    of the squared piece lengths. Every sequence fills its window, except the last of each input
    partition. Packing never crosses partitions, so repartition first to interleave sources.

    Args:
        tokenizer_file: a ``tokenizers`` JSON file, read on the driver and broadcast to executors.
    """
    if min(windows, default=0) < 1:
        raise ValueError("there must be a window, and each must hold a token")
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCES_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool = None, _PiecePool(windows)
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json.value)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                token_ids = encoder.encode(text.as_py().decode(errors="replace"))
                token_ids = np.append(token_ids, separator).astype("<u4")
                pool.route(_Piece(doc_id, len(token_ids), 0, token_ids))
                if pool.tokens >= POOL_TOKENS:
                    yield _to_record_batch(pool.pack(is_last=False), schema)
        yield _to_record_batch(pool.pack(is_last=True), schema)

    texts = documents.select(
        document_id(), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(pack_partition, _SEQUENCES_SCHEMA)


def _to_record_batch(
    sequences: Iterable[tuple[int, list[_Piece]]], schema: pa.Schema
) -> pa.RecordBatch:
    rows = [
        {
            "window": window,
            "attention_cost": sum(len(piece) ** 2 for piece in pieces),
            "ids": b"".join(piece.ids for piece in pieces),
            "pieces": [
                (piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset)
                for piece, offset in zip(
                    pieces, accumulate(map(len, pieces), initial=0)
                )
            ],
        }
        for window, pieces in sequences
    ]
    return pa.RecordBatch.from_pylist(rows, schema)


def balance_steps(
    sequences: DataFrame, step_tokens: int = 65_536, ranks: int = 8
) -> DataFrame:
    """Assign a consecutive ``sequence_id``, a training ``step`` and a data-parallel ``rank``.

    Each step holds sequences of one window size totalling ``step_tokens``, except the last step of
    each size. Sequences are sorted by attention cost and assigned to ranks in snake order to avoid
    stragglers. Ties are broken by a hash of the pieces. Shuffle the step order before training.
    """
    sequences = stage(sequences)
    tiers, first_sequence, first_step = [], 0, 0
    for window, count in sorted(sequences.groupBy("window").count().collect()):
        per_step = max(step_tokens // window, 1)
        tiers.append((window, per_step, first_sequence, first_step))
        first_sequence = first_sequence + count
        first_step = first_step + required_task_count(count, per_step)
    tiers = local_table(
        sequences.sparkSession,
        tiers,
        "window INT, per_step LONG, first_id LONG, first_step LONG",
    )
    numbered = with_position(
        sequences, ["window", "attention_cost", xxhash64("pieces")]
    )
    index_in_tier = f"({POSITION_COLUMN} - 1 - first_id)"
    index_in_cycle = f"{index_in_tier} % per_step % {2 * ranks}"
    return numbered.join(broadcast(tiers), "window").selectExpr(
        f"{POSITION_COLUMN} - 1 AS sequence_id",
        f"first_step + {index_in_tier} div per_step AS step",
        f"int(least({index_in_cycle}, {2 * ranks - 1} - {index_in_cycle})) AS rank",
        *sequences.columns,
    )
