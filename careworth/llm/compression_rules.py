"""Reject text whose compression ratio is atypical of prose, in one pass without a shuffle.

The ratio is the Zstandard-compressed size divided by the UTF-8 size. Repetitive text has a low
ratio, and encoded or random data a high one. Longer prose compresses better, so the thresholds
depend on length. Fixed-size chunks are also checked, because a mix of good and bad sections can
average out to a normal overall ratio.

Short sequences of random words compress like prose. Random lowercase words become detectable at
about 2 KB, and random hex strings at about 8 KB.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from careworth.llm.corpus import map_texts

# (bytes, min ratio, max ratio, max ratio for ASCII text). The lower bound allows for two-byte
# alphabets and markup, and the upper bound for ideographs. Random letters or hex digits would pass
# that upper bound, so ASCII text has a tighter one, just above Latin-script prose.
PROSE_BANDS = (
    (128, 0.40, 1.10, 1.10),
    (256, 0.33, 0.93, 0.91),
    (512, 0.28, 0.83, 0.79),
    (1024, 0.24, 0.77, 0.67),
    (2048, 0.215, 0.735, 0.59),
    (4096, 0.19, 0.70, 0.54),
    (16384, 0.15, 0.65, 0.49),
    (65536, 0.12, 0.62, 0.47),
)
# The upper bound increases with the share of non-ASCII bytes, reaching its maximum at this share.
_FULL_ALLOWANCE_SHARE = 0.25

_NON_ASCII = bytes(range(128, 256))
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"
_METRICS_SCHEMA = """n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG,
    base_failed BOOLEAN, kept BOOLEAN, ratio DOUBLE, odd_chunk_share DOUBLE, rejected_as STRING"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet to be kept.

    Attributes:
        max_repeat_percent: maximum percentage of words that belong to a repeated trigram.
        bands: compression ratio bounds by length, interpolated on a log scale and clamped outside
            the listed lengths. Without a fourth column, one upper bound applies to all text.
        max_odd_chunk_share: maximum share of ``chunk_bytes``-sized chunks outside their band.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[float, ...], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def band(
        self, size: int, non_ascii_share: float | np.ndarray = 1.0
    ) -> tuple[float, float | np.ndarray]:
        """Return the minimum ratio for ``size`` bytes and the maximum for each non-ASCII share."""
        sizes, *bounds = zip(*self.bands)
        log_size = math.log2(max(size, 1))
        log_sizes = np.log2(sizes)
        min_ratio, *max_ratios = (
            float(np.interp(log_size, log_sizes, column)) for column in bounds
        )
        return min_ratio, np.interp(
            non_ascii_share, (0, _FULL_ALLOWANCE_SHARE), (max_ratios[-1], max_ratios[0])
        )


def with_quality_rules(
    documents_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, the first failed rule as ``rejected_as``, and a ``kept`` flag.

    The metrics are ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``
    (any of ``#*$%&|<>``), ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (whether a
    count-based rule failed), the overall compression ``ratio`` and ``odd_chunk_share``.
    Thresholds are inclusive. Null or empty text has zero counts and a ratio of 1, and is rejected
    as too short.
    """
    metrics = map_texts(partial(_evaluate_text, rules=rules), _METRICS_SCHEMA)
    metric_names = StructType.fromDDL(_METRICS_SCHEMA).names
    return documents_df.withColumns({name: metrics[name] for name in metric_names})


def _evaluate_text(text: str, rules: QualityRules) -> dict:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated_word_count = _count_repeated_words(words)
    ratio, outlier_chunk_share = _measure_compression(data, rules)
    min_ratio, max_ratio = rules.band(len(data), _non_ascii_share(data))
    violations = {
        "too_short": len(words) < rules.min_words,
        "repeated_words": 100 * repeated_word_count
        > rules.max_repeat_percent * len(words),
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "odd_chunks": outlier_chunk_share > rules.max_odd_chunk_share,
    }
    return {
        "n_words": len(words),
        "word_chars": len(text) - _count_bytes(_WHITESPACE, data),
        "n_symbols": _count_bytes(_SYMBOLS, data),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_word_count,
        "base_failed": violations["too_short"] or violations["repeated_words"],
        "ratio": ratio,
        "odd_chunk_share": outlier_chunk_share,
        "rejected_as": next(filter(violations.get, violations), None),
        "kept": not any(violations.values()),
    }


def _count_bytes(byte_values: bytes, data: bytes) -> int:
    return len(data) - len(data.translate(None, byte_values))


def _non_ascii_share(data: bytes) -> float:
    return _count_bytes(_NON_ASCII, data) / max(len(data), 1)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words that belong to a trigram occurring more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _measure_compression(data: bytes, rules: QualityRules) -> tuple[float, float]:
    """Return the overall compression ratio and the share of chunks outside their band.

    The last chunk is aligned to the end of the text, so it may overlap the previous one.
    """
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    ratio = len(compress(data)) / len(data) if data else 1.0
    chunk_size = rules.chunk_bytes
    if len(data) <= chunk_size:
        return ratio, 0.0
    offsets = [*range(0, len(data) - chunk_size, chunk_size), len(data) - chunk_size]
    chunks = [data[offset : offset + chunk_size] for offset in offsets]
    min_ratio, max_ratios = rules.band(
        chunk_size, np.fromiter(map(_non_ascii_share, chunks), float)
    )
    outlier_count = sum(
        not min_ratio <= len(compress(chunk)) / chunk_size <= max_ratio
        for chunk, max_ratio in zip(chunks, max_ratios)
    )
    return ratio, outlier_count / len(chunks)
