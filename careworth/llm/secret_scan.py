"""Detect credentials in text in a single pass, without a shuffle.

An Aho-Corasick automaton searches for the keywords of all rules at once. Each rule's regex runs
only at its keyword hits, anchored at the hit. Keys with an embedded checksum are also validated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from careworth.llm.checksums import (
    BASE58,
    BECH32,
    has_crc32_suffix,
    is_base58check,
    is_bech32,
)
from careworth.llm.corpus import map_texts

# Keyword search runs on a normalised copy of the text. This translation table lowercases it.
IGNORE_CASE = bytes(range(256)).lower()
# Maps hex digits to "h" and all else to a space, so keys with no fixed prefix can have a keyword.
HEX_SHAPE = bytes(
    ord("h" if chr(code) in "0123456789abcdef" else " ") for code in range(256)
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Attributes:
        keywords: the possible prefixes of a match, after applying ``folding``. A leading space
            matches the normalised character before the match, or the start of the text.
        accepts: predicate that validates a match. A rejected match still consumes its characters.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool]
    folding: bytes = IGNORE_CASE


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", ("akia",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretRule(
        "hex",
        (" " + "h" * 24,),
        "[0-9a-f]+",
        lambda match: len(match[0]) >= 24,
        HEX_SHAPE,
    ),
)

# Published formats: code host and package registry tokens, extended wallet keys, age identities.
CHECKSUM_RULES = (
    SecretRule(
        "crc32_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
        lambda match: has_crc32_suffix(match[0]),
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        f"[xyzt]prv[{BASE58}]{{107}}",
        lambda match: is_base58check(match[0]),
    ),
    SecretRule(
        "age_identity",
        ("age-secret-key-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        lambda match: is_bech32(match[0]),
    ),
)

ALL_RULES = BASE_RULES + CHECKSUM_RULES


class _Scanner:
    """Secret scanner with one compiled regex per rule and one automaton per translation table."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = {rule.folding: ahocorasick.Automaton() for rule in rules}
        for rule_index, rule in enumerate(rules):
            automaton = self._automata[rule.folding]
            for keyword in rule.keywords:
                hit = (rule_index, len(keyword.removeprefix(" ")))
                automaton.add_word(keyword, [*automaton.get(keyword, []), hit])
        for automaton in self._automata.values():
            automaton.make_automaton()

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield ``(start offset, rule index)`` for each candidate match."""
        ascii_bytes = b" " + text.encode("ascii", "replace")
        for folding, automaton in self._automata.items():
            for end, hits in automaton.iter(ascii_bytes.translate(folding).decode()):
                for rule_index, length in hits:
                    yield end - length, rule_index

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        secret_spans = []
        resume_at = [0] * len(self._rules)
        for start, rule_index in sorted(self._hits(text)):
            if start >= resume_at[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                resume_at[rule_index] = match.end()
                if self._rules[rule_index].accepts(match):
                    secret_spans.append((self._rules[rule_index].kind, *match.span()))
        return secret_spans

    def redacted(self, text: str, mask: str) -> str:
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                parts += text[cursor:start], mask
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


def with_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = ALL_RULES
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end)`` spans, sorted by start, then rule order.

    Offsets are in code points and ``end`` is exclusive. Matches of the same kind are leftmost and
    non-overlapping; different kinds may overlap. Null or empty texts get an empty array.
    """
    spans = map_texts(
        _Scanner(rules).spans, "ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"
    )
    return documents.withColumn("secrets", spans)


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = ALL_RULES,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping spans. Null texts become empty."""
    scanner = _Scanner(rules)
    redacted = map_texts(lambda text: scanner.redacted(text, mask), "STRING")
    return documents.withColumn("text", redacted)
