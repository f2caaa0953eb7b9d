"""Encode text as token IDs using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Regex that the byte-level pre-tokenizer uses to split text before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Printable bytes, which a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_RUN_LENGTH = 1000
_LONG_RUN_PATTERN = re.compile(rf"\S{{{_RUN_LENGTH}}}|\s{{{_RUN_LENGTH}}}")


class Encoder:
    """Encode text to the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE uses ``tiktoken``, which applies the same merges four times as fast. It is
    quadratic in the length of a whitespace or non-whitespace run, so texts with very long runs fall
    back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = _build_tiktoken_encoding(json.loads(tokenizer_json))

    def encode(self, text: str) -> np.ndarray:
        offsets = range(0, len(text), _RUN_LENGTH)
        if self._merger and not any(
            _LONG_RUN_PATTERN.match(text, offset) for offset in offsets
        ):
            return self._merger.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with IDs in merge order to ``tiktoken``, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    if any(unsupported_options) or tokenizer_type != ("BPE", "ByteLevel", True):
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        return None

    non_printable_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    code_point_to_byte = dict(enumerate(non_printable_bytes, 0x100))
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
