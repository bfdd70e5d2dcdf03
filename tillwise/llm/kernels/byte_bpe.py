"""Tokenize texts with a `tokenizers` file, caching the ids of each distinct word when that gives identical results."""

import json
import os
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwise.llm.kernels.segments import SegmentCache
from tillwise.llm.kernels.text import get_bytes_and_offsets

# Possible leading bytes of a UTF-8 whitespace character.
_POSSIBLE_WHITESPACE_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
BETWEEN, BEFORE = 1, 2


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: bytes):
        # Spark runs one task per core, so the library must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separable = _separable_pairs(json.loads(tokenizer_json))
        self._segments = SegmentCache(self._encode_each, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the token ids of all texts, and the offsets of the texts within it."""
        data, offsets = get_bytes_and_offsets(texts)
        pair_flags = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        pair_flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
        split_mask = pair_flags & BETWEEN > 0
        split_mask[:-1] |= pair_flags[1:] & BEFORE > 0
        return self._segments.apply(data, offsets, split_mask)

    def _encode_each(self, segments: list[str]) -> Iterator[bytes]:
        for start in range(0, len(segments), 256):
            for encoded in self._tokenizer.encode_batch_fast(
                segments[start : start + 256], add_special_tokens=False
            ):
                yield array("I", encoded.ids).tobytes()


def _separable_pairs(config: dict) -> np.ndarray:
    """Build a lookup table of whether text can be split between or before each byte pair without changing its ids.

    Safe splits are only known for the byte-level pre-tokenizer regex, where punctuation ends a word and the last
    whitespace character before a word starts a new pre-token. Other tokenizers get no splits and encode whole texts.
    """
    pair_flags = np.zeros((256, 256), np.uint8)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        not is_standard
        or is_context_sensitive
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        return pair_flags.ravel()
    added_bytes = [token["content"].encode() for token in added_tokens]
    word_start_bytes = sorted(
        set(range(256))
        - set(_POSSIBLE_WHITESPACE_BYTES)
        - {content[0] for content in added_bytes}
    )
    pair_flags[ord(" "), word_start_bytes] = BEFORE
    pair_flags[np.ix_(list(b"\t\n"), word_start_bytes)] = BEFORE | BETWEEN
    pair_flags[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = BETWEEN
    for content in added_bytes:
        pair_flags[list(content[:-1]), list(content[1:])] = 0
        pair_flags[[byte for byte in content if byte in _POSSIBLE_WHITESPACE_BYTES]] = 0
    return pair_flags.ravel()
