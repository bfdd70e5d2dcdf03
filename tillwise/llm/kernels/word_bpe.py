"""Word-level encoder caching for tokenizers that lowercase, drop whitespace and use end-of-word markers."""

import json
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np

from tillwise.llm.kernels.byte_bpe import BETWEEN, Encoder

# Normalizers whose output never depends on context across a whitespace or punctuation boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Matches contractions, letter runs, single digits and symbol runs. It never matches whitespace or uses lookaround.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# These letters are normalized independently, so words made of them can be passed directly to the tokenizer model.
_PLAIN_WORD = re.compile(r"[ \t\n\r]?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordEncoder(Encoder):
    """An `Encoder` that adds safe split points for word-splitting tokenizers. Exact for any tokenizer file."""

    def __init__(self, tokenizer_json: bytes):
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._spelling = None
        if _splits_into_words(config):
            split_table = np.zeros((256, 256), np.uint8)
            split_table[:, list(b" \t\n\r")] = BETWEEN
            split_table[
                np.ix_(
                    list(string.ascii_letters.encode()),
                    list(string.punctuation.encode()),
                )
            ] = BETWEEN
            for token in config["added_tokens"]:
                token_bytes = list(token["content"].encode())
                split_table[token_bytes[:-1], token_bytes[1:]] = 0
            self._separable = split_table.ravel()
            self._spelling = [self._as_the_model_sees(chr(code)) for code in range(256)]

    def _as_the_model_sees(self, character: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        parts = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(character) if normalizer else character
        )
        return "".join(part for part, _ in parts)

    def _encode_each(self, segments: list[str]) -> Iterator[bytes]:
        plain_mask = [
            self._spelling and _PLAIN_WORD.fullmatch(segment) for segment in segments
        ]
        fallback = super()._encode_each(
            [segment for segment, is_plain in zip(segments, plain_mask) if not is_plain]
        )
        tokenize = self._tokenizer.model.tokenize
        for segment, is_plain in zip(segments, plain_mask):
            if is_plain:
                yield array(
                    "I",
                    [token.id for token in tokenize(segment.translate(self._spelling))],
                ).tobytes()
            else:
                yield next(fallback)


def _splits_into_words(config: dict) -> bool:
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    added_tokens = config["added_tokens"]
    context_sensitive_flags = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and steps[:1] == [_WORD_SPLIT]
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in steps[1:]
        )
        and not any(
            token[flag] for token in added_tokens for flag in context_sensitive_flags
        )
        and all(
            set(token["content"]) & set(string.punctuation) for token in added_tokens
        )
        and not config["model"].get("dropout")
    )
