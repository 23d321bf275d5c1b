"""Batch tokenization that produces the same ids as the `tokenizers` library, several times faster.

A byte-level tokenizer pre-tokenizes text with a fixed regex, and no token crosses the resulting boundaries. Text can
therefore be split wherever the regex is guaranteed to split it, and each distinct word encoded only once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.words import (
    WordCache,
    split_at_offsets,
    concat_ranges,
    sizes_to_offsets,
)

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_IS_ASCII_NON_LETTER = (_BYTES < 0x80) & ~_IS_LETTER
# UTF-8 lead bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_VISIBLE = (
    ((0x20 < _BYTES) & (_BYTES < 0x7F))
    | ((0xC2 < _BYTES) & (_BYTES < 0xE1))
    | (0xE3 < _BYTES)
)
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_BYTE_ALPHABET = {
    code: 0x100 + index
    for index, code in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class BatchEncoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._is_byte_level = _uses_byte_level_pretokenizer(json.loads(definition))
        self._ids_of = WordCache(self._encode_word)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, followed by the total count."""
        words = split_at_offsets(
            texts,
            _byte_level_split_offsets if self._is_byte_level else _no_split_offsets,
        )
        encoded = self._ids_of(words.spellings())
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        lengths = sizes[words.codes]
        ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges(sizes_to_offsets(sizes)[words.codes], lengths)
        ]
        return ids, sizes_to_offsets(lengths)[words.bounds]

    def _encode_word(self, word: str) -> bytes:
        """Return the word's token ids as packed uint32 values.

        With a byte-level tokenizer, a word of Latin letters is a single pre-token, so it can be mapped to the
        byte-level alphabet and passed directly to the model.
        """
        if self._is_byte_level and _LATIN_WORD.fullmatch(word):
            tokens = self._model.tokenize(
                word.encode().decode("latin-1").translate(_BYTE_ALPHABET)
            )
            return array("I", [token.id for token in tokens]).tobytes()
        [encoding] = self._tokenizer.encode_batch_fast([word], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def batch_encoder(definition: str) -> BatchEncoder:
    """Return the encoder for a tokenizer JSON definition. Each worker reuses it and its word cache across tasks."""
    return BatchEncoder(definition)


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _byte_level_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return split offsets before a space or newline followed by a visible character, and after a run of letters."""
    before_word = ((data[:-1] == 0x20) | (data[:-1] == 0x0A)) & _IS_VISIBLE.take(
        data[1:]
    )
    after_word = _IS_LETTER.take(data[:-1]) & _IS_ASCII_NON_LETTER.take(data[1:])
    return np.concatenate([np.flatnonzero(before_word), np.flatnonzero(after_word) + 1])


def _no_split_offsets(data: np.ndarray) -> np.ndarray:
    return np.zeros(0, np.int64)
