"""Vectorized splitting of text batches into words and shingles within a task, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import xxhash

T = TypeVar("T")

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_LOWER_CASE = bytes(range(256)).lower()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch. Text i has `codes[bounds[i]:bounds[i + 1]]`, which index into `distinct`."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    def spellings(self) -> list[bytes]:
        """Return the distinct words as UTF-8 bytes."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()),
            np.uint64,
            len(self.distinct),
        )


class ShingleSets(NamedTuple):
    """The distinct shingles of each text, as parallel arrays sorted by text index (`owners`).

    Shingles with equal `codes` consist of the same words.
    """

    owners: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    words: EncodedWords
    spelling: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit shingle hash for each entry, stable across batches."""
        word_hashes = np.append(self.words.hashes(), np.uint64(0))
        return chain_hash([word_hashes[column] for column in self.spelling.T])[
            self.codes
        ]


class WordCache(Generic[T]):
    """Memoizes a per-word function, clearing the cache when its estimated size exceeds `max_bytes`."""

    def __init__(self, compute: Callable[[str], T], max_bytes: int = 128 << 20):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[bytes, T] = {}
        self._n_bytes = 0

    def __call__(self, words: list[bytes]) -> list[T]:
        if self._n_bytes > self._max_bytes:
            self._known, self._n_bytes = {}, 0
        results = list(map(self._known.get, words))
        for index in [index for index, result in enumerate(results) if result is None]:
            word = words[index]
            results[index] = self._known[word] = self._compute(
                word.decode(errors="replace")
            )
            self._n_bytes += 120 + 3 * len(word)
        return results


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their start offsets, followed by the total size. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> EncodedWords:
    """Split texts into words on the ASCII `separators`, lowercasing ASCII letters only."""
    return _dictionary_encode(*word_spans(texts, separators))


def word_spans(
    texts: pa.Array | pa.ChunkedArray, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Split as in `split_words`; return the concatenated words, their byte offsets and each text's first word index."""
    data, offsets = to_utf8_buffer(texts)
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return (
        data.translate(_LOWER_CASE, separators),
        sizes_to_offsets(ends + 1 - starts),
        np.searchsorted(starts, offsets),
    )


def split_at_offsets(
    texts: pa.Array | pa.ChunkedArray, split_fn: Callable[[np.ndarray], np.ndarray]
) -> EncodedWords:
    """Split texts losslessly. `split_fn` receives the concatenated bytes and returns the offsets to split at."""
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_fn(np.frombuffer(data, np.uint8))] = True
    # Ignore a split before a text's last byte, since it may depend on the first byte of the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        data, word_offsets, np.searchsorted(word_offsets, offsets)
    )


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Return each text's distinct shingles of `width` whitespace-separated words.

    A text with fewer than `width` words yields a single shingle, or none if it has no words.
    """
    words = split_words(texts, WHITESPACE)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_indices = np.repeat(np.arange(len(n_words)), n_shingles)
    padded = np.append(words.codes, np.zeros(width, np.int32))
    shingles = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    short_rows = np.flatnonzero((n_words < width)[text_indices])
    shingles[short_rows] = np.where(
        np.arange(width) < n_words[text_indices[short_rows], None],
        shingles[short_rows],
        -1,
    )

    encoded = pa.Array.from_buffers(
        pa.binary(4 * width), len(shingles), [None, pa.py_buffer(shingles)]
    ).dictionary_encode()
    n_distinct = len(encoded.dictionary)
    word_codes = np.frombuffer(
        encoded.dictionary.buffers()[1] or b"", np.int32, n_distinct * width
    ).reshape(-1, width)
    keys = np.sort(text_indices << 32 | encoded.indices.to_numpy())
    keys = keys[np.diff(keys, prepend=-1) != 0]
    text_indices = keys >> 32
    return ShingleSets(
        text_indices,
        keys & 0xFFFFFFFF,
        np.bincount(text_indices, minlength=len(n_words)),
        words,
        word_codes,
    )


def chain_hash(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine integer columns into one order-sensitive 64-bit hash per row, using SplitMix64 mixing."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += column.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(30)
        state *= np.uint64(0xBF58476D1CE4E5B9)
    state ^= state >> np.uint64(27)
    state *= np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _dictionary_encode(
    data: bytes, offsets: np.ndarray, bounds: np.ndarray
) -> EncodedWords:
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.indices.to_numpy(), encoded.dictionary, bounds)
