"""Score text windows by comparing their compressed sizes under two Zstandard dictionaries, one per class.

Two measures stop the language and topic shared by both classes from dominating the score. Each dictionary is trained
only on the discriminative words of its class. All text is also reversibly encoded so that a match can only begin at
the start of a word, which prevents false positives such as the profane substring in "class".
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

from strata.llm.words import (
    NOT_ALPHANUMERIC,
    chain_hash,
    concat_ranges,
    build_shingle_sets,
    split_words,
    word_spans,
)

DICTIONARY_BYTES = 1 << 17
# Minimum frequency ratio between the classes for a word or stem to count as discriminative.
MIN_RATIO = 4
_STEM_LENGTHS = range(3, 9)

# A distinct non-zero 16-bit hash for each byte value.
_BYTE_HASHES = (chain_hash([np.arange(256)]).astype(np.uint16) << 9) | (
    np.arange(256, dtype=np.uint16) * 2 + 1
)
# Each window is prefixed with compressible padding so that even a short match reduces the frame size. It is suffixed
# with codes that never match, because the compressor does not search the last bytes of its input.
_LEAD_IN = np.full(12, 0xFFFF, np.uint16)
_LEAD_OUT = np.arange(1, 6, dtype=np.uint16) * 0x0204
# The fast strategy with a target length leaves literals uncompressed, so only matches affect the compressed size.
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 7,
    "hash_log": 18,
}


@dataclass(frozen=True)
class DictionaryPair:
    """Zstandard dictionaries for the `target` class and for `ordinary` text."""

    target: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, target_texts: Sequence[str], ordinary_texts: Sequence[str]
    ) -> DictionaryPair:
        """Train both dictionaries on a sample of each class. Near-duplicates count once.

        The target dictionary is trained on words with discriminative stems. The ordinary dictionary is trained on the
        longest prefixes that ordinary words share with them, so that accidental matches benefit both equally.
        """
        target_counts = _count_document_frequencies(target_texts)
        ordinary_counts = _count_document_frequencies(ordinary_texts)
        class_ratio = (ordinary_counts.total() + 1) / (target_counts.total() + 1)
        stems = _select_discriminative_stems(
            target_counts, ordinary_counts, class_ratio
        )
        discriminative_words = {
            word: count
            for word, count in target_counts.items()
            if word.startswith(stems)
            and count * class_ratio >= MIN_RATIO * ordinary_counts[word]
        }
        prefixes = {
            word[:length]
            for word in discriminative_words
            for length in range(_STEM_LENGTHS[0] - 1, len(word) + 1)
        }
        shared_prefix_counts = Counter()
        for word, count in ordinary_counts.items():
            if word[: _STEM_LENGTHS[0]] in prefixes and not word.startswith(stems):
                shared_prefix_counts[
                    max(
                        (
                            word[:n]
                            for n in range(len(word) + 1)
                            if word[:n] in prefixes
                        ),
                        key=len,
                    )
                ] += count
        return cls(
            _train_dictionary(Counter(discriminative_words)),
            _train_dictionary(shared_prefix_counts),
        )

    def gains(
        self, texts: pa.Array, window_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word window's text index and the bytes the target dictionary saves over the ordinary one."""
        word_bytes, word_offsets, text_offsets = word_spans(texts, NOT_ALPHANUMERIC)
        n_windows = -(-np.diff(text_offsets) // window_words)
        text_indices = np.repeat(np.arange(len(n_windows)), n_windows)
        if not len(text_indices):
            return text_indices, text_indices
        window_starts = (
            text_offsets[text_indices] + concat_ranges(0, n_windows) * window_words
        )
        windows = _build_frames(
            _encode_word_prefixes(word_bytes, word_offsets),
            word_offsets[window_starts] + window_starts,
        )
        ordinary_sizes, target_sizes = (
            np.fromiter(
                map(
                    len, _build_compressor(dictionary).multi_compress_to_buffer(windows)
                ),
                np.int64,
                len(text_indices),
            )
            for dictionary in (self.ordinary, self.target)
        )
        return text_indices, ordinary_sizes - target_sizes


def _count_document_frequencies(texts: Sequence[str]) -> Counter[bytes]:
    """Count the texts containing each word, skipping near-duplicates of earlier texts. Keys have a trailing space."""
    seen_hashes, counts = set(), Counter()
    for text in texts:
        text_array = pa.array([text])
        sketch = np.sort(build_shingle_sets(text_array, 5).hashes())[:32].tolist()
        if 2 * len(seen_hashes.intersection(sketch)) <= len(sketch):
            counts.update(
                word + b" "
                for word in split_words(text_array, NOT_ALPHANUMERIC).spellings()
            )
        seen_hashes.update(sketch)
    return counts


def _select_discriminative_stems(
    target_counts: Counter[bytes], ordinary_counts: Counter[bytes], class_ratio: float
) -> tuple[bytes, ...]:
    """Select target-class word prefixes by a likelihood-ratio test, keeping the top-scoring one of nested prefixes."""
    target_stem_counts = {
        stem: count
        for stem, count in _count_stems(target_counts.items()).items()
        if count > 1
    }
    ordinary_stem_counts = _count_stems(
        item
        for item in ordinary_counts.items()
        if item[0][: _STEM_LENGTHS[0]] in target_stem_counts
    )
    target_prior = 1 / (1 + class_ratio)

    def log_likelihood_ratio(stem: bytes) -> float:
        n_target = target_stem_counts[stem]
        n_ordinary = ordinary_stem_counts[stem]
        total = n_target + n_ordinary
        return n_target * math.log(
            n_target / total / target_prior
        ) + n_ordinary * math.log(max(n_ordinary, 1) / total / (1 - target_prior))

    scores = {
        stem: log_likelihood_ratio(stem)
        for stem in target_stem_counts
        if target_stem_counts[stem] * class_ratio
        >= MIN_RATIO * ordinary_stem_counts[stem]
    }
    # Correct for multiple comparisons: the threshold rises with the number of stems tested.
    min_score = math.log(len(target_stem_counts) + 1)
    stems, covered_prefixes = set(), set()
    for stem in sorted(scores, key=lambda stem: (-scores[stem], -len(stem), stem)):
        prefixes = {stem[:length] for length in range(len(stem) + 1)}
        if (
            scores[stem] >= min_score
            and stem not in covered_prefixes
            and stems.isdisjoint(prefixes)
        ):
            stems.add(stem)
            covered_prefixes |= prefixes
    return tuple(stems)


def _count_stems(word_counts: Iterable[tuple[bytes, int]]) -> Counter[bytes]:
    stem_counts = Counter()
    for word, count in word_counts:
        for stem in {word, *(word[:length] for length in _STEM_LENGTHS)}:
            stem_counts[stem] += count
    return stem_counts


def _train_dictionary(word_counts: Counter[bytes]) -> bytes:
    """Train a dictionary on words and word prefixes, adding padding samples to meet the trainer's minimum count."""
    padding = _LEAD_IN.tobytes()
    encoded_words = []
    samples = []
    for word, count in sorted(word_counts.items(), key=lambda item: item[::-1]):
        word_bytes = word.rstrip()
        encoded_words.append(
            _encode_word_prefixes(word_bytes, np.array([0, len(word_bytes)]))[
                : len(word) + 1
            ].tobytes()
        )
        samples += [padding + encoded_words[-1] + padding] * count.bit_length()
    samples += [padding * 4] * 8
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=48, d=8, split_point=1.0, level=1
    ).as_bytes()
    # The trainer's fixed-length segments split some words, so append those words in full.
    missing_words = b"".join(
        padding + encoded for encoded in encoded_words if encoded not in dictionary
    )
    return dictionary + missing_words[-DICTIONARY_BYTES // 2 :] + padding


@lru_cache(maxsize=4)
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        **_ZSTD_PARAMETERS, window_log=18, write_dict_id=False
    )
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        compression_params=parameters,
    )


def _encode_word_prefixes(word_bytes: bytes, word_offsets: np.ndarray) -> np.ndarray:
    """Encode each byte as a 16-bit cumulative sum of byte hashes within its word, with zeros delimiting the words."""
    prefix_sums = np.cumsum(
        _BYTE_HASHES.take(np.frombuffer(word_bytes, np.uint8)), dtype=np.uint16
    )
    preceding_sums = np.concatenate(
        [np.zeros(1, np.uint16), prefix_sums[word_offsets[1:-1] - 1]]
    )
    return np.insert(
        prefix_sums - np.repeat(preceding_sums, np.diff(word_offsets)), word_offsets, 0
    )


def _build_frames(codes: np.ndarray, starts: np.ndarray) -> list[bytes]:
    content = codes.tobytes()
    lead_in = _LEAD_IN.tobytes()
    lead_out = _LEAD_OUT.tobytes()
    byte_offsets = [*(2 * starts).tolist(), len(content) - 2]
    return [
        lead_in + content[start : end + 2] + lead_out
        for start, end in zip(byte_offsets, byte_offsets[1:])
    ]
