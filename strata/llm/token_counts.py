"""Count tokens under a unigram vocabulary without materializing the tokens.

An Aho-Corasick automaton finds the pieces ending at each character, and a Viterbi pass tracks only the best score
and its token count. Behavior matches the unigram model of the `tokenizers` library:

- Ties go to the first segmentation found, which is the one with the longest final piece.
- An out-of-vocabulary character can be consumed as unknown, scoring 10 below the lowest piece score.
- Unknown characters count as one token per byte, or one token per consecutive run without byte fallback.

Text is split between bytes that are never adjacent within a piece. This does not affect the result, and lets each
distinct word be segmented only once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import text_or_empty
from strata.llm.words import WordCache, split_at_offsets, sizes_to_offsets
from strata.llm.workers import make_text_udf

# The symbol that represents a space in vocabularies.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their log probabilities. For duplicate pieces, the last score is used."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the non-special pieces of a SentencePiece model.

        Unigram scores are used as is. A BPE model has integer ranks instead, which are converted to log probabilities
        using Zipf's law and quantized to multiples of 2**-16 so that sums are exact. The resulting token counts only
        approximate those produced by the model's merge rules.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = [
            (model.id_to_piece(i), model.get_score(i))
            for i in ids
            if not any(check(i) for check in special_checks)
        ]
        if all(score.is_integer() for _, score in pieces):
            harmonic = sum(1 / rank for rank in range(1, len(pieces) + 1))
            pieces = [
                (piece, round(-math.log(rank * harmonic) * 2**16) / 2**16)
                for rank, (piece, _) in enumerate(pieces, 1)
            ]
        return cls(tuple(pieces), any(map(model.is_byte, ids)))


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `n_tokens`, the number of pieces in the highest-scoring segmentation of `text`.

    Each text is prefixed with a space and is not otherwise normalized or truncated. Null or empty text has zero
    tokens. Only `text` is read, so other columns may be null and duplicate rows get the same count. Does not shuffle.
    """
    text = F.replace(text_or_empty(), F.lit(SPACE_MARK), F.lit(" "))
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    count_udf = make_text_udf(
        docs.sparkSession, partial(_count_tokens, shared=broadcast_vocab), "long"
    )
    return docs.withColumn(
        "n_tokens", count_udf(F.when(text_or_empty() != "", F.concat(F.lit(" "), text)))
    )


class UnigramTokenCounter:
    """Counts tokens for one vocabulary using an Aho-Corasick automaton and a per-word cache."""

    def __init__(self, vocabulary: Vocabulary):
        scores = {
            piece.replace(SPACE_MARK, " "): score
            for piece, score in vocabulary.pieces
            if piece
        }
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._character_scores = {
            piece: score for piece, score in scores.items() if len(piece) == 1
        }
        self._longer_pieces = ahocorasick.Automaton()
        # Byte pairs that are safe to split: never inside a character, a piece or a run of unknown characters.
        self._may_cut = np.full((256, 256), vocabulary.byte_fallback)
        known_ascii = [
            ord(character)
            for character in self._character_scores
            if character.isascii()
        ]
        self._may_cut[known_ascii, :] = self._may_cut[:, known_ascii] = True
        self._may_cut[:, 0x80:0xC0] = False
        for piece, score in scores.items():
            if len(piece) > 1:
                self._longer_pieces.add_word(piece, (len(piece), score))
                piece_bytes = piece.encode()
                for byte_pair in zip(piece_bytes, piece_bytes[1:]):
                    self._may_cut[byte_pair] = False
        self._longer_pieces.make_automaton()
        self._counts_of = WordCache(self._viterbi)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = split_at_offsets(
            texts, lambda data: np.flatnonzero(self._may_cut[data[:-1], data[1:]]) + 1
        )
        tokens_per_word = np.array(self._counts_of(words.spellings()), np.int64)[
            words.codes
        ]
        return np.diff(sizes_to_offsets(tokens_per_word)[words.bounds])

    def _viterbi(self, word: str) -> int:
        """Return the token count of the word's highest-scoring segmentation.

        Relies on the automaton yielding matches ordered by end position, then from longest to shortest.
        """
        matches = (
            self._longer_pieces.iter(word) if len(self._longer_pieces) else iter(())
        )
        scores, counts, prev_unknown = [0.0], [0], False
        match_end, match = next(matches, (-1, None))
        for position, character in enumerate(word):
            best_score, count = -math.inf, 0
            while match_end == position:
                length, score = match
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match_end, match = next(matches, (-1, None))

            score = self._character_scores.get(character)
            is_unknown = score is None and scores[-1] + self._unknown_score > best_score
            if is_unknown:
                n_bytes = len(character.replace(" ", SPACE_MARK).encode())
                n_tokens = n_bytes if self._byte_fallback else int(not prev_unknown)
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + n_tokens
            elif score is not None and scores[-1] + score > best_score:
                best_score = scores[-1] + score
                count = counts[-1] + 1
            prev_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def _count_tokens(texts: pa.Array, shared: Broadcast) -> pa.Array:
    return pa.array(_get_token_counter(shared.value).counts(texts))


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: Vocabulary) -> UnigramTokenCounter:
    return UnigramTokenCounter(vocabulary)
