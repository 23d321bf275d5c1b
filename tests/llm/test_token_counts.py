from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from strata.llm.corpus import get_tokenizer_path
from strata.llm.queries import COUNTING_TOKENIZER
from strata.llm.token_counts import (
    SPACE_MARK,
    UnigramTokenCounter,
    Vocabulary,
    with_token_counts,
)
from tests.builders import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def get_reference_token_counts(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[int]:
    """Return reference token counts by fully tokenizing each text with the `tokenizers` library."""
    min_score = min(score for _, score in vocabulary.pieces)
    special_tokens = [
        (token, min_score)
        for token in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*special_tokens, *vocabulary.pieces], 0, vocabulary.byte_fallback
        )
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend(SPACE_MARK), normalizers.Replace(" ", SPACE_MARK)]
    )
    return [len(tokenizer.encode(text or "").ids) for text in texts]


@given(
    st.dictionaries(
        st.text("abé" + SPACE_MARK, min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("abé ?😀", min_size=1, max_size=14), min_size=1, max_size=8),
)
@settings(deadline=None, database=None, max_examples=400)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    vocabulary = Vocabulary(tuple(scores.items()), byte_fallback)
    counts = UnigramTokenCounter(vocabulary).counts(
        pa.array([" " + text for text in texts])
    )
    assert counts.tolist() == get_reference_token_counts(vocabulary, texts)


@pytest.mark.parametrize(("score", "n_tokens"), [(-2.0, 1), (-2.5, 2)])
def test_tie_break_prefers_longer_piece(score, n_tokens):
    counter = UnigramTokenCounter(Vocabulary((("a", -1.0), ("b", -1.0), ("ab", score))))
    assert counter.counts(pa.array(["ab"])).tolist() == [n_tokens]


def test_counts_match_reference_for_real_vocabulary(spark):
    rng = random.Random(1)
    vocabulary = Vocabulary.from_sentencepiece(get_tokenizer_path(COUNTING_TOKENIZER))
    texts = [
        *EDGE_CASE_TEXTS,
        f"  two  spaces{SPACE_MARK}and\n\n        code(1234)",
        "ab" * 20_000,
        generate_text(rng, 200_000),
    ]
    texts += [generate_text(rng, 50) for _ in range(50)]
    counts_df = with_token_counts(documents(spark, texts), vocabulary)
    assert collect_by_doc_id(counts_df, "n_tokens") == get_reference_token_counts(
        vocabulary, texts
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    vocabulary = Vocabulary(((SPACE_MARK + "a", -1.0),))
    docs = with_conflicting_columns(
        documents(spark, ["a a", "a a", None], [1, 1, None])
    )
    counts_df = with_token_counts(docs, vocabulary)
    assert counts_df.columns == docs.columns
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == [
        (None, 0),
        (1, 2),
        (1, 2),
    ]
    assert with_token_counts(documents(spark, []), vocabulary).collect() == []
