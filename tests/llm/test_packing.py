from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.corpus import get_tokenizer_path
from strata.llm.packing import (
    PackingLayout,
    Piece,
    balance_steps,
    pack_tiers,
    pack_documents,
    assemble_sequences,
    assign_pools,
)
from strata.llm.queries import PACKING_TOKENIZER
from strata.llm.tokenizing import BatchEncoder
from tests.builders import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def get_reference_token_ids(
    texts: list[str | None], tokenizer_name: str = PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *" \n\t\x1c\x85  　'.-1éíàÀɏ×€😀",
        " ",
        " ",
        "s",
        "'ll",
        "re",
        "The",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(6000)),
    ]
    ids, offsets = BatchEncoder(
        Path(get_tokenizer_path(name)).read_text("utf-8")
    ).encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == get_reference_token_ids(texts, name)


@given(
    st.lists(st.integers(1, 70), max_size=60),
    st.sampled_from([(4, 8, 16), (5, 30), (16,)]),
)
@settings(deadline=None, database=None)
def test_packs_each_token_once_with_at_most_one_partial_window(lengths, tiers):
    windows = [
        (tier, window)
        for tier, tier_windows in pack_tiers(lengths, tiers).items()
        for window in tier_windows
    ]
    pieces = [piece for _, window in windows for piece in window]
    tokens = [
        (piece.document, piece.start + i)
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(tokens) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    padding = [tier - sum(piece.length for piece in window) for tier, window in windows]
    assert min(padding, default=0) >= 0 and sum(map(bool, padding)) <= 1


def test_fills_long_windows_from_shorter_tiers_without_splitting_documents():
    windows_by_tier = pack_tiers([13, 10, 6, 5, 3, 3, 2, 2], (4, 8, 16))
    lengths = {
        tier: [[piece.length for piece in window] for window in windows_by_tier[tier]]
        for tier in windows_by_tier
    }
    assert lengths == {16: [[13, 3], [10, 6]], 8: [[5, 3]], 4: [[2, 2]]}


def test_steps_group_windows_by_cost_and_balance_load_across_ranks():
    windows = [[Piece(length, 0, 0)] for length in (1, 8, 2, 7, 3, 6, 4, 5)]
    steps = [
        [(rank, window[0].length) for rank, window in step]
        for step in balance_steps(windows, 4, 2)
    ]
    assert steps == [[(0, 8), (1, 7), (1, 6), (0, 5)], [(0, 4), (1, 3), (1, 2), (0, 1)]]


def test_packed_pieces_reconstruct_documents_and_fill_sequences(spark):
    rng = random.Random(2)
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, int(rng.expovariate(1 / 50))) for _ in range(700)),
    ]
    pieces_df = pack_documents(
        documents(spark, texts), tokenizer_path, pool_bytes=200_000
    )
    rows = pieces_df.collect()
    repartitioned_df = pack_documents(
        documents(spark, texts).repartition(7), tokenizer_path, pool_bytes=200_000
    )
    assert sorted(repartitioned_df.collect()) == sorted(rows)

    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(rows, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert [tokens_by_doc[doc_id] for doc_id in range(len(texts))] == [
        [*ids, 0] for ids in get_reference_token_ids(texts)
    ]
    for piece in sorted(rows, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length

    sequences = assemble_sequences(pieces_df).collect()
    assert {
        sequence.sequence_id: len(sequence.ids) // 4 for sequence in sequences
    } == sequence_lengths
    assert {sequence.tier for sequence in sequences} == set(PackingLayout().tiers)
    assert all(
        sequence_lengths[sequence.sequence_id] <= sequence.tier
        for sequence in sequences
    )
    assert (
        sum(sequence.tier for sequence in sequences) < 1.005 * sequence_lengths.total()
    )
    step_sizes = Counter((sequence.step_id, sequence.tier) for sequence in sequences)
    assert len(step_sizes) == len({step_id for step_id, _ in step_sizes})
    assert (
        max(tier * n_sequences for (_, tier), n_sequences in step_sizes.items())
        == PackingLayout().step_tokens
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    docs = with_conflicting_columns(
        documents(spark, ["a b", "a b", None], [1, 1, None])
    )
    assert collect_sorted(
        pack_documents(docs, tokenizer_path), "doc_id", "start", "length"
    ) == [(None, 0, 1), (1, 0, 3), (1, 0, 3)]
    assert pack_documents(documents(spark, []), tokenizer_path).count() == 0


def test_duplicate_rows_are_distributed_across_pools_and_all_packed(spark, capsys):
    rng = random.Random(3)
    texts = [generate_text(rng, 30) for _ in range(300)]
    rows = [
        *enumerate(texts),
        *[(None, texts[0])] * 500,
        *[(7, texts[7])] * 333,
        *[(8, "")] * 1000,
        (9, texts[9]),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])

    pooled_df = assign_pools(docs, 10_000)
    assert Counter(collect_sorted(pooled_df, "doc_id", "text")) == Counter(rows)
    assert collect_sorted(pooled_df) == collect_sorted(
        assign_pools(docs.repartition(5), 10_000)
    )
    pool_sizes_df = (
        pooled_df.selectExpr("pool", "octet_length(text) AS n_bytes")
        .groupBy("pool")
        .sum("n_bytes")
    )
    assert max(n_bytes for _, n_bytes in pool_sizes_df.collect()) < 30_000

    pieces_df = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), pool_bytes=10_000
    )
    n_tokens = sum(
        len(ids) + 1 for ids in get_reference_token_ids([text for _, text in rows])
    )
    assert sum(piece.length for piece in pieces_df.collect()) == n_tokens
    pieces_df.explain()
    assert "hashpartitioning(pool" not in capsys.readouterr().out


@pytest.mark.parametrize("tiers", [(), (0, 8), (8, 8), (16, 8)])
def test_tiers_must_be_nonempty_positive_and_strictly_increasing(tiers):
    with pytest.raises(ValueError):
        PackingLayout(tiers)
