from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import jaccard_join
from strata.llm.jaccard_candidates import build_probe_plans, flag_candidate_rows
from strata.llm.jaccard_join import (
    find_similar_groups,
    find_similar_pairs,
    remove_near_duplicates,
)
from strata.llm.segments import SizeBands, rank_probes_by_cost
from tests.builders import collect_sorted
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def generate_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Generate near-duplicates of varying similarity, plus chained, nested, boilerplate and small-vocabulary texts."""
    rng = random.Random(seed)
    texts = []
    for n_words, n_copies in [(12, 12), (30, 14), (70, 60), (150, 25), (400, 6)]:
        original = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4))
            for _ in range(n_copies)
        ]
    chain_words = generate_text(rng, 260).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)]
    texts += [" ".join(chain_words[::-1][:length]) for length in range(1, 60, 2)]
    boilerplate = generate_text(rng, 40)
    texts += [
        f"{generate_text(rng, rng.randint(1, 30))}\n{boilerplate}" for _ in range(40)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 14))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[40].upper(),
        texts[41].replace(" ", "\t "),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [1, 50, 80, 90, 100])
def test_similar_sizes_share_a_band_with_enough_units_and_segments(percent):
    size_bands = SizeBands(percent)
    sizes = np.arange(400)
    row_indices, bands = size_bands.entries(sizes)
    units = dict(
        zip(zip(row_indices, bands), size_bands.units(sizes[row_indices], bands))
    )
    assert np.bincount(row_indices).max() <= 2
    assert (
        size_bands.units(sizes[row_indices], bands) <= 2 * size_bands.n_segments(bands)
    ).all()
    for small_size in range(1, 400):
        band = bands[row_indices == small_size].max()
        for large_size in range(small_size, min(small_size * 100 // percent + 1, 400)):
            max_symmetric_diff = (
                (100 - percent) * (small_size + large_size) // (100 + percent)
            )
            assert (
                min(units[small_size, band], units[large_size, band])
                > max_symmetric_diff
            )


def test_probes_are_ranked_by_cost_with_second_probe_after_first():
    first_costs = np.array([0, 900, 3, 5, 0, 0])
    second_costs = np.array([1, 0, 70, 5, 0, 9])
    ranks = rank_probes_by_cost(first_costs, second_costs, np.array([0, 3, 6]))
    assert ranks.tolist() == [[0, 1], [4, 5], [2, 3], [3, 4], [0, 1], [2, 5]]


@pytest.mark.parametrize(
    ("width", "percent", "block_bytes"),
    [(3, 90, 1 << 20), (3, 90, 9000), (5, 80, 4000), (1, 50, 9000)],
)
def test_connected_components_match_brute_force(spark, width, percent, block_bytes):
    texts = generate_near_duplicate_corpus(block_bytes + width)
    groups_df = find_similar_groups(
        documents(spark, texts), width, percent, block_bytes
    )
    expected_ids = plain.find_connected_components(texts, width, percent)
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id", "component_size"
    ) == [
        (
            len(plain.make_shingles(text, width)),
            component_id,
            expected_ids.count(component_id),
        )
        for text, component_id in zip(texts, expected_ids)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_bytes"), [(3, 90, 300), (5, 80, 5000), (2, 100, 300)]
)
def test_similar_pairs_match_brute_force(spark, width, percent, block_bytes):
    texts = list(dict.fromkeys(generate_near_duplicate_corpus(percent)))
    pairs_df = find_similar_pairs(documents(spark, texts), width, percent, block_bytes)
    assert collect_sorted(pairs_df) == plain.links(texts, width, percent)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(100)]
    long_text = generate_text(rng, 150_000)
    texts = [
        " ".join(words),
        " ".join(words[:90]),
        " ".join(words[11:]),
        long_text,
        long_text + " end",
        long_text + " x" * 9,
    ]
    texts.append(long_text + "".join(f" new{i}" for i in range(5000)))
    assert collect_by_doc_id(
        find_similar_groups(documents(spark, texts), 1, 90), "component_id"
    ) == [0, 0, 2, 3, 3, 3, 6]


def test_shared_boilerplate_produces_no_candidates(spark):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 60)
    docs = documents(
        spark, [f"{boilerplate} {generate_text(rng, 120)}" for _ in range(300)]
    )
    assert flag_candidate_rows(docs, 3, SizeBands(90)).where("suspect").count() == 0


def test_deletion_neighbourhoods_are_indexed_and_probed(spark):
    words = [f"w{i}" for i in range(60)]
    docs = documents(
        spark,
        [" ".join(words[:position] + words[position + 1 :]) for position in range(61)],
    )
    plans_df = build_probe_plans(
        docs.withColumnRenamed("doc_id", "node"), 1 << 16, 1, SizeBands(90)
    )
    for keys_column in ("probes", "held"):
        assert (
            plans_df.where(
                F.exists(keys_column, lambda key: key.bitwiseAND(1) == 1)
            ).count()
            > 0
        )


def test_large_near_duplicate_group_skips_cross_block_comparisons(spark, monkeypatch):
    base_text = generate_text(random.Random(3), 120)
    row_counts = []
    pair_blocks = jaccard_join._meetings

    def pair_blocks_spy(*args):
        row_counts.append(pair_blocks(*args).count())
        return pair_blocks(*args)

    monkeypatch.setattr(jaccard_join, "_meetings", pair_blocks_spy)
    docs = documents(spark, [f"{base_text} copy{i}" for i in range(3000)])
    assert set(
        collect_by_doc_id(find_similar_groups(docs, block_bytes=40_000), "component_id")
    ) == {0}
    assert row_counts == [0]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = documents(
        spark, ["a b", "a b", "A  b", "a b", "c", "", ""], [4, 4, 7, None, 4, 8, 9]
    )
    docs = with_conflicting_columns(docs)
    groups = collect_sorted(
        find_similar_groups(docs), "doc_id", "component_id", "component_size"
    )
    assert groups == [
        (None, 4, 4),
        (4, 4, 1),
        (4, 4, 4),
        (4, 4, 4),
        (7, 4, 4),
        (8, 8, 1),
        (9, 9, 1),
    ]
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (4, "a b"),
        (4, "c"),
        (8, ""),
        (9, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(documents(spark, [])).count() == 0
