from __future__ import annotations

import random

import pytest

from strata.llm.decontamination import compute_benchmark_overlap, remove_contaminated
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


def benchmark(spark, items, ids=None):
    return documents(spark, items, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(("shingle_words", "percent"), [(5, 100), (2, 70), (1, 80)])
def test_overlap_matches_brute_force_reference(spark, shingle_words, percent):
    rng = random.Random(percent)
    shared_prefix = generate_text(rng, 11)
    items = [generate_text(rng, n_words) for n_words in (1, 2, 4, 7, 9, 10, 11, 25)]
    items += [
        f"{shared_prefix} {generate_text(rng, 5)}",
        f"{shared_prefix} {generate_text(rng, 5)}",
        "la " * 12,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 9,
        "La, " * 15,
        *(item.upper() for item in items[:8]),
    ]
    for item in items[:11] * 3:
        edited_item = apply_random_edits(rng, item, rng.randint(0, 2)).replace(
            " ", rng.choice([" ", ",\n", "_"])
        )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 6))} {edited_item} {generate_text(rng, rng.randint(0, 6))}"
        )
    # Split one window across two consecutive documents; it must not match across the boundary.
    texts += [" ".join(items[5].split()[:6]), " ".join(items[5].split()[6:])]

    overlap_df = compute_benchmark_overlap(
        documents(spark, texts), benchmark(spark, items), 10, shingle_words, percent
    )
    expected = [
        plain.compute_overlap(text, items, percent, shingle_words) for text in texts
    ]
    assert collect_by_doc_id(overlap_df, "n_words", "hit_words", "item_ids") == expected


def test_detects_overlap_at_end_of_long_document(spark):
    item = "one two three four five six seven eight nine ten"
    overlap_df = compute_benchmark_overlap(
        documents(spark, ["filler " * 300_000 + item]), benchmark(spark, [item])
    )
    assert collect_by_doc_id(overlap_df, "hit_words") == [list(range(300_000, 300_010))]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a b c", "a b c", "c d", "e", None], [1, 1, None, 1, 2])
    )
    benchmark_df = with_conflicting_columns(
        benchmark(spark, ["a", "a", "b", "d"], [5, 5, 5, None])
    )
    assert collect_sorted(
        compute_benchmark_overlap(docs_df, benchmark_df),
        "doc_id",
        "hit_words",
        "item_ids",
    ) == [
        (None, [1], []),
        (1, [], []),
        (1, [0, 1], [5]),
        (1, [0, 1], [5]),
        (2, [], []),
    ]
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == [(1, "e"), (2, None)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        compute_benchmark_overlap(
            documents(spark, []), benchmark(spark, ["a b"])
        ).count()
        == 0
    )
    overlap_df = compute_benchmark_overlap(
        documents(spark, ["a b"]), benchmark(spark, [])
    )
    assert collect_by_doc_id(overlap_df, "n_words", "hit_words") == [(2, [])]
