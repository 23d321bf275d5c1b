from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.exact_dedup import find_exact_duplicates
from strata.llm.quotient_filter import QuotientFilter
from tests.builders import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@given(
    st.sampled_from([1, 5, 33, 64]),
    st.lists(st.lists(st.integers(0, 2**64 - 1)), min_size=1, max_size=4),
)
@settings(deadline=None, database=None)
def test_filter_serialization_and_merge_are_lossless(width, partitions):
    partitions = [
        np.array([value % 2**width for value in partition + partition[:3]], np.uint64)
        for partition in partitions
    ]
    deserialized_filters = [
        QuotientFilter.from_bytes(QuotientFilter.of(partition, width).to_bytes())
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merged(deserialized_filters).items()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(np.concatenate(partitions).tolist()).items()
    )


def test_filter_is_smaller_than_raw_fingerprints_and_stores_duplicates_once():
    fingerprints = np.random.default_rng(1).integers(0, 2**32, 10_000, np.uint64)
    assert len(QuotientFilter.of(fingerprints, 32).to_bytes()) < 2.8 * len(fingerprints)
    assert len(QuotientFilter.of(np.full(100_000, 7, np.uint64), 32).to_bytes()) < 32


@pytest.mark.parametrize("fingerprint_bits", [64, 6])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    rng = random.Random(1)
    originals = [generate_text(rng, 6) for _ in range(90)]
    texts = [
        rng.choice(originals).replace(" ", rng.choice([" ", "", "\t\n"]))
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "ab c", "X", *["long " * 300_000] * 2]
    normalized = [re.sub("[ \t-\r]", "", text or "") for text in texts]

    def build_expected_row(doc_id: int) -> tuple:
        group = [
            other_id
            for other_id, content in enumerate(normalized)
            if content == normalized[doc_id]
        ]
        keep_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        return (
            keep_id,
            len(group),
            keep_id == doc_id,
            hashlib.sha256(normalized[doc_id].encode()).hexdigest(),
        )

    result_df = find_exact_duplicates(
        documents(spark, texts).repartition(3), fingerprint_bits=fingerprint_bits
    )
    assert collect_by_doc_id(
        result_df, "keep_id", "group_size", "kept", "text_sha256"
    ) == list(map(build_expected_row, range(len(texts))))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = documents(spark, ["a", "a", "a", "b", "c"], [4, 4, None, 4, None])
    assert collect_sorted(
        find_exact_duplicates(with_conflicting_columns(docs_df)).drop("text_sha256")
    ) == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (4, 4, 1, True),
        (4, 4, 3, True),
        (4, 4, 3, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
