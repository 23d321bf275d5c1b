from __future__ import annotations

from itertools import accumulate
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import sieve
from strata.llm.expressions import (
    extract_alphanumeric_words,
    ascii_lower,
    prefix_scan,
    text_or_empty,
)
from strata.llm.steps import stored_steps
from strata.llm.words import (
    NOT_ALPHANUMERIC,
    WordCache,
    build_shingle_sets,
    split_words,
)
from strata.llm.workers import iter_text_slices
from strata.scratch import materialized, get_shared_dir
from strata.session import create_literal_df
from tests.builders import collect_sorted
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_doc_id, documents

TEXTS = st.lists(st.none() | st.text("abAB .\n\x00é 😀", max_size=20), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_reference_regex(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], NOT_ALPHANUMERIC
    )
    decoded = [words.spellings()[code].decode() for code in words.codes]
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(plain.words, texts))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_codes_and_hashes_preserve_intersection_sizes(texts, width):
    shingle_sets = build_shingle_sets(pa.array(texts, pa.string()), width)
    expected = [plain.make_shingles(text, width) for text in texts]
    codes = [
        set(shingle_sets.codes[shingle_sets.owners == i]) for i in range(len(texts))
    ]
    hashes = [
        set(build_shingle_sets(pa.array([text], pa.string()), width).hashes())
        for text in texts
    ]
    for actual in (codes, hashes):
        assert [len(a & b) for a in actual for b in actual] == [
            len(a & b) for a in expected for b in expected
        ]


def test_word_cache_is_cleared_when_full():
    cache_misses = []
    cache = WordCache(
        lambda word: cache_misses.append(word) or len(word), max_bytes=300
    )
    assert [cache(words) for words in ([b"a", b"bb"], [b"a", b"ccc"], [b"a"])] == [
        [1, 2],
        [1, 3],
        [1],
    ]
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_text_slices_preserve_rows_and_split_after_long_text():
    batch = pa.record_batch({"text": ["abc", None, "x" * 50, "", "de"]})
    assert [chunk["text"].to_pylist() for chunk in iter_text_slices(batch, 10)] == [
        ["abc", None, "x" * 50],
        ["", "de"],
    ]


def test_spark_word_extraction_matches_reference(spark):
    words_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "words", extract_alphanumeric_words(ascii_lower(text_or_empty()))
    )
    assert collect_by_doc_id(words_df, "words") == list(
        map(plain.words, EDGE_CASE_TEXTS)
    )


def test_prefix_scan_computes_cumulative_sums_for_any_length(spark):
    arrays = [list(range(3, 3 + length)) for length in (0, 1, 2, 3, 4, 5, 8, 9, 100)]
    sums_df = create_literal_df(
        spark, [(values,) for values in arrays], "v array<int>"
    ).select(prefix_scan(F.col("v"), add))
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10).union(
        create_literal_df(spark, [(None,)], "id long")
    )
    matched_ids = {
        row.id
        for row in sieve.bloom_prefilter(
            spark.range(20_000).union(keys_df), keys_df, ["id"]
        ).collect()
    }
    assert matched_ids >= {None, *range(0, 20_000, 10)} and len(matched_ids) < 2_020

    hashes_df = spark.range(20_000).select(F.xxhash64("id").alias("hash"), "id")
    bloom_filter = sieve.BloomFilter.of(hashes_df.where("id % 10 = 0"), "hash", 2_000)
    matched_ids = set(
        bloom_filter.may_hold(hashes_df.toArrow()["hash"].to_numpy().view(np.uint64))
    )
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2_020


def test_saturated_bloom_filter_does_not_change_join_result(spark, monkeypatch):
    monkeypatch.setattr(sieve, "TABLE_WORD_BITS", 1)
    lookup_df = spark.range(0, 600, 3).selectExpr("id AS key", "-id AS negated")
    joined_df = sieve.enrich_rows(
        spark.range(600),
        F.col("id"),
        lookup_df,
        lambda match: {"negated": match["negated"]},
    )
    assert collect_sorted(joined_df) == [
        (key, None if key % 3 else -key) for key in range(600)
    ]


def test_stored_steps_cleans_up_intermediates_and_keeps_result(spark):
    shared_dir = Path(get_shared_dir(spark))
    conf_before = spark.conf.getAll
    paths_before = set(shared_dir.iterdir())
    with stored_steps(spark) as persist_result:
        result_df = persist_result(materialized(spark.range(3)))
    assert result_df.count() == 3
    assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert spark.conf.getAll == conf_before
