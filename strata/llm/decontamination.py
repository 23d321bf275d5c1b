"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each benchmark item is split into sliding windows of `window_words` words; a shorter item is a single window. A window
is represented as a set of (shingle, offset) pairs. Any passage that meets the containment threshold must contain one of
the window's rarest shingles, known as its prefix. Only prefix shingles are therefore joined with the corpus, so a
shingle common to all documents generates no candidates. Each match determines the window's start position; if the
window is within the text's bounds, the candidate is verified by comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.expressions import (
    extract_alphanumeric_words,
    ascii_lower,
    text_key,
    text_or_empty,
)
from strata.llm.sieve import BloomFilter, bloom_prefilter, enrich_rows
from strata.llm.steps import stored_steps
from strata.llm.words import (
    NOT_ALPHANUMERIC,
    chain_hash,
    concat_ranges,
    sizes_to_offsets,
    split_words,
)
from strata.llm.workers import Columns, to_list_array, map_texts
from strata.operators.joins import lookup_join
from strata.scratch import materialized, materialize_with_metrics


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    percent: int = 100,
) -> DataFrame:
    """Return `doc_id`, the text hash `key`, `n_words`, `hit_words` and `item_ids` for each row of `docs`.

    Text is split into words on ASCII punctuation and whitespace, and only A-Z is lowercased. A window matches where at
    least `percent` percent of its shingles appear at the expected offsets; 100 requires a verbatim copy. `hit_words`
    lists the zero-based positions of words covered by any match, and `item_ids` lists the benchmark items with a
    matching window. Both are sorted.

    Texts and items may have any length; null or empty ones have no words and match nothing. Items that share an id
    count as one, and items with a null id contribute to `hit_words` but not `item_ids`. Matching depends only on the
    text, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("the containment must be between 1 and 100 percent")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    with stored_steps(docs.sparkSession) as persist_result:
        item_windows, n_windows, widths = _build_benchmark_windows(
            benchmark, window_words, shingle_words
        )
        windows = materialized(
            item_windows.select("window", "words", "shingles").dropDuplicates(
                ["window"]
            )
        )
        bloom_filter = BloomFilter.of(
            windows.select(F.explode("shingles").alias("shingle")),
            "shingle",
            8 * n_windows,
        )
        scanned_docs = materialized(
            map_texts(
                texts.withColumn("key", text_key()),
                partial(_find_shingle_hits, sieve=bloom_filter, widths=widths),
                "doc_id long, key binary, n_words long, seen array<struct<shingle: long, place: int>>",
            )
        )
        bloom_filter.words.unpersist()

        candidates = materialized(_find_candidates(scanned_docs, windows, percent))
        matches = materialized(
            _verify_candidates(texts, scanned_docs, candidates, windows, percent)
        )
        hit_positions = matches.select(
            "key",
            F.explode(F.expr("sequence(start, start + length - 1)")).alias("word"),
        )
        hit_words = hit_positions.groupBy("key").agg(
            F.array_sort(F.collect_set("word")).alias("hit_words")
        )
        matched_items = lookup_join(
            matches.select("key", "window").distinct(),
            item_windows.select("window", "item_id"),
            ["window"],
        )
        overlap = hit_words.join(
            matched_items.groupBy("key").agg(
                F.array_sort(F.collect_set("item_id")).alias("item_ids")
            ),
            "key",
        )
        return persist_result(
            lookup_join(scanned_docs, overlap, ["key"]).select(
                "doc_id",
                "key",
                "n_words",
                *[
                    F.coalesce(name, F.array()).alias(name)
                    for name in overlap.columns[1:]
                ],
            )
        )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of `docs` for which `compute_benchmark_overlap` finds no match, with their columns unchanged."""
    overlap = compute_benchmark_overlap(docs, benchmark, window_words)
    contaminated = (
        overlap.where("size(hit_words) > 0").select("key", "n_words").distinct()
    )
    return enrich_rows(
        docs, text_key(), contaminated, where=lambda match: match.isNull()
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> tuple[DataFrame, int, list[int]]:
    """Return each item's windows with their `words` and `shingles`, the window count, and the shingle widths in use."""
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    windows = map_texts(
        benchmark.select("item_id", text_or_empty().alias("text")).distinct(),
        partial(
            _extract_windows, window_words=window_words, shingle_words=shingle_words
        ),
        f"item_id {id_type}, words array<string>, shingles array<long>",
    )
    keyed_windows = windows.withColumn(
        "window", F.unhex(F.md5(F.array_join("words", " ")))
    )
    widths = F.expr("collect_set(size(words) - size(shingles) + 1)")
    item_windows, metrics = materialize_with_metrics(
        keyed_windows, n_windows=F.count("*"), widths=widths
    )
    return item_windows, metrics["n_windows"], sorted(metrics["widths"])


def _find_candidates(rows: DataFrame, windows: DataFrame, percent: int) -> DataFrame:
    """Return the in-bounds spans (`key`, `start`, `length`) that match a `window`'s prefix shingle at its offset."""
    shingle_hits = (
        rows.where("size(seen) > 0")
        .dropDuplicates(["key"])
        .select("key", "n_words", F.inline("seen"))
    )
    corpus_shingles = rows.select(
        F.explode("seen.shingle").alias("shingle"), F.lit(True).alias("in_corpus")
    )
    window_shingles = windows.selectExpr(
        "window",
        "size(words) AS length",
        f"size(shingles) - ({percent} * size(shingles) + 99) div 100 + 1 AS prefix_size",
        "posexplode(shingles) AS (offset, shingle)",
    )
    frequencies = (
        corpus_shingles.union(window_shingles.select("shingle", F.lit(False)))
        .groupBy("shingle")
        .agg(
            F.count_if("in_corpus").alias("n_in_corpus"), F.count("*").alias("n_in_all")
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            "n_in_corpus", "n_in_all", "shingle", "offset"
        )
    )
    prefixes = (
        lookup_join(window_shingles, frequencies, ["shingle"])
        .withColumn("rank", rank)
        .where("rank <= prefix_size")
    )
    return (
        lookup_join(
            shingle_hits, prefixes.where("n_in_corpus > 0"), ["shingle"], "inner"
        )
        .withColumn("start", F.expr("place - offset"))
        .where("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .select("key", "start", "length", "window")
        .distinct()
    )


def _verify_candidates(
    texts: DataFrame,
    rows: DataFrame,
    candidates: DataFrame,
    windows: DataFrame,
    percent: int,
) -> DataFrame:
    """Re-read each candidate passage from its text and keep the candidates that meet the containment threshold."""
    spans = candidates.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("places")
    )
    prefiltered_texts = bloom_prefilter(
        texts, bloom_prefilter(rows, candidates, ["key"]), ["doc_id"]
    ).withColumn("key", text_key())
    passages = (
        prefiltered_texts.dropDuplicates(["key"])
        .join(spans, "key")
        .select(
            "key",
            "places",
            extract_alphanumeric_words(ascii_lower(F.col("text"))).alias("all_words"),
        )
        .select("key", "all_words", F.inline("places"))
        .selectExpr(
            "key", "start", "length", "slice(all_words, start + 1, length) AS passage"
        )
    )
    width = "length - size(shingles) + 1"
    aligned_shingles = f"filter(sequence(1, size(shingles)), i -> slice(passage, i, {width}) = slice(words, i, {width}))"
    pairs = lookup_join(
        lookup_join(candidates, passages, ["key", "start", "length"], "inner"),
        windows,
        ["window"],
        "inner",
    )
    return pairs.where(
        f"100 * size({aligned_shingles}) >= {percent} * size(shingles)"
    ).select(candidates.columns)


def _extract_windows(
    items: pa.RecordBatch, window_words: int, shingle_words: int
) -> Columns:
    words = split_words(items["text"], NOT_ALPHANUMERIC)
    n_words = np.diff(words.bounds)
    word_hashes = words.hashes()[words.codes]
    n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
    item_indices = np.repeat(np.arange(len(items)), n_windows)
    starts = concat_ranges(words.bounds[:-1], n_windows)
    lengths = np.minimum(n_words, window_words)[item_indices]
    word_strings = words.distinct.cast(pa.string()).take(
        words.codes[concat_ranges(starts, lengths)]
    )

    n_shingles = np.maximum(lengths - shingle_words + 1, 1)
    positions = concat_ranges(starts, n_shingles)
    widths = np.repeat(np.minimum(lengths, shingle_words), n_shingles)
    shingles = np.zeros(len(positions), np.int64)
    for width in np.unique(widths):
        shingles[widths == width] = _hash_shingles(word_hashes, width).view(np.int64)[
            positions[widths == width]
        ]
    item_ids = items["item_id"].take(item_indices)
    return (
        item_ids,
        to_list_array(word_strings, sizes_to_offsets(lengths)),
        to_list_array(shingles, sizes_to_offsets(n_shingles)),
    )


def _find_shingle_hits(
    rows: pa.RecordBatch, sieve: BloomFilter, widths: Sequence[int]
) -> Columns:
    """Return each text's word count and the shingles that pass the benchmark Bloom filter, with their positions."""
    words = split_words(rows["text"], NOT_ALPHANUMERIC)
    word_hashes = words.hashes()[words.codes]
    hits = [np.zeros((2, 0), np.int64)]
    for width in widths:
        shingle_hashes = _hash_shingles(word_hashes, width)
        starts = sieve.may_hold(shingle_hashes)
        starts = starts[
            starts + width
            <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
        ]
        hits.append(np.stack([starts, shingle_hashes[starts].view(np.int64)]))
    hits = np.concatenate(hits, axis=1)
    starts, shingles = hits[:, np.argsort(hits[0], kind="stable")]
    row_offsets = np.searchsorted(starts, words.bounds)
    positions = (starts - np.repeat(words.bounds[:-1], np.diff(row_offsets))).astype(
        np.int32
    )
    hit_structs = pa.StructArray.from_arrays(
        [shingles, positions], ["shingle", "place"]
    )
    return (
        rows["doc_id"],
        rows["key"],
        np.diff(words.bounds),
        to_list_array(hit_structs, row_offsets),
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(len(word_hashes) - width + 1, 0)
    return chain_hash(
        [word_hashes[offset : offset + n_shingles] for offset in range(width)]
    )
