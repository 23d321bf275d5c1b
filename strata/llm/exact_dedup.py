"""Exact deduplication using counting quotient filters, verified by byte-for-byte comparison.

Each partition aggregates its fingerprints into one filter per shard, and the filters are then merged by shard.
A million duplicates in a partition take up just one slot and a counter. Only texts whose fingerprint occurs more than
once are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import text_or_empty
from strata.llm.quotient_filter import QuotientFilter
from strata.llm.sieve import bloom_prefilter
from strata.llm.steps import stored_steps
from strata.llm.words import WHITESPACE
from strata.llm.workers import Columns, map_groups, map_partitions
from strata.operators.joins import lookup_join
from strata.scratch import materialized, materialize_with_count

# Approximate maximum number of fingerprints a task holds in memory while building or merging filters.
FILTER_CAPACITY = 1 << 19


def without_whitespace(text: Column) -> Column:
    """Remove all spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns from the text."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE.decode(), text
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for each row of `docs`.

    Among rows with the same normalised text, the one whose original text has the most characters is kept; ties are
    broken by the smallest `doc_id`, nulls last. Null text is treated as empty, and texts may have any length. Duplicate
    rows each count towards `group_size`, and are `kept` if their id equals `keep_id`. Other columns are ignored.

    Lowering `fingerprint_bits` shrinks the filters and sends more texts to verification without changing the result.
    """
    if not 2 <= fingerprint_bits <= 64:
        raise ValueError("a fingerprint has 2 to 64 bits")
    compute_fingerprints = partial(
        _compute_fingerprints, normalise=normalise, bits=fingerprint_bits
    )
    docs = docs.select("doc_id", "text")
    with stored_steps(docs.sparkSession) as persist_result:
        fingerprints, n_rows = materialize_with_count(
            compute_fingerprints(docs).select("doc_id", "digest", "fingerprint")
        )
        duplicate_fingerprints = materialized(
            _find_duplicate_fingerprints(
                fingerprints.select("fingerprint"), n_rows, fingerprint_bits
            )
        )
        candidates = lookup_join(
            fingerprints, duplicate_fingerprints, ["fingerprint"], "left_semi"
        )
        candidate_texts = compute_fingerprints(
            bloom_prefilter(docs, candidates, ["doc_id"])
        )
        candidate_texts = materialized(
            lookup_join(
                candidate_texts, duplicate_fingerprints, ["fingerprint"], "left_semi"
            )
        )

        groups = candidate_texts.groupBy("fingerprint", "normalised").agg(
            F.expr("min(struct(-n_chars, doc_id IS NULL, doc_id)).doc_id AS keep_id"),
            F.count("*").alias("group_size"),
        )
        unique_docs = lookup_join(
            fingerprints, duplicate_fingerprints, ["fingerprint"], "left_anti"
        ).selectExpr("doc_id", "doc_id AS keep_id", "1L AS group_size", "digest")
        verified_docs = lookup_join(
            candidate_texts, groups, ["fingerprint", "normalised"]
        ).select(unique_docs.columns)
        result = persist_result(unique_docs.union(verified_docs))
    return result.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def _compute_fingerprints(
    docs: DataFrame, normalise: Callable[[Column], Column], bits: int
) -> DataFrame:
    normalised = normalise(text_or_empty()).cast("binary").alias("normalised")
    return docs.select(
        "doc_id", F.length(text_or_empty()).alias("n_chars"), normalised
    ).withColumns(
        {
            "digest": F.unhex(F.sha2("normalised", 256)),
            "fingerprint": F.shiftrightunsigned(F.xxhash64("normalised"), 64 - bits),
        }
    )


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, n_rows: int, bits: int
) -> DataFrame:
    """Return fingerprints that occur more than once. The low bits select the shard, and the filters store the rest."""
    n_shards = max(
        n_rows // FILTER_CAPACITY,
        4 * fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    shard_bits = min(n_shards.bit_length(), bits - 1)
    filters = map_partitions(
        fingerprints,
        partial(_build_shard_filters, bits=bits, shard_bits=shard_bits),
        "shard long, filter binary",
    )
    return map_groups(
        filters,
        ["shard"],
        partial(_find_shard_duplicates, shard_bits=shard_bits),
        "fingerprint long",
    )


def _build_shard_filters(
    batches: Iterator[pa.RecordBatch], bits: int, shard_bits: int
) -> Iterator[Columns]:
    for fingerprints in _buffer_fingerprints(batches):
        shards = (fingerprints & np.uint64((1 << shard_bits) - 1)).view(np.int64)
        sort_order = np.argsort(shards)
        unique_shards, starts = np.unique(shards[sort_order], return_index=True)
        values_by_shard = np.split(
            fingerprints[sort_order] >> np.uint64(shard_bits), starts[1:]
        )
        yield unique_shards, [
            QuotientFilter.of(values, bits - shard_bits).to_bytes()
            for values in values_by_shard
        ]


def _buffer_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        n_buffered += len(batch)
        if n_buffered >= FILTER_CAPACITY:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _find_shard_duplicates(
    batches: Iterator[pa.RecordBatch], shard_bits: int
) -> Iterator[Columns]:
    merged_filters, shard = [], 0
    for batch in batches:
        shard = batch["shard"][0].as_py()
        merged_filters = [
            QuotientFilter.merged(
                [
                    *merged_filters,
                    *map(QuotientFilter.from_bytes, batch["filter"].to_pylist()),
                ]
            )
        ]
    fingerprints, counts = merged_filters[0].items()
    yield [
        (fingerprints[counts > 1] << np.uint64(shard_bits) | np.uint64(shard)).view(
            np.int64
        )
    ]
