"""Find candidate texts for the Jaccard similarity join and choose the segment index keys each one probes.

1. Count all segment signatures in the corpus. A text with enough unique signatures to cover its entire probe budget
   cannot be similar to any other, which prunes most texts.
2. Deduplicate the remaining texts and index them by their segments and by each segment's single-shingle deletions.
   Each text then spends its probe budget on the shortest posting lists, which avoids boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import text_key, text_or_empty
from strata.llm.segments import SizeBands, partition_sets, rank_probes_by_cost
from strata.llm.sieve import BloomFilter, bloom_prefilter
from strata.llm.steps import stored_steps
from strata.llm.words import sizes_to_offsets, build_shingle_sets
from strata.llm.workers import Columns, to_list_array, map_partitions, map_texts
from strata.operators.joins import lookup_join
from strata.scratch import materialized, materialize_with_metrics

# A text's anchor is its most frequent signature, excluding those whose posting list is more than this many times as
# long as the longest list it probes.
_ANCHOR_SLACK = 4


def flag_candidate_rows(
    docs: DataFrame, width: int, size_bands: SizeBands
) -> DataFrame:
    """Return each row's `doc_id`, text `key` and `n_shingles`, with `suspect` set if it may have a near-duplicate."""
    with stored_steps(docs.sparkSession) as persist_result:
        doc_signatures = map_texts(
            docs.select(
                F.col("doc_id").cast("long"),
                text_key().alias("key"),
                text_or_empty().alias("text"),
            ),
            partial(_compute_signatures, width=width, size_bands=size_bands),
            "doc_id long, key binary, n_shingles long, units array<long>, signatures array<array<long>>",
        )
        # Reserve two entry ids per row: a row has one entry per size band and at most two bands.
        doc_signatures = materialized(
            doc_signatures.withColumn("entry", F.monotonically_increasing_id() * 2)
        )
        unique_signature_counts = (
            doc_signatures.select("entry", F.posexplode("signatures"))
            .select(F.expr("entry + pos AS entry"), F.explode("col").alias("signature"))
            .groupBy("signature")
            .agg(F.min("entry").alias("entry"))
            .where(F.count("*") == 1)
            .groupBy(F.expr("entry - entry % 2 AS first_entry"))
            .agg(
                F.expr(
                    "array(count_if(entry % 2 = 0), count_if(entry % 2 = 1)) AS n_unshared"
                )
            )
        )
        is_candidate = "exists(zip_with(units, coalesce(n_unshared, array(0L, 0L)), (u, n) -> n < zeroifnull(u)), s -> s)"
        docs_with_counts = doc_signatures.join(
            unique_signature_counts, F.expr("entry = first_entry"), "left"
        )
        return persist_result(
            docs_with_counts.selectExpr(
                "doc_id", "key", "n_shingles", f"{is_candidate} AS suspect"
            )
        )


def get_candidate_texts(docs: DataFrame, rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts flagged in `rows`, each with its `key` and a unique `node` id, and their total bytes."""
    candidates = rows.where("suspect")
    prefiltered_docs = bloom_prefilter(
        docs.select(F.col("doc_id").cast("long"), "text"), candidates, ["doc_id"]
    )
    texts = prefiltered_docs.select(
        text_key().alias("key"), text_or_empty().alias("text")
    ).dropDuplicates(["key"])
    texts_with_ids = texts.join(candidates.select("key").distinct(), "key").withColumn(
        "node", F.monotonically_increasing_id()
    )
    candidate_texts, metrics = materialize_with_metrics(
        texts_with_ids, n_bytes=F.sum(F.octet_length("text"))
    )
    return candidate_texts, metrics["n_bytes"] or 0


def build_probe_plans(
    texts: DataFrame, n_bytes: int, width: int, size_bands: SizeBands
) -> DataFrame:
    """Return the keys each `node` looks up (`probes`) and is indexed under (`held`), omitting nodes with no probe hits.

    If two texts are similar, each probes a key that the other is indexed under. A text's `anchor` is a key it shares
    with texts that are likely to be similar; the higher its `support`, the more representative it is of that group.
    """
    with stored_steps(texts.sparkSession) as persist_result:
        build_postings = partial(_build_postings, width=width, size_bands=size_bands)
        posting_schema = (
            "node long, size long, slot int, deleted boolean, signature long"
        )
        segment_postings = materialized(
            map_texts(texts.select("node", "text"), build_postings, posting_schema)
        )
        # A deletion variant is only needed if it matches a full segment of some text.
        bloom_filter = BloomFilter.of(segment_postings, "signature", n_bytes // 64)
        deletion_postings = materialized(
            map_texts(
                texts.select("node", "text"),
                partial(build_postings, deletions_in=bloom_filter),
                posting_schema,
            )
        )
        bloom_filter.words.unpersist()

        postings = segment_postings.union(deletion_postings)
        signature_stats = (
            postings.groupBy("signature")
            .agg(
                F.expr("count_if(NOT deleted) AS n_whole"),
                F.expr("count_if(deleted) AS n_deleted"),
                F.expr("max(size) AS largest"),
            )
            .where("n_whole > 0 AND n_whole + n_deleted > 1")
        )
        postings_by_node = (
            lookup_join(postings, signature_stats, ["signature"], "inner")
            .repartition("node")
            .groupBy("node", "size")
            .agg(
                F.expr(
                    "collect_list(struct(slot, deleted, signature, n_whole, n_deleted, largest)) AS shared"
                )
            )
        )
        return persist_result(
            map_partitions(
                postings_by_node,
                partial(_plan_batches, size_bands=size_bands),
                "node long, anchor long, support long, probes array<long>, held array<long>",
            ).where("size(probes) > 0")
        )


def _compute_signatures(
    rows: pa.RecordBatch, width: int, size_bands: SizeBands
) -> Columns:
    shingle_sets = build_shingle_sets(rows["text"], width)
    segments = partition_sets(shingle_sets, size_bands)
    row_offsets = np.searchsorted(segments.owners, np.arange(len(rows) + 1))
    probe_budgets = to_list_array(
        size_bands.units(shingle_sets.sizes[segments.owners], segments.bands),
        row_offsets,
    )
    signatures = to_list_array(
        to_list_array(segments.signatures.view(np.int64), segments.bounds), row_offsets
    )
    return rows["doc_id"], rows["key"], shingle_sets.sizes, probe_budgets, signatures


def _build_postings(
    rows: pa.RecordBatch,
    width: int,
    size_bands: SizeBands,
    deletions_in: BloomFilter | None = None,
) -> Columns:
    """Build postings for full segments or, if `deletions_in` is given, for the deletions that pass that Bloom filter.

    Slot numbers are relative to each text.
    """
    shingle_sets = build_shingle_sets(rows["text"], width)
    segments = partition_sets(shingle_sets, size_bands)
    slots = np.arange(len(segments.signatures))
    signatures = segments.signatures
    if deletions_in is not None:
        deletions = segments.deletions()
        hit_indices = deletions_in.may_hold(deletions)
        slots = segments.shingle_slots[hit_indices]
        signatures = deletions[hit_indices]
    row_indices = np.repeat(segments.owners, np.diff(segments.bounds))[slots]
    first_slots = segments.bounds[
        np.searchsorted(segments.owners, np.arange(len(rows)))
    ]
    is_deletion = np.full(len(slots), deletions_in is not None)
    nodes = rows["node"].to_numpy()[row_indices]
    return (
        nodes,
        shingle_sets.sizes[row_indices],
        slots - first_slots[row_indices],
        is_deletion,
        signatures.view(np.int64),
    )


def _plan_batches(
    batches: Iterator[pa.RecordBatch], size_bands: SizeBands
) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield _plan_slice(batch.slice(start, 256), size_bands)


def _plan_slice(rows: pa.RecordBatch, size_bands: SizeBands) -> Columns:
    nodes = rows["node"].to_numpy()
    sizes = rows["size"].to_numpy()
    shared_postings = rows["shared"]
    slots, is_deletion, signatures, n_whole, n_deleted, max_sizes = map(
        np.asarray, shared_postings.flatten().flatten()
    )
    row_indices = np.repeat(
        np.arange(len(rows)), shared_postings.value_lengths().to_numpy()
    )

    entry_row_indices, bands = size_bands.entries(sizes)
    slot_offsets = sizes_to_offsets(size_bands.n_segments(bands))
    slots = slots + slot_offsets[np.searchsorted(entry_row_indices, row_indices)]
    first_costs = np.where(is_deletion, 0, n_whole - 1)
    second_costs = np.where(is_deletion, n_whole, n_deleted)
    probe_ranks = rank_probes_by_cost(
        *(
            np.bincount(slots, costs, slot_offsets[-1])
            for costs in (first_costs, second_costs)
        ),
        slot_offsets,
    )
    # Smaller matches need a smaller probe budget, so cap the budget by the largest set in each posting list.
    within_budget = (
        probe_ranks[slots]
        < size_bands.units(
            sizes[row_indices],
            np.repeat(bands, np.diff(slot_offsets))[slots],
            max_sizes,
        )[:, None]
    )

    # An index key's low bit distinguishes deletions from full segments. A slot's second probe looks up the other kind.
    index_keys = signatures << 1 | is_deletion
    first_mask = within_budget[:, 0] & (first_costs > 0)
    second_mask = within_budget[:, 1] & (second_costs > 0)
    probe_row_indices = np.concatenate(
        [row_indices[first_mask], row_indices[second_mask]]
    )
    probe_keys = np.concatenate([index_keys[first_mask], index_keys[second_mask] ^ 1])[
        np.argsort(probe_row_indices, kind="stable")
    ]

    max_probe_costs = np.zeros(len(rows), np.int64)
    np.maximum.at(
        max_probe_costs,
        probe_row_indices,
        np.concatenate([first_costs[first_mask], second_costs[second_mask]]),
    )
    anchor_scores = np.where(
        first_costs <= _ANCHOR_SLACK * max_probe_costs[row_indices], first_costs, 0
    )
    index_key_offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(rows)))
    best_indices = np.lexsort([signatures, anchor_scores, row_indices])[
        index_key_offsets[1:] - 1
    ]
    anchors = np.where(anchor_scores[best_indices] > 0, index_keys[best_indices], nodes)
    support = np.bincount(row_indices, anchor_scores, len(rows)).astype(np.int64)
    probe_offsets = sizes_to_offsets(
        np.bincount(probe_row_indices, minlength=len(rows))
    )
    return (
        nodes,
        anchors,
        support,
        to_list_array(probe_keys, probe_offsets),
        to_list_array(index_keys, index_key_offsets),
    )
