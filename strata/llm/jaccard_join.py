"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering based on it.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text's shingle set contains its distinct
sequences of `shingle_words` words, or a single shingle of all its words if it has fewer. Two texts are similar if the
Jaccard similarity of their shingle sets is at least `percent` percent.

`jaccard_candidates` generates the candidates. They are verified on their actual words, block against block, so that
no step enumerates all pairs of a large group and no task holds more than about two blocks of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import text_key
from strata.llm.jaccard_candidates import (
    build_probe_plans,
    flag_candidate_rows,
    get_candidate_texts,
)
from strata.llm.segments import SizeBands
from strata.llm.sieve import bloom_prefilter, enrich_rows
from strata.llm.steps import stored_steps
from strata.llm.words import build_shingle_sets
from strata.llm.workers import Columns, map_groups
from strata.operators.graph import connected_components
from strata.operators.joins import lookup_join, union_all
from strata.scratch import materialized

BLOCK_BYTES = 1 << 20
# Fixed cost added to each text's length. This also bounds the number of pairs in a block of very short texts.
_ROW_OVERHEAD_BYTES = 1024
_COLUMN_CHUNK_SIZE = 2048


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per input row with `doc_id`, the text `key`, `n_shingles` and its connected component.

    A component contains `component_size` rows connected by similar pairs. `component_id` is its smallest `doc_id`, and
    `first_key` is the text key of that row.

    A null, empty or blank text has no shingles and forms a singleton component. Rows are matched on text only, so
    duplicate rows are preserved. A null `doc_id` sorts last. Texts may have any length. Other columns are
    ignored.
    """
    with stored_steps(docs.sparkSession) as persist_result:
        rows, texts, plans = _find_candidates(docs, shingle_words, percent)
        members = materialized(
            map_groups(
                _assign_blocks(texts, plans, block_bytes),
                ["anchor", "part"],
                partial(_label_local_components, width=shingle_words, percent=percent),
                "node long, text string, label long, block long, cell long, family long",
            )
        )
        cross_block_edges = map_groups(
            _meetings(members, plans, block_bytes),
            ["host", "part"],
            partial(_find_cross_block_edges, width=shingle_words, percent=percent),
            "node long, other long",
        )
        # A leader may have been assigned a different label in its own block.
        labels = members.selectExpr("label AS node").distinct()
        relabel_edges = (
            members.where("node != label")
            .selectExpr("node", "label AS other")
            .join(labels, "node")
        )
        endpoints = materialized(cross_block_edges.union(relabel_edges)).select(
            F.struct("node", "other").alias("group"),
            F.explode(F.array("node", "other")).alias("node"),
        )
        components = connected_components(endpoints).selectExpr(
            "node AS label", "component"
        )
        roots = lookup_join(
            members.select("node", "label"), components, ["label"]
        ).join(texts.select("node", "key"), "node")
        return persist_result(
            _assign_components(
                rows, roots.selectExpr("key", "coalesce(component, label) AS root")
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return every similar pair of distinct texts as `doc_id`, `other_id`, `n_shared` and `n_either`.

    `n_shared` and `n_either` are the intersection and union sizes of the shingle sets. Each text is identified by its
    smallest `doc_id`, and the smaller id of a pair comes first. A group of k near duplicates yields up to
    k * (k - 1) / 2 pairs, so prefer `find_similar_groups` if groups may be large. Both handle edge cases the same way.
    """
    with stored_steps(docs.sparkSession) as persist_result:
        rows, texts, plans = _find_candidates(docs, shingle_words, percent)
        blocks = _assign_blocks(texts, plans, block_bytes).where("at_home")
        block_id = F.expr("min(node) OVER (PARTITION BY anchor, part)")
        members = materialized(
            blocks.select(
                "node",
                "text",
                *map(block_id.alias, ["label", "block", "cell", "family"]),
            )
        )
        intra_block_rows = members.selectExpr("*", "cell AS host", "-1L AS part")
        pairs = map_groups(
            _meetings(members, plans, block_bytes).unionByName(intra_block_rows),
            ["host", "part"],
            partial(_emit_similar_pairs, width=shingle_words, percent=percent),
            "node long, other long, n_shared long, n_either long",
        )
        ids = texts.join(
            rows.groupBy("key").agg(F.min("doc_id").alias("id")), "key"
        ).select("node", "id")
        doc_pairs = lookup_join(
            lookup_join(pairs, ids.toDF("node", "a"), ["node"]),
            ids.toDF("other", "b"),
            ["other"],
        )
        sorted_ids = F.array_sort(F.array("a", "b"))
        return persist_result(
            doc_pairs.select(
                sorted_ids[0].alias("doc_id"),
                sorted_ids[1].alias("other_id"),
                "n_shared",
                "n_either",
            )
        )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each component of `find_similar_groups`.

    All columns are preserved. Ties are broken by text hash, and duplicate rows are kept once. Texts without words are
    all kept.
    """
    groups = find_similar_groups(docs, shingle_words, percent).where(
        "component_size > 1"
    )
    return enrich_rows(
        docs,
        text_key(),
        groups.selectExpr(
            "key", "component_id", "key = first_key AS is_first"
        ).distinct(),
        where=lambda match: match.isNull()
        | (match["is_first"] & match["component_id"].eqNullSafe(F.col("doc_id"))),
        once_per_key=True,
    )


def _find_candidates(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    size_bands = SizeBands(percent)
    rows = flag_candidate_rows(docs, width, size_bands)
    texts, n_bytes = get_candidate_texts(docs, rows)
    return rows, texts, build_probe_plans(texts, n_bytes, width, size_bands)


def _estimate_row_bytes() -> Column:
    return F.octet_length("text") + _ROW_OVERHEAD_BYTES


def _assign_blocks(texts: DataFrame, plans: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each anchor's texts into blocks of about `block_bytes`, replicating its `leader` to each block.

    The leader is the text with the highest support among those containing the anchor's segment. A group of near
    duplicates therefore shares one leader, even when edits give its members different anchors.
    """
    node_sizes = materialized(
        plans.join(texts, "node").select(
            "node", "anchor", _estimate_row_bytes().alias("weight")
        )
    )
    leader_candidates = plans.selectExpr(
        "explode(array_append(held, anchor)) AS anchor",
        "struct(support, node) AS typical",
    )
    anchors = (
        union_all(
            [node_sizes, bloom_prefilter(leader_candidates, node_sizes, ["anchor"])]
        )
        .groupBy("anchor")
        .agg(
            F.ceil(F.sum("weight") / block_bytes).alias("n_parts"),
            F.max("typical")["node"].alias("leader"),
        )
    )
    assignments = materialized(
        lookup_join(node_sizes, anchors, ["anchor"]).selectExpr(
            "anchor",
            "pmod(xxhash64(node), n_parts) AS part",
            "leader",
            "node",
            "true AS at_home",
        )
    )
    block_leaders = assignments.groupBy("anchor", "part", "leader").agg(
        F.expr("bool_or(node = leader) AS at_home")
    )
    leader_replicas = block_leaders.where("NOT at_home").withColumn(
        "node", F.col("leader")
    )
    return lookup_join(
        assignments.unionByName(leader_replicas),
        texts.select("node", "text"),
        ["node"],
        "inner",
    )


def _meetings(members: DataFrame, plans: DataFrame, block_bytes: int) -> DataFrame:
    """Build the cross-block comparison groups, keyed by `host` cell and `part`, from cells not yet compared.

    A cell is a block or a subset of one, and a family is a set of cells that need no further comparison with each
    other. Probes are joined to other families first and only then to their cells, so cells of the same family are never
    paired. Two cells can contain a similar pair only if each probes an index key of the other. The smaller cell
    (`guest`) is shuffled to the larger one (`host`).
    """
    cell_plans = plans.join(members.select("node", "cell", "family"), "node")
    probes = cell_plans.selectExpr(
        "explode(probes) AS index_key", "cell AS prober", "family AS own_family"
    ).distinct()
    index = cell_plans.selectExpr(
        "explode(held) AS index_key", "cell AS holder", "family"
    ).distinct()
    cross_family_probes = lookup_join(
        probes, index.drop("holder").distinct(), ["index_key"], "inner"
    ).where("family != own_family")
    mutual_pairs = (
        lookup_join(cross_family_probes, index, ["index_key", "family"], "inner")
        .groupBy(
            F.least("prober", "holder").alias("one"),
            F.greatest("prober", "holder").alias("other"),
        )
        .agg(F.expr("min(prober) != max(prober) AS both_ways"))
        .where("both_ways")
    )
    cell_sizes = members.groupBy("block", "cell").agg(
        F.sum(_estimate_row_bytes()).alias("weight")
    )
    cells = cell_sizes.select("cell", F.struct("weight", "cell", "block"))
    pairs = lookup_join(
        lookup_join(mutual_pairs, cells.toDF("one", "a"), ["one"]),
        cells.toDF("other", "b"),
        ["other"],
    )
    comparisons = materialized(
        pairs.where("a.block != b.block").selectExpr(
            "greatest(a, b).cell AS host",
            "least(a, b).cell AS guest",
            "least(a, b).weight AS weight",
        )
    )
    partition_counts = comparisons.groupBy("host").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("n_parts")
    )
    assignments = lookup_join(comparisons, partition_counts, ["host"]).selectExpr(
        "host",
        "pmod(xxhash64(guest), n_parts) AS part",
        "explode(array(host, guest)) AS cell",
    )
    return lookup_join(assignments.distinct(), members, ["cell"], "inner")


def _assign_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each row to its component. A candidate text without a root is grouped only with its exact duplicates."""
    candidates = lookup_join(rows.where("suspect"), roots, ["key"]).withColumn(
        "lone", F.expr("IF(root IS NULL, key, NULL)")
    )
    candidates = materialized(candidates)
    components = candidates.groupBy("root", "lone").agg(
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.expr("min(struct(doc_id IS NULL, doc_id, key)).key AS first_key"),
    )
    singleton_exprs = [
        "doc_id AS component_id",
        "1L AS component_size",
        "key AS first_key",
    ]
    singletons = rows.where("NOT suspect").selectExpr(
        "doc_id", "key", "n_shingles", *singleton_exprs
    )
    return (
        lookup_join(candidates, components, ["root", "lone"])
        .select(singletons.columns)
        .union(singletons)
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[Columns]:
    """Self-join a block and label its connected components, using the leader's id for the leader's component.

    That component forms one cell, in a family that spans all blocks with the same leader. The remaining texts form a
    separate family.
    """
    block = pa.Table.from_batches(batches)
    nodes = block["node"].to_numpy()
    leader = block["leader"][0].as_py()
    all_rows = np.ones(len(nodes), bool)
    is_local = block["at_home"].to_numpy()
    src, dst, *_ = _compute_jaccard_pairs(
        block["text"], all_rows, all_rows, width, percent
    )
    roots = _find_roots(len(nodes), src, dst)
    in_leader_cell = roots == roots[nodes == leader][0]
    labels = np.where(in_leader_cell, leader, nodes[roots])[is_local]
    in_leader_cell = in_leader_cell[is_local]
    nodes = nodes[is_local]
    cells = np.where(
        in_leader_cell,
        nodes[np.argmax(in_leader_cell)],
        nodes[np.argmin(in_leader_cell)],
    )
    texts = block["text"].filter(is_local)
    yield nodes, texts, labels, np.full(len(nodes), nodes[0]), cells, np.where(
        in_leader_cell, leader, ~cells
    )


def _find_cross_block_edges(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[Columns]:
    """Compare the host cell with the rest of its group, and yield a minimal edge set connecting the matching labels."""
    group = pa.Table.from_batches(batches)
    is_host = group["cell"].to_numpy() == group["host"].to_numpy()
    labels, label_indices = np.unique(group["label"].to_numpy(), return_inverse=True)
    src, dst, *_ = _compute_jaccard_pairs(
        group["text"], is_host, ~is_host, width, percent
    )
    roots = labels[_find_roots(len(labels), label_indices[src], label_indices[dst])]
    yield labels[labels != roots], roots[labels != roots]


def _emit_similar_pairs(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[Columns]:
    """Yield all similar pairs between the host cell and the other cells, or within the host if there are no others."""
    group = pa.Table.from_batches(batches)
    nodes = group["node"].to_numpy()
    is_host = group["cell"].to_numpy() == group["host"].to_numpy()
    src, dst, n_shared, n_union = _compute_jaccard_pairs(
        group["text"], is_host, is_host if is_host.all() else ~is_host, width, percent
    )
    dedup_mask = (src < dst) | ~is_host[dst]
    yield nodes[src[dedup_mask]], nodes[dst[dedup_mask]], n_shared[dedup_mask], n_union[
        dedup_mask
    ]


def _compute_jaccard_pairs(
    texts: pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
    width: int,
    percent: int,
) -> Columns:
    """Return the index pairs of similar texts across the `left` and `right` masks, with intersection and union sizes.

    Intersection sizes are computed by multiplying incidence matrices, restricted to the shingles that can be shared.
    """
    sets = build_shingle_sets(texts, width)
    n_codes = len(sets.spelling)
    in_left, in_right = (
        np.bincount(sets.codes[side[sets.owners]], minlength=n_codes) > 0
        for side in (left, right)
    )
    is_shared = in_left & in_right & (np.bincount(sets.codes, minlength=n_codes) > 1)
    row_indices = sets.owners[is_shared[sets.codes]]
    col_indices = (np.cumsum(is_shared) - 1)[sets.codes[is_shared[sets.codes]]]

    n_shared = np.zeros((left.sum(), right.sum()), np.int64)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMN_CHUNK_SIZE):
        in_chunk = (start <= col_indices) & (col_indices < start + _COLUMN_CHUNK_SIZE)
        incidence = np.zeros(
            (len(left), min(_COLUMN_CHUNK_SIZE, n_columns - start)), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        n_shared += (incidence[left] @ incidence[right].T).astype(np.int64)
    n_union = sets.sizes[left, None] + sets.sizes[right] - n_shared
    matches = np.nonzero(100 * n_shared >= percent * n_union)
    return (
        np.flatnonzero(left)[matches[0]],
        np.flatnonzero(right)[matches[1]],
        n_shared[matches],
        n_union[matches],
    )


def _find_roots(n_nodes: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, for a small graph local to one task."""
    roots = np.arange(n_nodes)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[one] != roots[other]
        one = roots[one[is_unmerged]]
        other = roots[other[is_unmerged]]
    return roots
