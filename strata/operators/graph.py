"""Graph algorithms over (`group`, `node`) membership rows, where each group forms a clique.

A group of k nodes represents k * (k - 1) / 2 edges. Only `count_neighbours` does quadratic work: 64 edges
at a time, distributed across all tasks, and only for nodes that also belong to a larger group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.running import add_row_number
from strata.scratch import (
    materialized,
    materialize_with_count,
    materialize_with_metrics,
    persisted,
)

# A single row never explodes into more than TILE_WIDTH**2 rows.
TILE_WIDTH = 64
# Global aggregates used for the step size and convergence check of each conjugate gradient iteration.
_ITERATION_METRICS = {
    "energy": "sum(residual * residual / strength)",
    "curvature": "sum(direction * change)",
    "overlap": "sum(residual * change / strength)",
    "change_energy": "sum(change * change / strength)",
    "worst": "max(abs(residual))",
    "worst_per_strength": "max(abs(residual) / strength)",
    "lowest_level": "min(level)",
}


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return the `component` (its smallest node) and component `size` of each `node` that shares a group.

    Each group becomes a star around its smallest node. The graph is then contracted until no edges remain:
    every node merges into the node with the lowest hash among itself and its neighbours. Reseeding the hash on
    each iteration shrinks the graph by a constant factor regardless of topology, so long chains take log(n)
    iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    hubs = (
        memberships.groupBy("group")
        .agg(F.min("node").alias("hub"))
        .where(F.count("*") > 1)
    )
    edges, n_edges = materialize_with_count(
        _canonicalise_edges(
            lookup_join(memberships, hubs, ["group"], "inner"), "node", "hub"
        )
    )
    merge_history = []
    while n_edges or not merge_history:
        merge_targets = _select_merge_targets(edges, seed=len(merge_history))
        merge_history.append(merge_targets)
        relabelled_edges = lookup_join(
            lookup_join(edges, merge_targets.toDF("a", "new_a"), ["a"]),
            merge_targets.toDF("b", "new_b"),
            ["b"],
        )
        edges, n_edges = materialize_with_count(
            _canonicalise_edges(relabelled_edges, "new_a", "new_b")
        )

    roots = merge_history.pop()
    for merge_targets in reversed(merge_history):
        resolved = lookup_join(merge_targets, roots.toDF("into", "root"), ["into"])
        roots = resolved.select("node", F.coalesce("root", "into").alias("into"))
    components = roots.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, ["into"]).drop("into")


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Count the other nodes that share a group with each integer `node`, as `n_neighbours`.

    Identical groups are deduplicated. A node's largest group contributes only its size, so one huge group has linear
    cost. Its other groups are ORed together as bitmaps over dense node indices, with the largest group masked out.
    """
    node_indices = materialized(
        add_row_number(memberships.select("node").distinct(), "number", F.col("node"))
    )
    indexed_members = lookup_join(memberships, node_indices, ["node"])
    member_lists = indexed_members.groupBy("group").agg(
        F.sort_array(F.collect_list("number")).alias("numbers")
    )
    distinct_groups = materialized(
        member_lists.select("numbers")
        .distinct()
        .withColumn("group", F.monotonically_increasing_id())
    )
    member_positions = distinct_groups.selectExpr(
        "group",
        "bigint(size(numbers)) AS size",
        "posexplode(numbers) AS (place, number)",
    )
    largest_groups = materialized(
        member_positions.groupBy("number").agg(
            F.max(F.struct("size", "group")).alias("largest")
        )
    )
    bitmaps = member_positions.groupBy(
        "group", F.shiftright("number", 6).alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"))
    other_memberships = lookup_join(member_positions, largest_groups, ["number"]).where(
        "group != largest.group"
    )
    extra_neighbour_counts = (
        lookup_join(
            _build_neighbour_bitmaps(other_memberships, bitmaps),
            bitmaps,
            ["group", "word"],
        )
        .groupBy("number")
        .agg(F.expr("sum(bit_count(reached & ~zeroifnull(bits))) AS n_beyond"))
    )
    counts = node_indices.join(largest_groups, "number").join(
        extra_neighbour_counts, "number", "left"
    )
    return counts.selectExpr(
        "node", "largest.size - 1 + zeroifnull(n_beyond) AS n_neighbours"
    )


def page_rank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each `node` that shares a group, weighting edges by shared group count.

    Every score is within the relative `tolerance` of the exact value. With W the edge weights and S the weighted
    degrees (`strength`), `y = score / S` (`level`) solves (S - damping * W) y = (1 - damping) / N. The system is
    symmetric, so the conjugate gradient method needs far fewer passes over the memberships than power iteration.
    A node may belong to any number of groups, but each group must fit in one task, as a group read from a single
    record does.
    """
    n_others = F.count("*").over(Window.partitionBy("group")) - 1
    with persisted(
        memberships.withColumn("n_others", n_others).where("n_others > 0")
    ) as shared_memberships:
        weighted_degrees = shared_memberships.groupBy("node").agg(
            F.sum("n_others").alias("strength")
        )
        nodes, totals = materialize_with_metrics(
            weighted_degrees, n_nodes=F.count("*"), strength=F.sum("strength")
        )
        if not totals["n_nodes"]:
            return nodes.select("node", F.lit(0.0).alias("score"))

        teleport = (1 - damping) / totals["n_nodes"]
        initial_guess = 1 / totals["strength"]
        residual = teleport - F.col("strength") * ((1 - damping) * initial_guess)
        state = nodes.withColumns(
            {
                "level": F.lit(initial_guess),
                "residual": residual,
                "direction": residual / F.col("strength"),
            }
        )
        metric_exprs = {name: F.expr(sql) for name, sql in _ITERATION_METRICS.items()}
        while True:
            state, metrics = materialize_with_metrics(
                _with_matrix_vector_product(state, shared_memberships, damping),
                **metric_exprs,
            )
            # Either convergence criterion bounds the relative error of every score.
            if (
                metrics["worst"] <= tolerance * teleport
                or metrics["worst_per_strength"]
                <= tolerance * (1 - damping) * metrics["lowest_level"]
            ):
                return state.selectExpr("node", "level * strength AS score")
            state = _conjugate_gradient_step(state, metrics)


def _build_neighbour_bitmaps(
    other_memberships: DataFrame, bitmaps: DataFrame
) -> DataFrame:
    """OR the bitmaps of each node's other groups into `reached`, keyed by node `number`, largest `group` and `word`.

    Every member of a group is paired with every word of its bitmap. Both lists are split into tiles, and the tile
    pairs are repartitioned before being exploded. They are small but have a high fan-out, so adaptive query
    execution (AQE) must not coalesce the partitions.
    """
    member_tiles = other_memberships.groupBy(
        "group", F.expr(f"place DIV {TILE_WIDTH} AS row")
    ).agg(F.expr("collect_list(struct(number, largest.group AS base)) AS members"))
    tile_index = F.expr(
        f"(row_number() OVER (PARTITION BY group ORDER BY word) - 1) DIV {TILE_WIDTH}"
    )
    tiled_bitmaps = bitmaps.withColumn("column", tile_index)
    word_tiles = tiled_bitmaps.groupBy("group", "column").agg(
        F.expr("collect_list(struct(word, bits)) AS words")
    )
    n_partitions = int(bitmaps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        member_tiles.join(word_tiles, "group")
        .repartition(n_partitions, "group", "row", "column")
        .selectExpr("inline(members)", "words")
        .selectExpr("number", "base AS group", "inline(words)")
        .groupBy("number", "group", "word")
        .agg(F.bit_or("bits").alias("reached"))
    )


def _with_matrix_vector_product(
    state: DataFrame, memberships: DataFrame, damping: float
) -> DataFrame:
    """Add `change`, the system matrix times `direction`. Neighbour sums are group totals minus the node's own value."""
    group_contribution = F.sum("direction").over(Window.partitionBy("group")) - F.col(
        "direction"
    )
    neighbour_sums = (
        lookup_join(memberships, state.select("node", "direction"), ["node"])
        .select("node", group_contribution.alias("received"))
        .groupBy("node")
        .agg(F.sum("received").alias("received"))
    )
    matvec = F.expr("strength * direction") - damping * F.col("received")
    return (
        state.join(neighbour_sums, "node").withColumn("change", matvec).drop("received")
    )


def _conjugate_gradient_step(state: DataFrame, metrics: dict[str, float]) -> DataFrame:
    """Update the solution by the optimal step along `direction` and compute the next conjugate direction."""
    step_size = metrics["energy"] / metrics["curvature"]
    next_residual_norm_sq = (
        metrics["energy"]
        - 2 * step_size * metrics["overlap"]
        + step_size**2 * metrics["change_energy"]
    )
    residual = F.col("residual") - step_size * F.col("change")
    return state.withColumns(
        {
            "level": F.col("level") + step_size * F.col("direction"),
            "residual": residual,
            "direction": residual / F.col("strength")
            + (next_residual_norm_sq / metrics["energy"]) * F.col("direction"),
        }
    )


def _canonicalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.where(F.col(src_col) != F.col(dst_col))
    return non_loop_edges.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    ).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("hash"),
            F.col(node_col).alias("node"),
        )

    min_priority = F.least(priority("a"), priority("b")).alias("best")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_priority)
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("into"))
