"""Test the distributed operators against plain Python reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions.arrays import sum_by_key
from strata.operators import graph, itemsets
from strata.operators.counting import distinct_counts
from strata.operators.joins import lookup_join, as_of_join
from strata.operators.ranking import with_global_row_number, top_k_by_latest_period
from strata.operators.running import (
    compute_exact_percentiles,
    add_row_number,
    add_row_number_by_count,
    add_preceding_aggregate,
)
from strata.operators.spans import get_first_event_per_span, add_span_start
from strata.session import create_literal_df
from tests.builders import collect_sorted, week

BLOCK_BOUNDARIES = [
    sign * 2**bits - offset
    for sign in (-1, 1)
    for bits in (16, 22, 40, 44)
    for offset in (0, 1)
]
BOUNDARY_VALUES = sorted([-(2**63), -1, 0, 2**63 - 1, *BLOCK_BOUNDARIES])


def build_membership_df(spark, groups, schema="group bigint, node bigint"):
    return create_literal_df(
        spark,
        [(group_id, node) for group_id, group in enumerate(groups) for node in group],
        schema,
    )


def test_lookup_join_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = create_literal_df(spark, [(None,), ("a",), ("",)], "key string")
    lookup_df = create_literal_df(spark, [(None, 1), ("a", 2)], "key string, value int")
    assert collect_sorted(lookup_join(df, lookup_df, ["key"])) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]


def test_as_of_join_ignores_future_rows_and_does_not_forward_fill_nulls(spark):
    df = create_literal_df(
        spark,
        [(1, week(n)) for n in (0, 1, 2, 2, 9)] + [(2, week(5))],
        "id int, day date",
    )
    history_df = create_literal_df(
        spark,
        [(1, week(1), "old"), (1, week(3), None)],
        "id int, day date, state string",
    )
    calendar = [week(n) for n in (0, 1, 2, 3, 5, 9)]
    assert collect_sorted(
        as_of_join(df, history_df, ["id"], "day", calendar, "since")
    ) == [
        (1, week(0), None, None),
        (1, week(1), week(1), "old"),
        (1, week(2), week(1), "old"),
        (1, week(2), week(1), "old"),
        (1, week(9), week(3), None),
        (2, week(5), None, None),
    ]


@pytest.mark.parametrize(("k", "n_attempts"), [(2, 1), (3, 2), (8, 3), (99, 3)])
def test_top_k_by_latest_period_extends_lookback_as_needed(spark, k, n_attempts):
    rows = [(week(n), id) for n in (0, 1, 2, 7, 9) for id in (1, 2)]
    source_df = create_literal_df(spark, rows, "day date, id int")
    attempts = []

    def filter_source(condition):
        attempts.append(condition)
        return source_df.where(condition)

    top_k_df = top_k_by_latest_period(
        filter_source, "day", [week(n) for n in range(10)], ["id DESC"], k
    )
    assert [
        row[1:] for row in collect_sorted(top_k_df, "row_rank", "day", "id")
    ] == sorted(rows, reverse=True)[:k]
    assert len(attempts) == n_attempts


def test_running_sum_across_block_boundaries(spark):
    rng = random.Random(2)
    positions = BOUNDARY_VALUES * 2 + [
        rng.randrange(-(2**bits), 2**bits)
        for bits in (5, 23, 45, 62)
        for _ in range(40)
    ]
    rows = [
        (rng.choice(["a", None]), position, rng.randint(-5, 5))
        for position in positions
    ]
    source_df = create_literal_df(spark, rows, "key string, position bigint, value int")
    result_rows = add_preceding_aggregate(
        source_df, "before", F.sum, F.col("value"), F.col("position"), ["key"]
    ).collect()
    assert Counter(row[:3] for row in result_rows) == Counter(rows)
    for row in result_rows:
        preceding_values = [
            value
            for key, position, value in rows
            if key == row.key and position < row.position
        ]
        assert row.before == (sum(preceding_values) if preceding_values else None)


def test_distinct_counts_are_exact_with_word_boundaries_negative_ids_and_nulls(spark):
    rng = random.Random(11)
    ids = [*BOUNDARY_VALUES, *range(-70, 140), None]
    rows = [
        (rng.choice(["a", None]), rng.choice(ids), rng.choice(ids), rng.randrange(9))
        for _ in range(600)
    ]
    source_df = create_literal_df(
        spark,
        [*rows, ("nulls", None, None, None)],
        "key string, x bigint, y bigint, value int",
    )
    result_df = distinct_counts(
        source_df, ["key"], {"n_x": "x", "n_y": "y"}, {"total": F.col("value")}
    )
    expected = [("nulls", 0, 0, None)]
    for key in ("a", None):
        _, xs, ys, values = zip(*(row for row in rows if row[0] == key))
        expected.append(
            (key, len(set(xs) - {None}), len(set(ys) - {None}), sum(values))
        )
    assert collect_sorted(result_df) == expected[::-1]


def test_global_ranks(spark):
    rows = [(id, i % 3) for i, id in enumerate(BOUNDARY_VALUES)]
    source_df = create_literal_df(spark, rows, "id bigint, n bigint")
    assert collect_sorted(
        add_row_number(source_df, "rank", F.bitwise_not("id")), "rank", "id"
    ) == list(enumerate(BOUNDARY_VALUES[::-1], 1))
    ids_by_count = [id for id, _ in sorted(rows, key=lambda row: (-row[1], row[0]))]
    assert collect_sorted(
        add_row_number_by_count(source_df, "rank", "n", "id"), "rank", "id"
    ) == list(enumerate(ids_by_count, 1))


def test_percentiles_are_exact_with_ties_and_extreme_values(spark):
    rng = random.Random(10)
    groups = {
        "one": [7],
        None: BOUNDARY_VALUES,
        "ties": [rng.randrange(9) for _ in range(200)],
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    rows = [(key, value) for key, values in groups.items() for value in values]
    result_df = compute_exact_percentiles(
        create_literal_df(spark, rows, "key string, value bigint"),
        ["key"],
        "value",
        percentiles,
    )
    assert {tuple(row) for row in result_df.collect()} == {
        (
            key,
            len(values),
            *[
                sorted(values)[(len(values) * percentile - 1) // 100]
                for percentile in percentiles.values()
            ],
        )
        for key, values in groups.items()
    }


def test_sum_by_key_aggregates_duplicate_keys_within_array(spark):
    rng = random.Random(11)
    arrays = [
        [(rng.randrange(-n, n), rng.randint(1, 9)) for _ in range(n)]
        for n in (0, 1, 2, 2, 3, 3, 9, 40_000)
    ]
    source_df = create_literal_df(
        spark,
        [(pairs,) for pairs in arrays],
        "pairs array<struct<k: bigint, v: bigint>>",
    )
    for pairs, (actual,) in zip(
        arrays, source_df.select(sum_by_key("pairs", "k", "v")).collect(), strict=True
    ):
        expected = Counter()
        for key, value in pairs:
            expected[key] += value
        assert sorted(actual) == sorted(expected.items())


def test_events_within_span_do_not_extend_it(spark):
    rng = random.Random(3)
    events = [
        (id, rng.choice(["hot", "hot", "cold", None]), rng.randrange(-20, 25))
        for id in range(120)
    ]
    span_starts, first_event_ids = {}, []
    for id, key, timestamp in sorted(events, key=lambda event: (event[2], event[0])):
        if key not in span_starts or timestamp >= span_starts[key] + 10:
            span_starts[key] = timestamp
            first_event_ids.append((id,))
    source_df = create_literal_df(
        spark, events, "id int, key string, at bigint"
    ).withColumn("at", F.timestamp_seconds("at"))
    assert collect_sorted(
        get_first_event_per_span(source_df, ["key"], "at", "id", timedelta(seconds=10))
    ) == sorted(first_event_ids)


@pytest.mark.parametrize("n_events", [0, 1, 900])
def test_add_span_start_handles_long_continuous_burst(spark, n_events):
    rng = random.Random(4)
    timestamps = [
        rng.choice([rng.randrange(-300, 700), rng.randrange(10**5)])
        for _ in range(n_events)
    ]
    expected = []
    for timestamp in sorted(timestamps):
        expected.append(
            (
                timestamp,
                (
                    expected[-1][1]
                    if expected and timestamp < expected[-1][1] + 20
                    else timestamp
                ),
            )
        )
    source_df = create_literal_df(
        spark, [(timestamp,) for timestamp in timestamps], "at bigint"
    ).selectExpr("timestamp_seconds(at) at")
    result_df = add_span_start(source_df, "at", timedelta(seconds=20), "start")
    assert (
        collect_sorted(result_df.select(F.unix_seconds("at"), F.unix_seconds("start")))
        == expected
    )


def test_connected_components_with_long_chain_clique_and_isolated_node(spark):
    chain = list(range(-100, 100))
    clique = list(range(1000, 1500))
    membership_df = build_membership_df(
        spark, [*itertools.pairwise(chain), clique, [1499, 2000], [5000]]
    )
    expected = [(node, -100, 200) for node in chain] + [
        (node, 1000, 501) for node in [*clique, 2000]
    ]
    assert (
        collect_sorted(
            graph.connected_components(membership_df), "node", "component", "size"
        )
        == expected
    )


def test_page_rank_converges_within_tolerance_on_slowly_mixing_graph(spark):
    groups = [
        *itertools.pairwise(range(20)),
        *[(20, leaf) for leaf in range(21, 40)],
        *[(40, 41, 42)] * 50,
        (0, 40),
    ]
    weights = np.zeros((43, 43))
    for group in groups:
        for pair in itertools.permutations(group, 2):
            weights[pair] += 1
    expected = np.linalg.solve(
        np.eye(43) - 0.85 * weights / weights.sum(0), np.full(43, 0.15 / 43)
    )
    scores = [
        score
        for _, score in collect_sorted(
            graph.page_rank(build_membership_df(spark, [*groups, [99]]))
        )
    ]
    np.testing.assert_allclose(scores, expected, rtol=5e-4)
    assert sum(scores) == pytest.approx(1)


def test_neighbours_are_counted_once_across_overlapping_groups(spark):
    rng = random.Random(12)
    nodes = sorted({*BOUNDARY_VALUES, *range(-70, 140)})
    groups = [rng.sample(nodes, size) for size in (1, 2, 2, 3, 30, 30, 150)] + [[5000]]
    neighbourhoods = {
        node: {member for group in groups if node in group for member in group}
        for node in set().union(*groups)
    }
    expected = sorted(
        (node, len(members) - 1) for node, members in neighbourhoods.items()
    )
    assert (
        collect_sorted(graph.count_neighbours(build_membership_df(spark, groups)))
        == expected
    )


def test_count_neighbours_distributes_large_sparse_groups_across_all_partitions(
    spark, settings, monkeypatch
):
    groups = [
        range(0, 3_000_000, 1000),
        range(1_000_000, 5_000_000, 1000),
        range(0, 3_000_000, 1000),
    ]
    partition_sizes = []
    original_repartition = type(spark.range(0)).repartition

    def repartition_spy(df, *args):
        repartitioned_df = original_repartition(df, *args)
        partition_sizes.extend(
            n
            for _, n in repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return repartitioned_df

    membership_df = build_membership_df(spark, groups)
    monkeypatch.setattr(type(membership_df), "repartition", repartition_spy)
    with settings({"spark.sql.shuffle.partitions": "8"}):
        counts = Counter(
            n_neighbours
            for _, n_neighbours in graph.count_neighbours(membership_df).collect()
        )
    assert counts == {2999: 1000, 4999: 2000, 3999: 2000}
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 3


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    with settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        assert collect_sorted(
            with_global_row_number(spark.range(500), ["id DESC"])
        ) == [(id, 500 - id) for id in range(500)]
    assert collect_sorted(with_global_row_number(spark.range(500), ["id DESC"], 2)) == [
        (498, 2),
        (499, 1),
    ]


def test_graph_without_edges_returns_empty_results(spark):
    membership_df = build_membership_df(spark, [[1], [2]])
    assert (
        graph.page_rank(membership_df).isEmpty()
        and graph.connected_components(membership_df).isEmpty()
    )


@pytest.mark.parametrize(
    ("min_count", "bulk_width"), [(3, itemsets.BULK_WIDTH), (3, 10), (2, 64), (1, 10)]
)
def test_pair_counts_with_wide_and_bulk_baskets(spark, min_count, bulk_width):
    rng = random.Random(5)
    width = itemsets.TILE_WIDTH
    baskets = [
        rng.sample(range(3 * width), size)
        for size in (1, 2, 5, width, width + 1, 2 * width + 7, 3 * width)
    ]
    baskets += [baskets[2]] * 2
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    result_df = itemsets.count_frequent_pairs(
        build_membership_df(spark, baskets, "basket int, item int"),
        min_count,
        bulk_width,
    )
    assert collect_sorted(result_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_count
    )


def test_bulk_baskets_add_support_without_generating_candidate_pairs(spark):
    catalog = range(40_000)
    baskets = [catalog, catalog, [7, 39_000], *[[item] for item in catalog]]
    assert collect_sorted(
        itemsets.count_frequent_pairs(
            build_membership_df(spark, baskets, "basket int, item int"), 3
        )
    ) == [(7, 39_000, 3)]


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(6)
    baskets = [rng.sample(range(-3, 9), rng.randint(1, 7)) for _ in range(40)] + [
        list(range(2, 9))
    ] * 4
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 8)
        for subset in itertools.combinations(sorted(basket), size)
    )
    result_df = itemsets.find_frequent_itemsets(
        build_membership_df(spark, baskets, "basket int, item int"), 4
    )
    assert collect_sorted(result_df) == sorted(
        (list(subset), count) for subset, count in counts.items() if count >= 4
    )


def test_find_frequent_itemsets_handles_bulk_basket_of_frequent_items(spark):
    baskets = [range(1500), [7, 1400], *[[item] for item in range(1500)]]
    result_df = itemsets.find_frequent_itemsets(
        build_membership_df(spark, baskets, "basket int, item int"), 2
    )
    assert collect_sorted(result_df) == [([7, 1400], 2)]
