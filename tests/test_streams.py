"""Streaming tests for out-of-order data and failure recovery. `test_queries` compares the final tables with SQL."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strata.jobs import views
from strata.jobs.silver import upsert_records
from strata.session import CLUSTER_SETTINGS
from strata.sources import tables
from strata.sources.raw_zone import RawZone
from strata.streaming import layers, runner, traffic
from strata.streaming.runner import replay
from tests.builders import (
    noon_plus,
    make_cart,
    list_data_files,
    make_source_df,
    make_raw_object,
    make_product,
    make_response,
    collect_sorted,
    sample,
    make_user,
    week,
)


@pytest.fixture
def feed(spark, warehouse, monkeypatch):
    """Replay micro-batches through a job that crashes once, right after writing its second batch, and is restarted."""
    failed_batch_ids = []

    def start_with_failure(stream, store_batch, *args):
        def store_and_fail_once(batch_df, batch_id):
            store_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("lost before the commit")

        return runner.start(stream, store_and_fail_once, *args)

    def run(start_job, **sources):
        def start_with_restart(*streams):
            try:
                start_job(warehouse, *streams).awaitTermination()
            except StreamingQueryException as exc:
                assert "lost before the commit" in str(exc)
            return start_job(warehouse, *streams)

        replay(
            start_with_restart,
            *(
                [make_source_df(spark, table, rows) for rows in batches]
                for table, batches in sources.items()
            ),
        )
        assert failed_batch_ids

    for module in (layers, traffic):
        monkeypatch.setattr(module, "start", start_with_failure)
    return run


def test_bronze_reads_each_file_once_and_is_noop_without_new_files(
    spark, warehouse, zone, monkeypatch
):
    layers.start_bronze_stream(warehouse, zone).awaitTermination()
    objects = [
        make_raw_object("users", [{"id": 1}], millis=1),
        make_raw_object("users", [{"id": 1}, {"id": 2}], millis=2),
        make_raw_object("carts", ""),
    ]
    zone.put(make_source_df(spark, "landing_objects", objects))
    listing_calls = []
    original_listing = RawZone.listing
    monkeypatch.setattr(
        RawZone,
        "listing",
        lambda self: listing_calls.append(self) or original_listing(self),
    )
    query = layers.start_bronze_stream(warehouse, zone, max_files_per_batch=1)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert collect_sorted(warehouse.read(tables.BRONZE["users"]), "id") == [(1,), (2,)]
    unreadable_df = warehouse.read(
        tables.get_unreadable_files_table(tables.BRONZE["carts"])
    )
    assert collect_sorted(unreadable_df, "source_file") == [(objects[2]["object_key"],)]
    assert len(listing_calls) == 1
    files_before = list_data_files(warehouse.root)
    layers.start_bronze_stream(warehouse, zone).awaitTermination()
    assert list_data_files(warehouse.root) == files_before


def test_cart_items_are_independent_of_arrival_order(warehouse, feed):
    latest_cart = make_cart(1, [(2, 2)], fetched=2)
    stale_cart = make_cart(1, [(1, 1), (2, 1)])
    feed(
        layers.start_cart_items,
        carts_raw=[[latest_cart], [stale_cart, latest_cart, make_cart(2, [(1, 1)])]],
    )
    assert collect_sorted(
        warehouse.read(tables.CART_ITEMS), "cart_id", "product_id", "quantity"
    ) == [(1, 2, 2), (2, 1, 1)]


def test_corrected_old_snapshot_does_not_replace_newer_snapshot(warehouse, feed):
    feed(
        layers.start_dim_users,
        users_raw=[
            [make_user(1, "9", week(1)), make_user(2, "9")],
            [make_user(1, "0", week(0), fetched=999), make_user(2, None, week(1))],
        ],
    )
    dim_users_df = views.read_view(warehouse, views.LIVE_DIM_USERS)
    assert collect_sorted(dim_users_df, "user_id", "us_region") == [
        (1, "West"),
        (2, "Unknown"),
    ]


def count_rows_written_per_batch(spark, warehouse, start_job, **sources) -> list[int]:
    """Return the number of rows in the data files that each micro-batch added to the warehouse."""
    row_counts = []

    def run_and_count_rows(*streams):
        files_before = list_data_files(warehouse.root)
        query = start_job(warehouse, *streams)
        query.awaitTermination()
        row_counts.append(
            sum(
                pq.read_metadata(path).num_rows
                for path, _ in list_data_files(warehouse.root) - files_before
            )
        )
        return query

    replay(
        run_and_count_rows,
        *(
            [make_source_df(spark, table, rows) for rows in batches]
            for table, batches in sources.items()
        ),
    )
    return row_counts


def test_user_batch_writes_only_newer_records_and_compaction_drops_stale_states(
    spark, warehouse
):
    all_users = [make_user(user_id) for user_id in range(2000)]
    batches = [
        all_users,
        all_users[:100],
        [make_user(7, "9", week(1)), *all_users[:100]],
        all_users[:1],
    ]
    start_with_compaction = partial(layers.start_dim_users, n_buckets=1, fold_every=4)
    assert count_rows_written_per_batch(
        spark, warehouse, start_with_compaction, users_raw=batches
    ) == [2000, 0, 1, 2000]
    assert warehouse.count(tables.USER_STATES) == 2000


def test_cart_batch_does_not_rewrite_price_list_or_unchanged_snapshots(
    spark, warehouse
):
    upsert_records(
        warehouse,
        "products",
        make_source_df(
            spark,
            "products_raw",
            [make_product(product_id) for product_id in range(500)],
        ),
    )
    january_carts = [make_cart(cart_id, [(1, 1)]) for cart_id in range(1000)]
    batches = [
        january_carts,
        january_carts[:50],
        [*january_carts[:50], make_cart(1, [(1, 1)], week(8))],
    ]
    assert count_rows_written_per_batch(
        spark, warehouse, layers.start_category_sales, carts_raw=batches
    )[1:] == [0, 4]


def test_traffic_batch_writes_affected_day_instead_of_whole_month(spark, warehouse):
    timestamps = [
        noon_plus(days=day, minutes=20 * n) for day in range(20) for n in range(10)
    ] + [noon_plus(days=21)]
    responses = [
        make_response(n, timestamp, request_id=n)
        for n, timestamp in enumerate(timestamps)
    ]
    responses = {"api_responses": [responses[:-1], responses[-1:]]}
    requests = [
        {"request_id": n, "requested_at": timestamp}
        for n, timestamp in enumerate(timestamps)
    ]
    requests = {"ingest_requests": [requests[:-1], requests[-1:]]}
    assert count_rows_written_per_batch(
        spark, warehouse, traffic.start_response_rates, **responses
    ) == [1000, 5]
    assert count_rows_written_per_batch(
        spark, warehouse, traffic.start_request_matching, **requests, **responses
    ) == [600, 3]


def test_duplicate_payloads_are_accepted_after_30_days_regardless_of_batch_boundaries(
    warehouse, feed
):
    failed_response = make_response(9, noon_plus(days=29), status_code=500)
    first_batch = [
        make_response(2, noon_plus(days=20)),
        make_response(1, noon_plus()),
        failed_response,
    ]
    second_batch = [
        failed_response,
        make_response(5, noon_plus(days=59)),
        make_response(4, noon_plus(days=30)),
        make_response(3, noon_plus(days=30, microseconds=-1)),
    ]
    feed(traffic.start_payload_dedupe, api_responses=[first_batch, second_batch])
    assert collect_sorted(warehouse.read(tables.ACCEPTED_RESPONSES), "response_id") == [
        (1,),
        (4,),
    ]
    assert collect_sorted(
        warehouse.read(tables.REJECTED_RESPONSES), "response_id", "outcome"
    ) == [(9, "retry")]


@pytest.mark.parametrize(
    "state_store", [{}, CLUSTER_SETTINGS], ids=["on_heap", "on_disk"]
)
def test_rates_count_late_rows_and_deduplicate_across_batches(
    warehouse, feed, settings, state_store
):
    early_response = make_response(1, noon_plus(), "abc")
    late_response = make_response(3, noon_plus(seconds=59), None, status_code=None)
    with settings(state_store):
        feed(
            traffic.start_response_rates,
            api_responses=[
                [early_response, make_response(2, noon_plus(days=90), "é")],
                [early_response, late_response],
            ],
        )
    rates = collect_sorted(
        warehouse.read(tables.RESPONSE_RATES), "n_responses", "n_errors", "n_bytes"
    )
    assert rates == [(1, 0, 2)] * 5 + [(2, 1, 3)] * 5


def test_duplicate_responses_are_dropped_before_state_store(spark, warehouse):
    queries = []

    def start_job(responses_df):
        queries.append(traffic.start_response_rates(warehouse, responses_df))
        return queries[-1]

    replay(
        start_job,
        [
            make_source_df(
                spark,
                "api_responses",
                [make_response(1, noon_plus())] * 5_000
                + [make_response(2, noon_plus())],
            )
        ],
    )
    state_operators = queries[0].lastProgress.stateOperators
    assert (
        sum(
            operator.customMetrics.get("numDroppedDuplicateRows", 0)
            for operator in state_operators
        )
        < 5
    )
    assert (
        collect_sorted(warehouse.read(tables.RESPONSE_RATES), "n_responses")
        == [(2,)] * 5
    )


def test_watermark_bounds_state_size(spark, warehouse):
    queries = []

    def start_job(responses_df):
        queries.append(
            traffic.start_response_rates(
                warehouse, responses_df, max_lateness=timedelta(hours=1)
            )
        )
        return queries[-1]

    replay(
        start_job,
        [
            make_source_df(
                spark,
                "api_responses",
                [make_response(day, noon_plus(days=day)) for day in range(10)],
            )
        ],
    )
    assert sorted(
        operator.numRowsTotal for operator in queries[-1].lastProgress.stateOperators
    ) == [1, 5]
    assert warehouse.count(tables.RESPONSE_RATES) == 50


@pytest.mark.parametrize("hours", [0, 11.9], ids=["at_noon", "across_midnight"])
def test_responses_may_arrive_before_their_requests(warehouse, feed, hours):
    requests = [
        {"request_id": request_id, "requested_at": noon_plus(hours=hours)}
        for request_id in (1, 2, 3)
    ]
    boundary_response = make_response(
        10, noon_plus(hours=hours, minutes=10), request_id=2
    )
    timed_out_response = make_response(
        11, noon_plus(hours=hours, minutes=10, microseconds=1), request_id=3
    )
    feed(
        traffic.start_request_matching,
        ingest_requests=[requests[:1], requests[1:]],
        api_responses=[
            [boundary_response, timed_out_response],
            [
                boundary_response,
                make_response(12, noon_plus(hours=hours), request_id=1),
            ],
        ],
    )
    matches = collect_sorted(
        views.read_view(warehouse, views.REQUEST_MATCHES),
        "request_id",
        "response_id",
        "latency_ms",
    )
    assert matches == [(1, 12, 0), (2, 10, 600_000), (3, None, None)]


def test_newer_sample_from_one_target_marks_another_stale(warehouse, feed):
    first_batch = [
        sample("a", noon_plus(), 1.0),
        sample("b", noon_plus(minutes=1), 0.0),
    ]
    feed(
        traffic.start_service_board,
        metric_samples=[
            first_batch,
            [sample("b", noon_plus(), 1.0), sample("c", noon_plus(minutes=5), 1.0)],
        ],
    )
    statuses = collect_sorted(
        warehouse.read(tables.SERVICE_BOARD), "instance", "status", "n_up"
    )
    assert statuses == [("a", "stale", 1), ("b", "down", 1), ("c", "up", 1)]
