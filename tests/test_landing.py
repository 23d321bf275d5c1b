from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.jobs import landing
from strata.sources import tables
from tests.builders import (
    noon_plus,
    list_data_files,
    make_source_df,
    make_raw_object,
    make_response,
    collect_sorted,
)


def test_object_keys_round_trip_without_path_traversal(spark, zone, tmp_path):
    names = ["plain", "_hidden", ".dot", "a b+c", "100%25", "é🙂", "12:30", "[x]*{y}?"]
    names += ["../../../escape", "a//b", "x=1/y"]
    objects = [
        (f"shop/carts/{name}.json", f"{name}\r\nline two\n") for name in names
    ] + [("shop/carts/empty.json", "")]
    assert zone.put(
        spark.createDataFrame(objects, "object_key string, body string")
    ) == len(objects)
    assert collect_sorted(zone.read("carts")) == sorted(objects)
    expected_sizes = sorted((key, len(body.encode())) for key, body in objects)
    assert collect_sorted(zone.listing(), "object_key", "n_bytes") == expected_sizes
    assert list(tmp_path.iterdir()) == [Path(zone.root)]


def test_raw_zone_validation_reports_all_missing_domains_and_accepts_empty_files(
    spark, zone
):
    zone.put(
        make_source_df(
            spark,
            "landing_objects",
            [make_raw_object("users", ""), make_raw_object("Carts", [])],
        )
    )
    with pytest.raises(landing.IncompleteRawZoneError, match="products, carts$"):
        landing.validate_raw_zone(zone.listing())
    landing.validate_raw_zone(zone.listing(), ["users", "Carts"])


def test_watermark_advances_only_after_successful_load(spark, warehouse):
    def failing_load():
        raise RuntimeError("load failed")

    listing_df = make_source_df(
        spark,
        "landing_objects",
        [make_raw_object("users", [], last_modified=noon_plus(microseconds=1))],
    )
    with pytest.raises(RuntimeError):
        landing.scan_new_objects(warehouse, listing_df, failing_load)
    assert landing.scan_new_objects(warehouse, listing_df)
    assert not landing.scan_new_objects(warehouse, listing_df, failing_load)
    assert landing.scan_new_objects(
        warehouse, listing_df.withColumn("last_modified", F.lit(noon_plus(hours=1)))
    )
    first_poll, second_poll = collect_sorted(
        warehouse.read(tables.RAW_ZONE_POLLS), "previous_mark", "new_mark"
    )
    assert second_poll[0] == first_poll[1]


def test_responses_are_landed_or_routed_exactly_once(spark, warehouse, zone):
    responses_df = make_source_df(
        spark,
        "api_responses",
        [
            make_response(
                1, noon_plus(seconds=1), '["first"]', requested_at=noon_plus()
            ),
            make_response(
                2, noon_plus(seconds=2), '["làter"]\n', requested_at=noon_plus()
            ),
            make_response(3, noon_plus(days=1), '["first"]'),
            make_response(4, noon_plus(days=2), "busy", status_code=503),
            make_response(5, noon_plus(days=3), "<html>", content_type="text/html"),
        ]
        * 2,
    )
    expected = [
        (1, "landed"),
        (2, "landed"),
        (3, "duplicate"),
        (4, "retry"),
        (5, "not_json"),
    ]
    first_run_df = landing.land_responses(warehouse, zone, responses_df)
    assert collect_sorted(first_run_df, "response_id", "outcome") == expected
    (key,) = {key for (key,) in collect_sorted(first_run_df, "object_key") if key}
    assert Path(zone.root, key).read_bytes() == '["làter"]\n'.encode()
    files_before = list_data_files(zone.root, "*") | list_data_files(warehouse.root)

    assert (
        collect_sorted(
            landing.land_responses(warehouse, zone, responses_df),
            "response_id",
            "outcome",
        )
        == expected
    )
    assert (
        list_data_files(zone.root, "*") | list_data_files(warehouse.root)
        == files_before
    )
    errors_df = warehouse.read(tables.RESPONSE_ERRORS)
    assert collect_sorted(errors_df, "response_id", "outcome", "body") == [
        (5, "not_json", "<html>")
    ]
    [(received_at, due_at)] = collect_sorted(
        warehouse.read(tables.RESPONSE_RETRIES), "received_at", "due_at"
    )
    assert due_at - received_at == timedelta(seconds=30)


def test_deduplicates_payloads_across_runs_for_exactly_30_days(spark, warehouse, zone):
    landing.land_responses(
        warehouse,
        zone,
        make_source_df(spark, "api_responses", [make_response(1, noon_plus())]),
    )
    next_batch_df = make_source_df(
        spark,
        "api_responses",
        [
            make_response(2, noon_plus(days=30, microseconds=-1)),
            make_response(3, noon_plus(days=30)),
        ],
    )
    outcomes_df = landing.land_responses(warehouse, zone, next_batch_df)
    assert collect_sorted(outcomes_df, "response_id", "outcome") == [
        (2, "duplicate"),
        (3, "landed"),
    ]
