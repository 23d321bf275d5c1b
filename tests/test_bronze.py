from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql.types import DoubleType, StructField

from strata.jobs import bronze
from strata.plans.bronze import (
    parse_declared_records,
    deduplicate_raw_records,
    parse_files,
)
from strata.sources import tables
from tests.builders import (
    NOON,
    noon_plus,
    make_cart,
    list_data_files,
    make_source_df,
    make_raw_object,
    make_product,
    collect_sorted,
    week,
)


def put(zone, *objects):
    zone.put(make_source_df(zone.spark, "landing_objects", list(objects)))


def test_type_mismatch_nulls_only_the_affected_value(spark):
    # Synthetic records with deliberate schema mismatches.
    items = [7, {"productId": 1.5, "quantity": 2}, {"productId": 3, "quantity": True}]
    records = [
        {"id": 1, "userId": "12", "products": items},
        {"id": 2, "userId": 2**63, "products": {"productId": 1}},
        {"id": 3, "userId": {"id": 4}, "USERID": 5, "products": []},
    ]
    parsed_df = parse_declared_records(
        make_source_df(spark, "landing_objects", [make_raw_object("carts", records)]),
        "carts",
        "manual",
        NOON,
    )
    assert collect_sorted(parsed_df, "id", "userid", "products") == [
        (1, None, [None, (None, 2), (3, None)]),
        (2, None, None),
        (3, None, []),
    ]


def test_parses_all_records_from_file_exceeding_variant_size_limit(spark):
    record_expr = (
        """concat('{"id": ', n, ', "description": "', repeat('x', 9000), '"}')"""
    )
    body_expr = f"concat('[', array_join(transform(sequence(id + 1, 15500), n -> {record_expr}), ','), ']') AS body"
    files_df = parse_files(
        spark.range(1).selectExpr("'shop/products/large.json' AS object_key", body_expr)
    )
    assert collect_sorted(files_df.selectExpr("size(records)")) == [(15_500,)]


def test_parse_files_accepts_only_a_single_object_or_array_of_objects(spark):
    # Synthetic file bodies, deliberately corrupted.
    invalid_bodies = [
        '{"id":7},"end of file"] junk',
        '[{"id":7}] junk',
        '[{"id":7}],[{"id":8}]',
        '{"id":7},{"id":8}',
    ]
    invalid_bodies += [
        '[{"id":7}',
        '[{"id":7},]',
        "[{'id':7}]",
        '[{"id":NaN}]',
        '["{}"]',
        "[null]",
        "[[{}]]",
    ]
    invalid_bodies += ["null", "7", "", "{}]"]
    bodies = [*invalid_bodies, " [ ] ", '\n{"id":7}', "[{},{}]\n"]
    objects = [
        make_raw_object("users", body, millis=n) for n, body in enumerate(bodies)
    ]
    files_df = parse_files(make_source_df(spark, "landing_objects", objects))
    record_counts = [
        count
        for _, count in collect_sorted(
            files_df.selectExpr("ingestion_ts", "array_size(records)")
        )
    ]
    assert record_counts == [None] * len(invalid_bodies) + [0, 1, 2]


def test_deduplication_removes_only_equal_records(spark):
    carts = [
        make_cart(1, items)
        for items in (
            None,
            [],
            [None],
            [(None, None)],
            [(1, 1), (2, 1)],
            [(2, 1), (1, 1)],
        )
    ]
    assert deduplicate_raw_records(
        make_source_df(spark, "carts_raw", carts * 2), "carts"
    ).count() == len(carts)
    products = [
        make_product(1, zero, rating=rating)
        for zero in (0.0, -0.0)
        for rating in (None, {}, {"rate": zero})
    ]
    assert (
        deduplicate_raw_records(
            make_source_df(spark, "products_raw", products), "products"
        ).count()
        == 3
    )


def test_ingest_writes_nothing_for_missing_or_empty_directory(warehouse, zone):
    assert bronze.ingest(warehouse, zone, "users") == bronze.LoadReport()
    assert bronze.ingest_schemaless(warehouse, zone) == {}
    Path(zone.root, "shop/users").mkdir(parents=True)
    assert bronze.ingest(warehouse, zone, "users") == bronze.LoadReport()
    assert not Path(warehouse.root).exists()


def test_incremental_load_reads_only_changed_directories_and_preserves_lineage(
    warehouse, zone
):
    put(
        zone,
        make_raw_object("users", [{"id": 1}]),
        make_raw_object("users", [{"id": 2}], week(1), 2000),
        make_raw_object("users", "", millis=5),
    )
    assert bronze.ingest(warehouse, zone, "users", "first") == bronze.LoadReport(
        2, 2, 1, 2
    )
    files_before = list_data_files(warehouse.root, "*")
    assert bronze.ingest(warehouse, zone, "users", "again") == bronze.LoadReport(
        n_stored=2
    )
    assert list_data_files(warehouse.root, "*") == files_before

    put(
        zone,
        make_raw_object("users", [{"id": 2}, {"id": 3}], week(1), 1000),
        make_raw_object("users", "[{", week(1), 6),
    )
    report = bronze.ingest(warehouse, zone, "users", "second")
    assert (report.n_candidates, report.n_inserted, report.n_stored) == (2, 1, 3)
    bronze_df = warehouse.read(tables.BRONZE["users"])
    assert collect_sorted(bronze_df, "id", "batch_id") == [
        (1, "first"),
        (2, "first"),
        (3, "second"),
    ]
    assert set(collect_sorted(bronze_df, "source_domain", "source_system")) == {
        ("users", "shop")
    }
    assert collect_sorted(
        warehouse.read(tables.get_unreadable_files_table(tables.BRONZE["users"])),
        "source_file",
        "batch_id",
    ) == [
        (make_raw_object("users", "", millis=5)["object_key"], "first"),
        (make_raw_object("users", "", week(1), 6)["object_key"], "second"),
    ]


def test_late_arriving_file_is_loaded_incrementally_even_with_older_mtime(
    warehouse, zone
):
    def land_and_ingest(user_id: int, days: int) -> bronze.LoadReport:
        raw_object = make_raw_object("users", [{"id": user_id}], millis=user_id)
        put(zone, raw_object)
        os.utime(
            Path(zone.root, raw_object["object_key"]),
            (noon_plus(days=days).timestamp(),) * 2,
        )
        return bronze.ingest(warehouse, zone, "users")

    reports = [
        land_and_ingest(1, days=0),
        land_and_ingest(2, days=7),
        land_and_ingest(3, days=-7),
    ]
    assert [(report.n_candidates, report.n_inserted) for report in reports] == [
        (1, 1)
    ] * 3


def test_loads_external_file_with_glob_characters_in_name(warehouse, zone):
    Path(zone.root, "shop/users").mkdir(parents=True)
    Path(zone.root, "shop/users/page[1]{a}.json").write_text('{"id": 1}')
    assert bronze.ingest(warehouse, zone, "users").n_stored == 1


def test_chunked_load_keeps_lineage_of_earliest_fetch(warehouse, zone, monkeypatch):
    monkeypatch.setattr(bronze, "FILES_PER_ROUND", 2)
    objects = [
        make_raw_object("users", [{"id": 1}, {"id": millis}], millis=millis)
        for millis in (9, 10, 200, 3000, 40_000)
    ]
    put(zone, *objects)
    assert bronze.ingest(warehouse, zone, "users").n_stored == 6
    assert collect_sorted(warehouse.read(tables.BRONZE["users"]), "id", "source_file")[
        0
    ] == (1, objects[0]["object_key"])


def test_undated_file_is_not_reloaded_on_later_run_date(warehouse, zone):
    put(
        zone,
        make_raw_object("users", [{"id": 1}], object_key="shop/users/undated.json"),
    )
    for day in (0, 1):
        bronze.ingest(warehouse, zone, "users", run_time=noon_plus(days=day))
        bronze.ingest_schemaless(warehouse, zone, run_time=noon_plus(days=day))
    for table in (tables.BRONZE["users"], tables.open_records("users")):
        assert collect_sorted(warehouse.read(table), "id", "snapshot_date") == [
            (1, NOON.date())
        ]


def test_ingest_populates_newly_added_column(warehouse, zone):
    put(zone, make_raw_object("products", [{"id": 1, "netMargin": 0.1}]))
    bronze.ingest(warehouse, zone, "products")
    warehouse.add_columns(
        tables.BRONZE["products"], StructField("netMargin", DoubleType())
    )
    put(
        zone,
        make_raw_object(
            "products",
            [{"id": 2, "netMargin": 0.2}, {"id": 3, "netMargin": "high"}],
            millis=2000,
        ),
    )
    bronze.ingest(warehouse, zone, "products")
    assert collect_sorted(
        warehouse.read(tables.BRONZE["products"]), "id", "netMargin"
    ) == [(1, None), (2, 0.2), (3, None)]


def test_schemaless_ingest_preserves_new_fields_and_changed_types(warehouse, zone):
    put(
        zone,
        make_raw_object("reviews", [{"id": 1, "stars": 4.5, "userId": 7, "extra": {}}]),
        make_raw_object("Reviews", [{"id": "r"}]),
    )
    bronze.ingest_schemaless(warehouse, zone)
    duplicate_record = '{"extra": {"gone": null}, "userId": 7.0, "stars": 45e-1, "id": 1e0, "note": null}'
    new_record = (
        '{"id": "x", "batch_id": 7, "tags": [{"k": null}], "userid": 8, "a.b c": true}'
    )
    put(
        zone,
        make_raw_object("reviews", f"[{duplicate_record}, {new_record}]", millis=2000),
    )
    assert (
        bronze.ingest_schemaless(warehouse, zone, "reviews")["reviews"].n_inserted == 1
    )
    put(
        zone,
        make_raw_object(
            "reviews", [{"id": 3, "userid": 9, "userId": 10, "a.b c": 1}], millis=3000
        ),
    )
    bronze.ingest_schemaless(warehouse, zone)

    reviews_df = warehouse.read(tables.open_records("reviews"))
    assert collect_sorted(
        reviews_df,
        "id",
        "stars",
        "userId",
        "userid_2",
        "extra",
        "tags",
        "record_batch_id",
        "a_b_c",
    ) == [
        (None, None, None, 8, None, [(None,)], 7, True),
        (1, 4.5, 7, None, "{}", None, None, None),
        (3, None, 10, 9, None, None, None, None),
    ]
    assert collect_sorted(
        reviews_df.selectExpr("to_json(variant_get(record, '$.id'))")
    ) == [('"x"',), ("1",), ("3",)]
    assert collect_sorted(warehouse.read(tables.open_records("Reviews")), "id") == [
        ("r",)
    ]


def test_merge_is_idempotent(spark, warehouse):
    records_df = make_source_df(
        spark,
        "products_raw",
        [
            make_product(None),
            make_product(None),
            make_product(1),
            make_product(1, day=week(1)),
        ],
    )
    assert [
        bronze.merge_parsed_records(warehouse, "products", records_df) for _ in range(2)
    ] == [3, 0]
