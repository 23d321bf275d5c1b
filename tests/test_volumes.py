"""Tests for the data volume that loads and reports shuffle or return to the driver. All records are synthetic."""

from __future__ import annotations

import time
from datetime import timedelta
from hashlib import shake_128
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.functions.records import fingerprint
from strata.jobs import bronze, checks, silver
from strata.jobs.gold import rebuild
from strata.models.recommendations import ProductRecommender
from strata.operators.counting import distinct_counts
from strata.operators.joins import lookup_join
from strata.plans import gold as gold_plans
from strata.plans.history import diff_fact_tables
from strata.plans.layers import Layers
from strata.queries import gold, quality, sales
from strata.queries.common import build_silver_warehouse
from strata.sources import tables
from strata.sources.dataset import read_raw
from strata.sources.merges import upsert
from strata.sources.raw_zone import RawZone
from strata.sources.schemas import get_stored_schema
from strata.streaming.layers import start_bronze_stream
from tests import odd_shop
from tests.builders import (
    make_cart,
    make_source_df,
    make_raw_object,
    make_product,
    collect_sorted,
    make_user,
    week,
)

LARGE_LOAD_PATCH_TARGET = "strata.sources.warehouse.LARGE_LOAD_BYTES"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_incompressible_text(seed: object, length: int) -> str:
    """Return deterministic pseudorandom text that shuffle compression cannot shrink."""
    return shake_128(repr(seed).encode()).hexdigest(length // 2)


def test_large_load_shuffles_only_snapshots_with_duplicates(
    spark, warehouse, zone, usage_of, monkeypatch
):
    monkeypatch.setattr(LARGE_LOAD_PATCH_TARGET, 0, raising=False)
    unique_object = make_raw_object(
        "products",
        [
            {"id": n, "price": 1, "description": generate_incompressible_text(n, 2000)}
            for n in range(500)
        ],
    )
    duplicate_objects = [
        make_raw_object("products", [{"id": 1, "price": price}], week(1), n)
        for n, price in enumerate([2, 3, 2])
    ]
    zone.put(
        make_source_df(spark, "landing_objects", [unique_object, *duplicate_objects])
    )

    def load_products() -> None:
        assert bronze.ingest(warehouse, zone, "products") == bronze.LoadReport(
            502, 502, 0, 502
        )
        silver.catch_up(warehouse, "products")

    assert usage_of(load_products)["shuffled"] < 200_000
    price_counts_df = (
        warehouse.read(tables.PRODUCTS).groupBy("snapshot_date", "price").count()
    )
    assert collect_sorted(price_counts_df) == [(week(0), 1.0, 500), (week(1), 3.0, 1)]


def build_user_objects_with_long_keys(user_ids: range) -> list[dict]:
    """Build one raw object per user, with 600 pseudorandom characters in its object key."""
    names = {
        n: "/".join(
            generate_incompressible_text((n, segment), 200) for segment in range(3)
        )
        for n in user_ids
    }
    return [
        make_raw_object("users", {"id": n}, object_key=f"shop/users/all/{name}.json")
        for n, name in names.items()
    ]


def test_ingest_does_not_collect_file_names_to_driver(spark, warehouse, zone, usage_of):
    zone.put(
        make_source_df(
            spark, "landing_objects", build_user_objects_with_long_keys(range(1500))
        )
    )
    assert (
        usage_of(lambda: bronze.ingest(warehouse, zone, "users"))["returned"]
        < 1500 * 600
    )
    assert warehouse.count(tables.BRONZE["users"]) == 1500


def test_ingest_skips_hidden_files(warehouse, zone):
    Path(zone.root, "shop/users").mkdir(parents=True)
    for user_id, file_name in enumerate(["page.json", ".page.json", "_index.json"]):
        Path(zone.root, "shop/users", file_name).write_text(f'{{"id": {user_id}}}')
    assert bronze.ingest(warehouse, zone, "users") == bronze.LoadReport(1, 1, 0, 1)


def write_source_folder(spark, folder: Path, **records_by_domain: list[dict]) -> str:
    for domain, rows in records_by_domain.items():
        make_source_df(spark, f"{domain}_raw", rows).write.parquet(
            str(folder / f"{domain}_raw.parquet")
        )
    return str(folder)


def test_only_latest_non_empty_cart_version_per_month_is_exploded(
    spark, tmp_path, settings, usage_of
):
    cart_items = [(n, 1) for n in range(100)]
    carts = [
        make_cart(n, cart_items if week_no < 3 else [], week(week_no))
        for n in range(20)
        for week_no in range(4)
    ]
    folder = write_source_folder(
        spark, tmp_path, products=[make_product(n) for n in range(100)], carts=carts
    )

    def run_report() -> None:
        assert collect_sorted(
            sales.sales_latest_in_month(spark, folder), "n_carts", "units_sold"
        ) == [(20, 2000)]

    with settings(NO_BROADCAST_CONF):
        assert usage_of(run_report)["rows_shuffled"] < 3000


def test_large_merge_shuffles_records_once(
    spark, warehouse, tmp_path, settings, usage_of, monkeypatch
):
    monkeypatch.setattr(LARGE_LOAD_PATCH_TARGET, 0, raising=False)
    folder = write_source_folder(
        spark,
        tmp_path,
        products=[
            make_product(n, description=generate_incompressible_text(n, 2000))
            for n in range(500)
        ],
    )
    products_df = read_raw(spark, folder, "products")["products"]
    bronze.merge_parsed_records(warehouse, "products", products_df.where("id < 10"))
    with settings(NO_BROADCAST_CONF):
        assert (
            usage_of(
                lambda: bronze.merge_parsed_records(warehouse, "products", products_df)
            )["shuffled"]
            < 1_300_000
        )
    expected_df = products_df.withColumn(
        "record_hash", fingerprint(get_stored_schema("products"))
    )
    assert collect_sorted(warehouse.read(tables.BRONZE["products"])) == collect_sorted(
        expected_df
    )


@pytest.fixture
def wordy_shop(spark, tmp_path, monkeypatch) -> str:
    """Write source tables with 1 MB of product descriptions and force the large-load code path."""
    monkeypatch.setattr(LARGE_LOAD_PATCH_TARGET, 0, raising=False)
    products = [
        make_product(n, description=generate_incompressible_text(n, 10_000))
        for n in range(100)
    ]
    return write_source_folder(
        spark,
        tmp_path,
        products=products,
        users=[make_user(1)],
        carts=[make_cart(1, [(1, 1)])],
    )


def test_writing_all_layers_shuffles_records_at_most_once(spark, wordy_shop, usage_of):
    assert (
        usage_of(lambda: quality.smoke_check_tables(spark, wordy_shop))["shuffled"]
        < 1_300_000
    )


def test_sql_reads_layers_written_without_rebalancing(spark, wordy_shop, usage_of):
    def run_report() -> None:
        assert collect_sorted(gold.adhoc_sql_over_layers(spark, wordy_shop)) == [
            ("tools", 1, 1, 1, 10.0)
        ]

    assert usage_of(run_report)["shuffled"] < 1_300_000


def write_users_to_landing_zone(zone, user_ids: range) -> None:
    zone.put(
        make_source_df(
            zone.spark,
            "landing_objects",
            [
                make_raw_object(
                    "users", [{"id": n} for n in user_ids], millis=len(user_ids)
                )
            ],
        )
    )


def test_incremental_load_does_not_collect_stored_hashes_to_driver(
    warehouse, zone, usage_of
):
    def load_users(user_ids: range) -> None:
        write_users_to_landing_zone(zone, user_ids)
        bronze.ingest(warehouse, zone, "users")
        silver.catch_up(warehouse, "users")

    load_users(range(20_000))
    assert usage_of(lambda: load_users(range(19_999, 20_001)))["returned"] < 20_000 * 32
    assert (
        warehouse.count(tables.BRONZE["users"])
        == warehouse.count(tables.USERS)
        == 20_001
    )


def test_branch_diff_does_not_shuffle_text_columns(spark, usage_of):
    line_exprs = [
        "id AS cart_id",
        "1L AS product_id",
        "DATE '2026-01-05' AS snapshot_date",
        "2D AS line_revenue",
    ]
    title_expr = "array_join(transform(sequence(1, 16), n -> sha2(string(id * 16 + n), 256)), '') AS product_title"
    main_df = spark.range(500).selectExpr(
        *line_exprs, title_expr, "'x' AS city", "string(NULL) AS category"
    )
    branch_df = spark.range(1, 502).selectExpr(
        *line_exprs,
        title_expr,
        "if(id = 7, NULL, 'x') city",
        "if(id = 7, 'x', NULL) category",
    )

    def compare_branches() -> None:
        changes = dict(
            collect_sorted(
                diff_fact_tables(main_df, branch_df), "change_type", "n_lines"
            )
        )
        assert changes == {"added": 2, "changed": 1, "removed": 1, "same": 498}

    assert usage_of(compare_branches)["shuffled"] < 100_000


def test_stream_checkpoint_does_not_track_each_raw_file(spark, warehouse, zone):
    zone.put(
        make_source_df(
            spark, "landing_objects", build_user_objects_with_long_keys(range(100))
        )
    )
    start_bronze_stream(warehouse, zone).awaitTermination()
    checkpoint_files = [
        path
        for path in Path(warehouse.folder("checkpoints")).rglob("*")
        if path.is_file()
    ]
    assert sum(path.stat().st_size for path in checkpoint_files) < 10_000
    assert warehouse.count(tables.BRONZE["users"]) == 100


def test_running_stream_discovers_new_files_and_tolerates_deleted_file(warehouse, zone):
    write_users_to_landing_zone(zone, range(5))
    zone.announce(warehouse.folder("bronze_notices"))
    next(Path(zone.root).rglob("*.json")).unlink()
    query = start_bronze_stream(warehouse, zone, interval=timedelta(seconds=2))
    try:
        write_users_to_landing_zone(zone, range(2))
        deadline = time.monotonic() + 120
        while (
            query.isActive
            and not warehouse.exists(tables.BRONZE["users"])
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.count(tables.BRONZE["users"]) == 2


def test_lookup_join_splits_skewed_key_across_tasks_at_low_volume(spark, settings):
    lines_df = spark.range(700_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 1) product_id", "sha2(hex(id), 0) x"
    )
    with settings({**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "8"}):
        joined_df = lookup_join(
            lines_df,
            spark.range(10).selectExpr("id AS product_id", "id AS price"),
            ["product_id"],
        )
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("x"), F.max("x"), F.max("price")
        )
        assert max(n_lines for _, n_lines, *_ in partition_stats_df.collect()) < 500_000


def test_recommendation_candidates_are_shuffled_once(spark, settings, usage_of):
    multi_item_carts_df = spark.range(30 * 41).selectExpr(
        "id % 30 AS cart_id", "0L AS user_id", "id DIV 30 AS product_id"
    )
    single_item_carts_df = spark.range(30, 6030).selectExpr(
        "id AS cart_id", "least(id, 2030) user_id", "if(id < 2030, 0L, 500L)"
    )
    n_candidates = 2000 * 40

    def run_recommender() -> None:
        assert collect_sorted(recommender.recommend(), "user_id", "product_id")[
            1:-1
        ] == [(n, 1) for n in range(30, 2030)]

    with settings(NO_BROADCAST_CONF):
        recommender = ProductRecommender(
            multi_item_carts_df.union(single_item_carts_df), k=1
        )
        assert usage_of(run_recommender)["rows_shuffled"] < 2 * n_candidates


def test_ingest_resumes_with_remaining_files_after_failure_between_batches(
    spark, warehouse, zone, monkeypatch
):
    monkeypatch.setattr(bronze, "FILES_PER_ROUND", 2)
    zone.put(
        make_source_df(
            spark, "landing_objects", build_user_objects_with_long_keys(range(3))
        )
    )
    batch_sizes = []
    original_read_listed = RawZone.read_listed

    def fail_on_second_read(self, listing_df, n_files, n_bytes):
        batch_sizes.append(n_files)
        if len(batch_sizes) == 2:
            raise ConnectionError
        return original_read_listed(self, listing_df, n_files, n_bytes)

    monkeypatch.setattr(RawZone, "read_listed", fail_on_second_read)
    with pytest.raises(ConnectionError):
        bronze.ingest(warehouse, zone, "users")
    assert bronze.ingest(warehouse, zone, "users") == bronze.LoadReport(1, 1, 0, 3)
    assert batch_sizes == [2, 1, 1]


def test_schemaless_ingest_does_not_collect_file_names_to_driver(
    spark, warehouse, zone, usage_of
):
    zone.put(
        make_source_df(
            spark, "landing_objects", build_user_objects_with_long_keys(range(1500))
        )
    )
    assert (
        usage_of(lambda: bronze.ingest_schemaless(warehouse, zone))["returned"]
        < 1500 * 600
    )
    assert warehouse.count(tables.open_records("users")) == 1500


def test_overwritten_files_are_detected_and_read_on_executors(
    spark, warehouse, zone, usage_of
):
    objects = build_user_objects_with_long_keys(range(1500))
    zone.put(make_source_df(spark, "landing_objects", objects))
    bronze.ingest(warehouse, zone, "users")
    updated_objects = [
        {**obj, "body": obj["body"].replace("}", ', "username": "new"}')}
        for obj in objects
    ]
    zone.put(make_source_df(spark, "landing_objects", updated_objects))
    assert (
        usage_of(lambda: bronze.ingest(warehouse, zone, "users"))["returned"]
        < 1500 * 600
    )
    assert warehouse.count(tables.BRONZE["users"]) == 3000


def test_large_fact_table_is_written_without_shuffle_after_join(
    spark, tmp_path, usage_of, monkeypatch
):
    monkeypatch.setattr(LARGE_LOAD_PATCH_TARGET, 0, raising=False)
    products = [
        make_product(n, title=generate_incompressible_text(n, 1000)) for n in range(100)
    ]
    carts = [
        make_cart(n, [(product_id, 1) for product_id in range(100)]) for n in range(50)
    ]
    folder = write_source_folder(
        spark, tmp_path, products=products, users=[make_user(1)], carts=carts
    )
    assert (
        usage_of(lambda: gold.gold_build_all(spark, folder))["rows_shuffled"] < 50 * 100
    )


def test_writing_all_layers_shuffles_only_records_with_duplicate_keys(
    spark, tmp_path, usage_of, monkeypatch
):
    monkeypatch.setattr(LARGE_LOAD_PATCH_TARGET, 0)
    products = [
        make_product(n % 95, description=generate_incompressible_text(n, 10_000))
        for n in range(100)
    ]
    folder = write_source_folder(
        spark,
        tmp_path,
        products=products,
        users=[make_user(1)],
        carts=[make_cart(1, [(1, 1)])],
    )
    assert (
        usage_of(lambda: quality.smoke_check_tables(spark, folder))["shuffled"]
        < 300_000
    )


@pytest.mark.parametrize("n_words", [1, 1 << 20])
def test_large_load_deduplication_is_independent_of_prefilter_saturation(
    spark, tmp_path, monkeypatch, n_words
):
    monkeypatch.setattr(LARGE_LOAD_PATCH_TARGET, 0)
    monkeypatch.setattr("strata.operators.ranking.SIEVE_WORDS", n_words)
    odd_shop.write(spark, str(tmp_path))
    layers = Layers(read_raw(spark, str(tmp_path)))
    silver_warehouse = build_silver_warehouse(spark, layers.raw)
    for table in (tables.PRODUCTS, tables.USERS, tables.CART_VERSIONS):
        actual_df = silver_warehouse.read(table).drop("processed_at")
        expected_df = getattr(layers, table.name)
        assert sorted(map(repr, actual_df.collect())) == sorted(
            map(repr, expected_df.collect())
        )


def test_scorecard_aggregates_cart_items_before_shuffle(
    spark, tmp_path, settings, usage_of
):
    carts = [
        make_cart(n, [(product_id, 1) for product_id in range(20)]) for n in range(100)
    ]
    folder = write_source_folder(
        spark,
        tmp_path,
        products=[make_product(n) for n in range(20)],
        users=[make_user(1)],
        carts=carts,
    )

    def run_report() -> None:
        assert collect_sorted(scorecard_df) == [("tools", 2000, 2000, 2000, 20_000.0)]

    with settings(NO_BROADCAST_CONF):
        scorecard_df = gold.adhoc_sql_over_layers(spark, folder)
        assert usage_of(run_report)["rows_shuffled"] < 500


def test_upsert_does_not_collect_changed_keys_to_driver(spark, warehouse, usage_of):
    def upsert_users(n_rows: int, version: int) -> None:
        columns = [
            "xxhash64(id) AS user_id",
            f"DATE '{week(0)}' AS snapshot_date",
            f"{version} AS version",
        ]
        upsert(
            warehouse,
            tables.USERS,
            spark.range(n_rows).selectExpr(*columns),
            ["version"],
            [week(0)],
        )

    upsert_users(10, 1)
    assert usage_of(lambda: upsert_users(100_000, 2))["returned"] < 100_000 * 4
    assert collect_sorted(warehouse.read(tables.USERS).groupBy("version").count()) == [
        (2, 100_000)
    ]


def test_stale_months_are_found_without_collecting_prices_or_locations(spark, usage_of):
    common_exprs = [
        f"DATE '{week(0)}' AS snapshot_date",
        "'x' AS category",
        "'East' AS us_region",
    ]
    base_df = spark.range(10_000).selectExpr(
        "id",
        "id AS product_id",
        "id AS user_id",
        "sha2(hex(id), 0) city",
        *common_exprs,
    )
    prices_df = gold_plans.price_list(
        base_df.selectExpr("*", "city AS title", "1D AS price")
    )
    fact_df = base_df.selectExpr(
        "*",
        "string(id % 2) AS snapshot_month",
        "city AS product_title",
        "1D + id % 2 unit_price",
    )

    def check_stale_months() -> None:
        assert collect_sorted(
            gold_plans.find_stale_product_months(fact_df, prices_df).distinct()
        ) == [("1",)]
        assert (
            collect_sorted(gold_plans.find_stale_location_months(fact_df, base_df))
            == []
        )

    assert usage_of(check_stale_months)["returned"] < 10_000 * 32


def test_files_are_distributed_across_tasks_without_sampling_names(
    spark, zone, usage_of
):
    zone.put(
        make_source_df(
            spark, "landing_objects", build_user_objects_with_long_keys(range(600))
        )
    )

    def read_files() -> None:
        bodies_df = zone.read_listed(zone.listing(), n_files=600, n_bytes=6000)
        assert collect_sorted(
            bodies_df.selectExpr("count(*)", "sum(int(get_json_object(body, '$.id')))")
        ) == [(600, 179_700)]

    assert usage_of(read_files)["returned"] < 600 * 200


def test_price_corrections_are_joined_without_collecting_to_driver(
    spark, warehouse, usage_of
):
    lineage_exprs = [
        "sha2(hex(id), 0) AS record_hash",
        "'page.json' AS source_file",
        "'second' AS batch_id",
    ]
    products_df = spark.range(20_000).selectExpr(
        "id AS product_id",
        f"DATE '{week(0)}' snapshot_date",
        "2D price",
        *lineage_exprs,
    )
    warehouse.replace(
        tables.BRONZE["products"], products_df.withColumnRenamed("product_id", "id")
    )
    warehouse.replace(tables.PRODUCTS, products_df.drop("batch_id"))
    warehouse.replace(
        tables.FACT,
        products_df.selectExpr(
            *tables.PRODUCTS.key, "'2026-01' snapshot_month", "4D line_revenue"
        ),
    )

    def run_report() -> None:
        corrections_df = checks.compare_product_prices(
            warehouse, products_df.withColumn("price", F.lit(1.0))
        )
        correction_counts_df = corrections_df.groupBy(
            "batch_id", "previous_price", "price", "n_versions", "revenue"
        ).count()
        assert collect_sorted(correction_counts_df) == [
            ("second", 1.0, 2.0, 1, 4.0, 20_000)
        ]

    assert usage_of(run_report)["returned"] < 20_000 * 16


def test_large_rebuild_shuffles_product_snapshots_once(
    spark, tmp_path, settings, usage_of, monkeypatch
):
    monkeypatch.setattr(LARGE_LOAD_PATCH_TARGET, 0)
    base_products = [
        make_product(n, title=generate_incompressible_text(n, 2000)) for n in range(50)
    ]
    products = [
        {**record, "snapshot_date": week(week_no)}
        for week_no in range(10)
        for record in base_products
    ]
    folder = write_source_folder(
        spark,
        tmp_path,
        products=products,
        users=[make_user(1)],
        carts=[make_cart(1, [(1, 1)])],
    )
    silver_warehouse = build_silver_warehouse(spark, read_raw(spark, folder))
    # Limit the input partition size so each task reads only one snapshot, as it would in a large table.
    with settings({"spark.sql.files.maxPartitionBytes": "512k"}):
        assert usage_of(lambda: rebuild(silver_warehouse))["shuffled"] < 1_600_000
    assert collect_sorted(
        silver_warehouse.read(tables.DIM_PRODUCTS), "product_id", "title"
    ) == [(n, generate_incompressible_text(n, 2000)) for n in range(50)]
    assert collect_sorted(
        silver_warehouse.read(tables.FACT), "product_title", "line_revenue"
    ) == [(generate_incompressible_text(1, 2000), 10.0)]


def test_distinct_counts_does_not_shuffle_sums_per_id(spark, usage_of):
    carts_df = spark.range(20_000).selectExpr("id % 2 AS half", "id * 64 AS cart_id")
    sum_exprs = {f"sum_{n}": F.hash("cart_id", F.lit(n)) for n in range(8)}
    expected = collect_sorted(
        carts_df.groupBy("half").agg(
            F.count("*"), *[F.sum(sum_exprs[name]).alias(name) for name in sum_exprs]
        )
    )

    def run_aggregation() -> None:
        assert (
            collect_sorted(
                distinct_counts(carts_df, ["half"], {"n_carts": "cart_id"}, sum_exprs)
            )
            == expected
        )

    assert usage_of(run_aggregation)["shuffled"] < 20_000 * 20


def test_sales_aggregation_splits_large_join_output_into_small_partitions(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(LARGE_LOAD_PATCH_TARGET, 0)
    columns = [
        "id AS cart_id",
        "id DIV 80 AS user_id",
        "id % 40 AS category",
        "2L AS quantity",
        "1.5D AS line_revenue",
    ]
    spark.range(40_000).selectExpr(*columns).write.parquet(str(tmp_path / "lines"))
    single_partition_df = (
        spark.read.parquet(str(tmp_path / "lines")).coalesce(1).where("quantity > 0")
    )
    partition_flags = {
        f"in_task_{n}": (F.spark_partition_id() == n).cast("int") for n in range(8)
    }
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(small_partition_conf):
        groups = gold_plans.aggregate_sales(
            single_partition_df, ["category"], **partition_flags
        ).collect()
    assert [(row.n_carts, row.n_customers, row.revenue) for row in groups] == [
        (1000, 500, 1500.0)
    ] * 40
    assert max(sum(row[name] for row in groups) for name in partition_flags) < 20_000


def test_sales_aggregation_splits_skewed_category_across_tasks(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(LARGE_LOAD_PATCH_TARGET, 0)
    columns = [
        "id AS cart_id",
        "id AS user_id",
        "'tools' AS category",
        "1L AS quantity",
        "1D AS line_revenue",
    ]
    spark.range(40_000, numPartitions=2).selectExpr(*columns).write.parquet(
        str(tmp_path / "lines")
    )
    lines_df = spark.read.parquet(str(tmp_path / "lines"))
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        [group] = gold_plans.aggregate_sales(
            lines_df, ["category"], in_odd_task=F.spark_partition_id() % 2
        ).collect()
    assert (group.n_carts, group.in_odd_task) == (40_000, 20_000)
