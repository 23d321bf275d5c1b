from __future__ import annotations

import pytest

from strata.jobs import bronze, checks, gold, publish, silver, views
from strata.plans.layers import Layers
from strata.sources import tables
from tests.builders import (
    make_cart,
    list_data_files,
    make_source_df,
    list_active_files,
    make_product,
    collect_sorted,
    make_user,
    week,
)


@pytest.fixture
def load(spark, warehouse):
    return lambda domain, *rows: silver.upsert_records(
        warehouse, domain, make_source_df(spark, f"{domain}_raw", list(rows))
    )


def build_layers(spark, carts: list[dict]) -> Layers:
    products_df = make_source_df(
        spark, "products_raw", [make_product(1), make_product(2, category="toys")]
    )
    return Layers(
        {"products": products_df, "carts": make_source_df(spark, "carts_raw", carts)}
    )


def test_upsert_applies_corrections_and_ignores_stale_or_invalid_records(
    warehouse, load
):
    first_batch = [
        make_product(1, 10.0, fetched=5),
        make_product(2, 20.0, fetched=5),
        make_product(3, 30.0),
        make_product(4, day=week(1)),
    ]
    load("products", *first_batch)
    other_snapshot_files = list_active_files(warehouse, tables.PRODUCTS, week(1))
    late_batch = [
        make_product(1, 11.0, fetched=6),
        make_product(2, 21.0, fetched=4),
        make_product(3, -1.0, fetched=9),
        make_product(5, 50.0),
    ]
    load("products", *late_batch)
    stored_rows = collect_sorted(warehouse.read(tables.PRODUCTS))
    prices = collect_sorted(warehouse.read(tables.PRODUCTS), "product_id", "price")
    assert prices == [(1, 11), (2, 20), (3, 30), (4, 10), (5, 50)]
    assert (
        list_active_files(warehouse, tables.PRODUCTS, week(1)) == other_snapshot_files
    )
    load("products", *late_batch)
    assert collect_sorted(warehouse.read(tables.PRODUCTS)) == stored_rows


def test_stale_version_does_not_restore_emptied_cart(warehouse, load):
    load(
        "carts",
        make_cart(1, [(1, 1), (2, 1)], fetched=1),
        make_cart(2, [(1, 1), (2, 2)], week(1)),
    )
    load(
        "carts",
        make_cart(1, [(1, 0)], fetched=3),
        make_cart(2, [(2, 5)], week(1), fetched=1),
    )
    load("carts", make_cart(1, [(3, 1)], fetched=2))
    assert collect_sorted(
        warehouse.read(tables.CART_ITEMS), "cart_id", "product_id", "quantity"
    ) == [(2, 2, 5)]
    assert collect_sorted(
        warehouse.read(tables.CARTS), "cart_id", "n_distinct_products"
    ) == [(2, 1)]


def test_cart_load_is_idempotent_including_processing_time(warehouse, load):
    carts = [make_cart(1, [(1, 1), (2, 1), (1, 4)]), make_cart(2, None)]
    load("carts", *carts)
    stored_rows = [
        collect_sorted(warehouse.read(table)) for table in silver.DOMAIN_TABLES["carts"]
    ]
    load("carts", *carts)
    assert [
        collect_sorted(warehouse.read(table)) for table in silver.DOMAIN_TABLES["carts"]
    ] == stored_rows
    assert collect_sorted(
        warehouse.read(tables.CART_ITEMS), "product_id", "quantity"
    ) == [(1, 5), (2, 1)]


def test_product_attributes_fall_back_independently(spark):
    products = [
        make_product(1, 5.0, week(0), title=None, category=""),
        make_product(1, 7.0, week(2), title="new", category=None),
    ]
    carts = [make_cart(n, [(1, 2)], week(n)) for n in range(3)] + [
        make_cart(3, [(9, 1)])
    ]
    layers = Layers(
        {
            "products": make_source_df(spark, "products_raw", products),
            "carts": make_source_df(spark, "carts_raw", carts),
        }
    )
    assert collect_sorted(
        layers.priced_lines, "cart_id", "product_title", "category", "line_revenue"
    ) == [
        (0, "new", "", 10.0),
        (1, "new", None, 14.0),
        (2, "new", None, 14.0),
        (3, None, None, None),
    ]


def test_cart_load_recovers_from_failure_after_first_table_write(
    spark, warehouse, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    first_batch = [make_cart(1, [(1, 1)]), make_cart(2, [(1, 1)], week(1))]
    bronze.merge_parsed_records(
        warehouse, "carts", make_source_df(spark, "carts_raw", first_batch)
    )
    silver.catch_up(warehouse, "carts")
    other_snapshot_files = list_active_files(warehouse, tables.CART_ITEMS, week(1))
    bronze.merge_parsed_records(
        warehouse,
        "carts",
        make_source_df(spark, "carts_raw", [make_cart(1, [(2, 1), (3, 1)], fetched=1)]),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(silver, "_unnest_carts", raise_storage_error)
        silver.catch_up(warehouse, "carts")
    silver.catch_up(warehouse, "carts")
    assert silver.get_row_counts(warehouse, "carts") == {
        "silver.cart_items": 3,
        "silver.carts": 2,
    }
    assert (
        list_active_files(warehouse, tables.CART_ITEMS, week(1)) == other_snapshot_files
    )


def test_quarantine_preserves_source_values_without_duplicates(spark, warehouse):
    raw_dfs = {
        "users": make_source_df(spark, "users_raw", [make_user(None), make_user(1)]),
        "carts": make_source_df(
            spark, "carts_raw", [make_cart(1, [(1, 1), (2, 0)])] * 2
        ),
    }
    assert [silver.quarantine(warehouse, raw_dfs) for _ in range(2)] == [2, 0]
    rejected_item, rejected_user = collect_sorted(
        warehouse.read(tables.QUARANTINE), "reason", "entry_no", "source_values"
    )
    assert rejected_item == ("bad_quantity", 2, '{"productid":2,"quantity":0}')
    assert rejected_user[:2] == ("null_id", 0) and "testville" in rejected_user[2]


def test_month_refresh_deletes_obsolete_groups_and_preserves_other_partitions(
    spark, warehouse
):
    carts = [
        make_cart(1, [(1, 1), (2, 1)], week(0)),
        make_cart(2, [(1, 1)], week(4)),
        make_cart(3, [(1, 3)], week(8)),
    ]
    warehouse.replace(tables.CATEGORY_SALES, build_layers(spark, carts).category_sales)
    march_files = list_active_files(warehouse, tables.CATEGORY_SALES, "2026-03")
    layers = build_layers(
        spark,
        [
            *carts,
            make_cart(1, [(2, 2)], week(0), fetched=1),
            make_cart(2, [], week(4), fetched=1),
        ],
    )
    gold.refresh_category_months(
        warehouse, ["2026-01", "2026-02"], layers.cart_items, layers.price_list
    )
    sales = collect_sorted(
        warehouse.read(tables.CATEGORY_SALES), "snapshot_month", "category", "revenue"
    )
    assert sales == [("2026-01", "toys", 20.0), ("2026-03", "tools", 30.0)]
    assert list_active_files(warehouse, tables.CATEGORY_SALES, "2026-03") == march_files


def test_incremental_refresh_of_late_arriving_carts_matches_full_rebuild(
    warehouse, load
):
    load("products", make_product(1), make_product(2, category="toys"))
    load("users", make_user(1))
    load(
        "carts",
        make_cart(1, [(1, 1)]),
        make_cart(2, [(1, 2)], week(4)),
        make_cart(3, [(2, 3)], week(8)),
    )
    gold.catch_up(warehouse)
    march_files = list_active_files(warehouse, tables.FACT, "2026-03")
    load("carts", make_cart(4, [(2, 1)], week(1)), make_cart(2, [], week(4), fetched=1))
    gold.catch_up(warehouse)
    assert list_active_files(warehouse, tables.FACT, "2026-03") == march_files
    refreshed_rows = [collect_sorted(warehouse.read(table)) for table in tables.GOLD]
    gold.rebuild(warehouse)
    assert refreshed_rows == [
        collect_sorted(warehouse.read(table)) for table in tables.GOLD
    ]


def test_gold_refresh_is_noop_without_changes_and_applies_region_change_to_all_months(
    warehouse, load
):
    load("products", make_product(1))
    load("users", make_user(1, "0"))
    load("carts", make_cart(1, [(1, 1)]), make_cart(2, [(1, 2)], week(4)))
    gold.catch_up(warehouse)
    files = list_data_files(warehouse.root, "*")
    gold.catch_up(warehouse)
    assert list_data_files(warehouse.root, "*") == files
    load("users", make_user(1, "9", week(8)))
    gold.catch_up(warehouse)
    assert (
        collect_sorted(warehouse.read(tables.REGION_SALES), "us_region")
        == [("West",)] * 2
    )


def test_load_rewrites_only_changed_partitions(warehouse, load):
    weeks = [week(0), week(4), week(8)]
    records_by_domain = {
        "products": [make_product(1, 10.0, day) for day in weeks],
        "users": [make_user(1), make_user(2)],
        "carts": [
            make_cart(cart_id, [(1, 1)], day) for cart_id, day in enumerate(weeks)
        ],
    }
    for _ in range(2):
        files = list_data_files(warehouse.root)
        for domain, records in records_by_domain.items():
            load(domain, *records)
        gold.catch_up(warehouse)
    assert list_data_files(warehouse.root) == files

    gold_files = list_data_files(f"{warehouse.root}/gold")
    load("users", make_user(1, fetched=9))
    gold.catch_up(warehouse)
    assert list_data_files(f"{warehouse.root}/gold") == gold_files

    other_month_files = list_active_files(warehouse, tables.FACT, "2026-01", "2026-03")
    load("products", make_product(1, 12.0, week(4), fetched=9))
    load("users", make_user(2, "9", fetched=9))
    gold.catch_up(warehouse)
    assert (
        list_active_files(warehouse, tables.FACT, "2026-01", "2026-03")
        == other_month_files
    )
    assert collect_sorted(
        warehouse.read(tables.REGION_SALES), "snapshot_month", "revenue"
    )[1] == ("2026-02", 12.0)
    refreshed_rows = [collect_sorted(warehouse.read(table)) for table in tables.GOLD]
    gold.rebuild(warehouse)
    assert refreshed_rows == [
        collect_sorted(warehouse.read(table)) for table in tables.GOLD
    ]


def test_gold_refresh_recovers_from_failure_after_fact_write(
    warehouse, load, monkeypatch
):
    load("products", make_product(1))
    load("users", make_user(1))
    load("carts", make_cart(1, [(1, 1)]))
    gold.catch_up(warehouse)
    load("products", make_product(1, 12.0, fetched=9))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gold, "_follow_fact", lambda *_: 1 / 0)
        gold.catch_up(warehouse)
    gold.catch_up(warehouse)
    assert collect_sorted(warehouse.read(tables.CATEGORY_SALES), "revenue") == [(12.0,)]


def test_gold_rebuild_handles_extreme_placeholder_prices_and_ratings(warehouse, load):
    outlier_products = [
        make_product(1, 1e13, week(4)),
        make_product(2, 1e15, rating={"rate": 1e15}),
        make_product(3, 1e300, category="toys"),
    ]
    load("products", make_product(1, 9.99), *outlier_products)
    load("users", make_user(1))
    load("carts", make_cart(1, [(1, 1), (2, 500), (3, 1)], week(4)))
    assert all(gold.rebuild(warehouse).values())
    averages = collect_sorted(
        warehouse.read(tables.DIM_PRODUCTS), "avg_price_6m", "avg_rating_6m"
    )
    assert averages == [(5000000000005.0, None), (1e15, 1e15), (1e300, None)]
    assert collect_sorted(warehouse.read(tables.CATEGORY_SALES), "revenue") == [
        (5.0001e17,),
        (1e300,),
    ]
    assert collect_sorted(
        views.read_view(warehouse, views.CUSTOMER_360), "revenue"
    ) == [(1e300,)]


def test_user_cleaning_handles_unicode_casing_and_scientific_notation(spark):
    address = {
        "city": " İstanbul  NEW o'town ",
        "geolocation": {"lat": "1e-100", "long": "1e"},
    }
    name = {"firstname": "\u01c6on", "lastname": "mc-COY"}
    users_df = make_source_df(
        spark, "users_raw", [make_user(1, address=address, name=name)]
    )
    assert collect_sorted(
        Layers({"users": users_df}).users, "city", "full_name", "latitude", "longitude"
    ) == [("İstanbul  New O'town", "\u01c4on Mc-coy", 1e-100, None)]


def test_published_view_reflects_each_table_rebuild(spark, warehouse):
    warehouse.replace(
        tables.CATEGORY_SALES,
        build_layers(spark, [make_cart(1, [(1, 1)])]).category_sales,
    )
    view_name = views.publish_view(warehouse, views.SALES_TREND)
    assert collect_sorted(spark.table(view_name), "category", "revenue") == [
        ("tools", 10.0)
    ]
    warehouse.replace(
        tables.CATEGORY_SALES,
        build_layers(spark, [make_cart(1, [(2, 2)], week(4))]).category_sales,
    )
    assert collect_sorted(spark.table(view_name), "category", "revenue") == [
        ("toys", 20.0)
    ]


def test_failed_table_audit_blocks_publishing_entire_branch(spark, warehouse, load):
    load("products", make_product(1))
    work_branch = warehouse.on_branch("work")
    silver.upsert_records(
        work_branch,
        "products",
        make_source_df(spark, "products_raw", [make_product(2)]),
    )
    silver.upsert_records(
        work_branch, "users", make_source_df(spark, "users_raw", [make_user(None)])
    )
    audits = publish.audit_and_publish(work_branch)
    assert audits == {
        tables.PRODUCTS: publish.AuditResult(2, 0),
        tables.USERS: publish.AuditResult(0, 0),
    }
    assert (warehouse.count(tables.PRODUCTS), work_branch.count(tables.PRODUCTS)) == (
        1,
        2,
    )

    silver.upsert_records(
        work_branch, "users", make_source_df(spark, "users_raw", [make_user(1)])
    )
    publish.audit_and_publish(work_branch)
    assert (warehouse.count(tables.PRODUCTS), warehouse.count(tables.USERS)) == (2, 1)


def test_sql_reads_branch_and_main_in_same_query(spark, warehouse):
    warehouse.replace(tables.DIM_USERS, spark.range(3).toDF("user_id"))
    work_branch = warehouse.on_branch("work")
    work_branch.replace(tables.DIM_USERS, spark.range(4).toDF("user_id"))
    table_names = [
        f"{warehouse.prefix}gold.dim_users",
        f"{warehouse.prefix}gold__work.dim_users",
        "{gold.dim_users}",
    ]
    count_subqueries = [f"(SELECT count(*) FROM {name})" for name in table_names]
    assert collect_sorted(
        views.run_sql(work_branch, f"SELECT {', '.join(count_subqueries)}, '{{a.b}}'")
    ) == [(3, 4, 4, "{a.b}")]


def test_health_check_reports_all_errors_and_allows_empty_bronze_tables(
    spark, warehouse, load
):
    warehouse.replace(tables.BRONZE["users"], make_source_df(spark, "users_raw", []))
    load("users")
    load("products", make_product(1))
    healthy_tables = [
        status.table_name
        for status in checks.get_table_statuses(warehouse)
        if not status.is_error
    ]
    assert healthy_tables == ["users_raw", "products"]
    error_pattern = (
        "products_raw is missing.*silver.users is empty.*price_history is missing"
    )
    with pytest.raises(checks.HealthCheckError, match=error_pattern):
        checks.validate_tables(warehouse)
