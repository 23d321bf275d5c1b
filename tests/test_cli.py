from __future__ import annotations

import re
from pathlib import Path

import pytest

from strata.cli import main
from strata.jobs import views
from strata.queries.history import table_load_history
from strata.sources import tables
from tests.builders import (
    make_cart,
    list_data_files,
    make_source_df,
    make_raw_object,
    make_product,
    collect_sorted,
    make_user,
    week,
)

LANDING_OBJECTS = [
    make_raw_object(
        "products", [{"id": 1, "price": 2.5, "category": "Tools"}, {"id": 2}]
    ),
    make_raw_object("users", [{"id": 1, "name": {"firstname": "ada"}}]),
    make_raw_object(
        "carts", [{"id": 1, "userId": 1, "products": [{"productId": 1, "quantity": 3}]}]
    ),
]


@pytest.fixture
def strata(warehouse, capsys):
    """Provide a CLI runner that targets the test warehouse and returns the exit code and output."""

    def run(*args: str) -> tuple[int, str]:
        exit_code = main(
            [*args, "--warehouse", warehouse.root, "--prefix", warehouse.prefix]
        )
        return exit_code, "".join(capsys.readouterr())

    return run


def test_run_fails_before_writing_tables_if_domain_is_missing(
    spark, strata, warehouse, zone
):
    zone.put(make_source_df(spark, "landing_objects", LANDING_OBJECTS[:1]))
    exit_code, output = strata("run", "--raw", zone.root)
    assert exit_code == 1 and "users, carts" in output
    assert not Path(warehouse.root).exists()


def test_branch_load_is_visible_on_main_only_after_publish(spark, strata, zone):
    zone.put(make_source_df(spark, "landing_objects", LANDING_OBJECTS))
    exit_code, output = strata("scan", "--raw", zone.root, "--branch", "work")
    assert exit_code == 0 and "gold.fact_cart_items: 1" in output
    assert "no new files" in strata("scan", "--raw", zone.root, "--branch", "work")[1]
    exit_code, output = strata("check")
    assert exit_code == 1 and output.count("is missing") == 13

    assert strata("publish", "--branch", "work")[0] == 0
    exit_code, output = strata("check")
    assert exit_code == 0 and "tools" in output
    assert (
        "n_inserted: 0" in strata("bronze", "--raw", zone.root, "--domain", "carts")[1]
    )
    assert "silver.cart_items: 1" in strata("silver", "--domain", "carts")[1]
    assert "n_new: 1" in strata("quarantine")[1]
    assert (
        "|Ada      |7.5    |"
        in strata("sql", "SELECT full_name, revenue FROM {gold.customer_360}")[1]
    )
    assert "[{1, 3}]" in strata("preview")[1]
    assert strata("history", "gold.dim_users")[1].startswith("1: 1 rows")


def test_incremental_branch_load_does_not_rewrite_existing_partitions(
    spark, strata, warehouse, zone
):
    zone.put(make_source_df(spark, "landing_objects", LANDING_OBJECTS))
    strata("run", "--raw", zone.root)
    first_week_files = list_data_files(
        warehouse.root, f"snapshot_date={week(0)}/*.parquet"
    )
    new_cart = {"id": 2, "userId": 1, "products": [{"productId": 1, "quantity": 1}]}
    zone.put(
        make_source_df(
            spark, "landing_objects", [make_raw_object("carts", [new_cart], week(1))]
        )
    )
    assert (
        "gold.fact_cart_items: 2"
        in strata("run", "--raw", zone.root, "--branch", "week_2")[1]
    )
    assert warehouse.count(tables.FACT) == 1
    assert re.search(
        rf"{week(1)} *\|added.*\n.{week(0)} *\|same",
        strata("compare", "--branch", "week_2")[1],
    )

    assert strata("publish", "--branch", "week_2")[0] == 0
    assert (
        list_data_files(warehouse.root, f"main_*/snapshot_date={week(0)}/*.parquet")
        == first_week_files
    )
    assert (
        "n_candidates: 0"
        in strata("bronze", "--raw", zone.root, "--domain", "carts")[1]
    )
    assert "|10.0 " in strata("report", "monthly_revenue_trend")[1]
    assert (
        "|7.5 " in strata("read", "gold.agg_sales_by_region_month", "--version", "1")[1]
    )
    assert strata("read", "gold.dim_users", "--as-of", "2001-01-01")[0] == 1
    assert strata("add-column", "silver.products", "margin", "double")[0] == 0
    assert collect_sorted(warehouse.read(tables.PRODUCTS), "product_id", "margin") == [
        (1, None)
    ]
    assert strata("publish", "--branch", "misspelt")[0] == 1


def test_each_run_creates_a_batch_and_overwritten_file_updates_all_prices(
    spark, strata, warehouse, zone
):
    def land_and_scan(price: float, cart_id: int) -> None:
        products = make_raw_object(
            "products",
            [{"id": product_id, "price": price} for product_id in range(100)],
        )
        users = make_raw_object("users", [{"id": cart_id}], millis=cart_id)
        items = [{"productId": 1, "quantity": 1}]
        carts = make_raw_object(
            "carts", [{"id": cart_id, "userId": 1, "products": items}], millis=cart_id
        )
        zone.put(make_source_df(spark, "landing_objects", [products, users, carts]))
        assert strata("scan", "--raw", zone.root)[0] == 0

    land_and_scan(2.5, 1)
    land_and_scan(4.0, 2)
    assert collect_sorted(warehouse.read(tables.PRODUCTS), "price") == [(4.0,)] * 100
    assert collect_sorted(warehouse.read(tables.CATEGORY_SALES), "revenue") == [(8.0,)]
    assert (
        collect_sorted(table_load_history(spark, warehouse), "version_no")
        == [(1,)] * 3 + [(2,)] * 3
    )


def test_files_loaded_on_main_after_branching_are_reloaded_after_publish(
    spark, strata, warehouse, zone
):
    def load_user(user_id: int, *options: str) -> None:
        zone.put(
            make_source_df(
                spark,
                "landing_objects",
                [make_raw_object("users", [{"id": user_id}], millis=user_id)],
            )
        )
        strata("bronze", "--raw", zone.root, "--domain", "users", *options)

    load_user(1)
    load_user(2, "--branch", "work")
    load_user(3)
    assert strata("publish", "--branch", "work")[0] == 0
    load_user(4)
    assert collect_sorted(warehouse.read(tables.BRONZE["users"]), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_backfill_is_idempotent(spark, strata, warehouse, zone, tmp_path):
    carts = [make_cart(cart_id, [(1, 1)]) for cart_id in (5, 6, 7)] + [
        make_cart(9, [(1, 1)], week(-1))
    ]
    for name, rows in {
        "products_raw": [make_product(1)],
        "users_raw": [make_user(1)],
        "carts_raw": carts,
    }.items():
        make_source_df(spark, name, rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    command = [
        "backfill",
        "--raw",
        zone.root,
        "--data-dir",
        str(tmp_path),
        "--end-date",
        str(week(3)),
        "--weeks",
        "4",
    ]
    for _ in range(2):
        assert strata(*command, "--cart-total", "2")[0] == 0
        bronze_rows = collect_sorted(
            warehouse.read(tables.BRONZE["carts"]), "snapshot_date", "id"
        )
        assert bronze_rows == [
            (week(0), 7),
            (week(1), 7),
            (week(2), 6),
            (week(2), 7),
            (week(3), 6),
            (week(3), 7),
        ]
        assert warehouse.count(tables.FACT) == 6


def test_stream_processes_available_data_and_exits(spark, strata, warehouse, tmp_path):
    make_source_df(spark, "users_raw", [make_user(1, "9")]).write.parquet(
        str(tmp_path / "users_raw.parquet")
    )
    assert strata("stream", "dim-users", "--data-dir", str(tmp_path))[0] == 0
    assert collect_sorted(
        views.read_view(warehouse, views.LIVE_DIM_USERS), "user_id", "us_region"
    ) == [(1, "West")]


def test_query_command_writes_result_to_parquet(spark, data_root, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "top_price_movers",
                "--data-dir",
                f"{data_root}/sf0.001",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 15


def test_list_command_shows_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "* top_customers                  Rank the ten customers"
        in capsys.readouterr().out
    )
