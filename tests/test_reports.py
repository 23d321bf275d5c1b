"""Test reports on small inputs against manually calculated results."""

from __future__ import annotations

import pytest
from pyarrow import parquet

from strata.queries.registry import get_all_queries
from strata.sources.schemas import SOURCE_TABLES
from tests.builders import (
    noon_plus,
    make_cart,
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
def report(spark, tmp_path):
    """Return a function that runs a registered query on the given source tables. Omitted tables are empty."""

    def run_query(name: str, *args, **tables: list[dict]):
        for table in SOURCE_TABLES:
            parquet.write_table(
                make_source_df(spark, table, tables.get(table, [])).toArrow(),
                tmp_path / f"{table}.parquet",
            )
        return get_all_queries()[name](spark, str(tmp_path), *args)

    return run_query


def test_customers_are_sorted_by_region_then_id(report):
    customers_df = report(
        "customer_directory",
        users_raw=[make_user(id, "9" if id % 2 else "0") for id in range(12, 0, -1)],
    )
    assert [row.user_id for row in customers_df.collect()] == [
        2,
        4,
        6,
        8,
        10,
        12,
        1,
        3,
        5,
        7,
        9,
        11,
    ]


def test_category_sales_are_sorted_by_month_then_category(report):
    products = [
        make_product(id, category=category)
        for id, category in enumerate(["toys", None, "art", "music"])
    ]
    carts = [make_cart(n, [(id, 1) for id in range(4)], week(n)) for n in (8, 0, 4)]
    rows = report(
        "category_sales_listing", products_raw=products, carts_raw=carts
    ).collect()
    months = ("2026-01", "2026-02", "2026-03")
    categories = ("art", "music", "toys", None)
    assert [row[:2] for row in rows] == [
        (month, category) for month in months for category in categories
    ]


def test_basket_trend_counts_only_latest_cart_version(report):
    products = [make_product(1, 10.0), make_product(2, 1.0, category="toys")]
    carts = [
        make_cart(1, [(1, 5)]),
        make_cart(1, [(1, 1), (2, 1)], week(1)),
        make_cart(2, [(2, 2)]),
    ]
    trend_df = report("monthly_basket_trend", products_raw=products, carts_raw=carts)
    assert collect_sorted(
        trend_df, "n_carts", "units_sold", "revenue", "revenue_per_cart"
    ) == [(2, 4, 13.0, 6.5)]


def test_abc_classes_change_exactly_at_80_and_95_percent(report):
    products = [
        make_product(1, 80.0),
        make_product(2, 15.0),
        make_product(3, 2.5),
        make_product(4, 2.5),
    ]
    classes_df = report(
        "product_abc_classes",
        products_raw=products,
        carts_raw=[make_cart(1, [(id, 1) for id in range(1, 6)])],
    )
    assert collect_sorted(classes_df) == [
        (1, 80.0, 0.0, "A"),
        (2, 15.0, 0.8, "B"),
        (3, 2.5, 0.95, "C"),
        (4, 2.5, 0.95, "C"),
    ]


def test_promotion_requires_at_least_five_percent_discount_for_one_snapshot(report):
    prices = {
        1: (20.0, 19.0, 20.0),
        2: (9.0, 8.55, 9.5),
        3: (9.0, 8.56, 9.0),
        4: (9.0, 5.0, 8.99),
    }
    products = [
        make_product(id, price, week(n))
        for id, history in prices.items()
        for n, price in enumerate(history)
    ]
    carts = [make_cart(1, [(2, 1)]), make_cart(2, [(2, 7)], week(1))]
    promotions_df = report("price_promotions", products_raw=products, carts_raw=carts)
    assert collect_sorted(promotions_df.drop("category")) == [
        (1, week(1), 20.0, 19.0, 0, 0, 0),
        (2, week(1), 9.0, 8.55, 1, 7, 0),
    ]


def test_size_bands_include_empty_carts(report):
    carts = [
        make_cart(size, [(id, 2) for id in range(size)])
        for size in (0, 1, 2, 4, 5, 9, 10)
    ] + [make_cart(99, [(1, 0)])]
    assert collect_sorted(
        report("cart_size_bands", carts_raw=carts),
        "size_band",
        "n_carts",
        "units",
        "cart_share",
    ) == [
        ("1", 1, 2, 0.125),
        ("10+", 1, 20, 0.125),
        ("2-4", 2, 12, 0.25),
        ("5-9", 2, 28, 0.25),
        ("empty", 2, 0, 0.25),
    ]


def test_cart_edits_span_snapshot_gaps_and_ignore_item_order(report):
    before = [(1, 1), (2, 2), (3, 3), (4, 4)]
    after = [(5, 1), (4, 4), (3, 1), (2, 6)]
    edits_df = report(
        "cart_edits",
        carts_raw=[
            make_cart(1, before),
            make_cart(1, after, week(2)),
            make_cart(1, after[::-1], week(3)),
        ],
    )
    assert collect_sorted(
        edits_df, "product_id", "previous_date", "old_quantity", "new_quantity", "edit"
    ) == [
        (1, week(0), 1, 0, "removed"),
        (2, week(0), 2, 6, "increased"),
        (3, week(0), 3, 1, "decreased"),
        (5, week(0), 0, 1, "added"),
    ]


def test_field_profile_distinguishes_null_blank_and_padded_values(report):
    titles = (None, "", "  ", " a", "a")
    profile_df = report(
        "raw_field_profile",
        products_raw=[make_product(1, title=title) for title in titles],
    )
    assert collect_sorted(
        profile_df.where("field = 'title'"), "n_rows", "n_null", "n_blank", "n_padded"
    ) == [(5, 1, 2, 1)]


def test_missing_or_fully_rejected_snapshot_triggers_volume_alert(report):
    snapshot_sizes = {0: 4, 1: 4, 2: 3, 4: 4}
    products = [
        make_product(id, day=week(n))
        for n, size in snapshot_sizes.items()
        for id in range(size)
    ]
    products.append(make_product(1, None, week(5)))
    alerts_df = report(
        "snapshot_volume_alerts", list(map(week, range(-2, 5))), products_raw=products
    )
    assert collect_sorted(alerts_df.drop("source_domain")) == [
        (week(0), 4, None, False),
        (week(1), 4, 4.0, False),
        (week(2), 3, 4.0, False),
        (week(3), 0, 4.0, True),
        (week(4), 4, 3.5, False),
        (week(5), 0, 3.5, True),
    ]


def test_landing_inventory_counts_records_unreadable_files_and_duplicates(report):
    files = [
        make_raw_object("users", body, millis=n)
        for n, body in enumerate(["[{},{}]", "[{},{}]", "[{"])
    ]
    inventory_df = report(
        "landing_inventory",
        landing_objects=[*files, make_raw_object("users", "{}", "2026-02-30")],
    )
    assert collect_sorted(inventory_df) == [
        ("users", None, 1, 2, 1, 0, 0),
        ("users", week(0), 3, 16, 4, 1, 1),
    ]


def test_latency_percentiles_use_nearest_rank_of_deduplicated_successful_responses(
    report,
):
    responses = [
        make_response(n, noon_plus(milliseconds=n), requested_at=noon_plus())
        for n in (*range(1, 21), 1, 1)
    ]
    latency_df = report(
        "api_latency_percentiles",
        api_responses=[
            *responses,
            make_response(99, noon_plus(hours=1), status_code=500),
        ],
    )
    assert collect_sorted(
        latency_df, "n_responses", "p50_ms", "p95_ms", "p99_ms", "max_ms"
    ) == [(20, 10, 19, 20, 20)]


def test_availability_is_evaluated_per_hour(report):
    samples = [
        sample("a", noon_plus(minutes=20 * n), value)
        for n, value in enumerate([1.0, 0.0, 1.0, 1.0])
    ]
    availability_df = report("service_availability", metric_samples=samples * 2)
    assert collect_sorted(availability_df, "n_samples", "n_up", "meets_objective") == [
        (1, 1, True),
        (3, 2, False),
    ]


def test_load_corrections_counts_new_stale_unchanged_and_corrected_records(report):
    later_metadata = {"batch_id": "later", "loaded_at": noon_plus(days=9)}
    first_batch = [make_product(id, fetched=5) for id in (1, 2, 3)]
    second_batch = [
        make_product(1, 9.0, **later_metadata),
        make_product(2, fetched=6, **later_metadata),
        make_product(3, 9.0, fetched=6, **later_metadata),
    ]
    second_batch.append(make_product(4, **later_metadata))
    assert collect_sorted(
        report("load_corrections", products_raw=first_batch + second_batch).drop(
            "source_domain"
        )
    ) == [
        ("later", 1, 1, 1, 1, 9),
        ("weekly", 3, 0, 0, 0, None),
    ]


def test_attribution_shift_includes_only_sales_before_region_change(report):
    shifts_df = report(
        "region_attribution_shift",
        products_raw=[make_product(1)],
        users_raw=[make_user(1, "0"), make_user(1, "9", week(2))],
        carts_raw=[make_cart(n, [(1, n)], week(n)) for n in (1, 2, 3)],
    )
    assert collect_sorted(
        shifts_df, "region_then", "region_now", "n_carts", "revenue"
    ) == [("East", "West", 1, 10.0)]


def test_lifecycle_reports_lapsed_customers_in_month_without_purchases(report):
    purchases = [(1, 0), (2, 0), (1, 8), (1, 13), (3, 13)]
    carts = [
        make_cart(n, [(1, 1)], week(week_offset), userid=user_id)
        for n, (user_id, week_offset) in enumerate(purchases)
    ]
    assert collect_sorted(report("customer_lifecycle", carts_raw=carts)) == [
        ("2026-01", 2, 2, 0, 0, 0),
        ("2026-02", 0, 0, 0, 0, 2),
        ("2026-03", 1, 0, 0, 1, 0),
        ("2026-04", 2, 1, 1, 0, 0),
    ]


def test_top_products_ranking_handles_extreme_prices(report):
    products = [
        make_product(1, 9.99),
        make_product(2, 1e18),
        make_product(3, 1e300),
        make_product(4, 10.0),
    ]
    carts = [make_cart(1, [(id, 1) for id in range(1, 5)])]
    top_products_df = report(
        "top_products_per_category", products_raw=products, carts_raw=carts
    )
    assert collect_sorted(top_products_df, "row_rank", "product_id", "revenue") == [
        (1, 3, 1e300),
        (2, 2, 1e18),
        (3, 4, 10),
        (4, 1, 9.99),
    ]
    assert max(collect_sorted(top_products_df, "revenue_share")) == (1.0,)


@pytest.mark.parametrize("unit", [1e18, 2.0**900])
def test_abc_classification_handles_extreme_revenues(report, unit):
    products = [make_product(1, 7 * unit), make_product(2, unit), make_product(3, 9.99)]
    classes_df = report(
        "product_abc_classes",
        products_raw=products,
        carts_raw=[make_cart(1, [(1, 1), (2, 1), (3, 1)])],
    )
    assert collect_sorted(classes_df) == [
        (1, 7 * unit, 0.0, "A"),
        (2, unit, 0.875, "B"),
        (3, 9.99, 1.0, "C"),
    ]


def test_price_volume_bridge_preserves_cent_precision_with_extreme_revenues(report):
    prices = {
        "art": (1e18, 1e18),
        "music": (2.0**900, 2.0**901),
        "tools": (9.99, 1e300),
    }
    products = [
        make_product(id, price, week(4 * month), category=category)
        for id, (category, history) in enumerate(
            [*prices.items(), ("art", (1.0, 1.01))]
        )
        for month, price in enumerate(history)
    ]
    carts = [
        make_cart(month, [(id, month + 1) for id in range(4)], week(4 * month))
        for month in (0, 1)
    ]
    bridge_df = report(
        "revenue_price_volume_bridge", products_raw=products, carts_raw=carts
    )
    assert collect_sorted(
        bridge_df, "category", "volume_effect", "price_effect", "revenue_change"
    ) == [
        ("art", 1e18, 0.02, 1e18),
        ("music", 2.0**900, 2.0**901, 3 * 2.0**900),
        ("tools", 9.99, 2e300, 2e300),
    ]


def test_rfm_scoring_handles_extreme_monetary_values(report):
    products = [
        make_product(id, price)
        for id, price in enumerate([9.99, 1e15, 1e18, 1e30, 1e300])
    ]
    carts = [make_cart(id, [(id, 1)], userid=id) for id in range(5)]
    scores_df = report("customer_rfm_scores", products_raw=products, carts_raw=carts)
    assert collect_sorted(scores_df, "user_id", "m_score") == [
        (id, id + 1) for id in range(5)
    ]
