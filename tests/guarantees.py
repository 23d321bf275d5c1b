"""Brute-force invariant checks for queries that have no single exact result. Each check is named after its query."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np

from strata.queries.common import MARCH_START, SCHEDULE
from strata.queries.cross_check import build_sql
from strata.queries.loads import POLL_TIMES
from strata.sources.schemas import DOMAINS
from tests.comparing import connect_duckdb, run_reference_query


def _get_reference_rows(data_dir: str, query_name: str, *columns: str) -> list[tuple]:
    table = run_reference_query(data_dir, query_name)
    return list(zip(*(table[column].to_pylist() for column in columns)))


def _canonicalize_json(value) -> object:
    """Convert a JSON value to a hashable form in which null equals missing and 1 equals 1.0 but not true."""
    if isinstance(value, dict):
        return frozenset(
            (name, _canonicalize_json(child))
            for name, child in value.items()
            if child is not None
        )
    return (
        tuple(map(_canonicalize_json, value))
        if isinstance(value, list)
        else (isinstance(value, bool), value)
    )


def bronze_ingest_inferred_schema(result: list[dict], data_dir: str) -> None:
    source_records = _get_reference_rows(
        data_dir, "landed_records", "source_domain", "snapshot_date", "record"
    )
    known_domain_rows = [row for row in result if row["source_domain"] in DOMAINS]
    actual = [
        (
            row["source_domain"],
            row["snapshot_date"],
            _canonicalize_json(json.loads(row["record"])),
        )
        for row in known_domain_rows
    ]
    assert Counter(actual) == Counter(
        {
            (domain, day, _canonicalize_json(json.loads(record)))
            for domain, day, record in source_records
        }
    )
    assert "Carts" in {row["source_domain"] for row in result}
    for row in known_domain_rows:
        record, typed_record = (
            json.loads(row["record"]),
            row[f"{row['source_domain']}_open"],
        )
        assert len(typed_record) >= sum(value is not None for value in record.values())
        for name, types in {
            "id": (int,),
            "userId": (int,),
            "price": (int, float),
        }.items():
            assert typed_record.get(name) == (
                record[name] if type(record.get(name)) in types else None
            )
        assert typed_record.get("margin") in (None, record.get("margin"))
    assert any(
        row["products_open"]["margin"]
        for row in known_domain_rows
        if row["source_domain"] == "products"
    )


def bronze_schema_evolution(result: list[dict], data_dir: str) -> None:
    def get_typed_field(record: dict, name: str, *types: type):
        return record[name] if type(record.get(name)) in types else None

    columns = [
        "last_modified",
        "ingestion_ts",
        "source_file",
        "source_domain",
        "snapshot_date",
        "record",
    ]
    source_records = [
        (1 + (last_modified >= MARCH_START), *rest)
        for last_modified, *rest in _get_reference_rows(
            data_dir, "landed_records", *columns
        )
    ]
    expected = {}
    for load_step, _, source_file, domain, day, record_json in sorted(source_records):
        record = json.loads(record_json)
        if (loyalty := get_typed_field(record, "loyalty", dict)) is not None:
            loyalty = {
                "member": get_typed_field(loyalty, "member", bool),
                "points": get_typed_field(loyalty, "points", int),
            }
        fields = (
            get_typed_field(record, "id", int),
            get_typed_field(record, "margin", int, float),
            loyalty,
            get_typed_field(record, "coupons", list),
        )
        row = [
            domain,
            day,
            source_file,
            load_step,
            *fields,
            sum(value is not None for value in record.values()),
        ]
        expected.setdefault(
            (domain, day, _canonicalize_json(record)), _canonicalize_json(row)
        )
    assert Counter(_canonicalize_json(list(row.values())) for row in result) == Counter(
        expected.values()
    )


def medallion_scheduled_loads(result: list[dict], data_dir: str) -> None:
    """Replay the polls in DuckDB. Each poll loads only new files and uses its run date for missing dates."""
    expected, high_watermark = [], "-infinity"
    with connect_duckdb(data_dir) as connection:

        def execute_scalar(query: str):
            return connection.execute(query).fetchone()[0]

        connection.execute("CREATE TABLE all_objects AS FROM landing_objects")
        for domain in DOMAINS:
            connection.execute(
                f"CREATE TABLE {domain} AS FROM ({build_sql(f'bronze_ingest_{domain}')}) LIMIT 0"
            )
            raw_view_sql = (
                f"SELECT *, (source_file, record_hash) AS record_no FROM {domain}"
            )
            connection.execute(f"CREATE OR REPLACE VIEW {domain}_raw AS {raw_view_sql}")
        for run_at in POLL_TIMES:
            visible_objects_sql = f"FROM all_objects WHERE last_modified <= '{'infinity' if run_at == POLL_TIMES[-1] else run_at}'"
            connection.execute(
                f"CREATE OR REPLACE VIEW landing_objects AS {visible_objects_sql}"
            )
            is_complete = execute_scalar(
                f"SELECT bool_and(is_present) FROM ({build_sql('landing_completeness_gate')})"
            )
            connection.execute(
                f"CREATE OR REPLACE VIEW landing_objects AS {visible_objects_sql} AND last_modified > '{high_watermark}'"
            )
            n_files = dict(
                row[:2]
                for row in connection.execute(
                    build_sql("landing_completeness_gate")
                ).fetchall()
            )
            if not is_complete or not any(n_files.values()):
                continue
            high_watermark, n_inserted = run_at, {}
            for domain in DOMAINS:
                incoming_sql = build_sql(f"bronze_ingest_{domain}").replace(
                    "2026-05-01", str(run_at.date())
                )
                new_records_sql = f"FROM ({incoming_sql}) ANTI JOIN {domain} USING (snapshot_date, record_hash)"
                n_inserted[domain] = execute_scalar(
                    f"INSERT INTO {domain} {new_records_sql}"
                )
            revenue = execute_scalar(
                f"SELECT sum(line_revenue::DECIMAL(18, 2)) FROM ({build_sql('gold_fact_cart_items')})"
            )
            for domain in DOMAINS:
                n_silver = execute_scalar(
                    f"SELECT count(*) FROM ({build_sql(f'silver_{domain}')})"
                )
                expected.append(
                    (
                        run_at,
                        domain,
                        n_files[domain],
                        n_inserted[domain],
                        n_silver,
                        float(revenue or 0),
                    )
                )
    runs = {(row["run_at"], row.pop("batch_id")) for row in result}
    assert len(runs) == len(dict(runs)) == len({batch_id for _, batch_id in runs}) > 1
    assert sorted(tuple(row.values()) for row in result) == sorted(expected)


def product_copurchase_rank(result: list[dict], data_dir: str) -> None:
    baskets = defaultdict(list)
    for cart, product in _get_reference_rows(
        data_dir, "basket_members", "cart_id", "product_id"
    ):
        baskets[cart].append(product)
    multi_item_baskets = [basket for basket in baskets.values() if len(basket) > 1]
    products = sorted({product for basket in multi_item_baskets for product in basket})
    weights = np.zeros((len(products), len(products)))
    for basket in multi_item_baskets:
        indices = np.searchsorted(products, basket)
        weights[np.ix_(indices, indices)] += 1
    np.fill_diagonal(weights, 0)
    teleport = np.full(len(products), 0.15 / len(products))
    exact_pagerank = np.linalg.solve(
        np.eye(len(products)) - 0.85 * weights / weights.sum(0), teleport
    )

    result = sorted(result, key=lambda row: row["product_id"])
    assert [row["product_id"] for row in result] == products
    assert [row["n_neighbours"] for row in result] == (weights > 0).sum(0).tolist()
    np.testing.assert_allclose(
        [row["score"] for row in result], exact_pagerank, rtol=1e-3
    )


def approx_distinct_buyers(result: list[dict], data_dir: str) -> None:
    groups = defaultdict(list)
    columns = ("snapshot_month", "category", "cart_id", "user_id")
    for month, category, *ids in _get_reference_rows(
        data_dir, "gold_fact_cart_items", *columns
    ):
        for key in (
            (0, month, category),
            (1, month, None),
            (2, None, category),
            (3, None, None),
        ):
            groups[key].append(ids)
    assert len(result) == len(groups)
    for row in result:
        line_items = groups[row["rollup_level"], row["snapshot_month"], row["category"]]
        assert row["n_lines"] == len(line_items)
        for estimate, ids in zip(
            (row["approx_carts"], row["approx_customers"]), map(set, zip(*line_items))
        ):
            assert abs(estimate - len(ids)) <= max(2, 0.05 * len(ids))


def approx_cart_value_quantiles(result: list[dict], data_dir: str) -> None:
    groups = defaultdict(Counter)
    columns = (
        "snapshot_month",
        "us_region",
        "cart_id",
        "snapshot_date",
        "line_revenue",
    )
    for month, region, cart, day, revenue in _get_reference_rows(
        data_dir, "gold_fact_cart_items", *columns
    ):
        if revenue is not None:
            groups[month, region][cart, day] += round(revenue * 100)
    assert len(result) == len(groups)
    for row in result:
        cart_cents = sorted(groups[row["snapshot_month"], row["us_region"]].values())
        assert row["n_values"] == len(cart_cents)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [
                rank
                for rank, value in enumerate(cart_cents, start=1)
                if value == round(row[column] * 100)
            ]
            assert min(
                abs(rank - quantile * len(cart_cents)) for rank in ranks
            ) <= 1 + 0.001 * len(cart_cents)


def approx_best_sellers(result: list[dict], data_dir: str) -> None:
    line_items = _get_reference_rows(
        data_dir, "silver_cart_items", "snapshot_date", "product_id"
    )
    month_product_pairs = [(f"{day:%Y-%m}", product) for day, product in line_items]
    counts = Counter(month_product_pairs)
    monthly_totals = Counter(month for month, _ in month_product_pairs)
    reported = {(row["snapshot_month"], row["product_id"]): row for row in result}
    assert {
        key for key, count in counts.items() if count >= 0.01 * monthly_totals[key[0]]
    } <= set(reported)
    for key, row in reported.items():
        assert row["month_lines"] == monthly_totals[key[0]]
        assert counts[key] >= 0.005 * row["month_lines"]
        assert abs(row["approx_lines"] - counts[key]) <= 0.0025 * row["month_lines"]


def customer_segments(result: list[dict], data_dir: str) -> None:
    columns = ("user_id", "recency_days", "n_carts", "revenue")
    rfm_rows = [tuple(row[column] for column in columns) for row in result]
    assert sorted(rfm_rows) == sorted(
        _get_reference_rows(data_dir, "customer_rfm_scores", *columns)
    )
    rfm_values = np.array(rfm_rows)[:, 1:]
    features = np.log1p(rfm_values)
    features = (features - features.mean(0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(0), np.inf
    )
    segments = np.array([row["segment"] for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.9
    mean_revenues = [rfm_values[segments == segment, 2].mean() for segment in range(5)]
    assert mean_revenues == sorted(mean_revenues)


def product_recommendations(result: list[dict], data_dir: str) -> None:
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, day in _get_reference_rows(
        data_dir, "silver_cart_items", "user_id", "product_id", "snapshot_date"
    ):
        (train_purchases if day < date(2026, 3, 1) else holdout_purchases)[
            customer
        ].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for row in sorted(result, key=lambda row: row["row_rank"]):
        recommendations[row["user_id"]].append(row)
    assert set(recommendations) <= set(train_purchases)

    hits = baseline_hits = n_personalized = 0
    for customer, purchased in train_purchases.items():
        baseline = set(
            [product for product in popular_products if product not in purchased][:5]
        )
        recommended, scores = {
            row["product_id"] for row in recommendations[customer]
        }, [row["score"] for row in recommendations[customer]]
        assert [row["row_rank"] for row in recommendations[customer]] == list(
            range(1, len(baseline) + 1)
        )
        assert (
            len(recommended) == len(baseline)
            and not recommended & purchased
            and all(product in buyer_counts for product in recommended)
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += len(recommended & holdout_purchases[customer])
        baseline_hits += len(baseline & holdout_purchases[customer])
        n_personalized += recommended != baseline
    if len(buyer_counts) >= 1000:
        assert hits > baseline_hits and n_personalized >= len(train_purchases) / 2


def product_category_prediction(result: list[dict], data_dir: str) -> None:
    labels = dict(
        _get_reference_rows(data_dir, "gold_dim_products", "product_id", "category")
    )
    assert (
        len(result) == len(labels)
        and {row["product_id"]: row["category"] for row in result} == labels
    )
    assert {row["predicted_category"] for row in result} <= set(
        filter(None, labels.values())
    )
    correct = [
        row["predicted_category"] == row["category"]
        for row in result
        if row["category"]
    ]
    if len(correct) >= 1000:
        assert np.mean(correct) >= 0.7


def category_demand_forecast(result: list[dict], data_dir: str) -> None:
    line_items = _get_reference_rows(
        data_dir, "gold_fact_cart_items", "category", "snapshot_date", "quantity"
    )
    units = Counter()
    for category, day, quantity in line_items:
        units[category, day] += quantity
    train_dates = SCHEDULE[:22]
    forecast_dates = SCHEDULE[22:]
    categories = {category for category, day in units if day in train_dates}
    actuals = {
        (row["category"], row["snapshot_date"]): row["actual_units"] for row in result
    }
    assert len(result) == len(actuals)
    assert actuals == {
        (category, day): units[category, day]
        for category in categories
        for day in forecast_dates
    }
    assert all(0 <= row["forecast_units"] < math.inf for row in result)
    if len(line_items) >= 10_000:
        train_means = {
            category: np.mean([units[category, day] for day in train_dates])
            for category in categories
        }
        total_abs_error = sum(
            abs(row["forecast_units"] - row["actual_units"]) for row in result
        )
        assert total_abs_error <= 0.6 * sum(
            abs(train_means[row["category"]] - row["actual_units"]) for row in result
        )
