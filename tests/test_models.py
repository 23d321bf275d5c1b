from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from strata.models import categories, demand, recommendations, segments
from strata.session import create_literal_df
from tests.builders import MONDAY, collect_sorted, week

CUSTOMER_SCHEMA = "user_id bigint, recency_days int, n_carts bigint, revenue double"
PRODUCT_SCHEMA = "product_id bigint, snapshot_date date, title string, description string, category string"


@pytest.mark.parametrize("n_points", [0, 1, 3, 5])
def test_assigns_one_segment_per_point_when_few_points_are_distinct(spark, n_points):
    points = [
        point for point in range(n_points) for _ in range(200 if point == 0 else 1)
    ]
    customers_df = create_literal_df(
        spark,
        [(i, 7, 1, 10.0**point) for i, point in enumerate(points)],
        CUSTOMER_SCHEMA,
    )
    segments_df = segments.assign_segments(customers_df, segments.fit(customers_df))
    assert collect_sorted(segments_df, "user_id", "segment") == list(enumerate(points))


def test_assigns_new_customer_to_nearest_segment(spark):
    train_df = create_literal_df(
        spark, [(1, 100, 1, 5.0), (2, 0, 50, 9000.0)], CUSTOMER_SCHEMA
    )
    test_df = create_literal_df(
        spark, [(3, 1, 40, 7000.0), (4, 90, 2, 0.0)], CUSTOMER_SCHEMA
    )
    assert collect_sorted(
        segments.assign_segments(test_df, segments.fit(train_df)), "user_id", "segment"
    ) == [(3, 1), (4, 0)]


def test_predictions_match_leave_one_out_naive_bayes(spark):
    rng = random.Random(8)
    vocabulary = ["saw", "nail", "doll", "ball", "tea", "café", "the"]
    known_labels = ["tools", "toys", "food", "", None]
    products = [
        (rng.choices(vocabulary, k=rng.randint(0, 9)), rng.choice(known_labels))
        for _ in range(40)
    ]
    products.append((["tea"], "only of its kind"))
    rows = [
        (i, MONDAY, " ".join(words).upper() or None, None, label)
        for i, (words, label) in enumerate(products)
    ]
    predictions = collect_sorted(
        categories.predict(create_literal_df(spark, rows, PRODUCT_SCHEMA)),
        "product_id",
        "predicted_category",
    )

    assert len(predictions) == len(products)
    for product_id, predicted in predictions:
        train_set = [
            product
            for i, product in enumerate(products)
            if i != product_id and product[1]
        ]
        scores = {}
        for label, n_examples in Counter(label for _, label in train_set).items():
            counts = Counter(
                word
                for words, train_label in train_set
                if train_label == label
                for word in words
            )
            likelihoods = [
                (counts[word] + 1) / (counts.total() + len(vocabulary) + 1)
                for word in products[product_id][0]
            ]
            scores[label] = math.log(n_examples) + sum(map(math.log, likelihoods))
        assert scores[predicted] == pytest.approx(max(scores.values()), abs=1e-4)


@pytest.mark.parametrize("label", [None, "tools"])
def test_prediction_is_null_without_other_labeled_products(spark, label):
    products_df = create_literal_df(
        spark,
        [(1, MONDAY, "saw", None, label), (2, MONDAY, None, None, "")],
        PRODUCT_SCHEMA,
    )
    assert collect_sorted(categories.predict(products_df)) == [
        (1, label, None),
        (2, "", label),
    ]


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(9)
    carts = [
        (rng.randrange(60), {rng.randrange(4) * 8 + rng.randrange(3) for _ in range(2)})
        for _ in range(200)
    ]
    carts += [(100, set(range(30))), (101, set(range(28)))]
    cart_items = [
        (cart_id, customer, item)
        for cart_id, (customer, items) in enumerate(carts)
        for item in items
    ]
    schema = "cart_id bigint, user_id bigint, product_id bigint"
    recommender = recommendations.ProductRecommender(
        create_literal_df(spark, cart_items * 2, schema)
    )

    items_by_customer = {
        customer: {item for _, buyer, item in cart_items if buyer == customer}
        for customer, _ in carts
    }

    def count_carts(*items: int) -> int:
        return sum(basket >= set(items) for _, basket in carts)

    def compute_affinity(source: int, target: int) -> float:
        added_value = count_carts(source, target) / count_carts(source) - count_carts(
            target
        ) / len(carts)
        has_min_support = count_carts(source, target) >= 3
        return added_value if has_min_support and added_value >= 0.005 else 0

    def score_item(purchased: set, item: int) -> float:
        popularity = sum(item in items for items in items_by_customer.values()) / len(
            items_by_customer
        )
        return popularity + recommendations.PULL_WEIGHT * sum(
            compute_affinity(source, item) for source in purchased
        ) / len(purchased)

    actual = collect_sorted(recommender.recommend())
    for customer, purchased in items_by_customer.items():
        top_scores = sorted(
            (score_item(purchased, item) for item in set(range(30)) - purchased),
            reverse=True,
        )[:5]
        assert [
            score for user_id, _, _, score in actual if user_id == customer
        ] == pytest.approx(top_scores)
        assert [
            score_item(purchased, item)
            for user_id, _, item, _ in actual
            if user_id == customer
        ] == pytest.approx(top_scores)


def test_forecast_extrapolates_linear_trend_without_data_leakage(spark):
    rising = [(None, week(n), 10 + 2 * n) for n in range(6)] + [(None, week(6), 1000)]
    falling = [("", week(n), 50 - 10 * n) for n in range(5)]
    schema = "category string, snapshot_date date, quantity bigint"
    cart_items_df = create_literal_df(
        spark, [*rising, *falling, ("new", week(7), 5)], schema
    )
    assert collect_sorted(
        demand.forecast(cart_items_df, [week(n) for n in range(8)], horizon=2)
    ) == [
        (None, week(6), 1000, pytest.approx(22)),
        (None, week(7), 0, pytest.approx(24)),
        ("", week(6), 0, 0),
        ("", week(7), 0, 0),
    ]
