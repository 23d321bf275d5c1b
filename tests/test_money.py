from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import money
from strata.session import create_literal_df


def round_to_cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_line_amount_matches_decimal_arithmetic_on_both_code_paths(spark):
    rng = random.Random(1)
    rows = [
        (1, 2.675),
        (1, 1.005),
        (3, 0.0),
        (1, -2.675),
        (10**12, 0.015),
        (1, 0.0049999),
        (7, 987654321012.345),
    ]
    for _ in range(3000):
        rows.append(
            (
                rng.randint(1, 10 ** rng.randint(0, 8)),
                round(rng.uniform(0, 2000), rng.randint(0, 9)),
            )
        )
    amounts_df = create_literal_df(spark, rows, "quantity bigint, price double").select(
        money.line_amount("quantity", "price")
    )
    assert [amount for (amount,) in amounts_df.collect()] == [
        round_to_cents(quantity * Decimal(repr(price))) for quantity, price in rows
    ]


def test_division_rounds_half_away_from_zero(spark):
    ratios = [
        (numerator, denominator)
        for numerator in range(-12, 13)
        for denominator in (-4, 1, 2, 3, 4, 8)
    ]
    quotients_df = create_literal_df(spark, ratios, "n bigint, d bigint").select(
        money.divide_rounded("n", "d")
    )
    assert [q for (q,) in quotients_df.collect()] == [
        int((Decimal(n) / d).quantize(1, ROUND_HALF_UP)) for n, d in ratios
    ]


def test_total_and_mean_avoid_floating_point_error(spark):
    amounts_df = create_literal_df(
        spark, [(0.1, 1.0), (0.1, 1.01)] * 500 + [(None, None)], "a double, b double"
    )
    assert tuple(amounts_df.agg(money.total("a"), money.mean("b")).first()) == (
        100.0,
        1.01,
    )
    assert tuple(
        amounts_df.where("a IS NULL").agg(money.total("a"), money.mean("b")).first()
    ) == (None, None)


def test_mean_ignores_non_finite_values(spark):
    ratings_df = create_literal_df(
        spark, [(1.0,), (2.0,), (float("nan"),), (float("inf"),)], "rate double"
    )
    assert ratings_df.agg(money.mean("rate")).first()[0] == 1.5


def test_percent_change_is_null_for_zero_or_null_base(spark):
    prices_df = create_literal_df(
        spark,
        [(7.99, 8.0), (8.01, 8.0), (5.0, 0.0), (5.0, None)],
        "now double, base double",
    )
    changes_df = prices_df.select(money.percent_change("now", "base"))
    assert [change for (change,) in changes_df.collect()] == [-0.13, 0.13, None, None]


def test_price_is_rounded_once_from_full_precision(spark):
    rows = [
        (1, 2.6749999999),
        (1, 2.675),
        (1, 0.8049999999999999),
        (10**18, 5e-21),
        (2**63 - 1, 1e15),
        (3, 1e300),
    ]
    prices_df = create_literal_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "n int, quantity bigint, price double",
    )
    aggregated_df = prices_df.groupBy("n").agg(
        F.max(money.line_amount("quantity", "price")),
        money.total_of_products("quantity", "price"),
        money.mean("price"),
    )
    assert [row[1:] for row in sorted(aggregated_df.collect())] == [
        (2.67, 2.67, 2.67),
        (2.68, 2.68, 2.68),
        (0.8, 0.8, 0.8),
        (0.01, 0.01, 0.0),
        (9.223372036854776e33, 9.223372036854776e33, 1e15),
        (3e300, 3e300, 1e300),
    ]


def test_totals_and_ratios_do_not_overflow_on_large_amounts(spark):
    amounts_df = create_literal_df(
        spark, [(5e15,)] * 100 + [(-5e15,)] * 100 + [(123456.78,), (0.01,)], "a double"
    )
    assert amounts_df.agg(money.total("a")).first()[0] == 123456.79
    assert amounts_df.agg(money.total("abs(a) * 1e280")).first()[0] == pytest.approx(
        1e298
    )

    amount_pairs = [(9999999999999.0, 9.99), (1e15, 0.01), (9e25, 0.01), (1e300, 1e299)]
    pairs_df = create_literal_df(spark, amount_pairs, "a double, b double")
    result_df = pairs_df.select(
        money.percent_change("a", "b"),
        money.difference("a", "b"),
        money.divide_by_count("a", "8"),
    )
    assert list(map(tuple, result_df.collect())) == [
        (100100100099990.09, 9999999999989.01, 1249999999999.88),
        (1e19, 1e15, 125e12),
        (9e29, 9e25, 1.125e25),
        (pytest.approx(900), 9e299, 1.25e299),
    ]


def test_amount_sort_key_is_strictly_increasing_across_magnitudes(spark):
    bounds = [1e15, 1e26, *(2.0**exponent for exponent in range(50, 1024, 7))]
    magnitudes = [
        0.01,
        0.02,
        1e12,
        *(
            math.nextafter(bound, towards)
            for bound in bounds
            for towards in (0, bound, math.inf)
        ),
    ]
    amounts_df = create_literal_df(
        spark,
        [(a,) for a in sorted([0.0, *magnitudes, *(-x for x in magnitudes)])],
        "a double",
    )
    keys = [key for (key,) in amounts_df.select(money.amount_sort_key("a")).collect()]
    assert keys == sorted(set(keys))
