"""A small e-commerce dataset of edge cases: nulls, ties, duplicates and boundary values.

All data is synthetic, including the personal details and the deliberately corrupted files.
"""

from __future__ import annotations

import itertools
import json
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as parquet
from pyspark.sql import SparkSession

from tests.builders import (
    noon_plus,
    make_cart,
    make_source_df,
    make_raw_object,
    make_product,
    make_response,
    sample,
    make_user,
)

DAYS = [
    date(2025, 10, 6),
    date(2025, 12, 26),
    date(2026, 1, 12),
    date(2026, 1, 26),
    date(2026, 3, 9),
    date(2026, 3, 30),
]
PRICES = [0.0, 1.005, 2.675, 19.99, 20.0, 49.995, 50.0, 99.99, 100.0, 123456.785]
BAD_PRICES = [None, -0.01, float("nan"), float("inf"), float("-inf")]
TEXTS = [
    None,
    "",
    " ",
    "  padded ",
    "\ttabbed ",
    "MIXED case",
    "o'neil-smith jr",
    "ÉLAN vital",
    "🙂",
]
CATEGORIES = [None, "", " ", "Tools", " tools ", "CAFÉ", "café", "toys"]
EMAILS = [
    None,
    "none",
    " A@Example.com ",
    "a@example.com",
    "b@example.org",
    "b@example.org\n",
    "c@example",
]
PHONES = [
    None,
    "000-000-0000",
    "555-01",
    "1-555-010-0001",
    "+1 555 010 0001",
    "555 0102",
    "(555) 0102",
    "555-0199",
]
ZIPCODES = [None, "", " 0211", "29999", "3", "59", "6000", "7", "8", "99501", "A1B"]
COORDINATES = [None, "", "n/a", " 12.5 ", "-73.25", "1,5", "NaN", "7"]
CONTENT_TYPES = [
    None,
    "text/html",
    "application/jsonl",
    *[" Application/JSON ; q=1", "application/json"] * 6,
]
CART_DATES = [
    None,
    "",
    "2026-01-02",
    "2026-01-31T23:30:00-05:00",
    "2026-02-01 08:00",
    "2026-02-30",
    "02/01/2026",
    "2026-01-021",
]
PRODUCT_IDS = [-3, 0, 1, 2, 3, 4, 63, 64, 2**40]
USER_IDS = [-1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]


def write(spark: SparkSession, output_dir: str, seed: int = 7) -> None:
    """Generate all seven source tables and write them as Parquet files."""
    rng = random.Random(seed)
    tables = {
        "products_raw": _add_duplicates(
            rng, [_generate_product(rng) for _ in range(110)]
        ),
        "users_raw": _add_duplicates(rng, [_generate_user(rng) for _ in range(90)]),
        "carts_raw": _add_duplicates(rng, [_generate_cart(rng) for _ in range(260)]),
        "landing_objects": _generate_landing_objects(rng),
        "ingest_requests": _generate_requests(rng),
        "api_responses": _add_duplicates(rng, _generate_responses(rng)),
        "metric_samples": _add_duplicates(rng, _generate_samples(rng)),
    }
    tables["api_responses"] += _generate_responses_with_records(rng)
    for name, rows in tables.items():
        parquet.write_table(
            make_source_df(spark, name, rows).toArrow(), f"{output_dir}/{name}.parquet"
        )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_batch_metadata(rng: random.Random) -> dict:
    month = rng.choice([1, 2, 3, 4])
    loaded_at = datetime(2026, month, 1, tzinfo=timezone.utc) - timedelta(
        microseconds=rng.choice([0, 1])
    )
    snapshot_date = rng.choice(DAYS)
    fetch_offset = rng.choice([0, 12, 2000])
    return {
        "day": snapshot_date,
        "fetched": fetch_offset,
        "loaded_at": loaded_at,
        "batch_id": f"b{month}",
    }


def _generate_product(rng: random.Random) -> dict:
    rating = rng.choice(
        [
            None,
            {},
            {"rate": rng.choice([1.005, 2.5, 4.25]), "count": rng.choice([None, 3, 9])},
        ]
    )
    return make_product(
        rng.choice([None, *PRODUCT_IDS]),
        rng.choice(PRICES * 2 + BAD_PRICES),
        title=rng.choice(TEXTS),
        category=rng.choice(CATEGORIES),
        description=rng.choice(TEXTS),
        image=rng.choice(TEXTS),
        rating=rating,
        **_generate_batch_metadata(rng),
    )


def _generate_user(rng: random.Random) -> dict:
    coords = rng.choice(
        [None, {"lat": rng.choice(COORDINATES), "long": rng.choice(COORDINATES)}]
    )
    address = {
        "city": rng.choice(TEXTS),
        "street": " elm ",
        "zipcode": rng.choice(ZIPCODES),
        "geolocation": coords,
    }
    return make_user(
        rng.choice([None, *USER_IDS]),
        email=rng.choice(EMAILS),
        phone=rng.choice(PHONES),
        username=rng.choice(TEXTS),
        name=rng.choice(
            [None, {"firstname": rng.choice(TEXTS), "lastname": rng.choice(TEXTS)}]
        ),
        address=rng.choice([None, {}, {"number": 4}, address, address]),
        **_generate_batch_metadata(rng),
    )


def _generate_cart(rng: random.Random) -> dict:
    items = [
        (
            rng.choice([None, 999, *PRODUCT_IDS]),
            rng.choice([None, -1, 0, 1, 1, 2, 3, 7]),
        )
        for _ in range(14)
    ]
    return make_cart(
        rng.choice([None, *range(-5, 30), *range(2**45, 2**45 + 20)]),
        rng.choice([None, [], [None], items[:1], [None, *items[:3]], items, items]),
        userid=rng.choice([None, 777, 1, 1, 1, 1, *USER_IDS]),
        date=rng.choice(CART_DATES),
        **_generate_batch_metadata(rng),
    )


def _generate_json_record(rng: random.Random, domain: str) -> dict:
    items = [
        {
            "productId": rng.choice([None, 1, 2, 3]),
            "quantity": rng.choice([0, 1, 2, "many"]),
        }
        for _ in range(3)
    ]
    fields_by_domain = {
        "products": {
            "price": [None, "n/a", "12", 12, 2.675, -1.5],
            "category": CATEGORIES,
            "rating": [None, {}, {"rate": 4, "count": 2}],
            "margin": [None, 0.25, "high", True],
        },
        "users": {
            "email": EMAILS,
            "address": [
                None,
                {"zipcode": "9", "number": "n/a"},
                {"city": "x", "geolocation": {"lat": "1.5"}},
            ],
            "loyalty": [{"member": False, "tiers": [[1, [2.5]], {"name": None}]}, []],
        },
        "carts": {
            "userId": [None, "n/a", 1, 1, 2, 3],
            "date": CART_DATES,
            "products": [None, [], [None], items, items],
        },
    }
    fields = {"id": [None, "tmp-1", 1, 2, 2, 3, 3, 4], **fields_by_domain[domain]}
    return {
        name: rng.choice(values)
        for name, values in fields.items()
        if rng.random() < 0.9
    }


def _generate_landing_objects(rng: random.Random) -> list[dict]:
    objects = []
    for domain in ("products", "users", "carts"):
        pages = [
            [_generate_json_record(rng, domain) for _ in range(12)] for _ in range(4)
        ]
        bad_bodies = ["", "[]", "null", "12", "<html></html>"]
        bad_bodies += ['[{"id": 1}, {"id"', '[{"id": 1}] and more', '[{"id": 1}, 2]']
        for body in [
            *pages,
            *pages,
            pages[0] * 2,
            pages[1][0],
            json.dumps(pages[2], indent=2),
            *bad_bodies,
        ]:
            snapshot_date = rng.choice(
                ["2026-02-02", "2026-03-09", "2026-03-09", "2026-02-30"]
            )
            objects.append(
                make_raw_object(
                    domain,
                    body,
                    snapshot_date,
                    1_770_000_000_000 + rng.randrange(10**9),
                )
            )
        keys = [
            "plain.json",
            "_hidden.json",
            "a b+c%20é:[1].json",
            "snapshot_date=2026-03-09/x.json",
        ]
        keys += ["y.JSON", "z.json.tmp"]
        objects += [
            make_raw_object(
                domain, rng.choice(pages), object_key=f"shop/{domain}/{key}"
            )
            for key in keys
        ]
    unmatched_keys = [
        "shop/Carts/a.json",
        "shop/top.json",
        "shop/carts2/a.json",
        "other/carts/a.json",
    ]
    objects += [
        make_raw_object("carts", [{"id": 50, "userId": 1}], object_key=key)
        for key in unmatched_keys
    ]
    cutoff = datetime(2026, 3, 10, tzinfo=timezone.utc)
    offsets = [
        timedelta(days=-9),
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(minutes=15),
    ]
    return [
        {**obj, "last_modified": cutoff + offsets[i % 5]}
        for i, obj in enumerate(objects)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": noon_plus(
                hours=12,
                days=rng.choice([0, 30]),
                seconds=rng.choice([-600, -1e-6, 0, 20]),
            ),
            "snapshot_date": rng.choice([None, "", " 2026-01-05 ", "2026-02-30"]),
            "domains": rng.choice(
                [
                    None,
                    " ",
                    "carts",
                    "users,,carts, carts",
                    "\tproducts now,Carts",
                    ",",
                    "reviews",
                ]
            ),
            "cart_limit": rng.choice(
                [None, "", " 7 ", "007", "-1", "0", "all", "9" * 18, "9" * 19, "5\n"]
            ),
            "notify_run": rng.choice([None, True, False]),
        }
        for request_id in range(1, 25)
    ]


def _generate_responses(rng: random.Random) -> list[dict]:
    return [
        make_response(
            response_id,
            noon_plus(
                hours=12,
                days=rng.choice([0, 0, 15, 30, 30, 60, 75]),
                seconds=rng.choice([-1e-6, *range(0, 100, 10)]),
            ),
            rng.choice(
                [
                    None,
                    "",
                    "[]",
                    "é",
                    "[ ]",
                    "[1]",
                    "[1]",
                    "[1]",
                    '["é"]',
                    f"[{response_id}]",
                    f"[{response_id}]",
                ]
            ),
            request_id=rng.randrange(5, 30),
            source_domain=rng.choice(["carts", "carts", "users", "Users"]),
            status_code=rng.choice([None, 404, 499, 500, 599, 600, *[200] * 20]),
            content_type=rng.choice(CONTENT_TYPES),
        )
        for response_id in range(1, 240)
    ]


def _generate_responses_with_records(rng: random.Random) -> list[dict]:
    """Generate JSON record responses. Per domain, the first two share an object key; the last has an invalid date."""
    domain_dates = itertools.product(
        ("products", "users", "carts"), ("2026-01-05", "2026-01-05", "2026-02-30")
    )
    return [
        make_response(
            response_id,
            noon_plus(days=99, seconds=response_id),
            json.dumps([_generate_json_record(rng, domain) for _ in range(12)]),
            source_domain=domain,
            snapshot_date=snapshot_date,
            requested_at=noon_plus(days=99),
        )
        for response_id, (domain, snapshot_date) in enumerate(domain_dates, start=300)
    ]


def _generate_samples(rng: random.Random) -> list[dict]:
    values_by_metric = {
        "up": [None, 0.0, 0.0, 1.0, 1.0, 1.0, 0.5, float("nan")],
        "queued_files": [None, float("inf"), 0.0, 2.5, 7.0],
        "bytes_total": [None, float("nan"), 0.0, 10.0, 25.5, 400.0],
    }
    samples = []
    for instance, last_offset in (("a", 600), ("b", 300), ("c", 315), ("d", -3000)):
        for metric, values in values_by_metric.items():
            for labels in ("", "bucket=raw"):
                offsets = {
                    *rng.sample(range(-3900, last_offset, 15), 25),
                    *rng.sample([-3600.000001, -3599.5], 1),
                }
                for offset in sorted(offsets):
                    samples.append(
                        sample(
                            instance,
                            noon_plus(seconds=offset),
                            rng.choice(values),
                            metric,
                            labels,
                        )
                    )
        samples.append(
            sample(instance, noon_plus(seconds=last_offset), float(instance != "c"))
        )
    return samples
