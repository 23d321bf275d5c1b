"""Silver transformations: one cleaned, flattened row per entity and snapshot.

Records are validated before deduplication, so a newer invalid version never supersedes an older valid
one. Cleaning runs afterwards, so only retained rows are processed. Deduplication is the only shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.arrays import sum_by_key
from strata.functions.dates import parse_date_prefix, month_of
from strata.functions.text import capitalise_words, try_parse_decimal, is_full_match
from strata.operators.ranking import latest_per, sieved_latest_per

# Validation rules a record must pass to reach Silver, keyed by domain and rejection reason.
RECORD_RULES = {
    "products": {
        "null_id": "id IS NOT NULL",
        "null_price": "price IS NOT NULL",
        "bad_price": "price >= 0 AND price < double('inf')",
    },
    "users": {"null_id": "id IS NOT NULL"},
    "carts": {"null_id": "id IS NOT NULL", "null_user": "userid IS NOT NULL"},
}
# Validation rules for each cart `entry`, keyed by rejection reason.
ENTRY_RULES = {
    "null_product": "entry.productid IS NOT NULL",
    "bad_quantity": "entry.quantity > 0",
}

# Price bands keyed by exclusive upper bound, followed by the open-ended top band.
PRICE_BANDS = {20: "0-20", 50: "20-50", 100: "50-100"}
TOP_PRICE_BAND = "100+"
# Each region maps to the possible first digits of its ZIP codes.
REGIONS = {"East": "012", "South/Central": "345", "Central": "67", "West": "89"}
UNKNOWN_REGION = "Unknown"
# A valid email address must fully match this pattern.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

_VERSION_ORDER = (
    "ingestion_ts",
    "record_no",
    "source_file",
    "stored_at",
    "record_hash",
)


def get_version_columns(records: DataFrame) -> list[str]:
    """Return the ordering columns used to select the latest version of an entity.

    Ties on ingestion time are broken by load order in tables with `record_no`, and in Bronze by source file,
    load time and record hash. A file rewritten under the same key therefore supersedes its earlier contents.
    """
    return [name for name in _VERSION_ORDER if name in records.columns]


def combine_rules(rules: Mapping[str, str]) -> str:
    """Combine the rules into a single SQL predicate with AND."""
    return " AND ".join(f"({rule})" for rule in rules.values())


def get_rejection_reason(rules: Mapping[str, str]) -> Column:
    """Return the rejection reason for the first rule a row fails, or null if it passes all rules."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'" for reason, rule in rules.items()
    )
    return F.expr(f"CASE {cases} END")


def filter_valid_records(raw: DataFrame, domain: str) -> DataFrame:
    """Return the records that pass their domain's validation rules. The filter is pushed down to the scan."""
    return raw.where(combine_rules(RECORD_RULES[domain]))


def find_duplicate_free_snapshots(raw: DataFrame, domain: str) -> list[date]:
    """Return the snapshot dates with no duplicate IDs among valid records. Only IDs are shuffled."""
    counts = (
        filter_valid_records(raw, domain)
        .groupBy("snapshot_date")
        .agg(F.count("*"), F.count_distinct("id"))
    )
    return [
        snapshot_date
        for snapshot_date, n_records, n_entities in counts.collect()
        if n_records == n_entities
    ]


def get_latest_valid_records(
    raw: DataFrame, domain: str, uncontested: Collection[date] = (), sieve: bool = False
) -> DataFrame:
    """Return the latest valid record for each entity and snapshot, without cleaning it.

    Snapshots listed in `uncontested` (see `find_duplicate_free_snapshots`) skip deduplication and its shuffle. With
    `sieve`, most other records with a unique key skip it too, at the cost of an ID scan and a second full scan.
    """
    valid = filter_valid_records(raw, domain)
    key_cols = ["id", "snapshot_date"]
    deduplicate = sieved_latest_per if sieve else latest_per
    if not uncontested:
        return deduplicate(valid, key_cols, get_version_columns(raw))
    is_duplicate_free = F.col("snapshot_date").isin(list(uncontested)).eqNullSafe(True)
    return deduplicate(
        valid.where(~is_duplicate_free), key_cols, get_version_columns(raw)
    ).unionByName(valid.where(is_duplicate_free))


def products(
    raw: DataFrame, uncontested: Collection[date] = (), sieve: bool = False
) -> DataFrame:
    """Return one row per product and snapshot, with a price band."""
    band_cases = " ".join(
        f"WHEN price < {upper_bound} THEN '{band}'"
        for upper_bound, band in PRICE_BANDS.items()
    )
    return get_latest_valid_records(raw, "products", uncontested, sieve).selectExpr(
        "id AS product_id",
        "snapshot_date",
        "trim(title) AS title",
        "price",
        "lower(trim(category)) AS category",
        "trim(description) AS description",
        "image AS image_url",
        "rating.rate AS rating_rate",
        "rating.count AS rating_count",
        *get_version_columns(raw),
        f"CASE {band_cases} ELSE '{TOP_PRICE_BAND}' END AS price_band",
    )


def users(
    raw: DataFrame, uncontested: Collection[date] = (), sieve: bool = False
) -> DataFrame:
    """Return one row per user and snapshot, with a region. Invalid email addresses are flagged, not rejected."""
    return _clean_users(
        get_latest_valid_records(raw, "users", uncontested, sieve),
        get_version_columns(raw),
    )


def get_current_users(raw: DataFrame) -> DataFrame:
    """Return the latest `users` row for each user, using one shuffle instead of two."""
    version_cols = get_version_columns(raw)
    return _clean_users(
        latest_per(
            filter_valid_records(raw, "users"), ["id"], ["snapshot_date", *version_cols]
        ),
        version_cols,
    )


def cart_versions(
    raw: DataFrame,
    carried: Sequence[str] = (),
    uncontested: Collection[date] = (),
    sieve: bool = False,
) -> DataFrame:
    """Return the latest valid version per cart and snapshot, with one element per product in its `lines` array.

    Invalid entries are dropped, and quantities of duplicate products are summed. A cart left with no lines
    is retained because it still supersedes its older versions.
    """
    valid_entries_sql = (
        f"filter(coalesce(products, array()), entry -> {combine_rules(ENTRY_RULES)})"
    )
    carts = get_latest_valid_records(raw, "carts", uncontested, sieve).selectExpr(
        "id AS cart_id",
        "snapshot_date",
        "userid AS user_id",
        "date AS cart_date",
        f"cast({valid_entries_sql} AS array<struct<product_id: bigint, quantity: bigint>>) AS lines",
        *get_version_columns(raw),
        *carried,
    )
    return carts.withColumns(
        {
            "cart_date": parse_date_prefix("cart_date"),
            "lines": sum_by_key("lines", "product_id", "quantity"),
        }
    )


def get_month_end_versions(versions: DataFrame) -> DataFrame:
    """Return the latest non-empty version per cart and month from `cart_versions`."""
    non_empty = versions.where("size(lines) > 0").withColumn(
        "_month", month_of("snapshot_date")
    )
    return latest_per(non_empty, ["cart_id", "_month"], ["snapshot_date"]).drop(
        "_month"
    )


def cart_items(versions: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Explode `cart_versions` into one row per cart, product and snapshot, passing through the `carried` columns."""
    # Use an outer explode: for an inner one, Spark adds an empty-array filter that recomputes the arrays.
    lines = versions.selectExpr("*", "inline_outer(lines)").where(
        "product_id IS NOT NULL"
    )
    return lines.selectExpr(
        "cart_id",
        "product_id",
        "snapshot_date",
        "user_id",
        "cart_date",
        "quantity",
        *carried,
    )


def carts(
    versions: DataFrame, carried: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Return one header row per cart and snapshot from `cart_versions`, excluding empty carts by default."""
    headers = versions.selectExpr(
        "cart_id",
        "snapshot_date",
        "user_id",
        "cart_date",
        "bigint(size(lines)) AS n_distinct_products",
        "aggregate(lines.quantity, 0L, (total, quantity) -> total + quantity) AS total_quantity",
        *carried,
    ).withColumn("cart_month", month_of("cart_date"))
    return headers if keep_empty else headers.where("n_distinct_products > 0")


def _clean_users(latest_records: DataFrame, version_cols: list[str]) -> DataFrame:
    region_cases = " ".join(
        f"WHEN zipcode RLIKE '^[{digits}]' THEN '{region}'"
        for region, digits in REGIONS.items()
    )
    flattened = latest_records.selectExpr(
        "id AS user_id",
        "snapshot_date",
        "lower(trim(email)) AS email",
        "username",
        "trim(name.firstname) AS first_name",
        "trim(name.lastname) AS last_name",
        "phone",
        "trim(address.city) AS city",
        "trim(address.street) AS street",
        "address.number AS street_number",
        "trim(address.zipcode) AS zipcode",
        "address.geolocation.lat AS latitude",
        "address.geolocation.long AS longitude",
        *version_cols,
    )
    capitalised = flattened.withColumns(
        {name: capitalise_words(name) for name in ("first_name", "last_name", "city")}
    )
    return capitalised.withColumns(
        {
            "latitude": try_parse_decimal("latitude"),
            "longitude": try_parse_decimal("longitude"),
            "full_name": F.concat_ws(" ", "first_name", "last_name"),
            "email_is_valid": is_full_match(F.col("email"), EMAIL_PATTERN),
            "us_region": F.expr(f"CASE {region_cases} ELSE '{UNKNOWN_REGION}' END"),
        }
    )
