"""Weekly history made from the source's current state, for a source that keeps none of its own.

Every week repeats the current products and users, and holds a growing share of the current carts,
greatest ids first. Records are turned into JSON and gathered into pages once; the weeks are fanned out from the pages.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import money
from strata.functions.dates import weekly_dates
from strata.operators.joins import union_all
from strata.operators.ranking import latest_per
from strata.operators.running import add_row_number
from strata.plans.silver import get_version_columns
from strata.sources.raw_zone import object_key
from strata.sources.schemas import get_api_schema, get_stored_schema

PAGE_SIZE = 2_000


def get_current_state(raw: DataFrame, domain: str) -> DataFrame:
    """The `id` of each entity in the newest snapshot, and its winning version as the API's JSON `record`."""
    newest = raw.where(
        F.col("snapshot_date") == raw.agg(F.max("snapshot_date")).scalar()
    )
    record = F.struct(*get_stored_schema(domain).names).cast(get_api_schema(domain))
    winners = latest_per(
        newest.where(F.col("id").isNotNull()), ["id"], get_version_columns(raw)
    )
    return winners.select("id", F.to_json(record).alias("record"))


def compute_cart_limits(end: date, weeks: int, cart_total: int) -> dict[date, int]:
    """How many carts each week holds: an even rise to `cart_total`, rounded half to even, and at least 1."""
    days = weekly_dates(end, weeks)
    return {
        day: max(1, round(Fraction(cart_total * week, weeks)))
        for week, day in enumerate(days, start=1)
    }


def build_weekly_objects(
    state: DataFrame, domain: str, limits: Mapping[date, int]
) -> DataFrame:
    """The raw-zone objects that hold, for each date, the `current_state` records with the greatest ids.

    A snapshot is stamped with its own midnight rather than the clock, so a repeat writes the same keys.
    """
    pages = (
        add_row_number(state, "rank", F.bitwise_not("id"))
        .groupBy(
            F.call_function("div", F.col("rank") - 1, F.lit(PAGE_SIZE)).alias("page")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "record")))["record"].alias(
                "records"
            )
        )
    )
    room = F.least(F.col("cart_limit") - F.col("page") * PAGE_SIZE, F.lit(PAGE_SIZE))
    midnight = F.timestamp_seconds(F.unix_date("snapshot_date").cast("bigint") * 86_400)
    key = object_key(
        F.lit(domain), F.col("snapshot_date").cast("string"), midnight, F.col("page")
    )
    body = F.concat(
        F.lit("["),
        F.array_join(F.slice("records", 1, room.cast("int")), ","),
        F.lit("]"),
    )
    return (
        pages.select("*", _explode_weeks(limits))
        .where(room > 0)
        .select(key.alias("object_key"), body.alias("body"))
    )


def compute_weekly_totals(
    limits: Mapping[date, int],
    products: DataFrame,
    users: DataFrame,
    carts: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Each planned week's cart limit beside what Silver and the fact hold for it."""
    entities = {"n_products": products, "n_users": users, "n_carts": carts}
    counted = [
        rows.select("snapshot_date", F.lit(1).alias(name))
        for name, rows in entities.items()
    ]
    totals = (
        union_all([*counted, fact.select("snapshot_date", "quantity", "line_revenue")])
        .groupBy("snapshot_date")
        .agg(
            *[F.count(name).alias(name) for name in entities],
            F.sum("quantity").alias("units_sold"),
            money.total("line_revenue").alias("revenue"),
        )
    )
    return (
        fact.sparkSession.range(1)
        .select(_explode_weeks(limits))
        .join(totals, "snapshot_date", "left")
        .fillna(0)
    )


def _explode_weeks(limits: Mapping[date, int]) -> Column:
    by_date = F.map_from_arrays(
        F.lit(list(limits)), F.lit(list(limits.values())).cast("array<bigint>")
    )
    return F.explode(by_date).alias("snapshot_date", "cart_limit")
