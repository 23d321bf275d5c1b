"""Backfill weekly snapshots through the raw zone, Bronze, Silver and Gold."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from strata.functions.dates import weekly_dates
from strata.jobs import medallion
from strata.plans import backfill
from strata.scratch import materialize_with_count, scratch_scope
from strata.session import run_concurrently
from strata.sources.raw_zone import RawZone
from strata.sources.warehouse import Warehouse

DEFAULT_WEEKS = 26


def run(
    raw_dfs: Mapping[str, DataFrame],
    zone: RawZone,
    warehouse: Warehouse,
    end_date: date,
    weeks: int = DEFAULT_WEEKS,
    cart_total: int | None = None,
) -> dict[date, int]:
    """Land weekly snapshots of the current state of `raw_dfs`, load them in one batch and return weekly cart limits.

    The limits ramp up to `cart_total`, which defaults to the current cart count. Rerunning adds no table rows.
    """

    def land_snapshots(domain: str) -> dict[date, int]:
        current_df, n_records = materialize_with_count(
            backfill.get_current_state(raw_dfs[domain], domain)
        )
        if domain == "carts":
            weekly_limits = backfill.compute_cart_limits(
                end_date, weeks, n_records if cart_total is None else cart_total
            )
        else:
            weekly_limits = dict.fromkeys(weekly_dates(end_date, weeks), n_records)
        zone.put(backfill.build_weekly_objects(current_df, domain, weekly_limits))
        return weekly_limits

    with scratch_scope(warehouse.spark):
        limits_by_domain = dict(
            zip(
                raw_dfs,
                run_concurrently(
                    warehouse.spark,
                    [partial(land_snapshots, domain) for domain in raw_dfs],
                ),
            )
        )
    medallion.run(zone, warehouse, batch_id=f"backfill-{end_date}")
    return limits_by_domain["carts"]
