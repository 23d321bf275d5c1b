"""Test that retries after mid-task failures, such as executor loss, do not affect stored data or row counts."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from strata.scratch import materialize_with_count
from strata.sources.tables import Table
from tests.builders import collect_sorted

N_ROWS = 60
ALL_IDS = [(id,) for id in range(N_ROWS)]


@pytest.fixture
def flaky_rows(spark, settings):
    """Yield a DataFrame whose tasks each fail on their first attempt, after emitting most of their rows."""

    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        yield spark.range(N_ROWS, numPartitions=2).mapInArrow(fail_once, "id bigint")


@pytest.mark.parametrize("rebalance", [True, False])
def test_table_replace_writes_and_counts_each_row_exactly_once(
    warehouse, flaky_rows, rebalance
):
    table = Table("silver", "numbers", ("id",), "parity", rebalance)
    assert (
        warehouse.replace(table, flaky_rows.selectExpr("id", "id % 2 AS parity"))
        == N_ROWS
    )
    assert collect_sorted(warehouse.read(table), "id") == ALL_IDS


def test_materialize_writes_and_counts_each_row_exactly_once(flaky_rows):
    df, n_rows = materialize_with_count(flaky_rows)
    assert (collect_sorted(df), n_rows) == (ALL_IDS, N_ROWS)


def test_raw_zone_writes_and_counts_each_file_exactly_once(zone, flaky_rows):
    objects_df = flaky_rows.selectExpr(
        "concat('shop/carts/', id, '.json') AS object_key", "string(id) AS body"
    )
    assert zone.put(objects_df) == zone.listing().count() == N_ROWS
    assert collect_sorted(zone.read(), "body") == sorted(
        (str(id),) for id in range(N_ROWS)
    )
