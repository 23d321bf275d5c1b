"""Test the physical plan properties that the library relies on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.ranking import latest_per
from strata.plans import history, reports
from strata.plans.layers import Layers
from strata.sources import tables
from strata.sources.dataset import read_raw
from tests.builders import MONDAY


@pytest.fixture
def layers(spark, data_root) -> Layers:
    return Layers(read_raw(spark, f"{data_root}/sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_cart_headers_are_partially_deduplicated_before_single_shuffle(layers, plan_of):
    plan = plan_of(layers.carts)
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_category_sales_prunes_unused_product_columns(layers, plan_of):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(layers.category_sales, "formatted"))
    )
    assert "price" in read_schemas and not re.search(
        "title|description|image|rating", read_schemas
    )


def test_validation_and_date_filters_are_pushed_down(layers, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        plan_of(history.get_catalog_as_of(layers.products, MONDAY), "formatted"),
    )
    assert (
        "GreaterThanOrEqual(price,0.0)" in pushed_filters
        and f"LessThanOrEqual(snapshot_date,{MONDAY})" in pushed_filters
    )


def test_fact_plan_has_no_forced_broadcasts_or_python_udfs(layers, plan_of, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python|Arrow", plan_of(layers.fact)
        )


def test_fact_uses_one_sort_merge_join_per_dimension_when_broadcast_is_disabled(
    layers, plan_of, settings
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert plan_of(layers.fact).count("SortMergeJoin") == 2


def test_top_k_ranking_avoids_global_sort(layers, plan_of):
    plan = plan_of(
        reports.get_top_customers(layers.cart_items, layers.products, layers.users)
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_warehouse_reads_and_sql_queries_prune_partitions(
    spark, layers, warehouse, plan_of
):
    warehouse.replace(tables.PRODUCTS, layers.products)
    [input_file] = warehouse.read(tables.PRODUCTS, [MONDAY]).inputFiles()
    assert f"snapshot_date={MONDAY}" in input_file
    sql_df = spark.sql(
        f"SELECT * FROM {warehouse.qualified_name(tables.PRODUCTS)} WHERE snapshot_date = '{MONDAY}'"
    )
    assert re.search(f"PartitionFilters: .*{MONDAY}", plan_of(sql_df, "formatted"))


def test_skew_join_is_optimized_between_deduplicated_dimension_and_aggregation(
    spark, plan_of, settings
):
    lines_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id) AS user_id", "rand(1) AS x"
    )
    users_df = latest_per(
        spark.range(100).selectExpr("id AS user_id", "rand(2) AS age"),
        ["user_id"],
        ["age"],
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(skew_conf):
        totals_df = (
            lookup_join(lines_df, users_df, ["user_id"])
            .groupBy("user_id")
            .agg(F.sum(F.col("x") + F.col("age")))
        )
        totals_df.toArrow()
        assert "skew=true" in plan_of(totals_df)
