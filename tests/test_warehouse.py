from __future__ import annotations

import dataclasses

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from strata.session import create_literal_df
from strata.sources.merges import insert_missing, upsert
from strata.sources.tables import Table
from strata.sources.warehouse import TableNotFoundError
from tests.builders import (
    noon_plus,
    list_data_files,
    list_active_files,
    collect_sorted,
    week,
)

STOCK_TABLE = Table("silver", "stock", ("id", "day"), "day")


@pytest.fixture
def stock(spark):
    """Return a factory that builds a stock DataFrame from (id, level, week number) tuples."""
    schema = "id int, level int, day date"
    return lambda *rows: create_literal_df(
        spark,
        [(item_id, level, week(week_no)) for item_id, level, week_no in rows],
        schema,
    )


def collect_stock_levels(df) -> list[tuple]:
    return collect_sorted(df, "id", "level")


def test_table_is_partitioned_in_catalog_and_recoverable_from_files(
    spark, warehouse, stock
):
    assert warehouse.replace(STOCK_TABLE, stock((1, 5, 0), (2, 6, 1))) == 2
    warehouse.append(STOCK_TABLE, stock((3, 7, 2)))
    table_name = warehouse.qualified_name(STOCK_TABLE)
    assert spark.table(table_name).columns == ["id", "level", "day"]
    catalog_tables = spark.catalog.listTables(f"{warehouse.prefix}silver")
    [external_table] = [
        table for table in catalog_tables if table.tableType == "EXTERNAL"
    ]
    columns = spark.catalog.listColumns(
        f"{external_table.database}.{external_table.name}"
    )
    assert [column.name for column in columns if column.isPartition] == ["day"]
    unregistered_warehouse = dataclasses.replace(
        warehouse, prefix=f"again_{warehouse.prefix}"
    )
    assert collect_stock_levels(
        spark.table(unregistered_warehouse.qualified_name(STOCK_TABLE))
    ) == [(1, 5), (2, 6), (3, 7)]


def test_failed_rebuild_leaves_table_unchanged(spark, warehouse, stock):
    warehouse.replace(STOCK_TABLE, stock((1, 5, 0)))
    failing_df = spark.range(9).select(
        "id", (1 / (F.col("id") - 8)).alias("level"), F.lit(week(0)).alias("day")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(STOCK_TABLE, failing_df)
    assert collect_stock_levels(warehouse.read(STOCK_TABLE)) == [(1, 5)]
    assert len(warehouse.history(STOCK_TABLE)) == 1


def test_failed_partition_overwrite_leaves_table_unchanged(spark, warehouse, stock):
    warehouse.replace(STOCK_TABLE, stock((1, 5, 0), (2, 6, 1)))
    failing_df = spark.range(9).selectExpr(
        "int(id)", "int(1 / (id - 8)) AS level", f"DATE '{week(0)}' AS day"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.overwrite_partitions(
            dataclasses.replace(STOCK_TABLE, rebalance=False), failing_df, [week(1)]
        )
    assert collect_stock_levels(warehouse.read(STOCK_TABLE)) == [(1, 5), (2, 6)]


def test_time_travel_by_version_and_timestamp(warehouse, stock):
    warehouse.replace(STOCK_TABLE, stock((1, 5, 0), (2, 6, 1)), noon_plus(days=0))
    warehouse.replace(STOCK_TABLE, stock((1, 9, 0)), noon_plus(days=2))
    warehouse.replace(STOCK_TABLE, stock(), noon_plus(days=4))
    assert [
        (version.version_no, version.n_rows)
        for version in warehouse.history(STOCK_TABLE)
    ] == [(1, 2), (2, 1), (3, 0)]
    assert collect_stock_levels(warehouse.read(STOCK_TABLE)) == []
    assert collect_stock_levels(
        warehouse.read(STOCK_TABLE, version=warehouse.version(STOCK_TABLE, 1))
    ) == [(1, 5), (2, 6)]
    assert [
        warehouse.version(STOCK_TABLE, as_of=noon_plus(days=day)).version_no
        for day in range(6)
    ] == [1, 1, 2, 2, 3, 3]
    for missing_version_kwargs in (
        {"version_no": 0},
        {"version_no": 4},
        {"as_of": noon_plus(microseconds=-1)},
    ):
        with pytest.raises(TableNotFoundError):
            warehouse.version(STOCK_TABLE, **missing_version_kwargs)


def test_overwrite_clears_target_partitions_without_new_rows_and_preserves_others(
    warehouse, stock
):
    warehouse.replace(STOCK_TABLE, stock((1, 5, 0), (2, 6, 1), (3, 7, 2)))
    files_before = list_active_files(warehouse, STOCK_TABLE, week(2))
    warehouse.overwrite_partitions(
        STOCK_TABLE, stock((4, 8, 0)), [week(0), week(1), week(7)]
    )
    assert collect_stock_levels(warehouse.read(STOCK_TABLE)) == [(3, 7), (4, 8)]
    assert collect_stock_levels(
        warehouse.read(STOCK_TABLE, version=warehouse.version(STOCK_TABLE))
    ) == [(3, 7), (4, 8)]
    assert list_active_files(warehouse, STOCK_TABLE, week(2)) == files_before


def test_adding_column_does_not_rewrite_files(warehouse, stock):
    warehouse.replace(STOCK_TABLE, stock((1, 5, 0)))
    files_before = list_active_files(warehouse, STOCK_TABLE)
    with_margin_df = stock((2, 6, 0)).withColumn("margin", F.lit(0.5))
    with pytest.raises(ValueError, match="margin"):
        warehouse.append(STOCK_TABLE, with_margin_df)
    warehouse.add_columns(STOCK_TABLE, StructField("margin", DoubleType()))
    warehouse.append(STOCK_TABLE, with_margin_df)
    warehouse.append(STOCK_TABLE, stock((3, 7, 1)))
    assert collect_sorted(warehouse.read(STOCK_TABLE), "id", "margin") == [
        (1, None),
        (2, 0.5),
        (3, None),
    ]
    assert files_before < list_active_files(warehouse, STOCK_TABLE)


def test_branch_starts_from_main_and_isolates_writes(warehouse, stock):
    warehouse.replace(STOCK_TABLE, stock((1, 5, 0)))
    branch = warehouse.on_branch("work")
    assert collect_stock_levels(branch.read(STOCK_TABLE)) == [(1, 5)]
    upsert(branch, STOCK_TABLE, stock((1, 6, 0), (2, 1, 1)), ["level"])
    assert collect_stock_levels(branch.read(STOCK_TABLE)) == [(1, 6), (2, 1)]
    assert collect_stock_levels(warehouse.read(STOCK_TABLE)) == [(1, 5)]


def test_publishing_branch_does_not_copy_files(spark, warehouse, stock):
    warehouse.replace(STOCK_TABLE, stock((1, 5, 0), (2, 6, 1), (3, 7, 2)))
    main_folder = warehouse.table_folder(STOCK_TABLE)
    main_files_before = list_data_files(main_folder)
    branch = warehouse.on_branch("work")
    branch.append(STOCK_TABLE, stock((4, 8, 1), (5, 9, 3)))
    branch.overwrite_partitions(STOCK_TABLE, stock(), [week(2)])
    expected = [(1, 5), (2, 6), (4, 8), (5, 9)]
    assert (
        collect_stock_levels(branch.read(STOCK_TABLE))
        == collect_stock_levels(spark.table(branch.qualified_name(STOCK_TABLE)))
        == expected
    )
    assert collect_stock_levels(
        branch.read(STOCK_TABLE, [week(0), week(2), week(3)])
    ) == [(1, 5), (5, 9)]
    assert collect_stock_levels(warehouse.read(STOCK_TABLE)) == [(1, 5), (2, 6), (3, 7)]

    files_before_publish = list_data_files(warehouse.root)
    warehouse.commit(STOCK_TABLE, branch.version(STOCK_TABLE))
    assert list_data_files(warehouse.root) == files_before_publish
    assert (
        collect_stock_levels(warehouse.read(STOCK_TABLE))
        == collect_stock_levels(spark.table(warehouse.qualified_name(STOCK_TABLE)))
        == expected
    )
    assert list_data_files(main_folder) == main_files_before


def test_column_added_on_branch_appears_in_main_after_publish(spark, warehouse, stock):
    warehouse.replace(STOCK_TABLE, stock((1, 5, 0)))
    branch = warehouse.on_branch("work")
    branch.add_columns(STOCK_TABLE, StructField("margin", DoubleType()))
    branch.append(STOCK_TABLE, stock((2, 6, 1)).withColumn("margin", F.lit(0.5)))
    assert collect_sorted(
        spark.table(branch.qualified_name(STOCK_TABLE)), "id", "margin"
    ) == [(1, None), (2, 0.5)]
    assert "margin" not in warehouse.read(STOCK_TABLE).columns
    warehouse.commit(STOCK_TABLE, branch.version(STOCK_TABLE))
    assert collect_sorted(warehouse.read(STOCK_TABLE), "id", "margin") == [
        (1, None),
        (2, 0.5),
    ]


def test_rebuild_on_branch_drops_partitions_inherited_from_main(
    spark, warehouse, stock
):
    warehouse.replace(STOCK_TABLE, stock((1, 5, 0)))
    branch = warehouse.on_branch("work")
    branch.append(STOCK_TABLE, stock((2, 6, 1)))
    branch.replace(STOCK_TABLE, stock((3, 7, 2)))
    assert (
        collect_stock_levels(branch.read(STOCK_TABLE))
        == collect_stock_levels(spark.table(branch.qualified_name(STOCK_TABLE)))
        == [(3, 7)]
    )


@pytest.mark.parametrize("name", ["", "../main", "Work", "7", "a; DROP TABLE b"])
def test_unsafe_branch_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.on_branch(name)


def test_unrelated_table_with_same_name_is_not_overwritten(spark, warehouse, stock):
    table_name = f"{warehouse.prefix}silver.stock"
    spark.sql(f"CREATE NAMESPACE {warehouse.prefix}silver")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(AnalysisException, match="stock"):
        warehouse.replace(STOCK_TABLE, stock((1, 5, 0)))
    assert spark.table(table_name).count() == 3


def test_insert_missing_matches_null_keys_and_keeps_stored_values(warehouse, stock):
    assert insert_missing(warehouse, STOCK_TABLE, stock((None, 1, 0), (1, 1, 0))) == 2
    assert (
        insert_missing(
            warehouse, STOCK_TABLE, stock((None, 2, 0), (1, 2, 0), (1, 2, 1))
        )
        == 1
    )
    assert collect_stock_levels(warehouse.read(STOCK_TABLE)) == [
        (None, 1),
        (1, 1),
        (1, 2),
    ]


def test_upsert_rewrites_only_changed_partitions(warehouse, stock):
    warehouse.replace(STOCK_TABLE, stock((1, 5, 0), (None, 5, 0), (2, 6, 1)))
    files_before = list_active_files(warehouse, STOCK_TABLE, week(0))
    upsert(warehouse, STOCK_TABLE, stock((1, 5, 0), (None, 4, 0), (2, 7, 1)), ["level"])
    assert collect_stock_levels(warehouse.read(STOCK_TABLE)) == [
        (None, 5),
        (1, 5),
        (2, 7),
    ]
    assert list_active_files(warehouse, STOCK_TABLE, week(0)) == files_before


def test_repeated_upserts_do_not_increase_file_count(spark, warehouse, stock):
    warehouse.replace(STOCK_TABLE, stock((1, 0, 0), (2, 0, 1)))
    file_counts = []
    for level in range(1, 9):
        upsert(warehouse, STOCK_TABLE, stock((1, level, 0)), ["level"])
        file_counts.append(len(list_data_files(warehouse.root, "*")))
    assert len(set(file_counts)) == len(warehouse.history(STOCK_TABLE)) == 1
    assert collect_stock_levels(spark.table(warehouse.qualified_name(STOCK_TABLE))) == [
        (1, 8),
        (2, 0),
    ]


def test_branch_writes_after_publish_do_not_affect_main(warehouse, stock):
    branch = warehouse.on_branch("work")
    branch.replace(STOCK_TABLE, stock((1, 5, 0)))
    warehouse.commit(STOCK_TABLE, branch.version(STOCK_TABLE))
    branch.append(STOCK_TABLE, stock((2, 6, 0)))
    assert (
        collect_stock_levels(warehouse.read(STOCK_TABLE)),
        collect_stock_levels(branch.read(STOCK_TABLE)),
    ) == ([(1, 5)], [(1, 5), (2, 6)])
