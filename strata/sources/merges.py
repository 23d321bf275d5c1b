"""Idempotent merges into warehouse tables.

Each merge creates the target table if it does not exist, and otherwise reads only the partitions of the source rows.
Source rows must be unique on the table's key, and a key never moves between partitions. Callers that already know
the affected `partitions` can pass them to avoid an extra scan.

Target keys are never broadcast: they grow with the table, and record hashes are far larger than Spark estimates.
The source keys that replace them are not broadcast either, since they grow with the load.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.scratch import materialize_with_metrics, persisted, scratch_scope
from strata.sources.tables import Table
from strata.sources.warehouse import Warehouse, get_partition_values


def insert_missing(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    partitions: Collection | None = None,
    pruning_filter: Column | None = None,
    packed: Mapping[str, Column] | None = None,
) -> int:
    """Append rows whose key is not in the table yet and return the inserted count. Existing rows are never updated.

    `pruning_filter` is a predicate that every source row satisfies, used to skip files when scanning the target keys.
    `packed` maps key columns to expressions that encode them compactly. Source rows must include each encoding as
    `packed_<column>`, which is used in the join key but not stored.
    """
    packed = packed or {}
    join_keys = [f"packed_{name}" if name in packed else name for name in table.key]
    packed_columns = {f"packed_{name}": value for name, value in packed.items()}
    if not warehouse.exists(table):
        return warehouse.replace(table, source_df.drop(*packed_columns))
    if table.partition_by and partitions is None:
        with persisted(source_df):
            return insert_missing(
                warehouse,
                table,
                source_df,
                get_partition_values(table, source_df),
                pruning_filter,
                packed,
            )
    target_df = warehouse.read(table, partitions).where(
        F.lit(True) if pruning_filter is None else pruning_filter
    )
    target_keys_df = (
        target_df.withColumns(packed_columns).select(join_keys).hint("merge")
    )
    if table.nullable_key:
        return warehouse.append(
            table,
            lookup_join(source_df, target_keys_df, join_keys, "left_anti").drop(
                *packed_columns
            ),
        )
    return warehouse.append(
        table,
        source_df.join(target_keys_df, join_keys, "left_anti").drop(*packed_columns),
    )


def filter_newer_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Return source rows whose key is new, or whose `version` columns exceed those of every target row with that key."""
    target_versions_df = target_df.select(
        F.struct(*key).alias("_held_key"), F.struct(*version).alias("_held_version")
    )
    is_stale = (F.struct(*key) == F.col("_held_key")) & (
        F.struct(*version) <= F.col("_held_version")
    )
    return source_df.join(target_versions_df.hint("merge"), is_stale, "left_anti")


def upsert(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    version: Sequence[str],
    partitions: Collection | None = None,
) -> None:
    """Upsert into a partitioned table, updating a row only if the source row's `version` columns are greater.

    Inserts and updates are identified first, using only keys and versions. Only their partitions are rewritten.
    """
    if not warehouse.exists(table):
        warehouse.replace(table, source_df)
    elif partitions is None:
        with persisted(source_df):
            upsert(
                warehouse,
                table,
                source_df,
                version,
                get_partition_values(table, source_df),
            )
    elif partitions:
        with scratch_scope(warehouse.spark):
            updates_df = filter_newer_rows(
                source_df, warehouse.read(table, partitions), table.key, version
            )
            updates_df, metrics = materialize_with_metrics(
                updates_df, changed=F.collect_set(table.partition_by)
            )
            if metrics["changed"]:
                target_df = warehouse.read(table, metrics["changed"])
                unchanged_df = lookup_join(
                    target_df,
                    updates_df.select(*table.key).hint("merge"),
                    table.key,
                    "left_anti",
                )
                warehouse.overwrite_partitions(
                    table,
                    unchanged_df.unionByName(updates_df, allowMissingColumns=True),
                )
