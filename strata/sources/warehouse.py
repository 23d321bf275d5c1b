"""The warehouse: plain partitioned Parquet tables, each exposed through a view.

    <root>/<layer>/<table>/<build>/<partition column>=<value>/*.parquet
    <root>/branches/<branch>/history/<layer>.<table>.json

Loads append to a table or overwrite some of its partitions in place, using Spark's `INSERT`. A rebuild writes
a new directory, adds an entry to the table's history and repoints the view, so it is atomic and earlier builds
stay readable. Work branches are copy-on-write: they read main's version of a table until they first write to it.
"""

from __future__ import annotations

import dataclasses
import logging
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from strata.scratch import new_scratch_path
from strata.sources import catalog, files
from strata.sources.tables import Table

log = logging.getLogger(__name__)

MAIN_BRANCH = "main"
# Input file size above which a load counts as large. Below it, the cost of rebalancing is negligible.
LARGE_LOAD_BYTES = 16 << 20


class TableNotFoundError(LookupError):
    """Raised when a table, or the requested version of it, does not exist."""


@dataclass(frozen=True)
class TableVersion:
    """A table history entry: the `build` directory, its `columns` as DDL, and its row count at commit time."""

    build: str
    columns: str
    n_rows: int
    version_no: int = 0
    committed_at: str = ""

    @property
    def schema(self) -> StructType:
        return DataType.fromDDL(self.columns)


@dataclass(frozen=True)
class Warehouse:
    """One branch of the warehouse stored at `root`. Each table supports only one writer at a time.

    `prefix` is prepended to every namespace name, so that several warehouses can share a catalog.
    """

    spark: SparkSession
    root: str
    branch: str = MAIN_BRANCH
    prefix: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.branch) or not re.fullmatch(
            r"[a-z0-9_]*", self.prefix
        ):
            raise ValueError(
                f"use only a-z, then 0-9 and _, in branch {self.branch!r} and prefix {self.prefix!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory, with isolated namespaces."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def on_branch(self, branch: str) -> Warehouse:
        """Return another branch of this warehouse. It falls back to main for tables it has not written."""
        return dataclasses.replace(self, branch=branch)

    @property
    def main(self) -> Warehouse:
        return self.on_branch(MAIN_BRANCH)

    def folder(self, *parts: str) -> str:
        """Return a path under this branch's metadata directory, e.g. for streaming checkpoints."""
        return "/".join([self.root, "branches", self.branch, *parts])

    def table_folder(self, table: Table, version: TableVersion | None = None) -> str:
        """Return the data directory of a table version, defaulting to the latest."""
        return f"{self.root}/{table.layer}/{table.name}/{(version or self.version(table)).build}"

    # Reading

    def exists(self, table: Table) -> bool:
        """Return whether the table can be read on this branch."""
        return bool(self.history(table))

    def written_tables(self) -> list[Table]:
        """Return the tables written on this branch, excluding those only inherited from main."""
        history_files = files.list_names(self.spark, self.folder("history"))
        return [Table.named(name.removesuffix(".json")) for name in history_files]

    def owns(self, table: Table) -> bool:
        """Return whether this branch may modify the table in place. Work branches cannot modify builds in main's history."""
        return self.branch == MAIN_BRANCH or self.version(table).build not in {
            entry.build for entry in self.main.history(table)
        }

    def partitions(self, table: Table) -> list[str]:
        """Return the table's partition values as strings."""
        return [
            name.partition("=")[2]
            for name in files.list_names(self.spark, self.table_folder(table))
        ]

    def read(
        self,
        table: Table,
        partitions: Collection | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the latest or a given version. If `partitions` is given, all others are pruned before file listing."""
        version = version or self.version(table)
        paths = [table_dir] = [self.table_folder(table, version)]
        if partitions is not None:
            partition_dirs = {f"{table.partition_by}={value}" for value in partitions}
            paths = [
                f"{table_dir}/{name}"
                for name in files.list_names(self.spark, table_dir)
                if name in partition_dirs
            ]
        df = (
            self.spark.read.schema(version.columns)
            .option("basePath", table_dir)
            .parquet(*paths)
        )
        return df.selectExpr(*map(catalog.identifier, version.schema.names))

    def count(self, table: Table) -> int:
        """Return the table's row count, or 0 if it does not exist."""
        return self.read(table).count() if self.exists(table) else 0

    def history(self, table: Table) -> list[TableVersion]:
        """Return the table's versions, oldest first. A work branch inherits main's history up to where it diverged."""
        versions = [
            TableVersion(**entry)
            for entry in files.read_json_lines(self.spark, self._history_file(table))
        ]
        return (
            versions
            if versions or self.branch == MAIN_BRANCH
            else self.main.history(table)
        )

    def version(
        self, table: Table, version_no: int | None = None, as_of: datetime | None = None
    ) -> TableVersion:
        """Return the latest version, the one numbered `version_no`, or the last committed at or before `as_of`."""
        for version in reversed(self.history(table)):
            within_cutoff = as_of is None or datetime.fromisoformat(
                version.committed_at
            ) <= as_of.astimezone(timezone.utc)
            if within_cutoff and version_no in (None, version.version_no):
                return version
        requested = (
            f"as of {as_of}"
            if as_of
            else "at all" if version_no is None else version_no
        )
        raise TableNotFoundError(
            f"{table} has no version {requested} on branch {self.branch}"
        )

    # Writing

    def replace(
        self, table: Table, df: DataFrame, committed_at: datetime | None = None
    ) -> int:
        """Create or rebuild the table as a new version, and return its row count."""
        version = TableVersion(
            f"{self.branch}_{uuid.uuid4().hex[:16]}", df.schema.toNullable().toDDL(), 0
        )
        output_df, observation = _prepare_for_write(table, df)
        output_df.write.parquet(
            self.table_folder(table, version), partitionBy=table.partition_by
        )
        self.commit(
            table,
            dataclasses.replace(version, n_rows=observation.get["n_rows"]),
            committed_at,
        )
        return observation.get["n_rows"]

    def commit(
        self, table: Table, version: TableVersion, committed_at: datetime | None = None
    ) -> None:
        """Commit an existing build, such as one from another branch, as the table's latest version."""
        history = self.history(table)
        if not history or history[-1].build != version.build:
            commit_ts = (
                (committed_at or datetime.now(timezone.utc))
                .astimezone(timezone.utc)
                .isoformat()
            )
            self._record(
                table,
                [
                    *history,
                    dataclasses.replace(
                        version, version_no=len(history) + 1, committed_at=commit_ts
                    ),
                ],
            )
            log.info(
                "%s on branch %s now holds %d rows", table, self.branch, version.n_rows
            )
        self.qualified_name(table)

    def append(self, table: Table, df: DataFrame) -> int:
        """Append to the table, creating it if needed, and return the number of rows written."""
        return (
            self._insert(table, df, overwrite=False)["n_rows"]
            if self.exists(table)
            else self.replace(table, df)
        )

    def overwrite_partitions(
        self, table: Table, df: DataFrame, partitions: Collection = ()
    ) -> int:
        """Overwrite the partitions in `df`, truncate any others in `partitions`, and return the number of rows written.

        All remaining partitions are left untouched. `df` may be derived from the table itself.
        """
        if not self.exists(table) or not table.partition_by:
            return self.replace(table, df)
        metrics = self._insert(table, df, overwrite=True)
        for value in (
            set(map(str, partitions))
            .intersection(self.partitions(table))
            .difference(metrics["partitions"])
        ):
            catalog.truncate_partition(
                self.spark, self._writable(table), table.partition_by, value
            )
        return metrics["n_rows"]

    def add_columns(self, table: Table, *columns: StructField) -> None:
        """Add columns to the table's schema without rewriting data files. They are null for existing rows."""
        schema = self.version(table).schema
        if duplicates := [
            column.name
            for column in columns
            if column.name.lower() in map(str.lower, schema.names)
        ]:
            raise ValueError(f"{table} already has the columns {duplicates}")
        self._writable(table)
        *earlier, latest = self.history(table)
        self._record(
            table,
            [
                *earlier,
                dataclasses.replace(
                    latest, columns=StructType([*schema, *columns]).toDDL()
                ),
            ],
        )
        self.qualified_name(table)

    # SQL

    def qualified_name(self, table: Table) -> str:
        """Return the table's qualified SQL name, registering its latest version in the catalog if needed."""
        view_name = self._sql_name(table)
        version = self.version(table)
        version_tag = f"{version.build} with {len(version.schema)} columns"
        if catalog.get_table_comment(self.spark, view_name) != version_tag:
            backing_table = f"{view_name}__{version.build}"
            table_dir = self.table_folder(table, version)
            self._create_namespace(table)
            catalog.create_table(
                self.spark,
                backing_table,
                version.columns,
                table.partition_by,
                table_dir,
            )
            columns = ", ".join(map(catalog.identifier, version.schema.names))
            catalog.create_view(
                self.spark,
                view_name,
                f"SELECT {columns} FROM {backing_table}",
                comment=version_tag,
            )
        return view_name

    def create_view(self, view: Table, query: str) -> str:
        """Create or replace a view in its layer's namespace, and return its qualified SQL name."""
        self._create_namespace(view)
        catalog.create_view(self.spark, self._sql_name(view), query)
        return self._sql_name(view)

    def _history_file(self, table: Table) -> str:
        return self.folder("history", f"{table}.json")

    def _record(self, table: Table, history: list[TableVersion]) -> None:
        files.write_json_lines(
            self.spark, self._history_file(table), map(dataclasses.asdict, history)
        )

    def _writable(self, table: Table) -> str:
        """Return the name of the catalog table to insert into. A work branch copies the table on first write."""
        if not self.owns(table):
            self.replace(table, self.read(table))
        return f"{self.qualified_name(table)}__{self.version(table).build}"

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> dict:
        """Insert by column name and return write metrics. Missing columns become null; unknown columns raise an error."""
        name = self._writable(table)
        schema = self.spark.table(name).schema
        if unknown_columns := set(df.columns) - set(schema.names):
            raise ValueError(
                f"{table} has no columns {sorted(unknown_columns)}; add them first"
            )
        output_df, observation = _prepare_for_write(
            table, df.to(schema), compact=overwrite
        )
        output_df.write.insertInto(name, overwrite)
        # Micro-batches run in a separate session, so refresh this session's cached table metadata.
        self.spark.catalog.refreshTable(name)
        return observation.get

    def _namespace(self, table: Table) -> str:
        return self.prefix + (
            table.layer
            if self.branch == MAIN_BRANCH
            else f"{table.layer}__{self.branch}"
        )

    def _create_namespace(self, table: Table) -> None:
        # Dropping a namespace deletes its location, so keep that separate from the data directory.
        catalog.create_namespace(
            self.spark, self._namespace(table), self.folder("namespaces", table.layer)
        )

    def _sql_name(self, table: Table) -> str:
        return f"{self._namespace(table)}.{table.name}"


def get_partition_values(table: Table, df: DataFrame) -> list[str]:
    """Return the distinct values of the table's partition column in `df`, as strings."""
    values_df = (
        df.select(table.partition_by)
        .distinct()
        .selectExpr(f"string({table.partition_by})")
    )
    return [value for (value,) in values_df.collect()]


def is_large_load(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's input files exceeds `LARGE_LOAD_BYTES`."""
    return files.exceeds_total_size(df.sparkSession, df.inputFiles(), LARGE_LOAD_BYTES)


def _prepare_for_write(
    table: Table, df: DataFrame, compact: bool = False
) -> tuple[DataFrame, Observation]:
    """Return `df`, rebalanced where needed to avoid small files, and an Observation for its write metrics.

    Unlike a repartition, a rebalance also splits oversized partitions. A large load into a `bulky` table is rebalanced
    only to `compact` the partitions that it rewrites.
    """
    should_rebalance = table.partition_by and table.rebalance
    if should_rebalance and table.bulky and not compact:
        should_rebalance = not is_large_load(df)
    output_df = df.hint("rebalance", table.partition_by) if should_rebalance else df
    partitions_expr = f"cast(collect_set({table.partition_by or 'NULL'}) AS array<string>) AS partitions"
    observation = Observation()
    return (
        output_df.observe(
            observation, F.expr("count(*) AS n_rows"), F.expr(partitions_expr)
        ),
        observation,
    )
