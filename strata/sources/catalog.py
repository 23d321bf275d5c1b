"""Spark catalog helpers that expose warehouse directories to SQL. All operations are idempotent."""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.sources import files


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_sql_string(files.get_absolute_path(spark, location))}"
        )


def create_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    partition_by: str | None,
    location: str,
) -> None:
    """Register a Parquet directory as an external table with dynamic partition overwrite."""
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    if spark.catalog.tableExists(name):
        # The existing definition predates an added column. The table is external, so dropping it keeps the files.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} "
        f"LOCATION {_quote_sql_string(files.get_absolute_path(spark, location))}"
    )
    if partition_by and (
        values := [
            dir_name.partition("=")[2] for dir_name in files.list_names(spark, location)
        ]
    ):
        partition_specs = " ".join(
            f"PARTITION ({partition_by} = {_quote_sql_string(value)})"
            for value in values
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")


def truncate_partition(spark: SparkSession, name: str, column: str, value: str) -> None:
    """Truncate a partition by overwriting it with an empty result."""
    nulls = ", ".join(["NULL"] * (len(spark.table(name).columns) - 1))
    spark.sql(
        f"INSERT OVERWRITE {name} PARTITION ({column} = {_quote_sql_string(value)}) SELECT {nulls} WHERE false"
    )


def create_view(spark: SparkSession, name: str, query: str, comment: str = "") -> None:
    """Create or replace a view. Spark raises an error if a table with the same name exists."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {_quote_sql_string(comment)} AS {query}"
    )


def get_table_comment(spark: SparkSession, name: str) -> str | None:
    """Return the comment on a table or view, or None if the table or view does not exist."""
    return (
        spark.catalog.getTable(name).description
        if spark.catalog.tableExists(name)
        else None
    )


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
