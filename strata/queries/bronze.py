"""Entry points for Bronze ingestion."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField

from strata.functions.records import variant_to_map
from strata.jobs import bronze as bronze_job
from strata.operators.joins import union_all
from strata.plans import bronze, open_schema, quality
from strata.queries.common import (
    FEBRUARY_START,
    INITIAL_FILES_CUTOFF,
    MARCH_START,
    RUN_TIME,
    create_scratch_zone,
)
from strata.session import entry_point, run_concurrently, create_literal_df
from strata.sources.dataset import read_raw, read_table
from strata.sources.raw_zone import is_json_object, get_key_prefix
from strata.sources.schemas import DOMAINS, get_api_schema, get_stored_schema
from strata.sources.tables import BRONZE, Table, open_records
from strata.sources.warehouse import Warehouse

_LINEAGE_COLUMNS = (
    "snapshot_date",
    "ingestion_ts",
    "source_file",
    "batch_id",
    "record_hash",
)
_PRODUCT_DELIVERIES = Table(
    "bronze", "product_deliveries", partition_by="snapshot_date"
)
_MARGIN_FIELD = StructField("margin", DoubleType())
_TRACKED_FIELDS_DDL = "id bigint, margin double, loyalty struct<member: boolean, points: bigint>, coupons array<string>"


@entry_point
def bronze_ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product files into Bronze, deduplicating records within each snapshot."""
    return _ingest_domain(spark, data_dir, "products")


@entry_point
def bronze_ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user files into Bronze, deduplicating records within each snapshot."""
    return _ingest_domain(spark, data_dir, "users")


@entry_point
def bronze_ingest_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the cart files into Bronze, deduplicating records within each snapshot."""
    return _ingest_domain(spark, data_dir, "carts")


@entry_point
def bronze_ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every domain with schema inference, and return each record as both JSON and a typed struct."""
    warehouse = Warehouse.scratch(spark)
    zone = create_scratch_zone(spark)
    zone.put(read_table(spark, data_dir, "landing_objects"))
    empty_df = _create_empty_schemaless_records(spark)
    typed_dfs = []
    for table in map(
        open_records, bronze_job.ingest_schemaless(warehouse, zone, run_time=RUN_TIME)
    ):
        if warehouse.exists(table):
            df = warehouse.read(table)
            source_cols = df.drop(*empty_df.columns).columns
            typed_dfs.append(
                df.select(
                    *empty_df.columns,
                    *(
                        [F.struct(*source_cols).alias(table.name)]
                        if source_cols
                        else []
                    ),
                )
            )
    return (
        union_all([empty_df, *typed_dfs])
        .withColumn("record", F.to_json("record"))
        .drop("stored_at")
    )


@entry_point
def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_START
) -> DataFrame:
    """Ingest each domain in two schemaless batches, and return the fields added by schema evolution."""
    warehouse = Warehouse.scratch(spark)
    zone = create_scratch_zone(spark)
    objects = read_table(spark, data_dir, "landing_objects").where(
        bronze.parse_key_domain().isin(*DOMAINS)
    )
    is_before_cutoff = F.col("last_modified") < cutoff
    products_table = open_records("products")
    zone.put(objects.where(is_before_cutoff))
    bronze_job.ingest_schemaless(warehouse, zone, batch_id="1", run_time=RUN_TIME)
    if warehouse.exists(products_table) and "margin" not in map(
        str.lower, warehouse.read(products_table).columns
    ):
        warehouse.add_columns(products_table, _MARGIN_FIELD)
    zone.put(objects.where(~is_before_cutoff))
    bronze_job.ingest_schemaless(warehouse, zone, batch_id="2", run_time=RUN_TIME)

    empty_df = _create_empty_schemaless_records(spark)
    existing_tables = filter(warehouse.exists, map(open_records, DOMAINS))
    bronze_dfs = [
        warehouse.read(table).select(empty_df.columns) for table in existing_tables
    ]
    tracked_schema = DataType.fromDDL(_TRACKED_FIELDS_DDL)
    n_fields = F.size(
        F.map_filter(
            variant_to_map("record"), lambda _, value: ~F.is_variant_null(value)
        )
    )
    return open_schema.with_typed_columns(
        union_all([empty_df, *bronze_dfs]), tracked_schema.fields
    ).select(
        "source_domain",
        "snapshot_date",
        "source_file",
        F.col("batch_id").cast("int").alias("load_step"),
        *tracked_schema.names,
        n_fields.alias("n_fields"),
    )


@entry_point
def bronze_insert_only_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY_START
) -> DataFrame:
    """Load records from before `cutoff`, merge an overlapping full load, and report which step inserted each row."""
    warehouse = Warehouse.scratch(spark)

    def merge_overlapping_batches(domain: str, records: DataFrame) -> DataFrame:
        for step, batch in enumerate(
            [records.where(F.col("loaded_at") < cutoff), records], start=1
        ):
            bronze_job.merge_parsed_records(
                warehouse, domain, batch.withColumn("load_step", F.lit(step))
            )
        return warehouse.read(BRONZE[domain])

    raw = read_raw(spark, data_dir)
    merged = dict(
        zip(
            raw,
            run_concurrently(
                spark,
                [partial(merge_overlapping_batches, *source) for source in raw.items()],
            ),
        )
    )
    return quality.union_domains(
        merged,
        "record_no",
        "id",
        "snapshot_date",
        "ingestion_ts",
        "batch_id",
        "load_step",
    )


@entry_point
def schema_add_column(
    spark: SparkSession, data_dir: str, cutoff: datetime = INITIAL_FILES_CUTOFF
) -> DataFrame:
    """Write product records from before `cutoff`, add the `margin` column, append the rest, and read the table back."""
    warehouse = Warehouse.scratch(spark)
    objects = read_table(spark, data_dir, "landing_objects").where(
        is_json_object("products")
    )
    is_before_cutoff = F.col("last_modified") < cutoff
    schema = get_api_schema("products")

    def append_batch(step: int, files: DataFrame) -> None:
        records = bronze.explode_json_records(files, RUN_TIME).where(
            F.col("record").isNotNull()
        )
        typed_df = bronze.with_source_fields(records, schema).drop("record")
        warehouse.append(
            _PRODUCT_DELIVERIES, typed_df.withColumn("load_step", F.lit(step))
        )

    append_batch(1, objects.where(is_before_cutoff))
    warehouse.add_columns(_PRODUCT_DELIVERIES, _MARGIN_FIELD)
    schema.add(_MARGIN_FIELD)
    append_batch(2, objects.where(~is_before_cutoff))
    deliveries = warehouse.read(_PRODUCT_DELIVERIES)
    return deliveries.select(
        "source_file", "snapshot_date", "id", "price", "margin", "load_step"
    )


def _ingest_domain(spark: SparkSession, data_dir: str, domain: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    zone = create_scratch_zone(spark)
    zone.put(
        read_table(spark, data_dir, "landing_objects").where(
            F.col("object_key").startswith(get_key_prefix(domain))
        )
    )
    if bronze_job.ingest(warehouse, zone, domain, run_time=RUN_TIME).n_stored:
        df = warehouse.read(BRONZE[domain])
    else:
        df = bronze.parse_declared_records(
            zone.read(domain), domain, bronze_job.MANUAL_BATCH, RUN_TIME
        ).limit(0)
    return df.select(*get_stored_schema(domain).names, *_LINEAGE_COLUMNS)


def _create_empty_schemaless_records(spark: SparkSession) -> DataFrame:
    empty_objects = create_literal_df(spark, [], "object_key string, body string")
    return open_schema.parse_schemaless_records(
        empty_objects, bronze_job.MANUAL_BATCH, RUN_TIME
    )
