"""Bronze layer: raw source records, deduplicated per snapshot, with lineage columns and a record hash."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.functions.arrays import let
from strata.functions.records import (
    fingerprint,
    is_object,
    cast_with_type_checks,
    to_variant_schema,
)
from strata.operators.ranking import get_earliest_per_key
from strata.sources.schemas import SOURCE_SYSTEM, get_api_schema, get_stored_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Metadata columns populated by the load rather than the source.
_LINEAGE_COLUMNS = (
    *("source_file", "source_domain", "snapshot_date", "ingestion_ts", "record_hash"),
    *("source_system", "batch_id", "loaded_at", "stored_at"),
)


def parse_key_domain() -> Column:
    """Extract the domain folder from `object_key`."""
    return F.expr("split_part(object_key, '/', 2)")


def parse_key_date() -> Column:
    """Extract the snapshot date from `object_key`, or null if it is missing or invalid."""
    return F.regexp_extract(
        "object_key", r"snapshot_date=(\d{4}-\d{2}-\d{2})", 1
    ).try_cast("date")


def parse_key_timestamp() -> Column:
    """Extract the ingestion timestamp from `object_key`, or null if it is missing or invalid."""
    return F.timestamp_millis(
        F.regexp_extract("object_key", r"ingestion_ts=(\d{1,15})(?!\d)", 1).try_cast(
            "bigint"
        )
    )


def parse_files(objects: DataFrame) -> DataFrame:
    """Parse each raw-zone object's key into metadata columns and its body into `records`, an array of variants.

    The body must be a JSON array of objects or a single object; otherwise `records` is null. Each record is a
    separate variant, so Spark's variant size limit applies per record rather than per file.
    """
    # The parser stops after the first JSON value, so append a random sentinel to detect trailing content.
    sentinel = uuid.uuid4().hex
    is_single = F.expr(
        "instr(body, '[') = 0 OR (instr(body, '{') > 0 AND instr(body, '{') < instr(body, '['))"
    )
    prefix = F.when(is_single, "[[").otherwise("[")
    suffix = F.when(is_single, "]").otherwise("")
    document = F.concat(prefix, "body", suffix, F.lit(f',["{sentinel}"]]'))

    def extract_records(parsed: Column) -> Column:
        values = F.get(parsed, 0)
        has_sentinel = F.get(F.get(parsed, 1), 0).try_cast("string") == sentinel
        return F.when(
            has_sentinel
            & ((F.size(values) == 1) | ~is_single)
            & F.forall(values, is_object),
            values,
        )

    return objects.select(
        "*",
        parse_key_domain().alias("source_domain"),
        parse_key_date().alias("snapshot_date"),
        parse_key_timestamp().alias("ingestion_ts"),
        let(
            F.from_json(document, "array<array<variant>>", _STRICT_JSON_OPTIONS),
            extract_records,
        ).alias("records"),
    )


def explode_json_records(objects: DataFrame, run_time: datetime) -> DataFrame:
    """Explode raw-zone objects into one row per record, with a variant `record` column and file lineage.

    A malformed file yields a single row with a null record. The snapshot date and ingestion timestamp
    each fall back to `run_time` if the object key has no valid value.
    """
    files = parse_files(objects).select(
        F.col("object_key").alias("source_file"),
        "source_domain",
        F.coalesce(
            "snapshot_date", F.lit(run_time.astimezone(timezone.utc).date())
        ).alias("snapshot_date"),
        F.coalesce("ingestion_ts", F.lit(run_time)).alias("ingestion_ts"),
        "records",
    )
    return files.selectExpr(
        "* EXCEPT (records)",
        "explode(coalesce(records, array(NULL::variant))) AS record",
    )


def with_source_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Extract the `schema` fields from `record` as typed columns. Missing values and type mismatches become null."""
    parsed = records.withColumn(
        "_fields", F.col("record").try_cast(to_variant_schema(schema))
    )
    fields = [
        cast_with_type_checks(F.col("_fields")[f.name], f.dataType).alias(
            f.name.lower()
        )
        for f in schema
    ]
    return parsed.select(*fields, *records.columns)


def parse_declared_records(
    objects: DataFrame,
    domain: str,
    batch_id: str,
    run_time: datetime,
    stored_columns: Iterable[StructField] = (),
) -> DataFrame:
    """Parse one domain's objects into Bronze rows, keeping duplicates. A malformed file yields one row with a null hash.

    Any `stored_columns` outside the declared schema and lineage columns are read from the source field of the same name.
    """
    schema = get_stored_schema(domain)
    extra_columns = [
        column
        for column in stored_columns
        if column.name not in (*schema.names, *_LINEAGE_COLUMNS)
    ]
    typed = with_source_fields(
        explode_json_records(objects, run_time),
        StructType([*get_api_schema(domain), *extra_columns]),
    )
    hashed = typed.withColumn(
        "record_hash", F.when(F.col("record").isNotNull(), fingerprint(schema))
    )
    renamed = hashed.drop("record").withColumnsRenamed(
        {column.name.lower(): column.name for column in extra_columns}
    )
    return with_load_metadata(renamed, batch_id, run_time)


def deduplicate_raw_records(raw: DataFrame, domain: str) -> DataFrame:
    """Deduplicate an already parsed table into Bronze rows, keeping each record's earliest load per snapshot.

    The hash is shuffled as binary (`packed_record_hash`) and hex-encoded afterwards.
    """
    hashed = raw.withColumn(
        "packed_record_hash", F.unhex(fingerprint(get_stored_schema(domain)))
    )
    deduplicated = get_earliest_per_key(
        hashed, ["packed_record_hash", "snapshot_date"], ["loaded_at", "record_no"]
    )
    return deduplicated.withColumn("record_hash", F.lower(F.hex("packed_record_hash")))


def deduplicate_file_records(
    records: DataFrame, dedup_dates: Collection, passthrough_dates: Collection
) -> DataFrame:
    """Deduplicate the snapshots in `dedup_dates`, preferring the earliest file. `passthrough_dates` skip the shuffle."""
    snapshot_date = F.col("snapshot_date")
    candidates = records.where(snapshot_date.isin(list(dedup_dates)))
    deduplicated = get_earliest_per_key(
        candidates, ["record_hash", "snapshot_date"], ["ingestion_ts", "source_file"]
    )
    return (
        deduplicated.unionByName(
            records.where(snapshot_date.isin(list(passthrough_dates)))
        )
        if passthrough_dates
        else deduplicated
    )


def with_load_metadata(
    records: DataFrame, batch_id: str, run_time: datetime
) -> DataFrame:
    """Add load metadata columns. `stored_at` breaks ties between loads with the same `run_time`."""
    return records.withColumns(
        {
            "source_system": F.lit(SOURCE_SYSTEM),
            "batch_id": F.lit(batch_id),
            "loaded_at": F.lit(run_time),
            "stored_at": F.current_timestamp(),
        }
    )
