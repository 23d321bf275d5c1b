"""Bronze parsing and schema inference for domains without a declared schema.

The variant column `record` preserves every source value. Each field also gets a typed column, whose type is inferred
from the field's most common JSON type when it first appears. Incompatible values are null in the typed column but
remain in `record`. If the column name differs from the source field name, the column comment stores the original.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import datetime
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from strata.functions.records import (
    canonical_json,
    variant_to_map,
    json_type,
    cast_variant,
)
from strata.operators.ranking import latest_per
from strata.plans.bronze import explode_json_records, with_load_metadata

# A source that uses data as field names would cause unbounded schema growth. Beyond these limits, new fields are
# stored only in `record`, and nested values are stored as JSON strings.
MAX_COLUMNS = 1000
MAX_TYPE_CHARS = 10_000


def parse_schemaless_records(
    objects: DataFrame, batch_id: str, run_time: datetime
) -> DataFrame:
    """Return each ingested `record` with its lineage, plus one row with a null `record_hash` per unreadable file.

    Records are hashed by value: field order is ignored, null equals missing, and 1 equals 1.0.
    """
    records = explode_json_records(objects, run_time).withColumn(
        "record_hash", F.sha2(canonical_json("record"), 256)
    )
    return with_load_metadata(records, batch_id, run_time)


def infer_new_columns(
    records: DataFrame, known: Sequence[StructField]
) -> list[StructField]:
    """Infer columns for `record` fields that have a non-null value and are not in `known`, most frequent first."""
    values = records.select(F.explode(variant_to_map("record"))).where(
        ~F.col("key").isin([*map(_get_field_name, known)])
    )
    type_counts = (
        values.groupBy("key", json_type(F.col("value")).alias("kind"))
        .agg(
            F.count("*").alias("n_values"),
            F.schema_of_variant_agg("value").alias("sql_type"),
        )
        .where("kind != 'null'")
        .withColumn(
            "sql_type",
            F.expr(f"if(length(sql_type) > {MAX_TYPE_CHARS}, 'STRING', sql_type)"),
        )
    )
    dominant_types = latest_per(type_counts, ["key"], ["n_values", "kind"]).orderBy(
        F.desc("n_values"), "key"
    )
    used_names = {
        name.lower() for name in [*records.columns, *(column.name for column in known)]
    }
    columns = []
    for field in dominant_types.limit(max(MAX_COLUMNS - len(known), 0)).collect():
        name = _make_unique_column_name(field.key, records.columns, used_names)
        used_names.add(name.lower())
        data_type = _to_parquet_compatible_type(
            DataType.fromDDL(field.sql_type.replace("OBJECT<", "STRUCT<"))
        )
        columns.append(
            StructField(
                name,
                data_type,
                metadata={} if name == field.key else {"comment": field.key},
            )
        )
    return columns


def with_typed_columns(records: DataFrame, columns: Sequence[StructField]) -> DataFrame:
    """Add each of `columns` by extracting its field from `record` and casting it to the column's type."""

    def extract_column(column: StructField) -> Column:
        value = cast_variant(F.col("_fields")[_get_field_name(column)], column.dataType)
        return value.alias(column.name, metadata=column.metadata)

    return records.withColumn("_fields", variant_to_map("record")).select(
        *map(extract_column, columns), *records.columns
    )


def _get_field_name(column: StructField) -> str:
    return column.metadata.get("comment", column.name)


def _make_unique_column_name(
    field_name: str, reserved_names: Collection[str], used_names: Collection[str]
) -> str:
    """Sanitize a field name and resolve collisions with existing columns.

    Spark column names are case-insensitive, so `userid` becomes `userid_2` if `userId` already exists.
    """
    name = re.sub(r"\W", "_", field_name)
    if name.lower() in reserved_names or not name[:1].isalpha():
        name = f"record_{name}"
    return next(
        candidate
        for candidate in chain([name], (f"{name}_{n}" for n in count(2)))
        if candidate.lower() not in used_names
    )


def _to_parquet_compatible_type(inferred: DataType) -> DataType:
    """Fall back to strings for what Parquet cannot store: mixed types, empty objects and case-only name collisions."""
    if isinstance(inferred, StructType):
        if len({name.lower() for name in inferred.names if name.isidentifier()}) < max(
            len(inferred), 1
        ):
            return StringType()
        return StructType(
            [
                StructField(field.name, _to_parquet_compatible_type(field.dataType))
                for field in inferred
            ]
        )
    if isinstance(inferred, ArrayType):
        return ArrayType(_to_parquet_compatible_type(inferred.elementType))
    if isinstance(inferred, (VariantType, NullType)):
        return StringType()
    return DoubleType() if isinstance(inferred, DecimalType) else inferred
