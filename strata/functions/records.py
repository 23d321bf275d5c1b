"""Column expressions for source records: casting JSON variants to a schema and fingerprinting typed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    VariantType,
)

# Matches a string (including a trailing `:null` for null-valued keys), a bracket or brace, or any other scalar.
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"(?::null)?|[\[\]{}]|[^"\[\]{},:]++'
_CHECKED_TYPES = (LongType, DoubleType, BooleanType)


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Only objects can be cast to a struct."""
    return value.try_cast("struct<_: boolean>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_names = {
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    type_lookup = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return F.when(is_object(value), "object").otherwise(
        F.coalesce(type_lookup[sql_type], F.lit("number"))
    )


def variant_to_map(col_name: str) -> Column:
    """Cast a variant column of JSON objects to a map from case-sensitive field names to variants."""
    return F.col(col_name).try_cast("map<string, variant>")


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type`, replacing incompatible values with null."""
    return cast_with_type_checks(
        value.try_cast(to_variant_schema(data_type)), data_type
    ).cast(data_type)


def canonical_json(value: str) -> Column:
    """Serialize a variant canonically for equality checks: null fields count as missing and numbers compare by value.

    Spark already serializes fields in sorted order and decimals without trailing zeros. Only numbers in scientific
    notation are parsed as doubles, and those are normalised to decimals here.
    """
    tokens = F.regexp_extract_all(F.to_json(value), F.lit(_JSON_TOKEN), 0)

    def normalise_number(token: Column) -> Column:
        as_decimal = token.try_cast("decimal(38,18)")
        is_double = token.rlike(r"^-?[0-9].*(E|\.0$)") & (
            as_decimal.cast("double") == token.try_cast("double")
        )
        return F.when(is_double, F.to_json(as_decimal.cast("variant"))).otherwise(token)

    return F.array_join(
        F.transform(
            F.filter(tokens, lambda token: ~token.endswith(":null")), normalise_number
        ),
        " ",
    )


def to_variant_schema(data_type: DataType) -> DataType:
    """Return `data_type` with its long, double and boolean types replaced by variants.

    Casting a variant directly to a number is too permissive: "12", true and 1.5 would all be coerced to ids.
    Records are therefore cast to this intermediate schema first and then passed to `cast_with_type_checks`.
    """
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_variant_schema(data_type.elementType))
    return VariantType() if isinstance(data_type, _CHECKED_TYPES) else data_type


def cast_with_type_checks(value: Column, data_type: DataType) -> Column:
    """Cast a value from `to_variant_schema(data_type)` to `data_type`, lowercasing field names.

    Invalid numeric or boolean values become null without affecting sibling fields or elements.
    """
    if isinstance(data_type, StructType):
        fields = [
            cast_with_type_checks(value[f.name], f.dataType).alias(f.name.lower())
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: cast_with_type_checks(element, data_type.elementType)
        )
    if isinstance(data_type, _CHECKED_TYPES):
        # Strings keep their quotes when serialized to JSON, so only actual numbers pass a numeric cast.
        as_json = F.to_json(value)
        is_castable = (
            as_json.isin("true", "false")
            if isinstance(data_type, BooleanType)
            else F.lit(True)
        )
        return F.when(is_castable, as_json.try_cast(data_type))
    return value


def fingerprint(schema: StructType) -> Column:
    """Return a hex SHA-256 hash of the columns in `schema`. Hashes match exactly when the values do.

    The columns are hashed as JSON, which distinguishes null from an empty string, a struct of nulls and an empty array.
    """
    columns = [
        _normalise_negative_zero(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}), 256)


def _normalise_negative_zero(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return value + 0.0
    if isinstance(data_type, StructType) and "double" in data_type.simpleString():
        fields = [
            _normalise_negative_zero(value[field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
