"""Data quality: source profiling, rows rejected by Silver, and reconciliation.

`raw` always maps each domain to its records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from strata.functions.dates import to_utc_date
from strata.operators.joins import lookup_join, union_all
from strata.plans.silver import (
    ENTRY_RULES,
    RECORD_RULES,
    combine_rules,
    get_rejection_reason,
    filter_valid_records,
    get_version_columns,
)
from strata.session import create_literal_df
from strata.sources.schemas import get_stored_schema

# No Silver row may match these predicates.
INVALID_PRODUCT_PREDICATE = "product_id IS NULL OR price < 0"
INVALID_ITEM_PREDICATE = "product_id IS NULL OR quantity <= 0"
INVALID_USER_PREDICATE = "user_id IS NULL"

_SNAPSHOT_KEY = ["source_domain", "snapshot_date"]


def union_domains(frames: Mapping[str, DataFrame], *columns: Column | str) -> DataFrame:
    """Union the selected columns across all domains, tagging each row with its `source_domain`."""
    return union_all(
        df.select(F.lit(domain).alias("source_domain"), *columns)
        for domain, df in frames.items()
    )


def count_rows_per_snapshot(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per domain and snapshot."""
    return (
        union_domains(raw, "snapshot_date")
        .groupBy(*_SNAPSHOT_KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def profile_ids(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count records, distinct ids and null ids per domain and snapshot."""
    return (
        union_domains(raw, "snapshot_date", "id")
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("id").alias("n_ids"),
            F.count_if(F.col("id").isNull()).alias("n_null_ids"),
        )
    )


def count_rule_violations(
    stage: str, products: DataFrame, items: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row with the counts of invalid products, cart lines and users. For Silver, all three must be 0.

    The predicates are pushed down to the scan, so row groups without violations are skipped using their statistics.
    """
    flags = [
        products.where(INVALID_PRODUCT_PREDICATE).selectExpr("true AS bad_products"),
        items.where(INVALID_ITEM_PREDICATE).selectExpr("true AS bad_items"),
        users.where(INVALID_USER_PREDICATE).selectExpr("true AS bad_users"),
    ]
    violations = union_all(flags)
    return violations.agg(
        F.lit(stage).alias("stage"),
        *[F.count_if(name).alias(name) for name in violations.columns],
    )


def count_raw_rule_violations(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Run `count_rule_violations` on uncleaned records, including duplicates and superseded versions."""
    entries = raw["carts"].select(F.explode("products").alias("entry"))
    return count_rule_violations(
        "raw",
        raw["products"].withColumnRenamed("id", "product_id"),
        entries.select(F.col("entry.productid").alias("product_id"), "entry.quantity"),
        raw["users"].withColumnRenamed("id", "user_id"),
    )


def get_rejected_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return every record (`entry_no` 0) and cart entry (numbered from 1) that Silver rejects, with the reason.

    `source_values` holds the rejected record or entry as JSON.
    """
    rejected = []
    for domain, records in raw.items():
        lineage = [
            F.lit(domain).alias("source_domain"),
            _get_record_key(records),
            "id",
            "snapshot_date",
            "batch_id",
        ]
        fields = F.struct(*get_stored_schema(domain).names)
        rejected.append(
            _select_rejected_rows(
                records.withColumn("entry_no", F.lit(0)),
                RECORD_RULES[domain],
                lineage,
                fields,
            )
        )
        if domain == "carts":
            entries = filter_valid_records(records, domain).select(
                "*", F.posexplode("products").alias("at", "entry")
            )
            numbered_entries = entries.withColumn("entry_no", F.col("at") + 1)
            rejected.append(
                _select_rejected_rows(
                    numbered_entries, ENTRY_RULES, lineage, F.col("entry")
                )
            )
    return union_all(rejected).distinct()


def profile_fields(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, blank and space-padded values per domain, snapshot and source field.

    Nested fields are identified by dotted path, and an empty array counts as blank. All fields are counted in one pass.
    """
    profiles = {}
    for domain, records in raw.items():
        counts = [
            _build_field_counts(path, data_type)
            for path, data_type in _iter_leaf_fields(get_stored_schema(domain))
        ]
        profiles[domain] = records.groupBy("snapshot_date").agg(
            F.array(*counts).alias("fields")
        )
    return union_domains(profiles, "snapshot_date", F.inline("fields"))


def detect_volume_anomalies(
    raw: Mapping[str, DataFrame],
    silver: Mapping[str, DataFrame],
    schedule: Sequence[date],
    window_size: int = 4,
    tolerance: float = 0.25,
) -> DataFrame:
    """Compare each snapshot's entity count with the median of the previous `window_size` snapshots and flag anomalies.

    `silver` maps each domain to its entity table. A snapshot that was delivered, or scheduled after the domain's first
    delivery, counts as 0 if it has no Silver rows. Unlike the mean, the median is robust to a single outlier week.
    """
    entity_counts = count_rows_per_snapshot(silver)
    expected = [(domain, day) for domain in raw for day in schedule]
    snapshots = [
        entity_counts,
        union_domains(
            raw, "snapshot_date", F.col("snapshot_date").alias("delivered")
        ).distinct(),
        create_literal_df(
            entity_counts.sparkSession,
            expected,
            "source_domain string, snapshot_date date",
        ),
    ]
    trailing_window = (
        Window.partitionBy("source_domain")
        .orderBy("snapshot_date")
        .rowsBetween(-window_size, -1)
    )
    median = F.expr(
        "(get(recent, int(size(recent) DIV 2)) + get(recent, int((size(recent) - 1) DIV 2))) / 2"
    )
    is_anomaly = F.abs(F.col("n_entities") - F.col("n_expected")) > tolerance * F.col(
        "n_expected"
    )
    return (
        union_all(snapshots)
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.min("delivered").alias("delivered"),
        )
        .withColumn(
            "first_delivered",
            F.min("delivered").over(Window.partitionBy("source_domain")),
        )
        .where("snapshot_date >= first_delivered")
        .withColumn(
            "recent", F.sort_array(F.collect_list("n_rows").over(trailing_window))
        )
        .select(
            *_SNAPSHOT_KEY,
            F.col("n_rows").alias("n_entities"),
            median.alias("n_expected"),
        )
        .withColumn("is_alert", is_anomaly.eqNullSafe(True))
    )


def check_snapshot_coverage(
    raw: Mapping[str, DataFrame], schedule: Sequence[date]
) -> DataFrame:
    """Classify each domain's snapshots as present, missing or unscheduled, and report their ingestion delays."""
    delay = F.datediff(to_utc_date("ingestion_ts"), "snapshot_date").alias("delay")
    keyed = {
        domain: records.select("*", _get_record_key(records))
        for domain, records in raw.items()
    }
    delivered = (
        union_domains(keyed, "snapshot_date", "id", "record_key", delay)
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            F.count_distinct("id").alias("n_entities"),
            F.count_distinct(F.when(F.col("delay") > 0, F.col("record_key"))).alias(
                "n_late_records"
            ),
            F.min("delay").alias("min_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    expected = [(domain, day, True) for domain in raw for day in schedule]
    scheduled = create_literal_df(
        delivered.sparkSession,
        expected,
        "source_domain string, snapshot_date date, is_scheduled boolean",
    )
    status = (
        F.when(F.col("is_scheduled").isNull(), "unscheduled")
        .when(F.col("n_entities").isNull(), "missing")
        .otherwise("present")
    )
    return delivered.join(scheduled, _SNAPSHOT_KEY, "full").select(
        *_SNAPSHOT_KEY,
        status.alias("status"),
        F.zeroifnull("n_entities").alias("n_entities"),
        F.zeroifnull("n_late_records").alias("n_late_records"),
        "min_delay_days",
        "max_delay_days",
    )


def reconcile_row_counts(
    raw: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile raw and Silver row counts per domain and snapshot. `silver` maps each domain to its entity table.

    Dropped rows are counted from the raw data and retained rows from Silver, so the two must add up to `n_raw`.
    """
    has_valid_lines = F.expr(f"exists(products, entry -> {combine_rules(ENTRY_RULES)})")
    flagged = union_all(
        records.select(
            F.lit(domain).alias("source_domain"),
            "snapshot_date",
            "id",
            F.struct(*get_version_columns(records)).alias("version"),
            F.expr(combine_rules(RECORD_RULES[domain]))
            .eqNullSafe(True)
            .alias("is_valid"),
            (
                ~has_valid_lines.eqNullSafe(True) if domain == "carts" else F.lit(False)
            ).alias("is_empty"),
        )
        for domain, records in raw.items()
    )
    distinct_records = flagged.groupBy(*flagged.columns).agg(
        F.count("*").alias("n_raw")
    )
    entities = distinct_records.groupBy(*_SNAPSHOT_KEY, "id", "is_valid").agg(
        F.sum("n_raw").alias("n_raw"),
        F.count("*").alias("n_records"),
        F.max_by("is_empty", "version").alias("is_empty"),
    )
    is_valid = F.col("is_valid")
    n_records = F.col("n_records")
    dropped_counts = entities.select(
        *_SNAPSHOT_KEY,
        "n_raw",
        (F.col("n_raw") - n_records).alias("n_copies"),
        F.when(~is_valid, n_records).alias("n_refused"),
        F.when(is_valid, n_records - 1).alias("n_superseded"),
        F.when(is_valid & F.col("is_empty"), 1).alias("n_emptied"),
    )
    combined = union_all(
        [
            dropped_counts,
            union_domains(silver, "snapshot_date", F.lit(1).alias("n_silver")),
        ]
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in _SNAPSHOT_KEY
    ]
    return combined.groupBy(*_SNAPSHOT_KEY).agg(*totals)


def check_referential_integrity(
    items: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Find products and users that cart lines reference but that are missing from that snapshot or all snapshots."""
    return _find_orphan_keys(items, products, "product").unionByName(
        _find_orphan_keys(items, users, "user")
    )


def _find_orphan_keys(items: DataFrame, dimension: DataFrame, entity: str) -> DataFrame:
    key = f"{entity}_id"
    orphans = (
        lookup_join(
            items,
            dimension.select(key, "snapshot_date"),
            [key, "snapshot_date"],
            "left_anti",
        )
        .groupBy(key)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("cart_id").alias("n_carts"),
            F.min("snapshot_date").alias("first_gap"),
            F.max("snapshot_date").alias("last_gap"),
        )
    )
    known_keys = dimension.select(key, F.lit(True).alias("_seen")).distinct()
    return orphans.join(known_keys, key, "left").select(
        F.lit(entity).alias("entity"),
        F.col(key).alias("entity_id"),
        F.col("_seen").isNull().alias("is_unknown"),
        *orphans.columns[1:],
    )


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType


def _build_field_counts(path: str, data_type: DataType) -> Column:
    is_blank = is_padded = "false"
    if isinstance(data_type, StringType):
        is_blank = f"trim({path}) = ''"
        is_padded = f"trim({path}) NOT IN ('', {path})"
    elif isinstance(data_type, ArrayType):
        is_blank = f"array_size({path}) = 0"
    return F.expr(
        f"struct('{path}' AS field, count(*) AS n_rows, count_if({path} IS NULL) AS n_null, "
        f"count_if({is_blank}) AS n_blank, count_if({is_padded}) AS n_padded)"
    )


def _get_record_key(records: DataFrame) -> Column:
    """Return the key identifying a record within a snapshot: `record_no`, or `record_hash` for file sources."""
    return F.col(
        "record_no" if "record_no" in records.columns else "record_hash"
    ).alias("record_key")


def _select_rejected_rows(
    df: DataFrame, rules: Mapping[str, str], lineage: list[Column | str], values: Column
) -> DataFrame:
    source_values = F.to_json(values, {"ignoreNullFields": "false"}).alias(
        "source_values"
    )
    rejected = df.withColumn("reason", get_rejection_reason(rules)).where(
        F.col("reason").isNotNull()
    )
    return rejected.select(*lineage, "entry_no", "reason", source_values)
