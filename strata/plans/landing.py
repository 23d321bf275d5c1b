"""Raw-zone monitoring: completeness checks, new file detection and schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import EPOCH, ceil_timestamp
from strata.functions.records import json_type
from strata.operators.joins import union_all
from strata.plans.bronze import explode_json_records, parse_files
from strata.scratch import materialize_with_count
from strata.sources.raw_zone import is_json_object
from strata.sources.schemas import DOMAINS

POLL_INTERVAL = timedelta(minutes=15)


def count_files_per_domain(
    listing: DataFrame, domains: Sequence[str] = DOMAINS
) -> DataFrame:
    """Count the JSON files for each expected domain, regardless of their contents."""
    counts = [
        F.struct(
            F.lit(domain).alias("source_domain"),
            F.count_if(is_json_object(domain)).alias("n_objects"),
        )
        for domain in domains
    ]
    return (
        listing.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("is_present", F.col("n_objects") > 0)
    )


def find_triggering_polls(
    listing: DataFrame, watermark: datetime = EPOCH, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Return the polls that find JSON files newer than `watermark`, with the watermark before and after each.

    Files are grouped by the first poll at or after their modification time, so the window has only one row per poll.
    """
    polls = (
        listing.where(is_json_object() & (F.col("last_modified") > watermark))
        .groupBy(ceil_timestamp("last_modified", interval).alias("poll_at"))
        .agg(F.max("last_modified").alias("new_mark"), F.count("*").alias("n_new"))
    )
    previous_watermark = F.coalesce(
        F.lag("new_mark").over(Window.orderBy("poll_at")), F.lit(watermark)
    )
    return polls.select(
        "poll_at", previous_watermark.alias("previous_mark"), "new_mark", "n_new"
    )


def build_file_inventory(objects: DataFrame) -> DataFrame:
    """Count JSON files, bytes, records, malformed files and duplicate files per domain folder and snapshot.

    `snapshot_date` is null for keys without a valid date. Bodies are reduced to summary values during the scan.
    """
    return (
        parse_files(objects.where(is_json_object()))
        .selectExpr(
            "source_domain", "snapshot_date", "body", "array_size(records) AS n_records"
        )
        .groupBy("source_domain", "snapshot_date")
        .agg(
            F.count("*").alias("n_files"),
            F.sum(F.octet_length("body")).alias("n_bytes"),
            F.zeroifnull(F.sum("n_records")).alias("n_records"),
            F.count_if(F.col("n_records").isNull()).alias("n_unreadable"),
            (F.count("*") - F.count_distinct(F.sha2("body", 256))).alias("n_repeats"),
        )
    )


def profile_schema_drift(
    objects: DataFrame, run_time: datetime, domains: Sequence[str] = DOMAINS
) -> DataFrame:
    """List every field path and JSON type in the records, with its occurrence count and first and last snapshot.

    Records are flattened one nesting level at a time. Only objects and arrays are materialized for the next level;
    scalar values are aggregated map-side, so only the counts are shuffled.
    """
    records = explode_json_records(
        objects.where(reduce(or_, map(is_json_object, domains))), run_time
    )
    containers = records.selectExpr(
        "source_domain",
        "snapshot_date",
        "string(NULL) AS field_path",
        "record AS value",
    )
    levels, n_containers = [], None
    while n_containers != 0:
        children = _explode_containers(containers)
        levels.append(children.drop("value"))
        containers, n_containers = materialize_with_count(
            children.where(F.col("json_type").isin("object", "array"))
        )
    return (
        union_all(levels)
        .groupBy("source_domain", "field_path", "json_type")
        .agg(
            F.count("*").alias("n_values"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
        )
    )


def _explode_containers(containers: DataFrame) -> DataFrame:
    """Explode objects and arrays into one row per field or element, with its path and JSON type."""
    fields = F.map_entries(F.col("value").try_cast("map<string, variant>"))
    elements = F.transform(
        F.col("value").try_cast("array<variant>"),
        lambda element: F.struct(
            F.lit(None).cast("string").alias("key"), element.alias("value")
        ),
    )
    children = containers.select(
        "source_domain",
        "snapshot_date",
        "field_path",
        F.inline(F.coalesce(fields, elements)),
    )
    path = F.when(F.col("key").isNull(), F.concat("field_path", F.lit("[]"))).otherwise(
        F.concat_ws(".", "field_path", "key")
    )
    return children.withColumns(
        {"field_path": path, "json_type": json_type(F.col("value"))}
    ).drop("key")
