"""Readers for the source tables in a directory of Parquet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import DOMAINS, SOURCE_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, *domains: str) -> dict[str, DataFrame]:
    """Read the raw tables for the given domains (all by default), keyed by domain."""
    return {
        domain: read_table(spark, data_dir, f"{domain}_raw")
        for domain in domains or DOMAINS
    }


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a stream of the Parquet files arriving in its directory, with its declared schema."""
    return spark.readStream.schema(SOURCE_TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
