"""Corpus table readers, the train/holdout label split, and default Spark settings for corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import make_entry_point

TEXT_SETTINGS = {
    # Cap the Arrow batch size: by default a Python worker receives 10,000 documents at once and holds several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

# Decorator that marks a function taking a SparkSession as the entry point of a text-processing job.
corpus_job = make_entry_point(TEXT_SETTINGS)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, where `name` is documents, labels, benchmark or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, which is excluded from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").where(~held_out())


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "pass the folder of the tokenizer files, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)
