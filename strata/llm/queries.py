"""Predefined jobs that run each operator on a directory's full tables. `sql/` holds the DuckDB reference queries."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chat_formatting import format_chats
from strata.llm.corpus import (
    corpus_job,
    held_out,
    read_corpus_table,
    get_tokenizer_path,
    read_training_labels,
)
from strata.llm.decontamination import compute_benchmark_overlap
from strata.llm.exact_dedup import find_exact_duplicates
from strata.llm.jaccard_join import find_similar_groups
from strata.llm.license_scan import scan_licenses
from strata.llm.line_templates import remove_recurring_lines
from strata.llm.packing import pack_documents
from strata.llm.personal_data import PII_DETECTORS
from strata.llm.sanitisation import SanitisationPolicy, sanitise_documents
from strata.llm.token_counts import Vocabulary, with_token_counts
from strata.llm.toxicity import train_toxicity, with_toxicity

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"


@corpus_job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    scored = with_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


@corpus_job
def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 1,024 tokens, and return the pieces with a checksum of their ids."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


@corpus_job
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    return find_similar_groups(
        _read_documents(spark, data_dir), shingle_words=3, percent=90
    ).drop("key", "first_key")


@corpus_job
def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as ChatML, after a minimum-cost repair of its roles."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


@corpus_job
def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text without the lines whose templates recur across documents."""
    cleaned = remove_recurring_lines(
        _read_documents(spark, data_dir), dropped_column="dropped_lines"
    )
    return cleaned.withColumn("n_dropped", F.size("dropped_lines").cast("long"))


@corpus_job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, count the words covered by a benchmark 10-gram and the benchmark items matched."""
    overlap = compute_benchmark_overlap(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


@corpus_job
def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in every document's most likely segmentation, using a 32,000-piece vocabulary."""
    vocabulary = Vocabulary.from_sentencepiece(
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return with_token_counts(_read_documents(spark, data_dir), vocabulary).drop("text")


@corpus_job
def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


@corpus_job
def personal_data_sanitisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII and the terms that disclose it in every document, and return the redacted text."""
    pii_kinds = [detector.name for detector in PII_DETECTORS]
    spans_by_kind = [
        F.expr(f"filter(spans, span -> span.kind = '{name}')") for name in pii_kinds
    ]
    term_spans = F.filter("spans", lambda span: ~span["kind"].isin(pii_kinds))

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.array_sort(
            F.transform(
                spans, lambda span: F.struct(span["kind"], span["start"], span["end"])
            )
        )
        return F.transform(
            sorted_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return sanitise_documents(
        _read_documents(spark, data_dir), SanitisationPolicy(everywhere=True)
    ).select(
        "doc_id",
        *[
            F.size(spans).cast("long").alias(f"n_{name}")
            for name, spans in zip(pii_kinds, spans_by_kind)
        ],
        F.sha2(F.concat_ws(",", *map(format_spans, spans_by_kind)), 256).alias(
            "base_sha256"
        ),
        F.concat_ws(",", *map(format_spans, [*spans_by_kind, term_spans])).alias(
            "spans"
        ),
        "sanitised_text",
    )


@corpus_job
def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences that it names or quotes. The score is its best template's containment."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(phrases.label, matches.label)), ',') AS labels",
        "IF(size(phrases) > 0, 1D, zeroifnull(array_max(matches.containment))) AS score",
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL for the named query's exact columns, written independently of the Spark implementation."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
