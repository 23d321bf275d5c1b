"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains the documents, labels and benchmark tables. Each stage reads the previous stage's output, which is
materialized in shared storage. Every stage except the last preserves its input columns and returns an empty DataFrame
for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import (
    corpus_job,
    read_corpus_table,
    get_tokenizer_path,
    read_training_labels,
)
from strata.llm.decontamination import remove_contaminated
from strata.llm.jaccard_join import remove_near_duplicates
from strata.llm.line_templates import remove_recurring_lines
from strata.llm.packing import pack_documents
from strata.llm.queries import PACKING_TOKENIZER
from strata.llm.steps import stored_steps
from strata.llm.toxicity import train_toxicity, remove_toxic
from strata.scratch import materialized, scratch_scope
from strata.session import build_session


@corpus_job
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on labelled documents and drop those it flags. Null and empty texts are kept."""
    return remove_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


@corpus_job
def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and recompute `n_chars`. Boilerplate-only documents are dropped; null texts are kept."""
    cleaned_df = remove_recurring_lines(docs, keep_emptied=False)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


@corpus_job
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles. Texts without words are kept."""
    return remove_near_duplicates(docs, shingle_words=5, percent=80)


@corpus_job
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ten-word span of a benchmark item, or a whole shorter item. Null texts are kept."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@corpus_job
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with token ids and a checksum. A null or empty text yields one EOS token."""
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


@corpus_job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Only the final output is retained in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with stored_steps(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs = materialized(stage(spark, docs, sf_dir))
        return persist_result(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the pieces of the sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
