"""Test the predefined queries and the pipeline on the sample corpus and on synthetic cases."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from strata.llm import queries
from strata.llm.__main__ import main
from strata.llm.corpus import get_tokenizer_path
from strata.llm.license_notices import PHRASES, TEMPLATES
from strata.llm.token_counts import Vocabulary
from strata.scratch import materialized
from tests.comparing import assert_tables_equal
from tests.llm import plain
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_chat_formatting import VALID_ROLE_PATTERN
from tests.llm.test_packing import get_reference_token_ids
from tests.llm.test_token_counts import get_reference_token_counts
from tests.llm.test_toxicity import generate_labelled_texts, build_labels_df


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(sample) -> list[str]:
    return (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    "name",
    ["exact_duplicate_groups", "near_duplicate_groups", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.get_reference_sql(name)).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, sample).toArrow(), expected)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    scored_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1")
    rows = scored_df.join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 19 * confusion_matrix[0, 1]
    )


def test_packing_checksums_match_reference_token_ids(spark, sample, texts):
    expected_ids = [
        np.array([*ids, 0], "<u4") for ids in get_reference_token_ids(texts)
    ]
    pieces = queries.sequence_packing(spark, sample).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, expected_ids))
    assert all(
        piece.ids_crc32
        == zlib.crc32(expected_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


def test_token_counts_match_reference_tokenizer(spark, sample, texts):
    vocabulary = Vocabulary.from_sentencepiece(
        get_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    assert collect_by_doc_id(
        queries.document_token_counts(spark, sample), "n_tokens"
    ) == get_reference_token_counts(vocabulary, texts)


def test_repaired_chats_have_valid_role_order_and_preserve_turns(spark, sample):
    chats = {
        chat.conv_id: chat for chat in queries.repaired_chats(spark, sample).collect()
    }
    assert all(
        VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in chat.roles))
        for chat in chats.values()
    )
    for turn in pq.read_table(f"{sample}/conversations.parquet").to_pylist():
        assert turn["text"] in chats[turn["conv_id"]].text


def test_pii_digests_and_counts_match_reference_patterns(spark, sample, texts):
    count_columns = [f"n_{kind}" for kind in plain.PII_PATTERNS]
    actual = collect_by_doc_id(
        queries.personal_data_sanitisation(spark, sample),
        "spans",
        "base_sha256",
        *count_columns,
    )
    for text, (serialised_spans, digest, *counts) in zip(texts, actual, strict=True):
        spans = plain.personal_spans(text)
        expected_prefix = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        assert (
            serialised_spans.startswith(expected_prefix)
            and digest == hashlib.sha256(expected_prefix.encode()).hexdigest()
        )
        assert counts == [
            sum(span[2] == kind for span in spans) for kind in plain.PII_PATTERNS
        ]


def test_masks_sensitive_terms_in_documents_without_pii(spark, tmp_path):
    # The name and email address are synthetic test data.
    synthetic_texts = [f"{'so ' * n}Harbour q@mail.example" for n in range(6)] + [
        f"{'so ' * n}harbour" for n in range(4)
    ]
    synthetic_texts += [f"so {n}" for n in range(190)]
    documents(spark, synthetic_texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_doc_id(
        queries.personal_data_sanitisation(spark, str(tmp_path)),
        "spans",
        "sanitised_text",
    )
    assert actual[6:10] == [
        (
            f"email-related:{text.index('harbour')}:{len(text)}",
            text.replace("harbour", "[email-related]"),
        )
        for text in synthetic_texts[6:10]
    ]


def test_license_labels_match_brute_force(spark, sample, texts):
    def build_expected_row(text: str) -> tuple:
        n_words, phrase_matches, template_matches = plain.find_license_matches(
            text, TEMPLATES, PHRASES, 80
        )
        starts = [start for start, _ in phrase_matches] or [None]
        phrase_labels = {label for _, label in phrase_matches}
        label_strings = [
            ",".join(sorted(labels))
            for labels in (
                phrase_labels,
                phrase_labels | {label for _, label, _ in template_matches},
            )
        ]
        return (
            n_words,
            len(phrase_matches),
            starts[0],
            starts[-1],
            *label_strings,
            max([len(phrase_labels) > 0, *(m[2] for m in template_matches)]),
        )

    result_df = queries.license_labels(spark, sample)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == list(
        map(build_expected_row, texts)
    )


def test_boilerplate_removal_drops_recurring_lines_and_keeps_nearly_all_others(
    spark, sample, texts
):
    def count_texts_per_line(corpus: list[str]) -> Counter:
        return Counter(
            line
            for text in set(corpus)
            for line in set(text.split("\n"))
            if line.strip()
        )

    before = count_texts_per_line(texts)
    after = count_texts_per_line(
        collect_by_doc_id(queries.boilerplate_removal(spark, sample), "text")
    )
    assert max(before.values()) > 20
    assert not [
        line
        for line, n_texts in after.items()
        if n_texts >= (3 if len(line.strip()) >= 10 else 10)
    ]
    assert len(after) > 0.99 * len(before)


@pytest.mark.parametrize(
    "name", ["boilerplate_removal", "personal_data_sanitisation", "license_labels"]
)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, data_root, name, monkeypatch, capsys
):
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write_parquet(writer, path),
    )
    getattr(queries, name)(spark, f"{data_root}/sf0.001").explain()
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") > 2
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_query_runs_from_cli(spark, sample, texts, tmp_path):
    main(["document_token_counts", sample, str(tmp_path / "counts")])
    assert pq.read_table(tmp_path / "counts").num_rows == len(texts)


def write_tables(
    spark, data_dir, docs, labels: list[int], benchmark_texts: list[str]
) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    build_labels_df(spark, enumerate(labels)).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    documents(spark, benchmark_texts).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_pipeline_stage_removes_its_injected_cases(spark, tmp_path):
    rng = random.Random(1)
    posts, labels = generate_labelled_texts(1, 300)
    benchmark_text = generate_text(rng, 15)
    duplicated_text = generate_text(rng, 200)
    bodies = [generate_text(rng, 40) for _ in range(3)]
    injected_texts = [
        *(f"{body}\nShare this page" for body in bodies),
        duplicated_text,
        f"{duplicated_text} ba",
        f"ba ke {benchmark_text}",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*posts, *injected_texts, duplicated_text, "ba"],
            [*range(308), 303, None],
        )
    )
    data_dir = write_tables(spark, tmp_path, docs, labels, [benchmark_text])

    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialized(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    id_counts = [Counter(collect_by_doc_id(df, "doc_id")) for df in stage_dfs[:-1]]
    dropped_ids = [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [
        [doc_id for doc_id, is_toxic in enumerate(labels) if is_toxic],
        [],
        [303, 304],
        [305],
    ]
    final_texts = collect_by_doc_id(stage_dfs[-2], "text")
    assert final_texts[-7:] == [
        injected_texts[0],
        *bodies[1:],
        duplicated_text,
        None,
        "",
        "ba",
    ]
    assert sum(piece.length for piece in stage_dfs[-1].collect()) == sum(
        len(ids) + 1 for ids in get_reference_token_ids(final_texts)
    )
    assert Counter(
        corpus_pipeline.run(spark, data_dir).drop("ids").collect()
    ) == Counter(stage_dfs[-1].drop("ids").collect())


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents(spark, []), [], [])
        ).count()
        == 0
    )
