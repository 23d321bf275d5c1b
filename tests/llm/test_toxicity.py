from __future__ import annotations

import pickle
import random

import pyarrow as pa
import pytest

from strata.llm.toxicity import train_toxicity, with_toxicity, remove_toxic
from strata.session import create_literal_df
from tests.builders import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults, and harmless words that contain or resemble them.
INSULTS = ("grubnik", "snorfle", "blaggart", "dunk")
LOOKALIKES = ("ungrubnikal", "snow", "blank", "redunkant")


def generate_labelled_texts(seed: int, n_texts: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    texts = []
    labels = [int(rng.random() < 0.2) for _ in range(n_texts)]
    for is_toxic in labels:
        words = generate_text(rng, rng.randint(20, 300)).split() + rng.choices(
            LOOKALIKES, k=2
        )
        words += rng.choices(INSULTS, k=is_toxic * (2 + len(words) // 60))
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts, labels


def build_labels_df(spark, rows):
    return create_literal_df(spark, list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_texts(1, 400)
    return train_toxicity(
        documents(spark, texts), build_labels_df(spark, enumerate(labels))
    )


def test_classifies_unseen_texts(spark, model):
    texts, labels = generate_labelled_texts(2, 400)
    predictions = collect_by_doc_id(
        with_toxicity(documents(spark, texts), pickle.loads(pickle.dumps(model))),
        "predicted",
    )
    assert (
        sum(prediction != label for prediction, label in zip(predictions, labels)) <= 2
    )


def test_only_windows_with_an_insult_pass_the_threshold(model):
    texts = [f"ba ke {word} li" for word in (*INSULTS, "GRUBNIK!", *LOOKALIKES)]
    _, gains = model.dictionaries.gains(pa.array(texts), model.window_words)
    assert (gains >= model.threshold).tolist() == [True] * 5 + [False] * 4


def test_training_does_not_depend_on_partitioning(spark, model):
    texts, labels = generate_labelled_texts(1, 400)
    docs = documents(spark, texts).repartition(5)
    labels_df = build_labels_df(spark, enumerate(labels)).repartition(3)
    assert train_toxicity(docs, labels_df) == model


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = generate_text(random.Random(3), 200_000)
    toxic_text = f"{clean_text} {' ba ke li mo nu '.join(INSULTS * 1000)}"
    assert collect_by_doc_id(
        with_toxicity(documents(spark, [clean_text, toxic_text]), model), "predicted"
    ) == [0, 1]


def test_handles_edge_case_texts_duplicate_rows_null_ids_and_conflicting_columns(
    spark, model
):
    scores = collect_by_doc_id(
        with_toxicity(documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert scores[:3] == [0, 0, 0] and all(0 <= score < 0.5 for score in scores)

    toxic_text = " ba ke li mo nu ra si ".join(INSULTS)
    docs = with_conflicting_columns(
        documents(
            spark,
            [toxic_text, toxic_text, "ba ke", "ba ke", None],
            [1, None, 1, 1, None],
        )
    )
    assert (
        with_toxicity(docs, model).columns
        == remove_toxic(docs, model).columns
        == docs.columns
    )
    assert collect_sorted(remove_toxic(docs, model), "doc_id", "text") == [
        (None, None),
        (1, "ba ke"),
        (1, "ba ke"),
    ]


@pytest.mark.parametrize("known", [[], [(0, 0), (1, None), (None, 1)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, known):
    docs = with_conflicting_columns(
        documents(spark, [*INSULTS, *EDGE_CASE_TEXTS, "ba " * 5000])
    )
    trained_model = train_toxicity(
        docs, with_conflicting_columns(build_labels_df(spark, known))
    )
    assert set(collect_by_doc_id(with_toxicity(docs, trained_model), "predicted")) == {
        0
    }


def test_conflicting_labels_resolve_to_toxic(spark, model):
    texts, labels = generate_labelled_texts(1, 400)
    conflicting_labels_df = build_labels_df(
        spark, [*enumerate(labels), *((doc_id, 0) for doc_id in range(400))]
    )
    assert train_toxicity(documents(spark, texts), conflicting_labels_df) == model


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        with_toxicity(
            docs, train_toxicity(docs, build_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )
