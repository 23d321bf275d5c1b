"""Toxicity classification based on compression distance.

Each text window is compressed twice, once with a toxic dictionary and once with a non-toxic one. A window is flagged
if the toxic dictionary saves at least a threshold number of bytes, and logistic regression maps the window counts to
a probability. The threshold and regression are calibrated on all labelled rows; only the dictionaries use a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.dictionaries import DictionaryPair
from strata.llm.expressions import text_or_empty
from strata.llm.sieve import bloom_prefilter
from strata.llm.steps import stored_steps
from strata.llm.workers import Columns, to_list_array, map_partitions, make_text_udf
from strata.operators.joins import lookup_join
from strata.scratch import materialized
from strata.session import create_literal_df

# Candidate thresholds for calibration, in bytes saved per window.
THRESHOLDS = (2, 3, 4, 5, 6, 8, 10, 14)
# Calibration bins documents by log window count, with this many bins per log unit.
_LEVELS_PER_UNIT = 16
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A picklable model holding the compression dictionaries, gain threshold and logistic regression weights."""

    dictionaries: DictionaryPair
    window_words: int
    threshold: int
    weights: tuple[float, ...]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 for texts with no words."""
        text_indices, gains = self.dictionaries.gains(texts, self.window_words)
        n_windows = np.bincount(text_indices, minlength=len(texts))
        n_flagged = np.bincount(
            text_indices[gains >= self.threshold], minlength=len(texts)
        )
        return pa.array(
            np.where(
                n_windows > 0,
                _sigmoid(_build_features(n_flagged, n_windows) @ self.weights),
                0.0,
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 8 << 20,
    window_words: int = 8,
) -> ToxicityModel:
    """Train a model on the `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Each class's dictionary is trained on a hash-based sample of at most `sample_rows` distinct, untruncated texts
    totalling at most `sample_bytes`. Null ids and null labels are ignored, and an id with conflicting labels is
    treated as toxic. If there are no toxic rows, the model never predicts toxic.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) > 0 AS toxic"
    ).dropna()
    with stored_steps(docs.sparkSession):
        doc_labels = materialized(
            valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
        )
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        labelled = bloom_prefilter(texts, doc_labels, ["doc_id"])
        sample = _sample_classes(
            labelled, doc_labels, sample_rows, sample_bytes
        ).repartition(1)
        trained = map_partitions(
            sample, _train_dictionary_pair, "target binary, ordinary binary"
        ).collect()
        dictionaries = (
            DictionaryPair(*map(bytes, trained[0]))
            if trained
            else DictionaryPair.train([], [])
        )
        histogram = _build_window_histogram(
            labelled, doc_labels, dictionaries, window_words
        )
    fits = {
        threshold: _fit_logistic_regression(histogram, index)
        for index, threshold in enumerate(THRESHOLDS)
    }
    threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(dictionaries, window_words, threshold, fits[threshold][1])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the full, untruncated text, so duplicate rows get the same score and other columns may
    be null. Null text and text with no words score 0. Does not shuffle.
    """
    scored = docs.withColumn("score", _score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `with_toxicity` predicts to be toxic, leaving the columns unchanged."""
    return docs.where(_score(docs, model) < 0.5)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.scores, "double")(text_or_empty())


def _sample_classes(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a bounded sample of each class. Selection uses hashes and sizes, so only sampled texts are shuffled."""
    hashed = texts.withColumns(
        {"hash": F.xxhash64("text"), "n_bytes": F.octet_length("text")}
    )
    sizes = lookup_join(hashed.drop("text"), labels, ["doc_id"], "inner").select(
        "hash", "n_bytes", "toxic"
    )
    sizes = materialized(sizes.distinct())
    sampled_rows = []
    for class_filter in (F.col("toxic"), ~F.col("toxic")):
        remaining_bytes = max_bytes
        for row in sizes.where(class_filter).orderBy("hash").limit(max_rows).collect():
            if row.n_bytes <= remaining_bytes:
                remaining_bytes -= row.n_bytes
                sampled_rows.append(tuple(row))
    sample_keys = create_literal_df(
        texts.sparkSession, sampled_rows, "hash long, n_bytes int, toxic boolean"
    )
    return (
        hashed.join(F.broadcast(sample_keys), ["hash", "n_bytes"])
        .select("hash", "text", "toxic")
        .distinct()
    )


def _train_dictionary_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())
    pair = DictionaryPair.train(
        *(
            [text for _, text, toxic in rows if toxic == label]
            for label in (True, False)
        )
    )
    yield [pair.target], [pair.ordinary]


def _build_window_histogram(
    texts: DataFrame, labels: DataFrame, dictionaries: DictionaryPair, window_words: int
) -> pa.Table:
    """Count labelled rows by class, threshold, and binned numbers of total and flagged windows.

    The bins are logarithmic, so the histogram's size is bounded regardless of the number of rows.
    """
    count_fn = partial(
        _count_windows, dictionaries=dictionaries, window_words=window_words
    )
    counts = texts.select(
        "doc_id",
        make_text_udf(texts.sparkSession, count_fn, "array<long>")("text").alias(
            "counts"
        ),
    )
    binned = lookup_join(materialized(counts), labels, ["doc_id"], "inner").select(
        "toxic",
        F.transform("counts", lambda n: F.round(F.log1p(n) * _LEVELS_PER_UNIT)).alias(
            "levels"
        ),
    )
    flagged = F.posexplode(F.slice("levels", 2, len(THRESHOLDS))).alias(
        "threshold", "flagged"
    )
    bins = binned.select("toxic", F.col("levels")[0].alias("windows"), flagged)
    return (
        bins.groupBy(bins.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in bins.columns])
    )


def _count_windows(
    texts: pa.Array, dictionaries: DictionaryPair, window_words: int
) -> pa.Array:
    """Return each text's total window count, followed by its flagged window count at each threshold."""
    text_indices, gains = dictionaries.gains(texts, window_words)
    counts = [
        np.bincount(text_indices[gains >= min_gain], minlength=len(texts))
        for min_gain in (-np.inf, *THRESHOLDS)
    ]
    return to_list_array(
        np.stack(counts, axis=1).ravel(), np.arange(len(texts) + 1) * len(counts)
    )


def _fit_logistic_regression(
    histogram: pa.Table, threshold_index: int
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression using Newton's method and return the loss and weights."""
    bins = histogram.filter(histogram["threshold"].to_numpy() == threshold_index)
    # Add one non-toxic pseudo-observation to keep the probability below 0.5 unless the labels indicate otherwise.
    toxic = np.append(bins["toxic"].to_numpy(), False)
    counts = np.append(bins["count"].to_numpy(), 1)
    n_flagged, n_windows = (
        np.expm1(bins[name].to_numpy() / _LEVELS_PER_UNIT)
        for name in ("flagged", "windows")
    )
    features = _build_features(np.append(n_flagged, 0), np.append(n_windows, 1))

    def loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, np.where(toxic, -1, 1) * (features @ weights))
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(40):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (counts * (toxic - probs)) - _RIDGE_PENALTY * weights
        )
        weights = min((weights + step / 2**halvings for halvings in range(6)), key=loss)
    return loss(weights), tuple(weights.tolist())


def _build_features(n_flagged: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    density = 4 * np.sqrt(n_flagged / (n_windows + 1))
    return np.stack(
        [np.ones(len(density)), np.log1p(n_flagged), np.log1p(n_windows), density],
        axis=1,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
