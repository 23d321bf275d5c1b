"""Predict a product's category from its title and description using multinomial naive Bayes.

The model consists only of word counts per category. Subtracting a product's own counts gives exactly
the model trained without it, so a single training pass yields leave-one-out predictions for all products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import extract_words
from strata.operators.joins import lookup_join
from strata.operators.ranking import latest_per
from strata.scratch import materialized

# Sentinel word added once to every product. Its counts give the category sizes, and it makes every
# category a candidate even for products with no known words.
_ANY_PRODUCT = ""


def predict(products: DataFrame) -> DataFrame:
    """Return each product's latest `category` and its `predicted_category` (null if no other product is labelled)."""
    text = F.concat_ws(" ", "title", "description")
    latest_products = latest_per(products, ["product_id"], ["snapshot_date"])
    tokenized = materialized(
        latest_products.select(
            "product_id", "category", extract_words(text).alias("words")
        )
    )
    product_word_counts = (
        tokenized.withColumn("word", F.explode(F.array_append("words", _ANY_PRODUCT)))
        .groupBy("product_id", "category", "word")
        .agg(F.count("*").alias("n_own"))
    )
    model_counts = materialized(
        product_word_counts.groupBy(
            "word", F.nullif("category", F.lit("")).alias("candidate")
        ).agg(F.sum("n_own").alias("n_all"))
    )
    # The vocabulary includes both labelled and unlabelled text, so its size causes no label leakage.
    vocab_size = model_counts.agg(F.count_distinct("word")).scalar()
    model_counts = model_counts.where(F.col("candidate").isNotNull())

    is_own_category = F.col("candidate").eqNullSafe(F.col("category"))
    n_other = F.col("n_all") - F.when(is_own_category, F.col("n_own")).otherwise(0)
    is_word = F.col("word") != _ANY_PRODUCT
    # Sum in fixed point (integer millionths) so that row order cannot change the result of a near tie.
    scaled_score = F.when(
        is_word, F.col("n_own") * F.floor(F.log1p(n_other) * 1e6)
    ).otherwise(0)
    word_scores = (
        lookup_join(product_word_counts, model_counts, ["word"], "inner")
        .groupBy("product_id", "candidate")
        .agg(
            (F.sum(scaled_score) / 1e6).alias("word_score"),
            F.max(F.when(~is_word, n_other)).alias("n_examples"),
        )
    )
    lengths = tokenized.select(
        "product_id", "category", F.size("words").alias("length")
    )
    category_totals = model_counts.groupBy("candidate").agg(
        F.sum(F.when(is_word, F.col("n_all")).otherwise(0)).alias("volume")
    )
    other_total = F.col("volume") - F.when(is_own_category, F.col("length")).otherwise(
        0
    )
    score = (
        F.log("n_examples")
        + F.col("word_score")
        - F.col("length") * F.log(other_total + vocab_size)
    )
    best = F.max(
        F.when(F.col("n_examples") > 0, F.struct(score.alias("score"), "candidate"))
    )
    return (
        lookup_join(
            lengths.join(word_scores, "product_id", "left"),
            category_totals,
            ["candidate"],
        )
        .groupBy("product_id", "category")
        .agg(best["candidate"].alias("predicted_category"))
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the leave-one-out accuracy over labelled products."""
    labelled = predictions.where(F.col("category") != "")
    return labelled.agg(
        F.avg(F.col("predicted_category").eqNullSafe(F.col("category")).cast("int"))
    ).first()[0]
