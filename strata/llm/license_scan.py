"""Detect license notices with an exact set containment join, using only built-in Spark functions.

Tokens are word bigrams, so matching tolerates line wrapping, punctuation and minor rewording. Texts are split into
overlapping blocks twice as long as the longest template, so every notice falls entirely within one block. A block
matches a template if it contains enough of its tokens. The filters come from Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection" (2008), and produce no false negatives:

- Prefix filter: with tokens ordered by corpus frequency, a block must contain one of the template's rarest tokens.
- Length filter: a block must have at least the required number of tokens.
- Positional filter: a block must have enough tokens remaining from a shared token onward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.expressions import (
    extract_alphanumeric_words,
    ascii_lower,
    text_or_empty,
)
from strata.llm.license_notices import PHRASES, TEMPLATES
from strata.llm.steps import stored_steps
from strata.scratch import materialized
from strata.session import create_literal_df

# (label, text) pairs.
LicenseTexts = Sequence[tuple[str, str]]

# License texts are broadcast, so their total size is capped. All commonly used licenses combined are far smaller.
MAX_LICENSE_TEXT_CHARS = 4_000_000


def scan_licenses(
    docs: DataFrame,
    templates: LicenseTexts = TEMPLATES,
    phrases: LicenseTexts = PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Return one row per input row with `doc_id`, `n_words` and the sorted arrays `phrases` and `matches`.

    Texts are split into words on ASCII punctuation and whitespace, with A to Z lowercased. Word positions are
    zero-based. `phrases` contains the position (`word`) and `label` of each exact phrase match. `matches` contains the
    `first_word`, `label` and `containment` of each block with at least `percent` percent of a template's tokens.

    A null or empty text has no words and no matches. Texts may have any length. Every matching template is listed, so
    no tie-breaking is needed. Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("the containment must be between 1 and 100 percent")
    with stored_steps(docs.sparkSession) as persist_result:
        license_tokens, stride = _tokenize_license_texts(
            docs.sparkSession, templates, phrases
        )
        vocabulary = F.broadcast(
            license_tokens.select("first", "second", "token").distinct()
        )
        rows = docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            text_or_empty().alias("text"),
        )
        # In a single scan, keep the in-vocabulary tokens plus the first row of every text, even if it has no words.
        doc_tokens = (
            _tokenize(rows)
            .join(vocabulary, ["first", "second"], "left")
            .where("token IS NOT NULL OR place = 0")
        )
        doc_tokens = materialized(
            doc_tokens.select("row", "doc_id", "n_words", "place", "token")
        )

        hits = doc_tokens.where("token IS NOT NULL").select("row", "place", "token")
        return persist_result(
            doc_tokens.where("place = 0")
            .join(_match_phrases(hits, license_tokens.where("verbatim")), "row", "left")
            .join(
                _match_template_blocks(
                    hits, license_tokens.where("NOT verbatim"), stride, percent
                ),
                "row",
                "left",
            )
            .select(
                "doc_id",
                "n_words",
                *[
                    F.coalesce(name, F.array()).alias(name)
                    for name in ("phrases", "matches")
                ],
            )
        )


def _tokenize(df: DataFrame) -> DataFrame:
    """Explode `text` into one bigram (`first`, `second`) per word position (`place`), and add `n_words`."""
    with_words = df.withColumn("words", extract_alphanumeric_words(F.col("text")))
    return with_words.selectExpr(
        "*", "bigint(size(words)) AS n_words", "posexplode_outer(words)"
    ).select(
        *df.drop("text").columns,
        "n_words",
        F.zeroifnull("pos").alias("place"),
        ascii_lower(F.col("col")).alias("first"),
        ascii_lower(F.get("words", F.col("pos") + 1)).alias("second"),
    )


def _tokenize_license_texts(
    spark: SparkSession, templates: LicenseTexts, phrases: LicenseTexts
) -> tuple[DataFrame, int]:
    """Return all license bigrams with their text id (`wording`) and token id (`token`), and the maximum word count."""
    entries = [(*template, False) for template in templates] + [
        (*phrase, True) for phrase in phrases
    ]
    if sum(len(text) for _, text, _ in entries) > MAX_LICENSE_TEXT_CHARS:
        raise ValueError(
            f"templates and phrases may have {MAX_LICENSE_TEXT_CHARS:,} characters; scan for them in parts"
        )
    indexed_entries = [
        (index, *entry) for index, entry in enumerate(dict.fromkeys(entries))
    ]
    tokens = _tokenize(
        create_literal_df(
            spark,
            indexed_entries,
            "wording int, label string, text string, verbatim boolean",
        )
    )
    min_words, max_words = tokens.agg(F.min("n_words"), F.max("n_words")).first()
    if min_words is not None and min_words < 2:
        raise ValueError("a template or phrase needs at least two words")
    token_id = F.dense_rank().over(
        Window.partitionBy(F.lit(0)).orderBy("first", "second")
    )
    bigrams = (
        tokens.where("second IS NOT NULL")
        .withColumn("token", token_id)
        .withColumnRenamed("place", "offset")
    )
    return materialized(bigrams), max_words or 1


def _match_phrases(hits: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find exact phrase matches, where all of a phrase's tokens align to the same start position."""
    return (
        hits.join(F.broadcast(phrases), "token")
        .groupBy(
            "row",
            "wording",
            "label",
            "n_words",
            F.expr("bigint(place - offset) AS word"),
        )
        .count()
        .where("count = n_words - 1")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("word", "label"))).alias("phrases"))
    )


def _match_template_blocks(
    hits: DataFrame, templates: DataFrame, stride: int, percent: int
) -> DataFrame:
    frequencies = (
        hits.select("token")
        .union(templates.select("token").distinct())
        .groupBy("token")
        .count()
    )
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("count", "token"))
    ranks = F.broadcast(materialized(frequencies.select("token", rank.alias("rank"))))
    sorted_ranks = F.array_sort(F.collect_set("rank"))

    template_sets = (
        templates.join(ranks, "token")
        .groupBy("wording", "label")
        .agg(sorted_ranks.alias("wanted"))
    )
    template_sets = template_sets.withColumn(
        "n_needed", F.expr(f"int(({percent}L * size(wanted) + 99) div 100)")
    )
    prefixes = template_sets.selectExpr(
        "wording",
        "n_needed",
        "explode(slice(wanted, 1, size(wanted) - n_needed + 1)) AS rank",
    )

    blocks = (
        hits.join(ranks, "token")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(greatest(place div {stride} - 1, 0), place div {stride}))"
            ),
        )
        .repartition("row")
        .groupBy("row", "block")
        .agg(sorted_ranks.alias("held"))
    )
    candidates = (
        blocks.select("*", F.posexplode("held").alias("position", "rank"))
        .join(F.broadcast(prefixes), "rank")
        .where("size(held) >= n_needed")
        .where("size(held) - position >= n_needed")
        .select("row", "block", "wording", "held")
        .distinct()
    )
    match_expr = f"struct(block * {stride} AS first_word, label, n_shared / size(wanted) AS containment)"
    return (
        candidates.join(F.broadcast(template_sets), "wording")
        .withColumn("n_shared", F.size(F.array_intersect("held", "wanted")))
        .where("n_shared >= n_needed")
        .groupBy("row")
        .agg(F.expr(f"array_sort(collect_list({match_expr})) AS matches"))
    )
