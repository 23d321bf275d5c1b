"""Redact PII and the terms that disclose it, using only built-in Spark functions.

Masking an address is of little use if the adjacent name remains. Following Sanchez and Batet, "C-sanitized" (2016), a
term t discloses the fraction PMI(c; t) / IC(c) of a protected entity c, where IC(c) = -log p(c) is the information
content of c and PMI(c; t) = log p(c | t) - log p(c) is the part of it that t reveals. Probabilities are document
frequencies over the distinct texts of the whole corpus. A term co-occurs with an entity if it appears within a few
words of it, which keeps the number of pairs linear in the text length.

Every such pair is scored. Pairs seen once or twice are often coincidental, so p(c | t) is smoothed by absolute
discounting (Ney, Essen and Kneser, 1994): it is (n(c, t) - d + d p(c)) / n(t).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.arrays import let
from strata.llm.expressions import indices, prefix_scan, text_key, text_or_empty
from strata.llm.personal_data import (
    PII_DETECTORS,
    SPANS_TYPE,
    PiiDetector,
    match_spans,
    find_pii_spans,
)
from strata.llm.sieve import bloom_prefilter, enrich_rows
from strata.llm.steps import stored_steps
from strata.operators.joins import lookup_join
from strata.scratch import materialized

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = _TERM_CHARACTER + "+"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entities to protect and the disclosure thresholds for related terms.

    A term is removed if its disclosure is at least `remove_from`. Otherwise, at `generalise_from` or above, it is
    replaced by the kind of entity it discloses. `discount` is the d above, from 0 to 1: higher values require more
    texts before a term discloses an entity. `protected_terms` are words or phrases to protect in addition to PII.
    Terms are sanitised in texts that contain any protected entity, or in all texts if `everywhere` is set.
    """

    generalise_from: float = 0.8
    remove_from: float = 0.95
    context_words: int = 8
    discount: float = 0.75
    protected_terms: tuple[str, ...] = ()
    everywhere: bool = False

    def kinds(self) -> tuple[PiiDetector, ...]:
        """Return a detector for each kind of protected entity."""
        terms = "|".join(
            map(
                re.escape,
                sorted(filter(None, self.protected_terms), key=len, reverse=True),
            )
        )
        pattern = f"(?iu)(?<!{_TERM_CHARACTER})(?:{terms})(?!{_TERM_CHARACTER})"
        return (
            (
                *PII_DETECTORS,
                PiiDetector(
                    "protected", pattern, pattern, lambda match: F.lit(True), F.lower
                ),
            )
            if terms
            else PII_DETECTORS
        )


def sanitise_documents(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add `spans` and `sanitised_text` to every row of `docs`, replacing any existing columns with those names.

    A span has a `start` and an exclusive `end` in code points, and a `kind`: email, ip, card, phone or protected for an
    entity; removed for a term that discloses one; or e.g. email-related for a generalised term. Spans are sorted by
    start. In the sanitised text, each range covered by spans is replaced by its first span's kind in brackets.

    A null text is treated as empty, and texts may be of any length. Duplicate texts count once in the frequencies but
    are all returned. If a term discloses two entities equally, the alphabetically later kind is used. Only the `text`
    column is read.
    """
    texts = docs.select(text_or_empty().alias("text"))
    with stored_steps(docs.sparkSession) as materialize_result:
        candidates = texts.where(
            F.col("text").rlike("[0-9@]" if not policy.protected_terms else ".")
        )
        # Exploding a one-element array drops the texts without spans; a filter would search each text a second time.
        spans = F.filter(
            F.array(find_pii_spans(F.col("text"), policy.kinds())),
            lambda pii_spans: F.size(pii_spans) > 0,
        )
        entity_texts = materialized(
            candidates.select("text", F.explode(spans).alias("spans")).withColumn(
                "key", text_key()
            )
        )
        sensitive_terms = materialized(
            find_sensitive_terms(texts, entity_texts, policy)
        )

        target_texts = (
            _prefilter_sensitive_texts(texts, sensitive_terms)
            if policy.everywhere
            else entity_texts
        ).select("key", "text")
        terms = target_texts.dropDuplicates(["key"]).select(
            "key", F.inline(match_spans(F.col("text"), _TERM, "term"))
        )
        terms = bloom_prefilter(
            terms.select("key", "start", "end", F.lower("value").alias("term")),
            sensitive_terms,
            ["term"],
        )
        span = F.struct("start", "end", "kind")
        term_spans = (
            lookup_join(terms, sensitive_terms, ["term"], "inner")
            .groupBy("key")
            .agg(F.collect_list(span).alias("added"))
        )
        entity_spans = (
            entity_texts.select("key", F.inline("spans"))
            .groupBy("key")
            .agg(F.collect_set(span).alias("entities"))
        )
        joined = entity_spans.join(term_spans, "key", "full").select(
            "key",
            *[
                F.coalesce(name, F.array()).alias(name)
                for name in ("entities", "added")
            ],
        )
        spans_by_key = materialize_result(
            joined.select(
                "key", _merge_spans(F.col("entities"), F.col("added")).alias("spans")
            )
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        redacted = F.when(match.isNull(), text_or_empty()).otherwise(
            _redact_spans(F.col("text"), match["spans"])
        )
        return {
            "spans": F.coalesce(match["spans"], F.array()),
            "sanitised_text": redacted,
        }

    return enrich_rows(docs, text_key(), spans_by_key, build_output_columns)


def find_sensitive_terms(
    texts: DataFrame, entity_texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each `term` that reaches a disclosure threshold, its maximum `disclosure`, and the `kind` of its spans.

    `texts` is the whole corpus, and `entity_texts` holds the rows that contain entities, with their `spans` and `key`.
    """
    mentions = entity_texts.select(
        "key",
        F.inline(_with_contexts(F.col("text"), F.col("spans"), policy.context_words)),
    )
    mentions = materialized(
        mentions.withColumn("entity", F.struct("kind", "value")).drop("kind", "value")
    )
    entity_counts = mentions.groupBy("entity").agg(
        F.count_distinct("key").alias("n_entity")
    )
    cooccurrences = (
        mentions.withColumn("term", F.explode("context"))
        .groupBy("entity", "term")
        .agg(F.count_distinct("key").alias("n_both"))
    )
    pairs = materialized(lookup_join(cooccurrences, entity_counts, ["entity"], "inner"))

    duplicate_keys = materialized(
        texts.groupBy(text_key().alias("key")).count().where("count > 1")
    )
    distinct_texts = enrich_rows(texts, text_key(), duplicate_keys, once_per_key=True)
    # Add an empty sentinel term to every text, so that its frequency gives the corpus size.
    terms = distinct_texts.select(
        F.explode(
            F.array_union(_extract_terms(F.col("text")), F.array(F.lit("")))
        ).alias("term")
    )
    candidate_terms = pairs.select(F.explode(F.array("term", F.lit(""))).alias("term"))
    frequencies = materialized(
        bloom_prefilter(terms, candidate_terms, ["term"])
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    n_texts = frequencies.agg(F.max("n_term")).first()[0] or 1

    prior = F.col("n_entity") / n_texts
    posterior = (F.col("n_both") - policy.discount * (1 - prior)) / F.col("n_term")
    disclosure = 1 - F.try_divide(F.log(posterior), F.log(prior))
    sensitive_terms = (
        lookup_join(pairs, frequencies, ["term"], "inner")
        .groupBy("term")
        .agg(
            F.max(F.struct(disclosure.alias("disclosure"), "entity.kind")).alias(
                "worst"
            )
        )
        .select("term", "worst.*")
        .where(F.col("disclosure") >= min(policy.generalise_from, policy.remove_from))
    )
    related_kind = F.concat("kind", F.lit("-related"))
    return sensitive_terms.withColumn(
        "kind",
        F.when(F.col("disclosure") >= policy.remove_from, "removed").otherwise(
            related_kind
        ),
    )


def _prefilter_sensitive_texts(
    texts: DataFrame, sensitive_terms: DataFrame
) -> DataFrame:
    """Return the `texts` that may contain a sensitive term, with their `key`. Only these need term offsets computed."""
    keyed = texts.withColumn("key", text_key())
    words = keyed.select(
        "key", F.explode(F.regexp_extract_all("text", F.lit(_TERM), 0)).alias("word")
    )
    hits = bloom_prefilter(
        words.select("key", F.lower("word").alias("term")), sensitive_terms, ["term"]
    )
    return bloom_prefilter(keyed, materialized(hits.select("key").distinct()), ["key"])


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the sorted spans' end offsets, with a leading 0."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _extract_gaps(text: Column, spans: Column) -> Column:
    """Return the text before each span (null if an earlier span covers its start), followed by the trailing text.

    Seeking to an offset in UTF-8 requires a scan, so the text is sliced in UTF-32.
    """

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        content = F.concat(
            F.lit(_BYTE_ORDER_MARK),
            F.substring(utf32, 4 * start + 1, 4 * (end - start)),
        )
        return F.when(end >= start, F.decode(content, "UTF-32"))

    gap_ends = F.concat(spans["start"], F.array(F.length(text)))
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.zip_with(
            _running_max_end(spans),
            gap_ends,
            lambda start, end: slice_text(utf32, start, end),
        ),
    )


def _with_contexts(text: Column, spans: Column, n_words: int) -> Column:
    """Add a `context` field to each span: up to `n_words` terms on each side, excluding text covered by any span."""

    def add_contexts(terms_by_gap: Column, terms: Column) -> Column:
        def get_context(position: Column) -> Column:
            window = F.transform(
                indices(F.lit(2 * n_words)),
                lambda i: F.get(terms, position - n_words + i),
            )
            return F.array_compact(window)

        sizes = F.transform(
            F.slice(terms_by_gap, 1, F.size(spans)), lambda gap: F.size(gap)
        )
        positions = prefix_scan(sizes, add)
        return F.zip_with(
            spans.cast(SPANS_TYPE),
            positions,
            lambda span, position: span.withField("context", get_context(position)),
        )

    terms_by_gap = F.transform(
        _extract_gaps(text, spans),
        lambda gap: _extract_terms(F.coalesce(gap, F.lit(""))),
    )
    return let(
        terms_by_gap,
        lambda gaps: let(F.flatten(gaps), lambda terms: add_contexts(gaps, terms)),
    )


def _merge_spans(entity_spans: Column, term_spans: Column) -> Column:
    """Combine entity and term spans, sorted by start, dropping terms that lie inside an entity."""

    def tag_spans(spans: Column, is_term: bool) -> Column:
        tag = F.lit(is_term).alias("is_term")
        return F.transform(
            spans,
            lambda span: F.struct(span["start"], -span["end"], tag, span.alias("span")),
        )

    def drop_covered_terms(sorted_spans: Column) -> Column:
        retained = F.zip_with(
            sorted_spans,
            _running_max_end(sorted_spans["span"]),
            lambda tagged, max_end: F.when(
                ~tagged["is_term"] | (tagged["span"]["end"] > max_end), tagged["span"]
            ),
        )
        return F.array_sort(F.array_compact(retained))

    return let(
        F.array_sort(
            F.concat(tag_spans(entity_spans, False), tag_spans(term_spans, True))
        ),
        drop_covered_terms,
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    labels = F.concat(
        F.transform(spans, lambda span: F.format_string("[%s]", span["kind"])),
        F.array(F.lit("")),
    )
    return F.array_join(
        F.zip_with(
            _extract_gaps(text, spans), labels, lambda gap, label: F.concat(gap, label)
        ),
        "",
    )
