"""Test PII sanitisation. Names, addresses and numbers are synthetic; card numbers are well-known test numbers."""

from __future__ import annotations

import math
import random

import pytest

from strata.llm.expressions import text_key
from strata.llm.personal_data import find_pii_spans
from strata.llm.sanitisation import (
    SanitisationPolicy,
    find_sensitive_terms,
    sanitise_documents,
)
from tests.builders import collect_sorted
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = (
    *(
        "ann@mail.example",
        "a@b",
        "@",
        "x.y+z@a-b.c.d",
        "_%",
        "10.0.0.255",
        "1.2.3.256",
        "007.0.00.0001",
        "1.2.3",
    ),
    *(
        "4111111111111111",
        "4111 1111-1111 1111",
        "4111111111111112",
        "4222222222222",
        "+1 (555) 010-0199",
        "+12 345",
    ),
    *("+", ".", "-", " ", " ", " ", "\n", "7", "é", "😀", "word", "﻿"),
)


def build_email_corpus() -> list[str]:
    """Build a corpus where "Quillon" always co-occurs with an email, "Harbour" usually does and "regards" is common."""
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 20)} regards Quillon, Harbour q@mail.example {generate_text(rng, 20)}"
        for _ in range(6)
    ]
    texts += [f"{generate_text(rng, 20)} harbour" for _ in range(4)]
    return texts + [f"{generate_text(rng, 40)} regards" for _ in range(190)]


def test_pii_spans_match_reference_patterns_and_are_masked(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)),
    ]
    pii_only_policy = SanitisationPolicy(generalise_from=math.inf, remove_from=math.inf)
    actual = collect_by_doc_id(
        sanitise_documents(documents(spark, texts), pii_only_policy),
        "spans",
        "sanitised_text",
    )
    for text, (spans, sanitised_text) in zip(texts, actual):
        assert list(map(tuple, spans)) == sorted(plain.personal_spans(text)), text
        expected, max_end = "", 0
        for start, end, kind in spans:
            expected += f"{text[max_end:start]}[{kind}]" if start >= max_end else ""
            max_end = max(max_end, end)
        assert sanitised_text == expected + (text or "")[max_end:]


def test_long_words_numbers_and_lists_avoid_quadratic_runtime(spark):
    texts = [
        "a" * 400_000 + " @ b@c.de",
        "1" * 400_000 + ".1 +1" + " 1" * 200_000,
        "x@y" + ".z" * 100_000,
    ]
    result_df = sanitise_documents(documents(spark, [*texts, "é 1.1.1.1 " * 30_000]))
    summary_df = result_df.selectExpr(
        "doc_id", "size(spans) AS n", "right(sanitised_text, 7) AS end"
    )
    assert collect_by_doc_id(summary_df, "n", "end") == [
        (1, "[email]"),
        (0, "1 1 1 1"),
        (1, "[email]"),
        (30_000, "é [ip] "),
    ]


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts_df = documents(spark, build_email_corpus()).select("text")
    pii_df = texts_df.withColumns(
        {"spans": find_pii_spans(texts_df.text), "key": text_key()}
    ).where("size(spans) > 0")

    def compute_disclosure(n_term_texts: int) -> float:
        p_pii_given_term = (6 - 0.75 + 0.75 * 6 / 200) / n_term_texts
        return math.log(p_pii_given_term / (6 / 200)) / -math.log(6 / 200)

    assert collect_sorted(
        find_sensitive_terms(texts_df, pii_df, SanitisationPolicy()),
        "term",
        "disclosure",
        "kind",
    ) == [
        ("harbour", pytest.approx(compute_disclosure(10)), "email-related"),
        ("quillon", pytest.approx(compute_disclosure(6)), "removed"),
    ]


@pytest.mark.parametrize("everywhere", [False, True])
def test_sensitive_terms_are_removed_or_generalised(spark, everywhere):
    texts = build_email_corpus()
    expected = [
        text.replace(
            "Quillon, Harbour q@mail.example", "[removed], [email-related] [email]"
        )
        for text in texts
    ]
    if everywhere:
        expected = [text.replace("harbour", "[email-related]") for text in expected]
    assert (
        collect_by_doc_id(
            sanitise_documents(
                documents(spark, texts), SanitisationPolicy(everywhere=everywhere)
            ),
            "sanitised_text",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("n_texts", "label"), [(2, "[email-related]"), (40, "[removed]")]
)
def test_masks_name_in_identical_signature_blocks(spark, n_texts, label):
    signed_texts = [
        f"{i} {'regards ' * 8}Quillon q@mail.example" for i in range(n_texts)
    ]
    texts = signed_texts + build_email_corpus()[10:]
    actual = collect_by_doc_id(
        sanitise_documents(documents(spark, texts)), "sanitised_text"
    )
    assert actual == [
        text.replace("Quillon q@mail.example", f"{label} [email]") for text in texts
    ]


def test_duplicate_texts_do_not_inflate_disclosure(spark):
    spans_by_doc = collect_by_doc_id(
        sanitise_documents(
            documents(spark, ["harbour q@mail.example"] * 50 + build_email_corpus()[6:])
        ),
        "spans",
    )
    assert {span.kind for spans in spans_by_doc for span in spans} == {"email"}


def test_masks_protected_phrase_and_correlated_terms(spark):
    texts = [
        text.replace("q@mail.example", "Moon Fever") for text in build_email_corpus()
    ] + ["moon feverish"]
    actual = collect_by_doc_id(
        sanitise_documents(
            documents(spark, texts), SanitisationPolicy(protected_terms=("moon fever",))
        ),
        "sanitised_text",
    )
    assert "regards [removed], [protected-related] [protected] " in actual[0]
    assert actual[6:] == texts[6:]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["at 1.2.3.4", "at 1.2.3.4", "a@b.c!", None], [1, 1, None, 1])
    )
    result_df = sanitise_documents(docs)
    assert result_df.columns == [*docs.columns, "sanitised_text"]
    assert collect_sorted(result_df, "doc_id", "sanitised_text") == [
        (None, "[email]!"),
        (1, ""),
        (1, "at [ip]"),
        (1, "at [ip]"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise_documents(documents(spark, [])).count() == 0
