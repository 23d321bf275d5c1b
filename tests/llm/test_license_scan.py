from __future__ import annotations

import random

import pytest

from strata.llm.license_notices import PHRASES, TEMPLATES
from strata.llm.license_scan import MAX_LICENSE_TEXT_CHARS, scan_licenses
from tests.builders import collect_sorted
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_license_scan_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = [
        *EDGE_CASE_TEXTS,
        "cc cc by cc_BY by",
        "all rights",
        "reserved",
        "general public licenses",
    ]
    for _, license_text in [*TEMPLATES, *PHRASES] * 3:
        notice = apply_random_edits(rng, license_text, rng.randint(0, 3)).replace(
            " ", rng.choice([" ", "\n * "])
        )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 90))} {notice} {generate_text(rng, rng.randint(0, 40))}"
        )
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, texts), percent=percent),
        "n_words",
        "phrases",
        "matches",
    )
    assert actual == [
        plain.find_license_matches(text, TEMPLATES, PHRASES, percent) for text in texts
    ]


def test_detects_notice_regardless_of_block_boundaries(spark):
    notice = max((license_text for _, license_text in TEMPLATES), key=len)
    texts = ["filler " * n_words + notice for n_words in (*range(70), 300_000)]
    for matches in collect_by_doc_id(scan_licenses(documents(spark, texts)), "matches"):
        assert max(match.containment for match in matches) == 1


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, ["x CC-BY", "x CC-BY", "cc", "by", "cc by"], [1, 1, 1, 1, None]
        )
    )
    assert collect_sorted(scan_licenses(docs), "doc_id", "n_words", "phrases") == [
        (None, 2, [(0, "cc-by")]),
        (1, 1, []),
        (1, 1, []),
        (1, 3, [(1, "cc-by")]),
        (1, 3, [(1, "cc-by")]),
    ]


def test_handles_empty_input_and_empty_license_lists(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert collect_sorted(scan_licenses(documents(spark, ["cc by"]), [], [])) == [
        (0, 2, [], [])
    ]


@pytest.mark.parametrize(
    "wording", ["word", "..", "two words " * (MAX_LICENSE_TEXT_CHARS // 9)], ids=len
)
def test_rejects_templates_too_short_or_too_large_to_broadcast(spark, wording):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [("own", wording)])
