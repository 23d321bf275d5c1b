"""Column expressions that detect PII in text: email addresses, IP addresses, card numbers and phone numbers.

A span is a struct of `start`, `end`, `kind` and `value`. Offsets are zero-based code points, and `end` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.arrays import let
from strata.llm.expressions import prefix_scan

SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"
_IPV4_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class PiiDetector(NamedTuple):
    """A PII rule: a cheap `hint` regex to prefilter texts, the `pattern`, a match validator and a `value` normalizer."""

    name: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    value: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


# Quantifiers are possessive, and a match starts only where a leftmost match can. The naive patterns find the same
# matches, but take quadratic time on a long word and overflow the stack on a long number.
PII_DETECTORS = (
    PiiDetector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        F.lower,
    ),
    PiiDetector(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"^{_IPV4_OCTET}(\.{_IPV4_OCTET}){{3}}$"),
        lambda match: match,
    ),
    PiiDetector(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        lambda match: F.length(_extract_digits(match)).between(13, 19)
        & _passes_luhn(_extract_digits(match)),
        _extract_digits,
    ),
    PiiDetector(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        _extract_digits,
    ),
)


def find_pii_spans(
    text: Column, detectors: tuple[PiiDetector, ...] = PII_DETECTORS
) -> Column:
    """Return the spans of all valid matches, sorted by start. Spans of one kind are leftmost and do not overlap."""

    def detect(detector: PiiDetector) -> Column:
        valid = F.filter(
            match_spans(text, detector.pattern, detector.name),
            lambda span: detector.is_valid(span["value"]),
        )
        spans = F.transform(
            valid, lambda span: span.withField("value", detector.value(span["value"]))
        )
        return F.when(text.rlike(detector.hint), spans).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    return F.array_sort(F.concat(*map(detect, detectors)))


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return a span for each match of `pattern`. Offsets come from the cumulative lengths of the matches and gaps."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(end - F.length(match), end, F.lit(kind), match),
        ).cast(SPANS_TYPE)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)
