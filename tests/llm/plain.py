"""Pure-Python reference implementations of the operators, written for simplicity rather than speed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import combinations

# Unoptimized regex for each PII type.
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_ngrams(items: Sequence, width: int) -> list[tuple]:
    """Return all n-grams of length `width`. A shorter, non-empty input yields one n-gram of all its items."""
    return [
        tuple(items[start : start + width])
        for start in range(max(len(items) - width + 1, bool(items)))
    ]


def make_shingles(text: str | None, width: int) -> set[tuple]:
    return set(make_ngrams(re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), width))


def links(
    texts: Sequence[str | None], width: int, percent: int
) -> list[tuple[int, int, int, int]]:
    shingle_sets = [
        (doc_id, make_shingles(text, width)) for doc_id, text in enumerate(texts)
    ]
    pairs = (
        (a, b, len(shingles_a & shingles_b), len(shingles_a | shingles_b))
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2)
    )
    return [pair for pair in pairs if pair[2] and 100 * pair[2] >= percent * pair[3]]


def find_connected_components(
    texts: Sequence[str | None], width: int, percent: int
) -> list[int]:
    labels = list(range(len(texts)))
    for a, b, *_ in links(texts, width, percent):
        min_label, max_label = sorted([labels[a], labels[b]])
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def compute_overlap(
    text: str | None,
    benchmark_items: Sequence[str | None],
    percent: int = 100,
    width: int = 5,
) -> tuple:
    """Return the text's word count, the positions of its matched words and the IDs of the matching benchmark items."""
    doc_words = words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(benchmark_items):
        for window in make_ngrams(words(item), 10):
            window_ngrams = make_ngrams(window, width)
            for start in range(len(doc_words) - len(window) + 1):
                n_matching = sum(
                    a == b
                    for a, b in zip(
                        window_ngrams,
                        make_ngrams(doc_words[start : start + len(window)], width),
                    )
                )
                if 100 * n_matching >= percent * len(window_ngrams):
                    hit_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_item_ids)


def personal_spans(text: str | None) -> list[tuple[int, int, str]]:
    def is_valid(pii_type: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        return {
            "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(pii_type, True)

    matches = (
        (pii_type, match)
        for pii_type in PII_PATTERNS
        for match in re.finditer(PII_PATTERNS[pii_type], text or "")
    )
    return [
        (*match.span(), pii_type)
        for pii_type, match in matches
        if is_valid(pii_type, match.group())
    ]


def find_license_matches(
    text: str | None, templates: Sequence, phrases: Sequence, percent: int
) -> tuple[int, list, list]:
    doc_words = words(text)
    stride = max(len(words(license_text)) for _, license_text in [*templates, *phrases])
    phrase_matches = [
        (start, label)
        for label, phrase_words in ((label, words(phrase)) for label, phrase in phrases)
        for start in range(len(doc_words))
        if doc_words[start : start + len(phrase_words)] == phrase_words
    ]
    doc_bigrams = list(zip(doc_words, doc_words[1:]))
    template_matches = []
    for label, template in templates:
        template_bigrams = set(make_ngrams(words(template), 2))
        for start in range(0, len(doc_bigrams), stride):
            n_shared = len(
                template_bigrams.intersection(doc_bigrams[start : start + 2 * stride])
            )
            if 100 * n_shared >= percent * len(template_bigrams):
                template_matches.append(
                    (start, label, n_shared / len(template_bigrams))
                )
    return len(doc_words), sorted(phrase_matches), sorted(template_matches)
