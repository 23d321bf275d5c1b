from __future__ import annotations

import random

from strata.llm import sieve
from strata.llm.line_templates import (
    TemplateRules,
    find_recurring_templates,
    remove_recurring_lines,
)
from tests.builders import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# All names and pages in this module are synthetic test data.
NAMES = ("ana", "bo", "cy", "dee", "eli", "flo")
REMOVE_ALL_RULES = TemplateRules(keep_first=False)


def build_boilerplate_pages() -> tuple[list[str], list[str]]:
    """Return page texts with boilerplate and the corresponding bodies without it."""
    rng = random.Random(1)
    bodies = [
        f"The same {generate_text(rng, 10)}\n\n{generate_text(rng, 30)}" for _ in NAMES
    ]
    texts = [
        f"Page {i} of 12\n{body}\nPosted by {name} in the general forum on 2020-01-0{i}\n"
        "All  rights reserved.\r"
        for i, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    return texts, bodies


def generate_town_names(count: int) -> list[str]:
    return [f"town{'x' * i}" for i in range(count)]


def test_numbers_and_names_become_wildcards(spark):
    assert collect_sorted(
        find_recurring_templates(documents(spark, build_boilerplate_pages()[0]))
    ) == [
        ("All rights reserved.", 6, 0),
        ("Page <*> of <*>", 6, 0),
        ("Posted by <*> in the general forum on <*>", 6, 0),
    ]


def test_only_first_document_keeps_boilerplate_regardless_of_partitioning(spark):
    texts, bodies = build_boilerplate_pages()
    cleaned_df = remove_recurring_lines(
        documents(spark, texts).repartition(5), dropped_column="dropped"
    )
    assert collect_by_doc_id(cleaned_df, "text", "dropped") == [
        (texts[0], []),
        *((body, [0, 4, 5]) for body in bodies[1:]),
    ]


def test_removes_boilerplate_with_saturated_bloom_filters_and_null_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "TABLE_WORD_BITS", 1)
    texts, bodies = build_boilerplate_pages()
    docs = documents(spark, [*texts, "a single line"], [None] * (len(texts) + 1))
    assert sorted(
        collect_by_doc_id(remove_recurring_lines(docs, REMOVE_ALL_RULES), "text")
    ) == sorted([*bodies, "a single line"])


def test_keeps_lines_that_only_resemble_boilerplate(spark):
    rng = random.Random(2)
    sentence = generate_text(rng, 19)
    texts = [
        f"It was a dark {generate_text(rng, 6)}\n{n}00 {n}17 {n}.5 9{n}"
        for n in range(30)
    ]
    texts += [f"{town}\nOk." for town in generate_town_names(9)]
    texts += [f"{sentence}\n{generate_text(rng, 5)}" for _ in range(2)]
    texts += ["a whole text that is copied\nwith both of its lines"] * 9 + [
        "said many times in one text\n" * 9
    ]
    texts += [*EDGE_CASE_TEXTS, *(f"{n}\n" + "\t" * 20 for n in range(4))]
    assert (
        collect_by_doc_id(
            remove_recurring_lines(documents(spark, texts), REMOVE_ALL_RULES), "text"
        )
        == texts
    )


def test_removes_exact_duplicate_lines_in_large_leaf(spark):
    rng = random.Random(3)
    lines = [f"Same start {generate_text(rng, 12)}" for _ in range(150)] + [
        "Advertisement",
        "word " * 100_000,
    ]
    lines_by_doc = [
        [f"own{'x' * n}", *rng.sample(lines[:-2], 5), *(lines[-2:] if n < 3 else [])]
        for n in range(70)
    ]
    recurring = {
        line
        for line in lines
        if sum(line in doc_lines for doc_lines in lines_by_doc) >= 3
    }
    cleaned_df = remove_recurring_lines(
        documents(spark, map("\n".join, lines_by_doc)), REMOVE_ALL_RULES
    )
    assert collect_by_doc_id(cleaned_df, "text") == [
        "\n".join(line for line in doc_lines if line not in recurring)
        for doc_lines in lines_by_doc
    ]


def test_finds_template_sharing_leaf_and_quarter_with_more_frequent_line(spark):
    texts = [
        f"Sign up for our {town} workshop before seats run out"
        for town in generate_town_names(20)
    ]
    texts += [
        f"{name}\nSign up for our newsletter to get daily updates now"
        for name in NAMES[:3]
    ]
    assert collect_sorted(find_recurring_templates(documents(spark, texts))) == [
        ("Sign up for our <*> workshop before seats run out", 20, 0),
        ("Sign up for our newsletter to get daily updates now", 3, 20),
    ]


def test_finds_template_when_its_only_branch_has_many_cluster_leaders(spark):
    lines = [
        f"Sign up for our {' '.join([town] * 6)}" for town in generate_town_names(50)
    ]
    texts = [
        f"Sign up for our {name} workshop {name} seats {name} out" for name in NAMES
    ]
    texts += ["\n".join([name, *lines]) for name in NAMES[:2]]
    templates = collect_sorted(find_recurring_templates(documents(spark, texts)))
    assert templates == [("Sign up for our <*> workshop <*> seats <*> out", 6, 0)]


def test_line_assigned_to_another_template_is_not_a_cluster_leader(spark):
    texts = [f"Sign up for our {name} workshop before seats run out" for name in NAMES]
    texts += [
        f"{name}{suffix}\nSign up for our {name} workshop to get daily updates"
        for name in NAMES
        for suffix in "!?"
    ]
    cleaned_df = remove_recurring_lines(documents(spark, texts), REMOVE_ALL_RULES)
    assert collect_by_doc_id(cleaned_df, "text") == [""] * len(NAMES) + [
        f"{name}{suffix}" for name in NAMES for suffix in "!?"
    ]


def test_removes_short_lines_when_frequent_or_template_has_longer_lines(spark):
    texts = [f"{town}\n\nShare" for town in generate_town_names(10)] + [
        f"Page {page}/12" for page in (8, 9, 10)
    ]
    cleaned_df = remove_recurring_lines(documents(spark, texts), REMOVE_ALL_RULES)
    assert (
        collect_by_doc_id(cleaned_df, "text")
        == [f"{town}\n" for town in generate_town_names(10)] + [""] * 3
    )


def test_deduplicates_long_lines_shared_by_two_distinct_texts(spark):
    rng = random.Random(4)
    passages = "\n".join(generate_text(rng, n_words) for n_words in (20, 40, 60))
    shared_prefix = generate_text(rng, 60)
    texts = [
        f"ana\n{passages}",
        f"{passages}\nbo",
        f"{shared_prefix} cy",
        f"{shared_prefix} cy",
        f"{shared_prefix} dee",
    ]
    assert collect_by_doc_id(
        remove_recurring_lines(documents(spark, texts)), "text"
    ) == [texts[0], "bo", *texts[2:]]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    banner = "Subscribe to our letter"
    texts = [f"a\n{banner}", f"a\n{banner}", f"b\n{banner}", banner, None]
    docs = with_conflicting_columns(documents(spark, texts, [3, 3, None, 4, 4]))
    cleaned_df = remove_recurring_lines(docs)
    assert cleaned_df.columns == docs.columns
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (None, "b"),
        (3, texts[0]),
        (3, texts[0]),
        (4, None),
        (4, ""),
    ]
    assert remove_recurring_lines(docs, keep_emptied=False).where("doc_id = 4").select(
        "text"
    ).collect() == [(None,)]


def test_empty_input_returns_no_rows(spark):
    assert remove_recurring_lines(documents(spark, [])).count() == 0
