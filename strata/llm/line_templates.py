"""Remove boilerplate lines, including lines that differ only in a date, name or number.

Lines are parsed like log messages, with a fixed-depth parse tree (He, Zhu, Zheng and Lyu, "Drain", 2017), using only
built-in Spark functions:

1. Tokens containing a digit are masked up front. The resulting pattern is identified by its hash, `shape`.
2. A line's token count and leading tokens determine its leaf.
3. Within the leaf, the line is compared with the cluster leaders that match it exactly on one whole quarter of the
   remaining tokens. The most frequent lines become leaders, and new leaders are selected from the unmatched lines until
   none remain. No leaf is ever collected into a single task, and the result is independent of row order.
4. Lines similar enough to the same leader share a template, in which every variable token is replaced by `<*>`.

Lines are identified by 64-bit hashes, so about one line in a hundred billion may be mistaken for another.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.arrays import let
from strata.llm.expressions import indices, text_key, text_or_empty
from strata.llm.sieve import bloom_prefilter, enrich_rows
from strata.llm.steps import stored_steps
from strata.operators.joins import lookup_join, union_all
from strata.scratch import materialized, materialize_with_metrics

WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_WORD_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9\p{L}]*+\p{L}[^\s0-9]*+(?!\S)"
_N_BRANCHES = 4
# Number of leader candidates per branch in each round; other patterns are deferred to a later round. Up to 1,000,
# Spark selects the top rows without collecting the whole branch into one task.
_FIRST_BATCH = 4
_BATCH_GROWTH = 8
_LARGEST_BATCH = 1000


@dataclass(frozen=True)
class TemplateRules:
    """Settings for parsing lines and classifying templates as boilerplate.

    `depth` is the number of leading tokens in the parse tree. A line joins a leader's cluster if at least `percent`
    percent of their tokens match. A template is recurring if it appears in at least `min_texts` distinct texts. If all
    its lines are shorter than `min_chars`, chance repeats are more likely, so `min_texts_short` texts are required.
    Lines of at least `long_tokens` tokens do not repeat by chance, so two texts suffice if the lines are identical
    apart from numbers. With `keep_first`, each template's lines are kept in the text with the smallest `doc_id`, so
    that no content is removed from the corpus entirely.
    """

    depth: int = 2
    percent: int = 60
    min_texts: int = 3
    min_chars: int = 10
    keep_first: bool = True
    min_texts_short: int = 10
    long_tokens: int = 20


def remove_recurring_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    dropped_column: str | None = None,
    keep_emptied: bool = True,
) -> DataFrame:
    """Return all rows and columns of `docs`, with lines matching recurring templates removed from `text`.

    Texts are split on line feeds. `dropped_column`, if given, is set to the zero-based numbers of the removed lines.
    If `keep_emptied` is false, a row is dropped when removing its lines leaves only whitespace.

    Null and empty texts are unchanged, and a text with all its lines removed becomes empty. Texts and lines may have
    any length. Exact duplicates of a text count once and are treated identically, so duplicate rows never make a line
    recurring. Ties for the first text are broken by text hash, and a null `doc_id` sorts last.
    """
    with stored_steps(docs.sparkSession) as persist_result:
        tagged_lines, templates = _mine_templates(docs, rules)
        lines_to_drop = lookup_join(
            tagged_lines,
            templates.select("template_id", "first_key"),
            ["template_id"],
            "inner",
        )
        if rules.keep_first:
            lines_to_drop = lines_to_drop.where("key != first_key")
        lines_to_drop = persist_result(
            lines_to_drop.groupBy("key").agg(
                F.array_sort(F.collect_set("line_number")).alias("dropped")
            )
        )

    def build_updates(match: Column) -> dict[str, Column]:
        def join_kept_lines(lines: Column) -> Column:
            kept_indices = F.array_except(indices(F.size(lines)), match["dropped"])
            return F.array_join(
                F.transform(kept_indices, lambda i: F.get(lines, i)), "\n"
            )

        text = F.when(match.isNull(), F.col("text")).otherwise(
            let(F.split("text", "\n"), join_kept_lines)
        )
        return {"text": text} | (
            {dropped_column: F.coalesce(match["dropped"], F.array())}
            if dropped_column
            else {}
        )

    def should_keep_row(match: Column) -> Column:
        return (
            F.lit(keep_emptied)
            | match.isNull()
            | build_updates(match)["text"].rlike(r"\S")
        )

    return enrich_rows(docs, text_key(), lines_to_drop, build_updates, should_keep_row)


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each `template` that `remove_recurring_lines` removes, with its `n_texts` and `first_doc_id`."""
    with stored_steps(docs.sparkSession) as persist_result:
        return persist_result(
            _mine_templates(docs, rules)[1].select(
                "template", "n_texts", "first_doc_id"
            )
        )


def _mine_templates(
    docs: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines tagged with their `template_id`, and the recurring templates."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    lines = materialized(
        _parse_lines(_split_lines(texts), rules)
        .withColumn("n_tokens", F.size("tokens"))
        .drop("tokens")
    )
    candidates = materialized(_find_candidate_patterns(lines, rules))

    pattern_tokens = (
        _parse_lines(_get_example_lines(texts, candidates), rules)
        .select("shape", "tokens")
        .dropDuplicates(["shape"])
    )
    pattern_tokens = materialized(
        pattern_tokens.join(candidates.select("shape", "n_lines", "branches"), "shape")
    )
    patterns = materialized(_build_templates(_cluster_patterns(pattern_tokens, rules)))

    tagged_lines = lookup_join(
        bloom_prefilter(lines, patterns, ["shape"]), patterns, ["shape"], "inner"
    )
    tagged_lines = materialized(
        tagged_lines.select(
            "template_id",
            "key",
            "doc_id",
            "line_number",
            "shape",
            "n_chars",
            "n_tokens",
        )
    )
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    templates = (
        tagged_lines.groupBy("template_id", "key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("template_id")
        .agg(F.count("*").alias("n_texts"), first_doc.alias("first"))
        .join(_compute_min_support(tagged_lines, rules), "template_id")
        .where("n_texts >= n_needed")
        .selectExpr(
            "template_id",
            "n_texts",
            "first.doc_id AS first_doc_id",
            "first.key AS first_key",
        )
    )
    template_texts = patterns.groupBy("template_id").agg(
        F.min("template").alias("template")
    )
    return tagged_lines, templates.join(template_texts, "template_id", "left")


def _compute_min_support(tagged_lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Compute the number of texts (`n_needed`) each `template_id` requires: the lowest threshold of its patterns."""
    min_support = F.when(
        F.max("n_chars") < rules.min_chars, max(rules.min_texts_short, rules.min_texts)
    )
    is_shared_passage = (F.max("n_tokens") >= rules.long_tokens) & (
        F.min("key") != F.max("key")
    )
    min_support = min_support.when(is_shared_passage, min(rules.min_texts, 2))
    per_pattern = tagged_lines.groupBy("template_id", "shape").agg(
        min_support.otherwise(rules.min_texts).alias("n_needed")
    )
    return per_pattern.groupBy("template_id").agg(F.min("n_needed").alias("n_needed"))


def _split_lines(texts: DataFrame) -> DataFrame:
    keyed_texts = texts.withColumn("key", text_key())
    lines = keyed_texts.select(
        "doc_id",
        "key",
        F.posexplode(F.split("text", "\n")).alias("line_number", "line"),
    )
    return lines.where(F.col("line").rlike(r"\S")).withColumn(
        "n_chars", F.length(F.btrim("line", F.lit(whitespace)))
    )


def _get_example_lines(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each pattern's example `line`.

    Lines are selected by number, so no other lines are reparsed even if the Bloom filter is saturated.
    """
    line_numbers = patterns.groupBy("doc_id").agg(
        F.collect_set("line_number").alias("numbers")
    )
    example_docs = lookup_join(
        bloom_prefilter(texts, patterns, ["doc_id"]), line_numbers, ["doc_id"], "inner"
    )
    example_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform("numbers", lambda i: F.get(lines, i)),
    )
    return example_docs.select(F.explode(example_lines).alias("line")).dropna()


def _parse_lines(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Replace `line` with its `tokens`, their hash (`shape`) and its parse tree `branches`.

    A line containing only numbers is treated as data and is not masked.
    """
    line = F.col("line")
    should_mask = line.rlike("[0-9]") & line.rlike(_WORD_WITHOUT_DIGIT)
    masked = F.when(
        should_mask, F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)
    tokenized = lines.withColumn(
        "tokens", F.regexp_extract_all(masked, F.lit(r"\S+"), 0)
    ).drop("line")

    def build_branch_key(index: int) -> Column:
        n_remaining = f"greatest(size(tokens) - {rules.depth}, 0)"
        start, end = (
            F.expr(f"int({n_remaining} * {boundary}L div {_N_BRANCHES})")
            for boundary in (index, index + 1)
        )
        leaf = F.size("tokens"), F.slice("tokens", 1, rules.depth)
        path_hash = F.xxhash64(
            *leaf, F.lit(index), F.slice("tokens", start + rules.depth + 1, end - start)
        )
        return F.when(
            F.size("tokens") > 0 if index == _N_BRANCHES - 1 else end > start, path_hash
        )

    return tokenized.withColumns(
        {
            "shape": F.xxhash64("tokens"),
            "branches": F.array(*map(build_branch_key, range(_N_BRANCHES))),
        }
    )


def _find_candidate_patterns(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each pattern (`shape`) that may recur, with `n_lines` and an example's `doc_id` and `line_number`.

    `branches` contains only the branches shared with another pattern.
    """
    branch_lines = lines.withColumn("branch", F.explode("branches")).where(
        "branch IS NOT NULL"
    )
    is_frequent = F.col("traffic") >= min(rules.min_texts, 2)
    frequent_branches = materialized(
        branch_lines.groupBy("branch")
        .agg(F.count("*").alias("traffic"))
        .where(is_frequent)
    )
    patterns = materialized(
        bloom_prefilter(branch_lines, frequent_branches, ["branch"])
        .groupBy("branch", "shape")
        .agg(
            F.count("*").alias("n_lines"),
            F.min(F.struct("doc_id", "line_number")).alias("example"),
        )
    )
    branch_counts = (
        patterns.groupBy("branch")
        .agg(F.sum("n_lines").alias("traffic"))
        .where(is_frequent)
    )
    shared_branches = F.collect_list(
        F.when(F.col("traffic") > F.col("n_lines"), F.col("branch"))
    )
    return (
        lookup_join(patterns, branch_counts, ["branch"], "inner")
        .groupBy("shape")
        .agg(
            F.max("n_lines").alias("n_lines"),
            shared_branches.alias("branches"),
            F.min("example").alias("example"),
        )
        .select("shape", "n_lines", "branches", "example.*")
    )


def _cluster_patterns(patterns: DataFrame, rules: TemplateRules) -> DataFrame:
    """Assign every pattern a cluster `leader`, with the token positions where they differ (`varying`).

    No two leaders on the same branch are similar.
    """
    assigned_dfs = [
        patterns.where("size(branches) = 0").withColumn("leader", F.col("shape"))
    ]
    unmatched = patterns.where("size(branches) > 0")
    batch_size = _FIRST_BATCH
    while True:
        assignments = unmatched.join(
            _assign_leaders(unmatched, batch_size, rules), "shape", "left"
        )
        assignments, metrics = materialize_with_metrics(
            assignments, n_unmatched=F.count_if(F.col("leader").isNull())
        )
        assigned_dfs.append(assignments.where("leader IS NOT NULL"))
        if not metrics["n_unmatched"]:
            return union_all(assigned_dfs)
        unmatched = assignments.where("leader IS NULL").select(*patterns.columns)
        batch_size = min(batch_size * _BATCH_GROWTH, _LARGEST_BATCH)


def _assign_leaders(
    patterns: DataFrame, batch_size: int, rules: TemplateRules
) -> DataFrame:
    """Match patterns to leaders chosen from the `batch_size` most frequent patterns on each of their branches.

    Returns each matched `shape` with its `leader` and the token positions where they differ (`varying`).

    A pattern becomes a leader once it is a candidate on all its branches and no higher-ranked pattern is similar, which
    always holds for the most frequent pattern overall. By then it has been compared with every pattern that could join
    its cluster. Ties are broken by hash.
    """
    ranked = patterns.withColumn("rank", F.struct("n_lines", "shape"))
    branch_patterns = ranked.select(
        "shape",
        "rank",
        "tokens",
        F.size("branches").alias("n_branches"),
        F.explode("branches").alias("branch"),
    )
    leader_candidates = (
        branch_patterns.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("branch").orderBy(F.desc("rank"))),
        )
        .where(F.col("place") <= batch_size)
        .selectExpr(
            "branch", "shape AS leader", "rank AS leader_rank", "tokens AS leading"
        )
    )
    matches = materialized(
        lookup_join(branch_patterns, leader_candidates, ["branch"], "inner")
        .where("leader_rank >= rank")
        .withColumn(
            "varying",
            F.expr(
                "filter(sequence(0, size(tokens) - 1), i -> tokens[i] != get(leading, i))"
            ),
        )
        .where(
            f"100L * size(varying) <= {100 - rules.percent}L * size(tokens) OR shape = leader"
        )
        .select("shape", "n_branches", "leader", "leader_rank", "varying")
    )
    is_leader = F.every(F.col("leader") == F.col("shape")) & (
        F.count("*") == F.max("n_branches")
    )
    leaders = (
        matches.groupBy("shape")
        .agg(is_leader.alias("leads"))
        .where("leads")
        .selectExpr("shape AS leader")
    )
    return (
        lookup_join(matches, leaders, ["leader"], "inner")
        .groupBy("shape")
        .agg(F.max(F.struct("leader_rank", "leader", "varying")).alias("best"))
        .select("shape", "best.leader", "best.varying")
    )


def _build_templates(members: DataFrame) -> DataFrame:
    """Map each pattern (`shape`) to the `template` and `template_id` shared by all patterns with the same `leader`."""
    variable_positions = members.select(
        "leader", F.explode_outer("varying").alias("place")
    )
    clusters = variable_positions.groupBy("leader").agg(
        F.collect_set("place").alias("places")
    )
    leader_tokens = members.where("shape = leader").select("leader", "tokens")
    templates = clusters.join(leader_tokens, "leader").select(
        "leader", _mask_variable_tokens().alias("template")
    )
    pattern_templates = lookup_join(
        members.select("shape", "leader"), templates, ["leader"]
    )
    return pattern_templates.select(
        "shape", "template", F.xxhash64("template").alias("template_id")
    )


def _mask_variable_tokens() -> Column:
    """Join `tokens` into a string with wildcards at the positions in `places`. Sorting keeps very long lines fast."""
    wildcards_expr = f"transform(places, i -> struct(i, '{WILDCARD}' AS token))"
    constants_expr = "transform(array_except(sequence(0, size(tokens) - 1), places), i -> struct(i, tokens[i] AS token))"
    return F.expr(
        f"array_join(array_sort(concat({wildcards_expr}, {constants_expr})).token, ' ')"
    )
