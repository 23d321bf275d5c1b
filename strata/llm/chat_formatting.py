"""Repair conversation role sequences at minimum cost and render them as training text.

A conversation that fits in one block is repaired and rendered in a single pass. Longer conversations are never
collected into one row: each block is reduced to a small state-transition cost matrix, a second dynamic programming pass
over those matrices resolves the states at block boundaries, and the blocks are then rendered independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import text_or_empty
from strata.llm.sieve import enrich_rows
from strata.llm.steps import stored_steps
from strata.llm.turn_automaton import (
    ASSISTANT,
    CLOSING_ROLES,
    ROLES,
    START,
    STATES,
    RepairCosts,
    select_final_state,
    find_min_cost_paths,
)
from strata.llm.workers import Columns, map_groups, map_partitions
from strata.operators.joins import lookup_join
from strata.operators.running import add_preceding_aggregate
from strata.scratch import materialized, materialize_with_count

BLOCK_TURNS = 1024
# Common role aliases in chat logs, mapped to their canonical names.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
_UNREACHABLE_COST = 1 << 60
_RESULT_COLUMNS = (
    "conv_id long, part long, text string, roles array<string>, assistant_spans array<struct<start: long, end: long>>, "
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters (ChatML by default) and the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    # Escape the delimiters' common prefix so that a turn's text cannot close its message and inject another.
    escapes: tuple[tuple[str, str], ...] = (("<|im_", "<\\|im_"),)


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Repair and render rows of `conv_id`, `turn`, `role` and `text`, returning one row per `conv_id` and `part`.

    Each output row has the rendered `text`, the `roles` of the messages that start in it, the `assistant_spans` to
    train on (as code point offsets), and the edit counts and `cost`. Conversations with more than `block_turns` rows
    are split into parts, numbered from 0, whose texts should be concatenated in order.

    Turn text is never dropped or truncated, and null text is treated as empty. Roles are trimmed and lowercased; null
    or unknown roles are relabelled. Turns are ordered by turn number (nulls last), then role (system to assistant),
    then text hash. Duplicate rows count once. Rows with a null `conv_id` form a single conversation. Other columns
    are ignored.
    """
    normalised_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        _role_index().alias("role"),
        text_or_empty().alias("text"),
    )
    render = partial(_render_batches, costs=costs, template=template)
    with stored_steps(turns.sparkSession) as persist_result:
        turn_counts = normalised_turns.groupBy(F.col("conv_id").alias("key")).count()
        long_chats, n_long_chats = materialize_with_count(
            turn_counts.where(F.col("count") > block_turns)
        )
        short_chat_turns = enrich_rows(
            normalised_turns,
            F.col("conv_id"),
            long_chats,
            where=lambda match: match.isNull(),
        )
        blocks = short_chat_turns.groupBy("conv_id").agg(_collect_sorted_turns())
        blocks = blocks.selectExpr(
            "*",
            "0L AS part",
            f"'{START}' AS entry",
            "string(NULL) AS exit",
            "true AS is_last",
        )
        if n_long_chats:
            long_chat_turns = enrich_rows(
                normalised_turns,
                F.col("conv_id"),
                long_chats,
                where=lambda match: match.isNotNull(),
            )
            blocks = blocks.unionByName(
                _plan_blocks(long_chat_turns, costs, block_turns)
            )
        return persist_result(map_partitions(blocks, render, _RESULT_COLUMNS))


def _role_index() -> Column:
    """Return the role's index in `ROLES`, or `len(ROLES)` if it is null or unknown."""
    role_name = F.lower(F.trim(F.col("role").cast("string")))
    role_index = F.lit(len(ROLES))
    for alias, role in {**dict(zip(ROLES, ROLES)), **ROLE_ALIASES}.items():
        role_index = F.when(role_name == alias, ROLES.index(role)).otherwise(role_index)
    return role_index


def _collect_sorted_turns() -> Column:
    turn_struct = (
        "struct(turn IS NULL AS unnumbered, turn, role, xxhash64(text) AS hash, text)"
    )
    return F.expr(f"array_sort(collect_set({turn_struct})) AS turns")


def _plan_blocks(turns: DataFrame, costs: RepairCosts, block_turns: int) -> DataFrame:
    """Split long conversations into blocks, each with a `part` number and its `entry` and `exit` states.

    A block is a range of turn numbers covering about `block_turns` rows. A skewed turn number with more rows than
    that is bucketed by role and text hash, which preserves the sort order of its rows.
    """
    rows_per_turn = materialized(turns.groupBy("conv_id", "turn").count())
    sort_key = F.coalesce("turn", F.lit(2**63 - 1))
    running_counts = add_preceding_aggregate(
        rows_per_turn, "n_before", F.sum, F.col("count"), sort_key, ["conv_id"]
    )
    is_skewed = f"count > {block_turns}"
    block_keys = {
        "range": F.expr(f"zeroifnull(n_before) div {block_turns}"),
        "of_role": F.expr(f"IF({is_skewed}, role, -1)"),
        "bucket": F.expr(
            f"IF({is_skewed}, shiftright(xxhash64(text), 64 - length(bin(count div {block_turns}))), 0)"
        ),
    }
    blocks = (
        lookup_join(turns, running_counts, ["conv_id", "turn"])
        .withColumns(block_keys)
        .groupBy("conv_id", *block_keys)
        .agg(_collect_sorted_turns())
    )
    blocks = materialized(blocks.withColumn("id", F.monotonically_increasing_id()))

    cost_matrices = map_partitions(
        blocks.selectExpr("conv_id", "id", *block_keys, "turns.role AS roles"),
        partial(_compute_cost_matrices, costs=costs),
        "conv_id long, id long, range long, of_role int, bucket long, matrix array<long>",
    )
    plan_schema = "id long, part long, entry string, exit string, is_last boolean"
    return blocks.join(
        map_groups(
            cost_matrices,
            ["conv_id"],
            partial(_resolve_block_states, costs=costs),
            plan_schema,
        ),
        "id",
    ).drop("id", *block_keys)


def _decode_roles(role_indices: list[int]) -> list[str | None]:
    return [(*ROLES, None)[role_index] for role_index in role_indices]


def _compute_cost_matrices(
    batches: Iterator[pa.RecordBatch], costs: RepairCosts
) -> Iterator[Columns]:
    for batch in batches:
        cost_matrices = []
        for role_indices in batch["roles"].to_pylist():
            paths_by_entry = [
                find_min_cost_paths(_decode_roles(role_indices), entry_state, costs)
                for entry_state in STATES
            ]
            cost_matrices.append(
                [
                    paths.get(state, [_UNREACHABLE_COST])[0]
                    for paths in paths_by_entry
                    for state in STATES
                ]
            )
        yield *batch.columns[:-1], cost_matrices


def _resolve_block_states(
    batches: Iterator[pa.RecordBatch], costs: RepairCosts
) -> Iterator[Columns]:
    sort_keys = [(name, "ascending") for name in ("range", "of_role", "bucket")]
    blocks = pa.Table.from_batches(batches).sort_by(sort_keys)
    cost_matrices = (
        blocks["matrix"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATES), len(STATES))
    )
    min_costs = np.where(np.array(STATES) == START, 0, _UNREACHABLE_COST)
    backpointers = np.zeros(cost_matrices.shape[:2], np.int8)
    for block_index, matrix in enumerate(cost_matrices):
        path_costs = min_costs[:, None] + matrix
        min_costs, backpointers[block_index] = np.minimum(
            path_costs.min(axis=0), _UNREACHABLE_COST
        ), path_costs.argmin(axis=0)
    states = [STATES.index(select_final_state(dict(zip(STATES, min_costs)), costs))]
    for predecessors in backpointers[::-1]:
        states.append(predecessors[states[-1]])
    state_names = [STATES[state] for state in reversed(states)]
    part_numbers = np.arange(len(blocks))
    yield blocks["id"], part_numbers, state_names[:-1], state_names[
        1:
    ], part_numbers == part_numbers[-1]


def _render_batches(
    batches: Iterator[pa.RecordBatch], costs: RepairCosts, template: ChatTemplate
) -> Iterator[Columns]:
    for batch in filter(len, batches):
        yield list(
            zip(*(_render_block(block, costs, template) for block in batch.to_pylist()))
        )


def _render_block(block: dict, costs: RepairCosts, template: ChatTemplate) -> tuple:
    input_roles = _decode_roles([turn["role"] for turn in block["turns"]])
    paths = find_min_cost_paths(input_roles, block["entry"], costs)
    exit_state = block["exit"] or select_final_state(
        {state: cost for state, (cost, _) in paths.items()}, costs
    )
    cost, path = paths[exit_state]
    closing_roles = CLOSING_ROLES[exit_state] if block["is_last"] else ()

    builder = _ChatTextBuilder(template, block["entry"])
    for transition, turn in zip(path, block["turns"]):
        for role in transition.inserted:
            builder.open(role)
        if transition.merged:
            builder.write(template.separator)
        else:
            builder.open(transition.role)
        builder.write_turn(turn["text"])
    for role in closing_roles:
        builder.open(role)
    if block["is_last"]:
        builder.write(template.closing)

    n_merged = sum(transition.merged for transition in path)
    n_relabelled = sum(
        transition.role != role for transition, role in zip(path, input_roles)
    )
    n_inserted = sum(len(transition.inserted) for transition in path) + len(
        closing_roles
    )
    metrics = (
        len(path),
        n_merged,
        n_relabelled,
        n_inserted,
        cost + costs.insert * len(closing_roles),
    )
    return (
        block["conv_id"],
        block["part"],
        "".join(builder.parts),
        builder.roles,
        builder.assistant_spans,
        *metrics,
    )


class _ChatTextBuilder:
    """Builds the text of one part. A message is closed when the next one opens, which may be in a later part."""

    def __init__(self, template: ChatTemplate, open_role: str):
        self._template = template
        self._open_role = open_role
        self._length = 0
        self.parts = []
        self.roles = []
        self.assistant_spans = []

    def open(self, role: str) -> None:
        if self._open_role != START:
            self.write(self._template.closing)
        self.write(self._template.opening.format(role=role))
        self._open_role = role
        self.roles.append(role)

    def write_turn(self, text: str) -> None:
        for marker, escaped in self._template.escapes:
            text = text.replace(marker, escaped)
        if text and self._open_role == ASSISTANT:
            self.assistant_spans.append((self._length, self._length + len(text)))
        self.write(text)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self._length += len(text)
