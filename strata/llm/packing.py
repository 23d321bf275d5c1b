"""Pack documents into training sequences of multiple context sizes, following Yao et al., "Hierarchical balance
packing" (2025).

Documents are hashed into pools of a few megabytes, which mixes the sources and makes the result independent of
how the input is partitioned. Within a pool:

1. A document longer than the largest tier is split into full windows. The remainder goes to the smallest tier it fits.
2. From the largest tier down, a tier's documents are packed into its windows, and the gaps are filled with whole
   documents from smaller tiers. If none fits a gap, one is split, so only a pool's last window is padded.
3. Each tier's sequences are grouped into training steps of similar attention cost and balanced across the ranks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import text_or_empty
from strata.llm.sieve import bloom_split
from strata.llm.steps import stored_steps
from strata.llm.tokenizing import batch_encoder
from strata.llm.words import sizes_to_offsets
from strata.llm.workers import Columns, map_groups, iter_text_slices
from strata.scratch import materialize_with_metrics

POOL_BYTES = 2 << 20
# Added to each document's text size, so that a pool of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 32
_TASK_BYTES = 256 << 20
_PIECE_COLUMNS = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "tier int, step_id long, rank int"
)


@dataclass(frozen=True)
class PackingLayout:
    """The context sizes in ascending order, the tokens per training step, and the number of ranks per step."""

    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    step_tokens: int = 8192
    n_ranks: int = 4

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or min(self.tiers[0], self.n_ranks) < 1
        ):
            raise ValueError(
                "tiers must be positive and rising, and there must be a rank"
            )


class Piece(NamedTuple):
    """A contiguous token range of one document in a pool. Pieces sort by length."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    layout: PackingLayout = PackingLayout(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize `docs`, append `end_id` to each, and return one row per piece of a packed sequence.

    A piece holds `length` of the `doc_tokens` tokens of `doc_id`, beginning at index `start`, as little-endian
    32-bit `ids`. It is at `offset` in the sequence `sequence_id`, which has context size `tier` and is assigned to
    `rank` in training step `step_id`. Every token belongs to exactly one piece, and sequences have no gaps.

    A null or empty text yields only the end token, and texts may be of any length. Every row is packed, including
    duplicates and rows with a null id. Ties in length are broken by id and text. Other columns are ignored. The
    tokenizer file is read on the submitting machine only.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    pack = partial(
        _pack_pool,
        definition=definition,
        end_id=end_id,
        layout=layout,
        pool_bytes=pool_bytes,
    )
    return map_groups(assign_pools(texts, pool_bytes), ["pool"], pack, _PIECE_COLUMNS)


def assign_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign each `doc_id` and `text` to a `pool` of about `pool_bytes`, and repartition by pool.

    Duplicate rows share a hash. When they would overflow their pool, they are collapsed to a count before the shuffle,
    spread over consecutive pools, and expanded back into rows afterwards.
    """
    hashed = texts.withColumn("hash", F.xxhash64("doc_id", "text"))
    row_bytes = F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
    is_skewed = (F.col("n_repeats") > 1) & (F.col("n_bytes") > pool_bytes)
    with stored_steps(texts.sparkSession) as materialize_result:
        sizes = hashed.groupBy("hash").agg(
            F.count("*").alias("n_repeats"), F.sum(row_bytes).alias("n_bytes")
        )
        sizes, metrics = materialize_with_metrics(
            sizes, n_bytes=F.sum("n_bytes"), n_swelling=F.count_if(is_skewed)
        )
        salted = hashed.selectExpr("*", "0L AS share", "1L AS n_repeats")
        if metrics["n_swelling"]:
            skewed, non_skewed = bloom_split(
                salted, materialize_result(sizes.where(is_skewed)), ["hash"]
            )
            salted = non_skewed.unionByName(
                _split_duplicate_counts(
                    skewed.groupBy(hashed.columns).count(), pool_bytes / row_bytes
                )
            )

    n_bytes = metrics["n_bytes"] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_pools = n_bytes // pool_bytes + 1
    n_tasks = max(min(n_pools, shuffle_partitions), n_bytes // _TASK_BYTES)
    pool = F.expr(f"int((pmod(hash, {n_pools}) + share) % {n_pools})")
    # Pools are few and large, so assign them round-robin. Hash partitioning would give some tasks twice the load.
    partitioned = salted.select(
        "doc_id", "text", "n_repeats", pool.alias("pool")
    ).repartitionById(n_tasks, "pool")
    return partitioned.withColumn(
        "repeat", F.expr("explode(sequence(1, n_repeats))")
    ).select("doc_id", "text", "pool")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence: its `ids`, and its pieces' `offsets` and `doc_ids`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    )
    keys = ["sequence_id", "tier", "step_id", "rank"]
    grouped = pieces.groupBy(keys).agg(sorted_pieces)
    return grouped.selectExpr(
        *keys, ids_expr, "pieces.offset AS offsets", "pieces.doc_id AS doc_ids"
    )


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into windows, grouped by tier. At most one window is not full."""
    max_tier, pending = tiers[-1], []
    packed: dict[int, list[list[Piece]]] = {tier: [] for tier in tiers}
    for document, length in enumerate(lengths):
        remainder_start = length - length % max_tier
        packed[max_tier] += [
            [Piece(max_tier, document, start)]
            for start in range(0, remainder_start, max_tier)
        ]
        if remainder_start < length:
            pending.append(Piece(length - remainder_start, document, remainder_start))
    pending.sort()

    for tier, lower_tier in reversed(list(zip(tiers, [0, *tiers]))):
        # Windows are filled longest piece first, so the tier's own pieces take priority over those of smaller tiers.
        while pending and pending[-1].length > lower_tier:
            window = _fill_window(pending, tier)
            n_tokens = sum(piece.length for piece in window)
            packed[tiers[bisect_left(tiers, n_tokens)]].append(window)
    return packed


def balance_steps(
    windows: list[list[Piece]], windows_per_step: int, n_ranks: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Yield steps of (rank, window) pairs with similar attention cost. Each window goes to the least loaded rank."""
    by_cost = sorted(windows, key=_attention_cost, reverse=True)
    for start in range(0, len(by_cost), windows_per_step):
        loads = [(0, 0, rank) for rank in range(n_ranks)]
        step = []
        for window in by_cost[start : start + windows_per_step]:
            n_windows, cost, rank = min(loads)
            loads[rank] = n_windows + 1, cost + _attention_cost(window), rank
            step.append((rank, window))
        yield step


def _split_duplicate_counts(counts: DataFrame, repeats_per_pool: Column) -> DataFrame:
    """Split each row's `count` into chunks numbered by `share`, each with at most one pool's worth of duplicates."""
    return (
        counts.withColumn("most", F.ceil(repeats_per_pool))
        .withColumn("share", F.expr("explode(sequence(0L, (count - 1) div most))"))
        .withColumn("n_repeats", F.expr("least(most, count - share * most)"))
        .drop("count", "most")
    )


def _attention_cost(window: list[Piece]) -> int:
    return sum(piece.length**2 for piece in window)


def _fill_window(pending: list[Piece], capacity: int) -> list[Piece]:
    """Greedily take the longest pending piece that fits. If none fits, split the shortest to fill the window."""
    window = []
    while capacity and pending:
        piece = pending.pop(max(bisect_left(pending, (capacity + 1,)) - 1, 0))
        if piece.length > capacity:
            insort(
                pending,
                Piece(piece.length - capacity, piece.document, piece.start + capacity),
            )
            piece = piece._replace(length=capacity)
        window.append(piece)
        capacity -= piece.length
    return window


def _pack_pool(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    layout: PackingLayout,
    pool_bytes: int,
) -> Iterator[Columns]:
    encoder = batch_encoder(definition.value)
    sequence_counter = count()
    step_counter = count()
    for docs in _iter_pool_chunks(batches, 4 * pool_bytes):
        encoded = [
            encoder.encode(text_slice["text"]) for text_slice in iter_text_slices(docs)
        ]
        ids = b"".join(
            np.insert(tokens, bounds[1:], end_id).astype("<u4").tobytes()
            for tokens, bounds in encoded
        )
        lengths = np.concatenate(
            [np.diff(bounds) + 1 for _, bounds in encoded]
        ).tolist()
        doc_offsets = sizes_to_offsets(lengths).tolist()
        doc_ids = docs["doc_id"].to_pylist()

        rows, base_id = [], docs["pool"][0].as_py() << 32
        for tier, windows in pack_tiers(lengths, layout.tiers).items():
            for step in balance_steps(
                windows, max(layout.step_tokens // tier, 1), layout.n_ranks
            ):
                step_id = base_id + next(step_counter)
                for rank, window in step:
                    sequence_id = base_id + next(sequence_counter)
                    offset = 0
                    for length, document, start in window:
                        byte_start = 4 * (doc_offsets[document] + start)
                        piece = (
                            doc_ids[document],
                            start,
                            length,
                            ids[byte_start : byte_start + 4 * length],
                            lengths[document],
                        )
                        rows.append((*piece, sequence_id, offset, tier, step_id, rank))
                        offset += length
        yield list(zip(*rows))


def _iter_pool_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a pool's rows in sorted chunks. Only a pool oversized by very long texts yields more than one chunk."""
    buffer, sort_keys = [], [("doc_id", "ascending"), ("text", "ascending")]
    for batch in batches:
        if sum(buffered.nbytes for buffered in buffer) > max_bytes:
            yield pa.Table.from_batches(buffer).sort_by(sort_keys)
            buffer = []
        buffer.append(batch)
    yield pa.Table.from_batches(buffer).sort_by(sort_keys)
