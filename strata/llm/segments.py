"""The pigeonhole filter of Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (2015), applied to the shingle sets of one batch.

Similar sets differ in at most H shingles. The universe of shingles is hashed into segments, and each set allocates
H + 1 probes across them. One probe on a segment finds the sets that match it exactly; two also find those that differ
there by one shingle. A set that no probe finds differs in at least H + 1 shingles, regardless of the allocation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from strata.llm.words import ShingleSets, chain_hash, concat_ranges, sizes_to_offsets


@dataclass(frozen=True)
class SizeBands:
    """Ranges of set sizes that share a segment count. A pair is compared in the band of its smaller set."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be between 1 and 100 percent")

    @cached_property
    def edges(self) -> np.ndarray:
        """The minimum set size of each band. Bands are wide enough that a set's smaller matches span at most two."""
        edges = [1]
        while edges[-1] < 1 << 32:
            edges.append(edges[-1] * 100 // min(self.percent, 66) + 1)
        return np.array(edges)

    def entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and band indices, one pair for each band in which a non-empty set can have a match."""
        own_band = np.searchsorted(self.edges, sizes, "right") - 1
        min_band = (
            np.searchsorted(self.edges, -(-sizes * self.percent // 100), "right") - 1
        )
        n_bands = np.where(sizes > 0, own_band - min_band + 1, 0)
        return np.repeat(np.arange(len(sizes)), n_bands), concat_ranges(
            min_band, n_bands
        )

    def units(
        self, sizes: np.ndarray, bands: np.ndarray, max_size: np.ndarray | int = 1 << 40
    ) -> np.ndarray:
        """Return each set's probe budget, H + 1, for matches in the band that have at most `max_size` shingles."""
        band_max = self.edges[bands + 1] - 1
        match_size = np.minimum(
            np.where(sizes > band_max, band_max, sizes * 100 // self.percent), max_size
        )
        return (100 - self.percent) * (sizes + match_size) // (100 + self.percent) + 1

    def n_segments(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's segment count, with 1/8 headroom so that even its largest sets can skip costly segments."""
        return self.units(self.edges[bands + 1] - 1, bands) * 9 // 8 + 2


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments. Entry i is a (set, band) pair and has the slots `bounds[i]:bounds[i + 1]`.

    A slot's signature sums its shingles' hashes, so that deleting a shingle is a subtraction.
    """

    owners: np.ndarray
    bands: np.ndarray
    bounds: np.ndarray
    signatures: np.ndarray
    shingle_slots: np.ndarray
    shingle_hashes: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each of `shingle_slots`, the slot's signature with that shingle removed."""
        return self.signatures[self.shingle_slots] - self.shingle_hashes


def partition_sets(sets: ShingleSets, size_bands: SizeBands) -> SegmentedSets:
    """Partition every set into segments, once for each band in which it can have a match."""
    set_indices, bands = size_bands.entries(sets.sizes)
    n_segments = size_bands.n_segments(bands)
    sizes = sets.sizes[set_indices]
    bounds = sizes_to_offsets(n_segments)
    hashes = sets.hashes()[
        concat_ranges(sizes_to_offsets(sets.sizes)[set_indices], sizes)
    ]
    segments = (hashes >> np.uint64(36)).view(np.int64) * np.repeat(
        n_segments, sizes
    ) >> 28
    slots = np.repeat(bounds[:-1], sizes) + segments
    signatures = chain_hash(
        [np.repeat(bands, n_segments), concat_ranges(0, n_segments)]
    )
    np.add.at(signatures, slots, hashes)
    return SegmentedSets(set_indices, bands, bounds, signatures, slots, hashes)


def rank_probes_by_cost(
    first_costs: np.ndarray, second_costs: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the zero-based rank of every slot's first and second probe within its entry, by ascending cost.

    The cost is the number of index entries the probe would read. A slot's second probe always ranks after its first.
    """
    n_probes = 2 * np.diff(bounds)
    costs = np.stack(
        [first_costs, np.maximum(first_costs, second_costs)], axis=1
    ).ravel()
    ranks = np.empty(len(costs), np.int64)
    ranks[np.lexsort([costs, np.repeat(np.arange(len(n_probes)), n_probes)])] = (
        concat_ranges(0, n_probes)
    )
    return ranks.reshape(-1, 2)
