"""An immutable, mergeable counting quotient filter (Pandey, Bender, Johnson and Patro, 2017)."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_HEADER = struct.Struct("<BBQ")


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints of `width` bits.

    A fingerprint's leading bits, the quotient, are not stored: they set a bit of `occupied`. The remainders of one
    quotient form a sorted run, whose last slot is marked in `run_ends`, so the k-th run belongs to the k-th occupied
    quotient. Only the slots marked in `counted` have a counter; the others have an implicit count of 1.
    """

    width: int
    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counted: np.ndarray
    remainders: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, width: int) -> QuotientFilter:
        """Build a filter from unsigned fingerprints, which may be unsorted and contain duplicates."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), width)

    @classmethod
    def merged(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge equal-width filters, summing counts. Lossless, since bits only move between quotient and remainder."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        # Each filter's fingerprints are already sorted, and a stable sort merges these runs instead of re-sorting them.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        running_totals = np.cumsum(counts[order])
        is_run_end = _run_end_mask(fingerprints)
        return cls._of_sorted(
            fingerprints[is_run_end],
            np.diff(running_totals[is_run_end], prepend=0),
            filters[0].width,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_indices = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied)[run_indices].astype(np.uint64)
        counts = np.ones(len(quotients), np.int64)
        counts[self.counted] = self.counters
        return (
            quotients << np.uint64(self.width - self.quotient_bits) | self.remainders,
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter, using one bit per flag and `width - quotient_bits` bits per remainder."""
        all_bits = np.unpackbits(
            self.remainders.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        remainder_bits = all_bits[:, : self.width - self.quotient_bits].ravel()
        bits = np.packbits(
            np.concatenate([self.occupied, self.run_ends, self.counted, remainder_bits])
        )
        header = _HEADER.pack(self.width, self.quotient_bits, len(self.remainders))
        return header + bits.tobytes() + self.counters.astype("<i8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        """Deserialize a filter written by `to_bytes`."""
        width, quotient_bits, n_slots = _HEADER.unpack_from(data)
        section_ends = np.cumsum(
            [1 << quotient_bits, n_slots, n_slots, n_slots * (width - quotient_bits)]
        )
        packed = np.frombuffer(data, np.uint8, -(-section_ends[-1] // 8), _HEADER.size)
        occupied, run_ends, counted, remainder_bits, _ = np.split(
            np.unpackbits(packed).view(bool), section_ends
        )
        all_bits = np.zeros((n_slots, 64), bool)
        all_bits[:, : width - quotient_bits] = remainder_bits.reshape(
            n_slots, width - quotient_bits
        )
        remainders = np.packbits(all_bits, bitorder="little").view("<u8")
        counters = np.frombuffer(data[_HEADER.size + len(packed) :], "<i8")
        return cls(
            width, quotient_bits, occupied, run_ends, counted, remainders, counters
        )

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, width: int
    ) -> QuotientFilter:
        quotient_bits = min(max(len(fingerprints).bit_length(), 1), width)
        quotients = fingerprints >> np.uint64(width - quotient_bits)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        remainders = fingerprints & np.uint64((1 << width - quotient_bits) - 1)
        return cls(
            width,
            quotient_bits,
            occupied,
            _run_end_mask(quotients),
            counts > 1,
            remainders,
            counts[counts > 1],
        )


def _run_end_mask(values: np.ndarray) -> np.ndarray:
    return np.append(values[1:] != values[:-1], True)[: len(values)]
