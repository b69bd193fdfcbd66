"""NumPy helpers for hashing, grouping and range operations within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, in about log2(width) passes."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        span += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions within any range ``[start, end)``."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable ``argsort`` of unsigned 64-bit keys, along with the sorted keys.

    NumPy's ``sort`` is several times faster than ``argsort``, so each key's index is packed into
    its low bits. A second sort fixes the order of keys that differ only in those bits.
    """
    index_bits = len(keys).bit_length()
    packed = keys - keys.min(initial=np.iinfo(np.uint64).max)
    packed <<= min(index_bits, 64 - int(packed.max(initial=0)).bit_length())
    index_mask = np.uint64(2**index_bits - 1)
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        return order[correction], sorted_keys[correction]
    return order, sorted_keys


class KeyGroups(NamedTuple):
    """A grouping of rows by key, with groups sorted by key."""

    first_row: np.ndarray
    of_row: np.ndarray

    @classmethod
    def by(cls, key: np.ndarray, *extra_keys: np.ndarray) -> KeyGroups:
        """Group by unsigned 64-bit columns. Fastest when ``key`` determines the other columns."""
        order, sorted_keys = _stable_argsort(key)
        is_start = run_start_mask(sorted_keys)
        if any(
            (run_start_mask(column[order]) & ~is_start).any() for column in extra_keys
        ):
            order = np.lexsort([key, *extra_keys][::-1])
            is_start = np.any(
                [run_start_mask(column[order]) for column in (key, *extra_keys)], axis=0
            )
        group_ids = np.empty(len(key), np.int64)
        group_ids[order] = np.cumsum(is_start) - 1
        return cls(order[is_start], group_ids)

    def sizes(self) -> np.ndarray:
        return np.bincount(self.of_row)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum unsigned integers per group, without loss of precision."""
        totals = np.zeros(len(self.first_row), np.uint64)
        np.add.at(totals, self.of_row, values.astype(np.uint64, copy=False))
        return totals


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)
