"""MinHash signatures of many sets at once, and keys made of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quoteline.llm.words import mixed

MOST = 512
_FACTORS = np.random.default_rng(11).integers(1, 2**32, MOST, dtype=np.uint32) | np.uint32(1)
_SHIFTS = np.random.default_rng(12).integers(1, 2**32, MOST, dtype=np.uint32)


def min_hashes(values: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values for each segment of ``values``; ``first`` has where the segments (none empty) begin."""
    out = np.empty((len(first), count), np.uint64)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for k in range(count if len(first) else 0):
        out[:, k] = np.minimum.reduceat((short ^ _SHIFTS[k]) * _FACTORS[k], first)
    return mixed(out)


def distinct_sets(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values of each row: rows that have any, where each begins, the values, and a digest of each set."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[new], value[new]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    digest = mixed(np.add.reduceat(mixed(value), first)) if len(first) else value[:0]
    return row[first], first, value, digest


def leave_one_out_keys(signature: np.ndarray, chunks: int, width: int) -> np.ndarray:
    """For each chunk and each of its places, a key of the chunk's other values."""
    keys = []
    for chunk in range(chunks):
        for out in range(width):
            key = np.full(len(signature), chunk * width + out + 1, np.uint64)
            for place in range(width):
                if place != out:
                    key = mixed(key * np.uint64(31) + (signature[:, chunk * width + place] & np.uint64(0xFFFF)))
            keys.append(key)
    return np.stack(keys, 1)


def packed_bits(signature: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` of each value, packed into 64-bit numbers."""
    per = 64 // bits
    low = (signature >> np.uint64(20)) & np.uint64(2**bits - 1)
    return np.stack([sum(low[:, k + j] << np.uint64(bits * j) for j in range(per)) for k in range(0, low.shape[1], per)], 1)


def long_lists(table: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(table).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]), flat)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` values."""
    keys = []
    for band in range(bands):
        key = np.full(len(signature), band + 1, np.uint64)
        for k in range(rows):
            key = mixed(key * np.uint64(31) + signature[:, band * rows + k])
        keys.append(key)
    return np.stack(keys, 1)
