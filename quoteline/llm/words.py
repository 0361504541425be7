"""Words and their 64-bit hashes, for a whole Arrow text column at once.

Texts are handled as UTF-8 bytes. A word is a maximal run of bytes outside a
set of ASCII separators, after lower-casing A-Z only, so every non-ASCII
character belongs to a word. Hashes depend on the word alone and are the same
in every process. Work goes on in slices of bounded size, so memory does not
grow with the batch; one very long text makes one slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def separators(spans: list[tuple[int, int]]) -> np.ndarray:
    """A 256-entry table that marks the given inclusive byte ranges as separators."""
    table = np.zeros(256, dtype=bool)
    for first, last in spans:
        table[first:last + 1] = True
    return table


BLANKS = separators([(0x09, 0x0D), (0x20, 0x20)])
NOT_ALPHANUMERIC = separators([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])  # A-Z are lower-cased before


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


class _Powers:
    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            steps = np.full(size, _ODD, np.uint64)
            steps[0] = 1
            back = np.full(size, pow(_ODD, -1, 2**64), np.uint64)
            back[0] = 1
            up, down = np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
            if size > 8 * SLICE_BYTES:  # a rare giant text: don't keep its tables
                return up, down
            cls.up, cls.down = up, down
        return cls.up, cls.down


@dataclass
class Words:
    """The words of some texts: ``row`` (ascending), byte range in the slice, and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def bounds(self, rows: int) -> np.ndarray:
        """Where each row's words begin; one entry more than rows."""
        return np.searchsorted(self.row, np.arange(rows + 1))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of every run of ``size`` words; a text with fewer words gives all of them as one run."""
        n = len(self.hash)
        if not n:
            return self.row, self.hash
        rolled = run_hashes(self.hash, size)
        whole = np.flatnonzero(self.row[:len(rolled)] == self.row[size - 1:]) if n >= size else np.empty(0, np.int64)
        first = np.flatnonzero(np.diff(self.row, prepend=-1))
        count = np.diff(np.append(first, n))
        rows, hashes = [self.row[whole]], [rolled[whole]]
        for k in range(1, size):
            at = first[count == k]
            if len(at):
                rows.append(self.row[at])
                hashes.append(run_hashes(self.hash, k)[at])
        row, value = np.concatenate(rows), np.concatenate(hashes)
        order = np.argsort(row, kind="stable")
        return row[order], value[order]


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, order included."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = mixed(total * np.uint64(_ODD) + hashes[k:k + n])
    return total


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets into them); NULL counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each range [start, end)."""
    up, down = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> Words:
    """The words of one slice."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    low = _LOWER[data]
    inside = ~breaks[low]
    before = np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges] = False
    after[edges - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, range_hashes(low, start, end))
