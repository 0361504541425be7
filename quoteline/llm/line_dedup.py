"""Lines that repeat, as a whole or nearly, across and within documents.

A line is the set of its 8-character shingles (over UTF-8 bytes); a line that
is too short for them is alike only to its exact copies. Ten MinHash
bands of three values find 99.9% of the pairs with a similarity of 0.8, which
are confirmed by exact Jaccard similarity. Union-find over the confirmed links
leaves one line of each component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.llm.repeats import Units, repeated_units
from quoteline.llm.words import mixed, range_hashes

SHINGLE = 8
PERCENT = 80
BANDS, ROWS = 10, 3
LEAST_SHINGLED = 10


def lines(data: np.ndarray, offsets: np.ndarray) -> Units:
    """All lines but empty ones, with shingles from LEAST_SHINGLED bytes on; ``first`` is the line's number in its text."""
    inner = offsets[1:-1]
    cuts = np.flatnonzero(data == 10)
    first = np.append(offsets[:1], np.append(cuts + 1, inner))
    order = np.lexsort((np.append(0, np.append(np.zeros(len(cuts)), np.ones(len(inner)))), first))
    first = first[order]
    end = np.append(first[1:], len(data))
    row = np.searchsorted(offsets, first, "right") - 1
    size = end - first - (data[np.maximum(end, 1) - 1] == 10 if len(data) else 0)
    empty = (size <= 0) | ((size == 1) & (np.append(data, 0)[first] == 13))  # 13: the rest of a Windows line break
    use = ~empty & (row < len(offsets) - 1)
    first, size, row = first[use], size[use], row[use]
    breaks = np.append(0, np.cumsum(data == 10))
    number = breaks[first] - breaks[offsets[row]]
    count = np.where(size >= LEAST_SHINGLED, size - SHINGLE + 1, 0)
    starts = np.append(0, np.cumsum(count))[:-1]
    at = np.repeat(first - starts, count) + np.arange(count.sum())
    return Units(row, number, number + 1, mixed(range_hashes(data, first, first + size)), starts, range_hashes(data, at, at + SHINGLE),
                 (first, first + size))


def line_shingles(content: pa.BinaryArray) -> pa.ListArray:
    """The distinct shingles of lines with LEAST_SHINGLED bytes or more."""
    offsets = np.frombuffer(content.buffers()[1], np.int32)[content.offset:content.offset + len(content) + 1].astype(np.int64)
    data = np.frombuffer(content.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    first, count = offsets[:-1] - offsets[0], np.diff(offsets) - SHINGLE + 1
    at = np.repeat(first - np.append(0, np.cumsum(count))[:-1], count) + np.arange(count.sum())
    values, ends = range_hashes(data, at, at + SHINGLE), np.append(0, np.cumsum(count))
    for low, high in zip(ends[:-1], ends[1:], strict=True):  # long pieces: sorting each is faster than all by two keys
        values[low:high].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[ends[:-1]] = True
    starts = np.append(0, np.cumsum(new))[ends]
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values[new].view(np.int64)))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line that is repeated: ``key``, ``line`` (its number, from 0), ``kept``, and the kept one's ``keep_id`` and ``keep_line``.

    The line of the smallest key, then number, is kept. Empty lines are
    never touched.
    """
    units = repeated_units(docs, lines, BANDS, ROWS, PERCENT, key, text, line_shingles)
    groups = units.groupBy("part").agg(F.min(F.struct("id", "first")).alias("stays"))
    return units.join(groups, "part").select(
        F.col("id").alias(key), F.col("first").alias("line"), (F.struct("id", "first") == F.col("stays")).alias("kept"),
        F.col("stays.id").alias("keep_id"), F.col("stays.first").alias("keep_line"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; a NULL text stays NULL."""
    gone = repeated_lines(docs, key, text).where("not kept").groupBy(F.col(key).alias("_id")).agg(F.collect_set("line").alias("_gone"))
    split = F.split(docs[text], "\n", -1)
    left = F.filter(split, lambda _, at: ~F.array_contains(F.coalesce(gone["_gone"], F.array().cast("array<int>")), at))
    columns = [F.array_join(left, "\n").alias(text) if c == text else docs[f"`{c}`"] for c in docs.columns]
    return docs.join(gone, docs[key] == gone["_id"], "left").select(*columns)
