"""Repeated parts of texts: what passages and lines have in common.

A *unit* is a part of a text with a digest of its content and the shingles in
it. Units with equal digests are one node. Similar nodes are found in two steps:

1. Nodes that share a MinHash band are compared by a sketch of 64 bits that
   travels with them, so one narrow shuffle serves all bands. A sketch only rules
   out pairs that are more than five standard deviations away from the wanted
   similarity. What is left is gathered to components, which are small.
2. Only for these nodes, the full shingle sets are read, once each, and compared
   within their component. Only what agrees there is linked.

Both steps search breadth first: a node that has been reached is not compared
again with what was reached before it. So a crowd of near copies takes time in
proportion to its size, and a task returns fewer links than it has nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.llm.components import connected_components
from quoteline.llm.memory import tidy
from quoteline.llm.minhash import band_keys, distinct_sets, long_lists, min_hashes, packed_bits
from quoteline.llm.similar import Unpack, as_stored, most_differing
from quoteline.llm.stored import hinted, stored
from quoteline.llm.words import text_slices

SKETCH = 32
TASK_KEYS, TASK_BYTES = 1_000_000, 4_000_000
BLOCK = 4096


@dataclass
class Units:
    """Units of some texts: row, first and end position, digest; ``values[starts[k]:starts[k + 1]]`` are the shingles of unit k.

    A unit without shingles is alike only to those with its digest. ``content``
    has the first and end byte of each unit if that is smaller than its shingles.
    """

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    node: np.ndarray
    starts: np.ndarray
    values: np.ndarray
    content: tuple[np.ndarray, np.ndarray] | None = None


def _reached(count: int, agree: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect ``count`` things wherever ``agree`` (one against others) does; each is compared with those not reached yet."""
    left, todo, found = np.arange(count), [], [(np.empty(0, np.int64), np.empty(0, np.int64))]
    while len(left):
        if not todo:
            todo, left = [left[0]], left[1:]
        at = todo.pop()
        yes = agree(at, left)
        if yes.any():
            found.append((np.full(yes.sum(), at), left[yes]))
            todo.extend(left[yes])
            left = left[~yes]
    a, b = zip(*found, strict=True)
    return np.concatenate(a), np.concatenate(b)


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin and end, for those of two rows or more."""
    new = np.ones(len(columns[0]) + 1, bool)
    new[1:-1] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    bounds = np.flatnonzero(new)
    long = np.diff(bounds) > 1
    return bounds[:-1][long], bounds[1:][long]


def _near(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Connect the nodes that share a key and have near sketches."""
    limit = most_differing(percent, SKETCH, 2)

    def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x = a ^ b
        return np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555))

    def compare(table: pa.Table) -> pa.Table:
        key, node, sketch = (table[c].to_numpy() for c in ("key", "node", "sketch"))
        order = np.lexsort((node, key))
        key, node, sketch = key[order], node[order], sketch[order].view(np.uint64)
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, node, sketch = key[new], node[new], sketch[new]
        first, end = _groups(key)
        pairs = first[end - first == 2]
        pairs = pairs[differing(sketch[pairs], sketch[pairs + 1]) <= limit]
        found = [(pairs, pairs + 1)]
        for start, stop in zip(first[end - first > 2], end[end - first > 2], strict=True):
            own = sketch[start:stop]
            a, b = _reached(len(own), lambda at, others, own=own: differing(own[at], own[others]) <= limit)
            found.append((a + start, b + start))
        a, b = (node[np.concatenate(x)] for x in zip(*found, strict=True))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}).group_by(["a", "b"]).aggregate([])

    return compare


def _agreeing(percent: int, unpack: Unpack) -> Callable[[pa.Table], pa.Table]:
    """Connect the nodes of each block whose sets overlap by ``percent`` of their union or more."""
    slots = np.uint64(2**18 - 1)

    def members(seen: np.ndarray, own: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Which ``values`` are in the sorted ``own``: a look at one slot each, unless many of ``own`` want the same slots."""
        at = own & slots
        seen[at] = own
        lost = own[seen[at] != own]
        if len(lost) > 4:
            found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        else:
            found = seen[values & slots] == values
            for value in lost:
                found |= values == value
        seen[at] = ~at  # no value of this slot
        return found

    def compare(table: pa.Table) -> pa.Table:
        part, low, high, node = (table[c].to_numpy() for c in ("component", "low", "high", "node"))
        order = np.lexsort((node, high, low, part))
        part, low, high, node = part[order], low[order], high[order], node[order]
        lists = table["set"].combine_chunks()
        lists = unpack(lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists)
        ends = lists.offsets.to_numpy().astype(np.int64)
        begin, size = (ends[:-1] - ends[0])[order], np.diff(ends)[order]
        values, seen = lists.flatten().to_numpy().view(np.uint64), ~np.arange(2**18, dtype=np.uint64)

        def agree(start: int, at: int, others: np.ndarray) -> np.ndarray:
            yes = np.zeros(len(others), bool)
            at, others = at + start, others + start
            alike = np.flatnonzero(100 * np.minimum(size[at], size[others]) >= percent * np.maximum(size[at], size[others]))
            if len(alike):
                own, count = values[begin[at]:begin[at] + size[at]], size[others[alike]]
                first = np.cumsum(count) - count
                theirs = values[np.repeat(begin[others[alike]] - first, count) + np.arange(count.sum())]
                shared = np.add.reduceat(members(seen, own, theirs), first, dtype=np.int64)
                yes[alike] = 100 * shared >= percent * (size[at] + count - shared)
            return yes

        found = [(node[:0], node[:0])]
        for start, stop in zip(*_groups(part, low, high), strict=True):
            a, b = _reached(stop - start, lambda at, others, start=start: agree(start, at, others))
            found.append((node[a + start], node[b + start]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"a": a, "b": b})

    return compare


def _linked(near: DataFrame, sets: DataFrame, percent: int, unpack: Unpack) -> DataFrame:
    """Links that connect the nodes of each component of ``near`` whose ``sets`` agree.

    A component of more than BLOCK nodes is dealt into blocks, and each two of them meet in a piece of work of their own.
    """
    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    dealt = sets.join(hinted(near), "node").join(F.broadcast(blocks), "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("blocks = 1 or own != other")
    size = F.length("set") if dict(sets.dtypes)["set"] == "binary" else 8 * F.size("set")
    tasks = 1 + (sets.agg(F.sum(size)).first()[0] or 0) // TASK_BYTES
    met = dealt.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "set")
    return met.groupBy(F.pmod(F.xxhash64("component", "low", "high"), F.lit(tasks))).applyInArrow(tidy(_agreeing(percent, unpack)), "a long, b long")


def repeated_units(docs: DataFrame, find: Callable[[np.ndarray, np.ndarray], Units], bands: int, rows: int, percent: int,
                   key: str, text: str, unpack: Callable[[pa.Array], pa.ListArray] | None = None) -> DataFrame:
    """``id``, ``first``, ``end`` and ``part`` (component) of all units that occur, alike, more than once.

    ``find`` gets the bytes of some texts and where each begins. ``unpack``
    makes shingle sets of units' bytes; with it, units are shuffled as bytes.
    Rows with a NULL key are left out.
    """
    plain = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                units = find(data, offsets)
                full = np.diff(np.append(units.starts, len(units.values))) > 0
                signature = min_hashes(units.values, units.starts[full], max(SKETCH, bands * rows))
                sketch = pa.array(packed_bits(signature[:, :SKETCH], 2)[:, 0].view(np.int64))
                keys = band_keys(signature, bands, rows) >> np.uint64(24)  # shorter to shuffle; sketches rule out chance matches
                again = np.ones(len(full), bool)
                again[np.unique(units.node, return_index=True)[1]] = False
                at = pa.array(np.cumsum(full) - 1, mask=~full | again)  # copies in one slice need their keys only once
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).take(pa.array(units.row)), pa.array(units.first.astype(np.int32)),
                     pa.array(units.end.astype(np.int32)), pa.array(units.node.view(np.int64)),
                     sketch.take(at), long_lists(keys).take(at)],
                    ["id", "first", "end", "node", "sketch", "keys"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                units = find(data, offsets)
                sizes = np.diff(np.append(units.starts, len(units.values)))
                if unpack:
                    own = np.flatnonzero(sizes)
                    begin, length = units.content[0][own], (units.content[1] - units.content[0])[own]
                    ends = np.append(0, np.cumsum(length))
                    at = np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])
                    sets = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[at])])
                else:
                    own, first, values, _ = distinct_sets(np.repeat(np.arange(len(sizes)), sizes), units.values)
                    sets = pa.ListArray.from_arrays(pa.array(np.append(first, len(values)).astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).take(pa.array(units.row[own])), pa.array(units.first[own].astype(np.int32)),
                     pa.array(units.node[own].view(np.int64)), sets],
                    ["id", "first", "node", "set"])

    units = stored(plain.mapInArrow(tidy(describe), "id long, first int, end int, node long, sketch long, keys array<long>"), "zstd")

    def sets_of(wanted: DataFrame) -> DataFrame:
        places = units.join(hinted(wanted), "node", "left_semi").groupBy("node").agg(F.min(F.struct("id", "first")).alias("place"))
        places = hinted(stored(places.select("node", "place.*")))
        sets = plain.join(hinted(places.select("id").distinct()), "id", "left_semi").mapInArrow(
            tidy(full_sets), f"id long, first int, node long, set {'binary' if unpack else 'array<long>'}")
        return sets.join(places, ["id", "first", "node"], "left_semi").select("node", "set")

    keyed = units.select("node", "sketch", F.explode("keys").alias("key"))
    tasks = 1 + units.count() * bands // TASK_KEYS
    near = connected_components(keyed.groupBy(F.pmod("key", F.lit(tasks))).applyInArrow(tidy(_near(percent)), "a long, b long"))
    sets = stored(sets_of(near.select("node")))
    parts = connected_components(_linked(near, sets, percent, unpack or as_stored))
    again = units.select("id", "first", "end", "node").join(hinted(parts), "node", "left").withColumn("times", F.count("*").over(Window.partitionBy("node")))
    return stored(again.where("times > 1 or component is not null").select("id", "first", "end", F.coalesce("component", "node").alias("part")))
