"""From shared keys to links between similar sets, without listing all pairs of a crowded key.

A *node* is the 64-bit digest of a set, so equal sets are one node from the
start, however many copies there are. Keys come from an index that makes
similar sets share at least one of them.

1. A key that only one node has is dropped by a partial aggregate.
2. On every other key, each node is compared with one hub: as many pairs as
   rows. The confirmed links are contracted to components.
3. Nodes that share a key but still are in different components are compared
   by their signatures, in blocks. First each is linked with its nearest one if
   their sets agree, which joins most groups. What near pairs still connect is
   gathered, and there all near pairs are compared on their sets, so no link
   between components is lost. Pairs stay in the task that compares them: it
   returns fewer links than it has nodes.

Every comparison is made on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.llm.components import connected_components
from quoteline.llm.memory import tidy
from quoteline.llm.minhash import long_lists, min_hashes, packed_bits
from quoteline.llm.stored import hinted, stored

BLOCK = 512
NODES = 2048
TASK_VALUES = 640_000
SKETCH, FIRST_LOOK = 512, 128


Unpack = Callable[[pa.Array], pa.ListArray]


def as_stored(sets: pa.ListArray) -> pa.ListArray:
    return sets


def _overlapping(percent: int, unpack: Unpack) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Keep the pairs of one block pair whose sets overlap enough."""

    def check(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        node = sets["node"].to_numpy()
        lists = sets["set"].combine_chunks()
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.chunk(0)
        lists = unpack(lists)
        sizes = np.diff(lists.offsets.to_numpy())
        known, local = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        starts = np.append(0, np.cumsum(sizes))
        order = np.argsort(node)
        a, b = (order[np.searchsorted(node, pairs[c].to_numpy(), sorter=order)] for c in ("a", "b"))
        by_a = np.argsort(a, kind="stable")
        a, b = a[by_a], b[by_a]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        mark, keep = np.zeros(len(known), np.int32), np.zeros(len(a), bool)
        for start, end in zip(first, np.append(first[1:], len(a)), strict=True):
            own = local[starts[a[start]]:starts[a[start] + 1]]
            mark[own] = 1
            for k in range(start, end):
                shared = int(mark[local[starts[b[k]]:starts[b[k] + 1]]].sum())
                keep[k] = 100 * shared >= percent * (len(own) + int(sizes[b[k]]) - shared)
            mark[own] = 0
        return pa.table({"a": node[a[keep]], "b": node[b[keep]]})

    return check


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int, unpack: Unpack = as_stored) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets overlap by ``percent`` of their union or more.

    Nodes are dealt into blocks of about NODES. A set is sent once to each
    block pair that needs it, not once for each of its pairs.
    """
    blocks = F.lit(1 + sets.count() // NODES)
    dealt = pairs.withColumn("i", F.pmod(F.xxhash64("a"), blocks)).withColumn("j", F.pmod(F.xxhash64("b"), blocks))
    needed = dealt.select("i", "j", "a").distinct().union(dealt.select("i", "j", "b").distinct()).toDF("p", "q", "node").distinct()
    return dealt.groupBy("i", "j").cogroup(needed.join(sets, "node").groupBy("p", "q")).applyInArrow(_overlapping(percent, unpack), "a long, b long")


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the 4-bit values in two packed numbers differ."""
    x = a ^ b
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    return np.bitwise_count(x & np.uint64(0x1111111111111111))


def most_differing(percent: int, values: int, bits: int = 4) -> int:
    """So many of ``values`` differ for sets of this similarity at most, but for five standard deviations."""
    share = (1 - percent / 100) * (1 - 2**-bits)
    return int(values * share + 5 * (values * share * (1 - share)) ** 0.5)


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """So many of the links ``a`` to ``b`` that the same nodes stay connected: fewer than there are nodes."""
    names, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[:len(a)], place[len(a):]
    root, link, chosen = np.arange(len(names)), np.arange(len(a)), []
    while True:
        high, low = np.maximum(root[left[link]], root[right[link]]), np.minimum(root[left[link]], root[right[link]])
        link, high, low = (x[high != low] for x in (link, high, low))
        if not len(link):
            use = np.concatenate([link, *chosen])
            return a[use], b[use]
        joined, at = np.unique(high, return_index=True)
        chosen.append(link[at])
        root[joined] = low[at]
        while (root[root] != root).any():
            root = root[root]


def _near_pairs(percent: int, nearest: bool, unpack: Unpack) -> Callable[[pa.Table], pa.Table]:
    """Compare the rows of each (key, low, high) block pair by their packed 4-bit signature values.

    Returns each row's nearest one of another part, or links that connect all
    rows that near pairs connect. If the rows bring their ``set``, only pairs
    whose sets overlap enough count.
    """
    limit, first_limit, look = most_differing(percent, SKETCH), most_differing(percent, FIRST_LOOK), FIRST_LOOK // 16
    overlapping = _overlapping(percent, unpack)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("low", "ascending"), ("high", "ascending")]).combine_chunks()
        key, low, high, own, node, part = (table[c].to_numpy() for c in ("key", "low", "high", "own", "node", "part"))
        sketch = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(key), -1)
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        first = np.flatnonzero(new)
        found = [(node[:0], node[:0])]
        for start, end in zip(first, np.append(first[1:], len(key)), strict=True):
            rows = np.arange(start, end)
            left, right = rows[own[rows] == low[start]], rows[own[rows] == high[start]]
            if not len(left) or not len(right) or (low[start] == high[start] and len(left) < 2):
                continue
            apart = np.zeros((len(left), len(right)), np.uint8)
            for k in range(look):
                apart += _differing(sketch[left, k][:, None], sketch[right, k][None, :])
            apart[part[left][:, None] == part[right][None, :]] = 255
            if nearest:
                i, j = np.append(np.arange(len(left)), apart.argmin(0)), np.append(apart.argmin(1), np.arange(len(right)))
                use = apart[i, j] <= first_limit
                i, j = i[use], j[use]
            else:
                i, j = np.nonzero(apart <= first_limit)
            total = apart[i, j].astype(np.int64)
            for k in range(look, sketch.shape[1]):
                total += _differing(sketch[left[i], k], sketch[right[j], k])
            a, b = node[left[i[total <= limit]]], node[right[j[total <= limit]]]
            if "set" in table.column_names and len(a):
                agreed = overlapping(pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}).group_by(["a", "b"]).aggregate([]),
                                     table.slice(start, end - start).select(["node", "set"]))
                a, b = agreed["a"].to_numpy(), agreed["b"].to_numpy()
            found.append((a, b) if nearest else spanning_forest(a, b))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        if not nearest:
            a, b = spanning_forest(a, b)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}).group_by(["a", "b"]).aggregate([])

    return compare


def _sketches(unpack: Unpack) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                lists = unpack(part.column("set"))
                starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
                signature = min_hashes(lists.flatten().to_numpy().view(np.uint64), starts, SKETCH)
                yield pa.RecordBatch.from_arrays([part.column("node"), long_lists(packed_bits(signature, 4))], ["node", "sketch"])

    return sketches


def similar_components(members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int,
                       unpack: Unpack = as_stored) -> DataFrame:
    """(``node``, ``component``) of all nodes that are linked with another one.

    ``members`` has ``key`` and ``node``. ``sets_of`` takes a table of nodes
    and returns ``node`` and ``set`` (distinct longs, none empty) for these,
    better once each, since the sets are large to shuffle. They may have
    another, smaller form that ``unpack`` turns into such sets.
    Sketches of 4-bit MinHash values only rule out pairs that are more than
    five standard deviations away from the wanted similarity.
    """
    busy = members.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    busy = stored(busy.select("key", "hub"))
    crowd = stored(members.join(hinted(busy), "key").distinct())
    sets = stored(sets_of(crowd.select("node").distinct()))
    if sets.groupBy("node").count().where("count > 1").limit(1).count():  # rows that repeat a key
        sets = stored(sets.dropDuplicates(["node"]))
    links = stored(confirmed(crowd.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(),
                             sets, percent, unpack))
    sketches = stored(sets.mapInArrow(tidy(_sketches(unpack)), "node long, sketch array<long>"))
    parts = connected_components(links)
    others = crowd.where("node != hub")
    links = stored(links.union(confirmed(_open_pairs(others, parts, sketches, _near_pairs(percent, True, unpack)), sets, percent, unpack)))
    parts = connected_components(links)
    near = connected_components(_open_pairs(others, parts, sketches, _near_pairs(percent, False, unpack)))
    described = sketches.join(hinted(near), "node", "left_semi").join(sets.join(hinted(near), "node", "left_semi"), "node")
    return connected_components(links.union(_open_pairs(
        near.withColumnRenamed("component", "key"), parts, stored(described), _near_pairs(percent, False, unpack))))


def _open_pairs(crowd: DataFrame, parts: DataFrame, described: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Near pairs, as ``compare`` picks them, that share a key but still are in different components.

    Blocks of one key are compared two by two, so a crowded key is many small
    pieces of work. Nodes of the key's largest component, which need no
    comparison with each other, only meet the blocks of the others.
    """
    labelled = crowd.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    still = labelled.groupBy("key").agg(F.min("part").alias("first"), F.max("part").alias("final")).where("first != final")
    rest = stored(labelled.join(still, "key").select("key", "node", "part"))
    largest = F.max(F.struct("size", "part"))
    keys = rest.groupBy("key", "part").agg(F.count("*").alias("size")).groupBy("key").agg(
        largest["part"].alias("main"), F.ceil(largest["size"] / BLOCK).alias("inner"),
        F.ceil((F.sum("size") - largest["size"]) / BLOCK).alias("outer"))
    inside = F.col("part") == F.col("main")
    dealt = rest.join(keys, "key").withColumn("own", F.when(inside, F.col("outer") + F.pmod(F.xxhash64("node"), "inner")).otherwise(
        F.pmod(F.xxhash64("node"), "outer"))).withColumn("blocks", F.col("outer") + F.when(inside, 0).otherwise(F.col("inner")))
    values = SKETCH // 16
    if "set" in described.columns:
        size = F.length("set") if dict(described.dtypes)["set"] == "binary" else F.size("set")
        values += int(described.agg(F.avg(size)).first()[0] or 0)
    tasks = 1 + (dealt.agg(F.sum("blocks")).first()[0] or 0) * values // TASK_VALUES
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "part")
    met = met.join(described, "node").withColumn("task", F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks)))
    return stored(met.groupBy("task").applyInArrow(tidy(compare), "a long, b long").distinct())
