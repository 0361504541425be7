"""The tree of conversation openings, with totals for every subtree.

A node is a distinct sequence of first turns. Its id is the sum of hashes of
(place, turn), so running sums give the ids of all openings of a conversation.

Subtree totals come from bands of HEIGHT levels: a node adds its own numbers
to its ancestors within its band only; the tops of the bands, a smaller tree
of their own, are then totalled by doubling the distance that their sums
travel, and each top's total is added to the band above it. So a node is
copied at most HEIGHT times, and the rounds grow with the logarithm of the
depth. No step needs a whole conversation, or all children of a node, in one
task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteline.llm.stored import stored

HEIGHT = 8
BLOCK = 256 * HEIGHT  # turns of a conversation that one window handles; a whole number of bands

_MASK = (1 << 52) - 1  # BLOCK hashes of 52 bits add up without overflow
_NO_ENDS = hashlib.sha256().hexdigest()
_JOINED = 500
_HOT = 1000


def numbered(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """``rows`` with ``place``, from 0 in ``order`` within each ``key``, and ``places``, the key's rows.

    Rows are dealt out by ranges of key and order, so a key with very many
    rows fills several tasks.
    """
    by = [F.col(key), *order]
    laid = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()))
    laid = laid.withColumn("_part", F.shiftright("_row", 33))
    parts = laid.groupBy(key, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_count"))
    whole = Window.partitionBy(key)
    before = F.sum("_count").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumns({"_before": F.coalesce(before, F.lit(0)), "places": F.sum("_count").over(whole)})
    place = F.col("_before") + F.col("_row") - F.col("_first")
    return laid.join(parts, [key, "_part"]).withColumn("place", place).drop("_row", "_part", "_first", "_count", "_before")


def openings(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """For each turn: ``conv``, ``depth``, the ids ``a``, ``b`` of the opening that it ends, ``above``, the ids of the
    openings before it in its band, ``bytes`` of its text, and ``last``, whether the conversation ends here."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
        F.octet_length(said[1]).cast("long").alias("bytes"))
    rows = numbered(rows, "conv", F.asc_nulls_first("turn"), F.col("a"), F.col("b"))
    rows = rows.withColumns({c: F.xxhash64("place", c).bitwiseAND(F.lit(_MASK)) for c in "ab"} | {"block": F.expr(f"place div {BLOCK}")})

    blocks = rows.where(F.col("places") > BLOCK).groupBy("conv", "block").agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in "ab"])
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("conv", "block", *[(F.sum(c).over(earlier) % (_MASK + 1)).cast("long").alias(f"start_{c}") for c in "ab"])

    here = Window.partitionBy("conv", "block").orderBy("place")
    rows = rows.withColumns({c: F.sum(c).over(here) for c in "ab"})
    rows = rows.withColumn("above", F.collect_list(F.struct("a", "b")).over(here.rowsBetween(-HEIGHT, -1)))
    rows = rows.join(starts, ["conv", "block"], "left").fillna(0, ["start_a", "start_b"])

    def moved(c: str, value: Column) -> Column:
        return (value + F.col(f"start_{c}")).bitwiseAND(F.lit(_MASK)).alias(c)

    nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    in_band = F.slice(F.concat(F.array(nothing), "above"), (-1 - F.col("place") % HEIGHT).cast("int"), (1 + F.col("place") % HEIGHT).cast("int"))
    return rows.select("conv", (F.col("place") + 1).alias("depth"), moved("a", F.col("a")), moved("b", F.col("b")), "bytes",
                       F.transform(in_band, lambda x: F.struct(moved("a", x["a"]), moved("b", x["b"]))).alias("above"),
                       (F.col("place") + 1 == F.col("places")).alias("last"))


def looked_up(rows: DataFrame, on: list[str], table: DataFrame) -> DataFrame:
    """``rows`` left-joined with ``table``, which has one row for each value of ``on``.

    Values that more than one row in _HOT has (so fewer than _HOT values) get
    their match by broadcast; the others are shuffled.
    """
    total = rows.count()
    hot = stored(rows.groupBy(*on).count().where(F.col("count") * _HOT > total).select(*on, F.lit(True).alias("_hot")))
    rows = rows.join(F.broadcast(hot), on, "left")
    few = table.join(F.broadcast(hot.drop("_hot")), on, "left_semi")
    return rows.where("_hot").join(F.broadcast(few), on, "left").unionByName(rows.where("_hot is null").join(table, on, "left")).drop("_hot")


def totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(``a``, ``b``, ``values``): sums over each node's subtree, itself included.

    ``nodes`` has ``a``, ``b``, ``depth`` and ``above``; the root's ``above`` is empty.
    """
    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("a", "b").agg(*[F.sum(v).alias(v) for v in values])

    top = (F.col("depth") % HEIGHT == 0)
    own = F.struct("a", "b")
    tops = summed(nodes.select(F.when(top, own).otherwise(F.col("above")[0]).alias("top"), *values).select("top.*", *values))
    up = nodes.where(top & (F.col("depth") > 0)).select("a", "b", F.col("above")[0]["a"].alias("up_a"), F.col("above")[0]["b"].alias("up_b"))
    tops = stored(tops.join(up, ["a", "b"], "left"))
    while True:
        moving = tops.where("up_a is not null")
        if moving.isEmpty():
            break
        sent = summed(moving.select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), *values))
        next_up = tops.where("up_a is not null").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("up_a").alias("next_a"), F.col("up_b").alias("next_b"))
        links = looked_up(moving.select("a", "b", "up_a", "up_b"), ["up_a", "up_b"], next_up).select("a", "b", F.col("next_a").alias("up_a"), F.col("next_b").alias("up_b"))
        tops = stored(summed(tops.select("a", "b", *values).union(sent)).join(links, ["a", "b"], "left"))

    whole = tops.select("a", "b", *[F.col(v).alias(f"whole_{v}") for v in values])
    sent = nodes.join(whole, ["a", "b"], "left").where(F.col("depth") > 0).select(
        F.explode("above").alias("to"), *[F.when(top, F.col(f"whole_{v}")).otherwise(F.col(v)).alias(v) for v in values])
    return summed(nodes.select("a", "b", *values).union(sent.select("to.*", *values)))


def ends_digest(ends: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``ends_sha256``): SHA-256 of each node's ``conv`` values, ascending and comma-joined.

    The values are first joined in runs of up to _JOINED, wherever they lie;
    the runs of a node are then hashed one after the other, never held together.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (batch.column(c).to_numpy() for c in "ab")
            new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
            since = np.arange(len(a)) - np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))
            first = np.flatnonzero(since % _JOINED == 0)
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(a)), pa.int32()), batch.column("conv").cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(first)) for c in ("a", "b", "conv")), pc.binary_join(lists, ",")],
                                             ["a", "b", "conv", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if node == (a, b):
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = (a, b), hashlib.sha256(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, sha.hexdigest())])

    runs = ends.repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv").mapInArrow(join, "a long, b long, conv long, ids string")
    return runs.repartition("a", "b").sortWithinPartitions("a", "b", "conv").mapInArrow(digest, "a long, b long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    a, b, sha = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sha, pa.string())], ["a", "b", "ends_sha256"])


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (``depth`` 0).

    ``conv_id`` is the smallest conversation that begins so, ``n_convs`` their
    number, ``parent_conv_id`` the ``conv_id`` of the sequence without its last
    turn, ``n_children`` the number of sequences with one turn more.
    ``n_leaves`` counts the longest sequences that begin so; ``saved_tokens``
    adds up the bytes of text that are stored once instead of once for each
    conversation, from here on. ``ends_sha256`` is a digest of the conversations
    that end here.

    Turns are ordered by ``turn``, NULL first, and by a hash of role and text
    where it is equal, so ties and repeated rows have a fixed order. NULL roles
    and texts are empty. Rows without conversation are left out. ``conv`` is an
    integer. ``conversations`` may name conversations (column ``conv``) that
    have no turns. Without any conversation there is no row. Other columns are ignored.
    """
    steps = stored(openings(turns, conv, turn, role, text))
    ends = steps.where("last").select("a", "b", "conv")
    if conversations is not None:
        silent = conversations.select(F.col(conv).alias("conv")).where("conv is not null").distinct().join(ends.select("conv"), "conv", "left_anti")
        ends = ends.union(silent.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv"))
    ends = stored(ends)
    seen = steps.groupBy("a", "b").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"),
                                       F.min("bytes").alias("bytes"), F.any_value("above").alias("above"))
    root = ends.agg(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"),
                    F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"),
                    F.array().cast("array<struct<a: bigint, b: bigint>>").alias("above")).where("n_convs > 0")
    nodes = stored(seen.unionByName(root))

    parent = F.element_at("above", -1)
    children = nodes.where("depth > 0").select(parent.alias("p")).groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}))

    below = nodes.select("a", "b", "conv_id", "depth", "n_convs", "n_children", F.try_element_at("above", F.lit(-1)).alias("p")).select(
        "*", F.col("p.a").alias("up_a"), F.col("p.b").alias("up_b")).drop("p")
    named = looked_up(below, ["up_a", "up_b"], nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id")))
    found = named.join(totals(nodes, ["n_leaves", "saved_tokens"]), ["a", "b"]).join(ends_digest(ends), ["a", "b"], "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
