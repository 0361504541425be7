"""Scoring texts with a bigram model that is learnt from the corpus itself.

A text is read from its end: every token predicts the one before it, and the
first token predicts the start. So each token is a context exactly once, and
one shuffle brings a context's training events and the events to be scored to
the same task. There they become a trie in compact, memory-mapped levels:
contexts and their monotone pointers into the successors in Elias-Fano coding,
successors as 32-bit hashes, probabilities in 8 bits. An event is looked up by
a successor search within its context's range.

Probabilities are smoothed towards a prior for single tokens: the share of the
``FREQUENT`` commonest words, and for all others a spelling model of byte
pairs. Both tables have a fixed size, whatever the corpus. A context among the
commonest words is dealt out by context and successor, so it never meets in
one task; its total count comes from the table.

Words are maximal runs between ASCII white space, lower-cased for A-Z.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteline.llm.stored import stored
from quoteline.llm.words import _LOWER, BLANKS, Words, find_words, mixed, text_slices

FREQUENT = 1 << 17
SHARD_EVENTS = 1_000_000
STRENGTH = 100.0
STEP = 1 / 12  # of log10, in the 8-bit probabilities

END, START = np.uint64(0x5D), np.uint64(0x5E)


def prior_weight(count: np.ndarray) -> np.ndarray:
    """How many events of a context the prior is worth: nearly all for a rare context, half for a common one."""
    return STRENGTH + count


class EliasFano:
    """A non-decreasing list of 64-bit numbers: low halves as they are, high parts in unary."""

    def __init__(self, values: np.ndarray, keep: Callable[[np.ndarray], np.ndarray]):
        spread = int(values[-1]) // max(len(values), 1) if len(values) else 0
        self.low_bits = next(b for b in (8, 16, 32, 56) if spread >> b <= 4)
        kind = {8: np.uint8, 16: np.uint16, 32: np.uint32, 56: np.uint64}[self.low_bits]
        self.low = keep((values & np.uint64(2**self.low_bits - 1)).astype(kind))
        high = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(-(-(int(high[-1]) + 1 if len(high) else 1) // 64) * 64, bool)
        bits[high] = True
        self.high = keep(np.packbits(bits, bitorder="little").view(np.uint64))
        self.before = keep(np.append(0, np.cumsum(np.bitwise_count(self.high), dtype=np.int64)))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, "right") - 1
        nth, bits, place = at - self.before[word], self.high[word].copy(), np.zeros(len(at), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # the nth set bit of each word
            count = np.bitwise_count(bits & np.uint64(2**width - 1)).astype(np.int64)
            up = nth >= count
            nth -= count * up
            bits = np.where(up, bits >> np.uint64(width), bits)
            place += width * up
        high = (word * 64 + place - at).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | self.low[at].astype(np.uint64)


def successor(values, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each wanted value, the first place in [low, high) whose value is not smaller, else high."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        smaller = values[middle] < wanted[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
    return low


class BigramTrie:
    """Contexts, their successors and the successors' share of the context's count."""

    def __init__(self, context: np.ndarray, following: np.ndarray, totals: Callable[[np.ndarray, np.ndarray], np.ndarray], folder: str):
        def keep(values: np.ndarray) -> np.ndarray:
            with tempfile.NamedTemporaryFile(dir=folder, delete=False) as file:
                values.tofile(file)
            return np.memmap(file.name, values.dtype, "r") if len(values) else values

        order = np.lexsort((following, context))
        context, following = context[order], following[order]
        new = np.ones(len(context), bool)
        new[1:] = (context[1:] != context[:-1]) | (following[1:] != following[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(context)))
        context = context[first]
        start = np.flatnonzero(np.append(True, context[1:] != context[:-1])) if len(context) else first
        self.size = len(start)
        total = totals(context[start], np.add.reduceat(count, start) if len(start) else count)
        total = np.repeat(total, np.diff(np.append(start, len(context))))
        share = count / (total + prior_weight(total))
        self.contexts = EliasFano(context[start], keep)
        self.pointers = EliasFano(np.append(start, len(context)).astype(np.uint64), keep)
        self.following = keep(following[first])
        self.shares = keep(np.clip(np.rint(-np.log10(share) / STEP), 0, 254).astype(np.uint8))

    def share(self, context: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Share of each event among its context's training events; 0 if unseen."""
        found = np.zeros(len(context))
        if not self.size:
            return found
        asked, back = np.unique(context, return_inverse=True)
        at = successor(self.contexts, asked, np.zeros(len(asked), np.int64), np.full(len(asked), self.size))
        at = np.where((at < self.size) & (self.contexts[np.minimum(at, self.size - 1)] == asked), at, -1)[back]
        known = np.flatnonzero(at >= 0)
        low, high = (self.pointers[at[known] + k].astype(np.int64) for k in (0, 1))
        place = successor(self.following, following[known], low, high)
        hit = place < high
        hit[hit] = self.following[place[hit]] == following[known][hit]
        found[known[hit]] = 10 ** (-STEP * self.shares[place[hit]].astype(float))
        return found


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Words]]:
    for low, high, data, offsets in text_slices(batch.column("text")):
        yield low, high, data, offsets, find_words(data, offsets, BLANKS)


def _pair_codes(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(previous byte, byte) codes of all bytes, 0 before a word; and (last byte, 0) codes of the words."""
    low = _LOWER[data].astype(np.int32)
    before = np.zeros(len(low), np.int32)
    before[1:] = low[:-1]
    before[words.start] = 0
    return before * 256 + low, low[words.end - 1] * 256


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        for low, _, data, offsets, words in _tokens(batch):
            use = learn[low + words.row]
            keys, counts = np.unique(words.hash[use], return_counts=True)
            if len(data):
                inner, last = _pair_codes(data, words)
                ends = np.bincount(words.start, minlength=len(data) + 1) - np.bincount(words.end, minlength=len(data) + 1)
                rows = np.repeat(learn[low:low + len(offsets) - 1], np.diff(offsets))
                pairs = np.bincount(inner[(np.cumsum(ends)[:-1] > 0) & rows], minlength=65536) + np.bincount(last[use], minlength=65536)
                pair = np.flatnonzero(pairs)
            else:
                pair = pairs = np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat([True, False], [len(keys), len(pair)])), pa.array(np.append(keys.view(np.int64), pair)),
                                              pa.array(np.append(counts, pairs[pair] if len(pair) else pair))], ["word", "code", "uses"])


def _events(frequent: tuple[np.ndarray, np.ndarray], spelling: np.ndarray, total: int, once: int, texts: int,
            shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each slice and shard, the events to learn and to score, and what is known of the texts already."""
    known, uses = frequent
    tokens = total + texts + once  # as many new words are to come as were seen once
    rest = max(total + once - int(uses.sum()), 1) / max(tokens, 1)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for low, high, data, offsets, words in _tokens(batch):
                rows, n = high - low, len(words.hash)
                at = np.minimum(np.searchsorted(known, words.hash), max(len(known) - 1, 0))
                common = known[at] == words.hash if len(known) else np.zeros(n, bool)
                prior = np.zeros(n)
                if n:
                    inner, last = _pair_codes(data, words)
                    sums = np.append(0, np.cumsum(spelling[inner]))
                    prior = np.log10(rest) + sums[words.end] - sums[words.start] + spelling[last]
                    prior[common] = np.log10(uses[at[common]] / tokens)
                # each token, then one end for each text, as context of the token before it
                place = np.arange(n) + words.row
                ends = np.arange(rows) + words.bounds(rows)[1:]
                context, row, many, count = np.empty(n + rows, np.uint64), np.empty(n + rows, np.int64), np.ones(n + rows, bool), np.zeros(n + rows, np.int64)
                context[place], row[place], many[place] = words.hash, words.row, common
                count[place[common]] = uses[at[common]]
                context[ends], row[ends], count[ends] = END, np.arange(rows), texts
                before, chance = np.full(n + rows, START), np.full(n + rows, np.log10(texts / tokens) if texts else -9.0)
                before[place + 1], chance[place + 1] = words.hash, prior
                base = np.bincount(row[many], np.log10(count[many] + 0.1), rows)
                seen = np.bincount(row[many & (count > 0)], minlength=rows)
                before = (before >> np.uint64(32)).astype(np.uint32)
                shard = (mixed(np.where(many, mixed(context) ^ before, context)) % np.uint64(shards)).astype(np.int64)
                order = np.lexsort((before, context, ~many, shard))
                bounds = np.searchsorted(shard[order], np.arange(shards + 1))
                ids, size = batch.column("id").slice(low, rows), np.bincount(row, minlength=rows)
                number = np.full(n + rows, len(known), np.uint32)
                number[place] = at
                block += 1
                for s in range(shards):
                    own = order[bounds[s]:bounds[s + 1]]
                    if s and not len(own):
                        continue
                    texts_, local = (np.arange(rows), row[own]) if not s else np.unique(row[own], return_inverse=True)
                    few = local.astype(np.uint16 if len(texts_) <= 65536 else np.uint32)
                    packed = [number[own[many[own]]], context[own[~many[own]]], before[own],
                              chance[own].astype(np.float32), few, learn[low + texts_], texts_.astype(np.uint32)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([s], pa.int32()), pa.array([block]), pa.array([ids.to_pylist() if not s else []], pa.list_(pa.int64())),
                         *(pa.array([x if not s else []], pa.list_(pa.float64())) for x in (size, seen, base)),
                         *(pa.array([x.tobytes()], pa.binary()) for x in packed)], EVENT_COLUMNS)
    return spread


EVENT_COLUMNS = ["shard", "block", "ids", "size", "seen", "base", "common", "rare", "before", "prior", "text", "learn", "rows"]
EVENT_TYPES = ("shard int, block long, ids array<long>, size array<double>, seen array<double>, base array<double>, common binary, rare binary, "
               "before binary, prior binary, text binary, learn binary, rows binary")
PART_TYPES = "block long, ids array<long>, size array<double>, seen array<double>, base array<double>, rows binary, more binary"


def _scorer(uses: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Build a shard's trie from its events to learn, look all events up, and add up by text of each block.

    ``uses`` has the counts of the common contexts.
    """
    def score(table: pa.Table) -> pa.Table:
        blobs = {c: table[c].to_pylist() for c in EVENT_COLUMNS[6:]}
        sizes = np.array([len(x) // 4 for x in blobs["rows"]])
        before, prior, learn = (np.frombuffer(b"".join(blobs[c]), t) for c, t in (("before", np.uint32), ("prior", np.float32), ("learn", bool)))
        common, others = (np.frombuffer(b"".join(blobs[c]), t) for c, t in (("common", np.uint32), ("rare", np.uint64)))
        text = np.concatenate([np.frombuffer(x, np.uint16 if n <= 65536 else np.uint32).astype(np.int64) + at for x, n, at in zip(
            blobs["text"], sizes, np.cumsum(sizes) - sizes, strict=True)])
        runs = np.array([(len(c) // 4, len(o) // 8) for c, o in zip(blobs["common"], blobs["rare"], strict=True)]).ravel()
        rare = np.repeat(np.arange(len(runs)) % 2 == 1, runs)
        context = np.empty(len(rare), np.uint64)
        context[~rare], context[rare] = common, others
        use = learn[text]

        def totals(contexts: np.ndarray, counted: np.ndarray) -> np.ndarray:
            given = contexts < len(uses)  # numbers of common words; all others are hashes
            return np.where(given, uses[np.where(given, contexts, 0).astype(np.int64)], counted)

        with tempfile.TemporaryDirectory() as folder:
            share = BigramTrie(context[use], before[use], totals, folder).share(context, before)
        known, back = np.unique(context, return_inverse=True)
        count = totals(known, np.bincount(back, use, len(known)))[back]
        weight = prior_weight(count)
        with np.errstate(divide="ignore"):  # in log space, as the prior of a long new token is below the smallest float
            chance = np.logaddexp(np.log(share), np.log(weight / (count + weight)) + prior * np.log(10)) / np.log(10)
        sums = np.stack([np.bincount(text[rare & (count > 0)], minlength=len(learn)),
                         np.bincount(text[rare], np.log10(count[rare] + 0.1), len(learn)), np.bincount(text, chance, len(learn))], 1)
        more = [part.tobytes() for part in np.split(sums.astype(float), np.cumsum(sizes)[:-1])]
        return table.select(["block", "ids", "size", "seen", "base", "rows"]).append_column("more", pa.array(more, pa.binary()))

    return score


def _joined(table: pa.Table) -> pa.Table:
    """Add up what the shards found for the texts of one block."""
    parts = table.to_pylist()
    whole = next(x for x in parts if x["ids"])
    total = np.stack([whole["seen"], whole["base"], np.zeros(len(whole["ids"]))], 1)
    for part in parts:
        total[np.frombuffer(part["rows"], np.uint32)] += np.frombuffer(part["more"]).reshape(-1, 3)
    return pa.table({"id": pa.array(whole["ids"], pa.int64()), "size": whole["size"], "seen": total[:, 0], "base": total[:, 1], "score": total[:, 2]})


def text_scores(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts with a model of those where ``learn`` is true.

    Returns ``key``, ``n_tokens`` (with one end for each text), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10, single
    tokens with 0.1 added to each count) and ``score`` (log10 of the model's
    probability). A NULL text is empty: one end. Rows that repeat a key are
    added up; ``key`` may be NULL.
    """
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = stored(plain.mapInArrow(_count, "word boolean, code long, uses long").groupBy("word", "code").agg(F.sum("uses").alias("uses")))
    words = counts.where("word")
    total, kinds, once = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*"), F.count_if(F.col("uses") == 1)).first()
    texts = plain.where("learn").count()
    sizes = words.groupBy("uses").count().orderBy(F.desc("uses")).limit(FREQUENT).toPandas()
    common = sizes["uses"][sizes["count"].cumsum() <= FREQUENT]  # never more than FREQUENT words
    least = int(common.min()) if len(common) else 2**62
    top = words.where(F.col("uses") >= least).select("code", "uses").toPandas()
    code = top["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(code)
    pairs = counts.where("not word").toPandas()
    spelling = np.full(65536, 0.01)
    spelling[pairs["code"].to_numpy(np.int64)] += pairs["uses"].to_numpy(float)
    spelling = np.log10(spelling.reshape(256, 256) / spelling.reshape(256, 256).sum(1, keepdims=True)).ravel()
    shards = 1 + (total + texts) // SHARD_EVENTS
    uses = top["uses"].to_numpy(np.int64)[order]
    events = plain.mapInArrow(_events((code[order], uses), spelling, total, once, texts, shards), EVENT_TYPES)
    parts = events.groupBy("shard").applyInArrow(_scorer(np.append(uses, texts)), PART_TYPES)
    parts = parts.groupBy("block").applyInArrow(_joined, "id long, size double, seen double, base double, score double")
    kinds += texts > 0  # the end is a token too
    train = total + texts
    scale = float(np.log10(train + 0.1 * (kinds + 1)))
    return parts.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("size", "seen", "base", "score"))).select(
        F.col("id").alias(key), F.col("size").cast("long").alias("n_tokens"), F.col("seen").cast("long").alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"), (F.col("base") - F.col("size") * scale).alias("base_score"), "score")
