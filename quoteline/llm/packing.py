"""Packing tokenised documents into fixed-length training sequences.

Which lengths go together depends only on how many pieces have each length,
so the plan is made from at most ``capacity`` counts, whatever the number of
documents. From the longest length down, the gap that a piece leaves is
filled exactly by one, two or three available lengths that sum up to it; what
finds no exact complement is packed best-fit. Each step covers as many
sequences as the counts allow. Pieces are then numbered within their length,
in parallel, and take the places that the plan has for these numbers.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.llm.memory import tidy
from quoteline.llm.stored import stored

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 300_000
SLICE_BYTES = 2 << 20
BUCKET_ROWS = 200_000

# Letters that keep their form under Unicode normalisation, and whose lower case doesn't depend on their neighbours.
LATIN = "".join(map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
# Punctuation after such a letter or a digit is a word of its own to the tokenizer.
CLOSING = f"([0-9{LATIN}])([.,;:!?#$&*%]+)( |$)"


class WordTokens:
    """Token ids of texts, by dictionary: each distinct word of a batch is looked up once.

    For tokenizers that drop white space and split letters from the symbols
    after them. Ids of words are kept, up to about CACHED_WORDS of them. Words of
    Latin letters go straight to the tokenizer's model, which gives the same
    ids as the whole tokenizer and takes half the time.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.model = self.tokenizer.model
        self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c.lower())[0][0] for c in LATIN}
        self.plain = re.compile(f"[{LATIN}]+").fullmatch
        self.known: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        if self.plain(word):
            ids = [token.id for token in self.model.tokenize(word.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _look_up(self, words: list[str]) -> list[bytes]:
        known = self.known
        for word in words:
            if word not in known:
                known[word] = self._ids(word)
        found = list(map(known.__getitem__, words))
        if len(known) > CACHED_WORDS:
            self.known = dict(zip(words, found, strict=True)) if len(words) < CACHED_WORDS // 2 else {}
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts together, and where each text's begin."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        words = pc.split_pattern(pc.replace_substring_regex(texts, CLOSING, r"\1 \2\3"), " ")
        coded = words.flatten().dictionary_encode()
        parts = self._look_up(coded.dictionary.to_pylist())
        size = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        code = coded.indices.to_numpy()
        count = size[code]
        start = np.append(0, np.cumsum(count))
        at = np.repeat((np.cumsum(size) - size)[code] - start[:-1], count) + np.arange(start[-1])
        bounds = words.offsets.to_numpy()
        return np.frombuffer(b"".join(parts), "<u4")[at], start[bounds - bounds[0]]


def vocabulary_size(model: str) -> int:
    from tokenizers import Tokenizer

    return 1 + max(Tokenizer.from_str(model).get_vocab().values())


def text_parts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[list[int], pa.Array]]:
    """Row numbers and texts, about ``limit`` bytes at a time; longer texts come in parts, cut at a blank."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        while text:
            cut = len(text) if len(text) <= limit else text.rfind(" ", 0, limit) + 1 or text.find(" ", limit) + 1 or len(text)
            rows.append(row)
            parts.append(text[:cut])
            held, text = held + cut, text[cut:]
            if held >= limit:
                yield rows, pa.array(parts, pa.large_string())
                rows, parts, held = [], [], 0
    if rows:
        yield rows, pa.array(parts, pa.large_string())


def token_pieces(docs: DataFrame, model: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text", short: bool = False) -> DataFrame:
    """Tokenise and cut: ``key``, ``piece``, ``start``, ``length``, ``ids`` (32-bit little-endian, 16-bit if ``short``).

    ``model`` is the content of a tokenizer file. Every text is followed by
    END_ID, so an empty or NULL text is one piece of length 1. Only texts
    longer than ``capacity`` are cut.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(keys: pa.Array, row: int, ids: bytes) -> list[tuple]:
        ids += end
        return [(keys[row].as_py(), k, k * capacity, len(part) // 4, np.frombuffer(part, "<u4").astype("<u2").tobytes() if short else part) for k, part in enumerate(
            ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(shared.value)
        for batch in batches:
            keys, row, held = batch.column(0), 0, b""
            for rows, texts in text_parts(batch.column(1)):
                ids, start = tokens(texts)
                data, out = ids.tobytes(), []
                for at, low, high in zip(rows, start[:-1].tolist(), start[1:].tolist(), strict=True):
                    while row < at:  # this text is complete, and those up to the next one are empty
                        out += pieces(keys, row, held)
                        row, held = row + 1, b""
                    held += data[4 * low:4 * high]
                yield _piece_batch(out)
            out = []
            while row < len(batch):
                out += pieces(keys, row, held)
                row, held = row + 1, b""
            yield _piece_batch(out)

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(
        tidy(cut), "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", key)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["id", "piece", "start", "length", "ids"])


@dataclass
class Plan:
    """Places by length and number: pieces of ``length`` numbered from ``first`` on go to sequences from ``sequence`` on."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _complement(free: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum up to ``gap``, the longest first."""
    if free[gap]:
        return [gap]

    def pair(total: int) -> list[int] | None:
        small = np.flatnonzero((free[1:total // 2 + 1] > 0) & (free[total - 1:total - total // 2 - 1:-1] > 0)) + 1
        for a in small[:2]:  # equal halves need two pieces
            if 2 * a != total or free[a] > 1:
                return [total - int(a), int(a)]
        return None

    if gap > 1 and (found := pair(gap)):
        return found
    for longest in np.flatnonzero(free[:max(gap - 1, 0)])[::-1]:
        if 3 * longest < gap:
            return None
        free[longest] -= 1
        found = pair(gap - int(longest))
        free[longest] += 1
        if found:
            return [int(longest), *found]
    return None


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Combine lengths, given how many pieces have each, into as few sequences as it can."""
    free = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    patterns: list[tuple[int, list[int]]] = []
    left: dict[int, int] = {}
    for length in range(capacity, 0, -1):
        while free[length]:
            free[length] -= 1
            rest = _complement(free, capacity - length) if length < capacity else []
            free[length] += 1
            if rest is None:
                left[length], free[length] = int(free[length]), 0
                break
            lengths = [length, *rest]
            times = min(int(free[x]) // lengths.count(x) for x in lengths)
            for x in lengths:
                free[x] -= times
            patterns.append((times, lengths))
    waiting: dict[int, list[tuple[int, list[int]]]] = {}
    gaps = np.zeros(capacity + 1, bool)
    for length, count in left.items():  # the longest first
        while count:
            at = np.flatnonzero(gaps[length:])
            if len(at):
                gap = int(at[0]) + length
                times, lengths = waiting[gap].pop()
                each = min(gap // length, max(1, count // times))
            else:
                gap, lengths, each = capacity, [], min(capacity // length, count)
                times = count // each
            used = min(times, count // each)
            if used < times:
                waiting[gap].append((times - used, lengths))
            elif gap < capacity and not waiting[gap]:
                gaps[gap] = False
            count -= used * each
            waiting.setdefault(gap - each * length, []).append((used, lengths + [length] * each))
            gaps[gap - each * length] = gap > each * length
    patterns += [x for group in waiting.values() for x in group]
    taken = np.zeros(capacity + 1, np.int64)
    places, sequence = [], 0
    for times, lengths in patterns:
        offset = 0
        for x in lengths:
            places.append((x, taken[x], sequence, offset))
            taken[x] += times
            offset += x
        sequence += times
    places.sort()
    return Plan(*np.array(places, np.int64).reshape(-1, 4).T, sequence)


def _placer(plan: Plan) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.empty(len(length), np.int64)
            for x in np.unique(length):
                low, high = np.searchsorted(plan.length, [x, x + 1])
                own = length == x
                at[own] = low + np.searchsorted(plan.first[low:high], number[own], "right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(plan.sequence[at] + number - plan.first[at]),
                                              pa.array(plan.offset[at])], ["row", "sequence_id", "offset"])
    return place


def placements(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece goes: ``row``, ``sequence_id``, ``offset``; ``pieces`` (stored) has a unique ``row`` and a ``length``."""
    counts = pieces.groupBy("length").count().collect()  # one row for each length, at most ``capacity``
    plan = packing_plan({r["length"]: r["count"] for r in counts}, capacity)
    buckets = F.lit(1 + sum(r["count"] for r in counts) // BUCKET_ROWS * 4)
    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("row"), buckets).alias("bucket"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("length", "bucket").orderBy("row")
    numbered = dealt.withColumn("place", F.row_number().over(order) - 1).join(base, ["length", "bucket"])
    return numbered.select("row", "length", (F.col("base") + F.col("place")).alias("number")).mapInArrow(
        _placer(plan), "row long, sequence_id long, offset long")


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any columns, and ``length``) with their place: ``sequence_id`` and ``offset``.

    The columns go through a shuffle, so leave out what is not needed.
    """
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()))
    return pieces.join(placements(pieces.select("row", "length"), capacity), "row").drop("row")


def training_sequences(docs: DataFrame, model: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each sequence: ``sequence_id``, ``doc_ids``, ``lengths`` and the joined ``ids`` (32-bit little-endian)."""
    short = vocabulary_size(model) <= 1 << 16  # half the bytes to shuffle
    part = F.struct("offset", F.col(key).alias("doc"), "length", "ids")
    rows = packed(token_pieces(docs, model, capacity, key, text, short), capacity).groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda all_, x: F.concat(all_, x["ids"]))
    if short:
        ids = F.unhex(F.regexp_replace(F.hex(ids), "(.{4})", "$10000"))  # group 1, then four zeros
    return rows.select("sequence_id", F.col("parts.doc").alias("doc_ids"), F.col("parts.length").alias("lengths"), ids.alias("ids"))
