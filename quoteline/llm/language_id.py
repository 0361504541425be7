"""Language identification by cross-parsing.

For each language, a suffix automaton holds all substrings of a sample of its
text. A text is cut into phrases, each the longest match that the automaton
finds from there on; text in the automaton's language needs fewer of them.
Phrases times the bits of a pointer into the sample, per byte of text, is the
cross-entropy estimate by which languages are compared.

Only letters count: A-Z are lower-cased, every run of other ASCII characters
is one space. Texts are parsed in windows of WINDOW bytes, many windows at a
time, one byte of each per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.llm.words import text_slices

ROWS = 400
SAMPLE_BYTES = 200_000
WINDOW = 512
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_NEW = np.int32(1 << 30)


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts with one space for each run of other characters, and where each text now begins."""
    data = _LETTERS[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    return data[keep], np.append(0, np.cumsum(keep))[offsets]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """For each state its next states by code; from state 0, exactly the substrings of ``codes`` can be followed."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and code not in steps[at]:
            steps[at][code] = new
            at = link[at]
        if at < 0:
            continue
        found = steps[at][code]
        if length[found] == length[at] + 1:
            link[new] = found
            continue
        copy = len(steps)
        steps.append(dict(steps[found]))
        length.append(length[at] + 1)
        link.append(link[found])
        link[found] = link[new] = copy
        while at >= 0 and steps[at].get(code) == found:
            steps[at][code] = copy
            at = link[at]
    return steps


@dataclass
class Languages:
    """Names, the suffix automata as (state, code, next state) lists, and bits that a phrase costs in each language."""

    names: list[str]
    code: np.ndarray
    steps: list[np.ndarray]
    states: list[int]
    bits: np.ndarray

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Next state by state and code, for all languages together, and their first states; _NEW marks the start of a phrase."""
        width, first = int(self.code.max()) + 1, np.append(0, np.cumsum(self.states))
        table = np.empty((first[-1], width), np.int32)
        for (state, code, to), low, high in zip((s.T for s in self.steps), first[:-1], first[1:], strict=True):
            begin = np.full(width, low, np.int32)
            begin[code[state == 0]] = to[state == 0] + low
            table[low:high] = begin | _NEW
            table[state + low, code] = to + low
        return table, first[:-1]


def fit_languages(docs: DataFrame, rows: int = ROWS, sample_bytes: int = SAMPLE_BYTES, key: str = "doc_id",
                  text: str = "text", lang: str = "lang") -> Languages:
    """Learn each value of ``lang`` from excerpts of at most ``rows`` of its texts, chosen by a hash of ``key``.

    All languages together get ``sample_bytes`` of text, in equal parts; an
    excerpt begins at a place in its text that the hash gives. Rows without
    language or text are left out.
    """
    some = docs.where(F.col(lang).isNotNull() & F.col(key).isNotNull() & (F.length(text) > 0))
    names = sorted(r[0] for r in some.select(F.col(lang).cast("string")).distinct().collect())
    if not names:
        return Languages([], np.zeros(256, np.uint8), [], [], np.zeros(0))
    part = max(1, sample_bytes // len(names))
    size = -(-part // rows)
    order = Window.partitionBy("name").orderBy("hash", "id")
    chosen = some.select(F.col(lang).cast("string").alias("name"), F.xxhash64(key).alias("hash"), F.col(key).alias("id"))
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows)
    begin = F.pmod("hash", F.greatest(F.length(text) - size, F.lit(0)) + 1) + 1
    found = some.join(F.broadcast(chosen.select("id", "hash", "name", "place")), (some[key] == F.col("id")) & (some[lang].cast("string") == F.col("name")))
    texts = found.select("name", "place", F.substring(text, begin.cast("int"), F.lit(size)).alias("text")).orderBy("name", "place").collect()
    samples = [" ".join(r["text"] for r in texts if r["name"] == name).encode() for name in names]
    samples = [letters_only(np.frombuffer(s, np.uint8), np.array([0, len(s)]))[0] for s in samples]
    code = np.zeros(256, np.uint8)  # 0: in no sample
    seen = np.unique(np.concatenate(samples))
    code[seen] = np.arange(1, len(seen) + 1)
    steps, states = [], []
    for sample in samples:
        automaton = suffix_automaton(code[sample].tolist())
        steps.append(np.array([(s, c, t) for s, to in enumerate(automaton) for c, t in to.items()], np.int32).reshape(-1, 3))
        states.append(len(automaton))
    return Languages(names, code, steps, states, np.log2([len(s) + 1 for s in samples]))


def phrases(codes: np.ndarray, starts: np.ndarray, table: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many phrases each text (one row) needs in each language (one column)."""
    length = np.diff(starts)
    windows = -(-length // WINDOW)
    text = np.repeat(np.arange(len(length)), windows)
    begin = starts[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows))
    size = np.minimum(WINDOW, starts[text + 1] - begin)
    order = np.argsort(-size, kind="stable")
    text, begin, size = text[order], begin[order], size[order]
    active = np.searchsorted(-size, -np.arange(WINDOW), "left")  # windows longer than each step
    width, flat = table.shape[1], table.ravel()
    state = np.repeat(first[:, None], len(text), 1).astype(np.int64)
    count = np.ones((len(first), len(text)), np.int32)
    for step in range(WINDOW):
        n = active[step]
        if not n:
            break
        to = flat[state[:, :n] * width + codes[begin[:n] + step]]
        count[:, :n] += to >> 30
        state[:, :n] = to & (_NEW - 1)
    return np.stack([np.bincount(text, c, minlength=len(length)) for c in count], 1)


def languages_of(docs: DataFrame, model: Languages, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the winner's share of the inverse entropies (0 to 1).

    A text that is NULL or has no letter, and every text if no language was
    learnt, gets UNKNOWN and 0. Of equal languages, the first by name wins.
    Columns of these two names are replaced.
    """
    names = np.array([*model.names, UNKNOWN], object)

    @F.arrow_udf("struct<lang: string, score: double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, first = model.table() if model.names else (None, None)
        for texts in batches:
            best, share = np.full(len(texts), len(model.names)), np.zeros(len(texts))
            for low, high, data, offsets in text_slices(texts) if model.names else ():
                data, starts = letters_only(data, offsets)
                cost = phrases(model.code[data], starts, table, first) * model.bits
                best[low:high] = cost.argmin(1)
                gain = 1 / np.maximum(cost, 1e-9)
                share[low:high] = gain.max(1) / gain.sum(1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(share)], ["lang", "score"])

    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.drop("lang_pred", "score").withColumn("score", judge(text))
    return found.withColumns({"lang_pred": F.when(known, F.col("score.lang")).otherwise(UNKNOWN),
                              "score": F.when(known, F.col("score.score")).otherwise(0.0)})
