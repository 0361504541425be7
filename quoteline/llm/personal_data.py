"""Personal data in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers (Luhn checked)
and phone numbers. The random field labels words by their shape and that of
their neighbours. Only words with a digit or ``@`` can be part of such data;
all others are outside by definition, so each run of these words is a short
sequence, and all runs of a batch are decoded by Viterbi together. It is
trained from a small table of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("outside", *(f"{place} {kind}" for kind in KINDS for place in ("first", "next")))
TRAINING_TEXTS = 2000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_ANY = re.compile(r"[0-9@]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_SHAPE = str.maketrans({**{c: "9" for c in "0123456789"}, **{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)}})
_REPEATS = re.compile(r"(.)\1+", re.DOTALL)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and start; matches of one kind don't overlap."""
    spans = [("email", *x) for x in _emails(text)]
    if not _DIGITS.search(text):
        return spans
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.group().split(".")):
            spans.append(("ip", *found.span()))
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for found in pattern.finditer(text):
            digits = "".join(_DIGITS.findall(found.group()))
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                spans.append((kind, *found.span()))
    return spans


@dataclass
class Run:
    """Neighbouring words that have a digit or @: their spans and feature names."""

    words: list[tuple[int, int]]
    features: list[tuple[str, ...]]


def _shape(word: str) -> str:
    return _REPEATS.sub(r"\1", word[:64].translate(_SHAPE).strip('.,;:!?"\''))[:24]


def word_runs(text: str) -> Iterator[Run]:
    """All runs of words with a digit or @, in order."""
    if not _ANY.search(text):
        return
    run: list[tuple[int, int]] = []
    for found in _WORD.finditer(text):
        if run and text[run[-1][1]:found.start()].strip():
            yield _featured(text, run)
            run = []
        run.append(found.span())
    if run:
        yield _featured(text, run)


def _featured(text: str, run: list[tuple[int, int]]) -> Run:
    shapes = ["^", *(_shape(text[a:b]) for a, b in run), "$"]
    features = []
    for k, (a, b) in enumerate(run, 1):
        digits = "".join(_DIGITS.findall(text[a:min(b, a + 64)]))
        features.append((f"shape {shapes[k]}", f"before {shapes[k - 1]}", f"after {shapes[k + 1]}", f"digits {min(20, len(digits))}",
                         f"check digit {len(digits) > 12 and _luhn(digits)}"))
    return Run(run, features)


def _labels(run: Run, spans: list[tuple[str, int, int]]) -> list[int]:
    labels, last = [], None
    for start, end in run.words:
        own = next((s for s in spans if s[1] < end and s[2] > start), None)
        labels.append(0 if own is None else 1 + 2 * KINDS.index(own[0]) + (own == last))
        last = own
    return labels


@dataclass
class RandomField:
    """Weights of each feature and of each pair of neighbouring labels."""

    names: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def _scores(self, runs: list[Run]) -> np.ndarray:
        """Label scores of all words of equally long runs: run, word, label."""
        ids = [[[self.names.get(name, -1) for name in word] for word in run.features] for run in runs]
        return np.append(self.weights, np.zeros((1, len(LABELS))), 0)[np.array(ids)].sum(2)

    def decode(self, runs: list[Run], rows: int = 4096) -> list[list[int]]:
        """The best labels of each run, by Viterbi over batches of equally long runs."""
        out: list[list[int]] = [[] for _ in runs]
        by_length: dict[int, list[int]] = {}
        for k, run in enumerate(runs):
            by_length.setdefault(len(run.words), []).append(k)
        for length, all_ in by_length.items():
            step = max(1, rows // length)
            for own in (all_[k:k + step] for k in range(0, len(all_), step)):
                scores = self._scores([runs[k] for k in own])
                best, back = scores[:, 0], []
                for word in range(1, length):
                    paths = best[:, :, None] + self.moves
                    back.append(paths.argmax(1))
                    best = paths.max(1) + scores[:, word]
                labels = [best.argmax(1)]
                for step_back in reversed(back):
                    labels.append(np.take_along_axis(step_back, labels[-1][:, None], 1)[:, 0])
                for k, found in zip(own, np.stack(labels[::-1], 1).tolist(), strict=True):
                    out[k] = found
        return out


def fit_random_field(runs: list[Run], labels: list[list[int]], steps: int = 150, penalty: float = 0.05, longest: int = 50) -> RandomField:
    """Gradient ascent on the penalised likelihood; runs longer than ``longest`` are cut for training."""
    names: dict[str, int] = {}
    groups: dict[int, list[tuple[list, list]]] = {}
    for run, own in zip(runs, labels, strict=True):
        for at in range(0, len(own), longest):
            ids = [[names.setdefault(name, len(names)) for name in word] for word in run.features[at:at + longest]]
            groups.setdefault(len(ids), []).append((ids, own[at:at + longest]))
    n = len(LABELS)
    weights, moves = np.zeros((len(names), n)), np.zeros((n, n))
    squares = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    data = [(np.array([x for x, _ in g]), np.array([y for _, y in g])) for g in groups.values()]
    for _ in range(steps if data else 0):
        slopes = [-penalty * weights, -penalty * moves]
        for ids, own in data:
            scores = weights[ids].sum(2)
            size = ids.shape[1]
            ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
            for k in range(1, size):
                ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + moves, 1) + scores[:, k])
                behind.append(np.logaddexp.reduce(moves + (behind[-1] + scores[:, size - k])[:, None, :], 2))
            behind.reverse()
            whole = np.logaddexp.reduce(ahead[-1], 1)
            for k in range(size):
                error = np.eye(n)[own[:, k]] - np.exp(ahead[k] + behind[k] - whole[:, None])
                for f in range(ids.shape[2]):
                    np.add.at(slopes[0], ids[:, k, f], error)
                if k:
                    pairs = ahead[k - 1][:, :, None] + moves + (scores[:, k] + behind[k])[:, None, :] - whole[:, None, None]
                    np.add.at(slopes[1], (own[:, k - 1], own[:, k]), 1)
                    slopes[1] -= np.exp(pairs).sum(0)
        for value, slope, square in zip((weights, moves), slopes, squares, strict=True):
            square += slope**2
            value += 0.5 * slope / np.sqrt(square)
    return RandomField(names, weights, moves)


def labelled_texts(docs: DataFrame, rows: int = TRAINING_TEXTS, text: str = "text") -> DataFrame:
    """A small table to train from: ``text`` of at most ``rows`` texts with digits or @, chosen by hash, and its ``spans``."""
    find = F.udf(pattern_spans, "array<struct<kind:string,start:int,end:int>>")
    some = docs.where(F.col(text).rlike("[0-9@]")).select(F.col(text).alias("text")).orderBy(F.xxhash64("text")).limit(rows)
    return some.withColumn("spans", find("text"))


def train(labelled: DataFrame) -> RandomField:
    """Fit on a small table with ``text`` and ``spans`` (kind, start, end)."""
    runs, labels = [], []
    for row in labelled.toLocalIterator():
        spans = [tuple(s) for s in row["spans"]]
        for run in word_runs(row["text"]):
            runs.append(run)
            labels.append(_labels(run, spans))
    return fit_random_field(runs, labels)


def all_spans(texts: list[str], field: RandomField) -> Iterator[tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]]:
    """For each text its pattern spans, and these with those that the random field adds where no pattern matched."""
    base = [pattern_spans(text) for text in texts]
    runs = [(k, run) for k, text in enumerate(texts) for run in word_runs(text)]
    more: dict[int, list[tuple[str, int, int]]] = {}
    for (k, run), labels in zip(runs, field.decode([run for _, run in runs]), strict=True):
        found: list[tuple[str, int, int]] = []
        for (start, end), label in zip(run.words, labels, strict=True):
            kind = KINDS[(label - 1) // 2] if label else ""
            end = start + len(texts[k][start:end].rstrip('.,;:!?"\''))
            if label and label % 2 == 0 and found and found[-1][0] == kind and not texts[k][found[-1][2]:start].strip(' .,;:!?"\''):
                found[-1] = (kind, found[-1][1], end)
            elif label and end > start:
                found.append((kind, start, end))
        more.setdefault(k, []).extend(s for s in found if not any(b[1] < s[2] and b[2] > s[1] for b in base[k]))
    for k, own in enumerate(base):
        yield own, sorted(own + more.get(k, []), key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, field: RandomField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base`` (pattern spans) and ``spans`` (all) of every row, as arrays of (kind, start, end); NULL text has none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), 256):
                batch = whole.slice(low, 256)
                found = list(all_spans([x or "" for x in batch.column(1).to_pylist()], field))
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x[side]] for x in found], kind) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "base", "spans"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(find, f"id long, base {spans}, spans {spans}").withColumnRenamed("id", key)
