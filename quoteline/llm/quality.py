"""Document quality by pairwise ranking (Bradley-Terry).

A document's score is a weighted sum of surface features, learnt from
preference pairs: the logistic loss of the feature differences between a good
and a bad document. The cut is the quantile of the training scores that
misplaces the fewest of them. ``score`` is the chance that a document wins
against one at the cut, so 0.5 separates the two classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteline.llm.memory import release_memory
from quoteline.llm.minhash import distinct_sets
from quoteline.llm.words import BLANKS, find_words, separators, text_slices

SAMPLE = 20_000
PAIRS = 200_000

_UPPER = separators([(65, 90)])
_DIGIT = separators([(48, 57)])
_SYMBOL = separators([(33, 43), (47, 47), (58, 64), (91, 96), (123, 126)])
_STOP = separators([(44, 44), (46, 46)])
_FOREIGN = separators([(128, 255)])
FEATURES = ("words", "word_length", "distinct_words", "distinct_triples", "same_as_previous", "upper", "digits", "symbols",
            "symbol_ends", "stops", "line_breaks", "foreign")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; NULL counts as empty text."""
    out = np.zeros((len(texts), len(FEATURES)))
    for low, high, data, offsets in text_slices(texts):
        rows = high - low
        words = find_words(data, offsets, BLANKS)
        bounds = words.bounds(rows)

        def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(flags))[at])

        count, size = np.diff(bounds), np.diff(offsets)
        some, bytes_ = np.maximum(count, 1), np.maximum(size, 1)

        def distinct(row: np.ndarray, value: np.ndarray) -> np.ndarray:
            return np.bincount(np.repeat(*_runs(distinct_sets(row, value))), minlength=rows) if len(row) else np.zeros(rows)

        row3, value3 = words.shingles(3)
        repeated = np.zeros(len(words.hash), bool)
        repeated[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
        ends = _SYMBOL[data[words.end - 1]] if len(words.end) else repeated
        out[low:high] = np.stack([
            np.log1p(count), total(words.end - words.start, bounds) / some, distinct(words.row, words.hash) / some,
            distinct(row3, value3) / np.maximum(np.bincount(row3, minlength=rows), 1), total(repeated, bounds) / some,
            total(_UPPER[data], offsets) / bytes_, total(_DIGIT[data], offsets) / bytes_, total(_SYMBOL[data], offsets) / bytes_,
            total(ends, bounds) / some, total(_STOP[data], offsets) / some, total(data == 10, offsets) / some,
            total(_FOREIGN[data], offsets) / bytes_], 1)
    return out


def _runs(sets: tuple) -> tuple[np.ndarray, np.ndarray]:
    rows, first, values, _ = sets
    return rows, np.diff(np.append(first, len(values)))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def features(texts: pd.Series) -> pd.Series:
    found = pd.Series(list(text_features(pa.array(texts, pa.large_string(), from_pandas=True))))
    release_memory()
    return found


@dataclass
class Ranking:
    """Weights of the features and the score at the cut."""

    weights: np.ndarray
    cut: float

    def score(self, values: Column) -> Column:
        total = sum((values[k] * float(w) for k, w in enumerate(self.weights)), F.lit(-float(self.cut)))
        return 1 / (1 + F.exp(-total))


def fit_ranking(values: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1.0) -> Ranking:
    """Newton steps on the logistic loss of up to ``pairs`` good-minus-bad differences.

    Without both good and bad rows nothing can be ranked: every score is 0.5.
    """
    if not good.any() or good.all():
        return Ranking(np.zeros(values.shape[1]), 0.0)
    scale = values.std(0)
    scale[scale == 0] = 1
    x = values / scale
    draw = np.random.default_rng(5)
    diff = x[draw.choice(np.flatnonzero(good), pairs)] - x[draw.choice(np.flatnonzero(~good), pairs)]
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-diff @ weights))
        slope = diff.T @ (1 - chance) - penalty * weights
        curve = (diff * (chance * (1 - chance))[:, None]).T @ diff + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    score = x @ weights
    order = np.argsort(score)
    wrong = np.append(0, np.cumsum(good[order])) + np.append(np.cumsum(~good[order][::-1])[::-1], 0)
    share = np.flatnonzero(wrong == wrong.min()).mean() / len(score)
    return Ranking(weights / scale, float(np.quantile(score, share, method="midpoint")))


def train_ranking(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text") -> Ranking:
    """Fit on at most ``sample`` rows of ``labels`` (``key``, ``quality`` 0 or 1), chosen by a hash of the key."""
    chosen = labels.where(F.col("quality").isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_id"), F.col("quality").alias("_good")).orderBy(F.xxhash64("_id"), "_id").limit(sample)
    rows = docs.join(F.broadcast(chosen), docs[key] == chosen["_id"]).select(features(docs[text]).alias("x"), chosen["_good"].alias("good")).toPandas()
    values = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_ranking(values, rows["good"].to_numpy() == 1)


def quality_scores(docs: DataFrame, ranking: Ranking, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``, from 0 to 1; 0.5 or more is good."""
    return docs.withColumn(name, ranking.score(features(docs[text])))


def drop_poor(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that the ranking, trained on ``labels``, puts below the cut."""
    ranking = train_ranking(docs, labels, key=key, text=text)
    return docs.where(ranking.score(features(docs[text])) >= 0.5)
