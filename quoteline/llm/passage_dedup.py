"""Passages that repeat across documents, as a whole or nearly.

Texts are cut into paragraphs of LEAST_PARAGRAPH words or more, where a cut
outranks all other places near it: line breaks and sentence ends come first,
then the smallest hash of the words around. So short lines are joined, long
sentences are divided, and a passage is cut alike wherever it was put into
another text, but for a few words at its ends. Paragraphs are sets of 5-word
shingles. Three one-value MinHash bands find 99% of the pairs with a
similarity of 0.8 (five-word shingles are rare enough for one value), which
are confirmed by exact Jaccard similarity and joined to components. One
paragraph of each component stays; neighbouring paragraphs that go make one
passage, and passages that are too short to matter are left alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.llm.minhash import distinct_sets
from quoteline.llm.repeats import Units, repeated_units
from quoteline.llm.words import BLANKS, find_words, mixed, run_hashes

SHINGLE = 5
PERCENT = 80
BANDS = 3
LEAST_PARAGRAPH = 5
LEAST_COMPARED = PERCENT // (100 - PERCENT)  # a smaller set is this similar only to an equal one
LARGEST_GAP = 15
LEAST_PASSAGE = 15

_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> Units:
    """The paragraphs of some texts; positions are word numbers. Texts of fewer than LEAST_PARAGRAPH words have none."""
    words = find_words(data, offsets, BLANKS)
    n = len(words.hash)
    if not n:
        none = np.empty(0, np.int64)
        return Units(none, none, none, words.hash, none, words.hash)
    breaks = np.append(0, np.cumsum(data == 10))
    last = _ENDS[data[words.end - 1]]
    last[:-1] |= breaks[words.start[1:]] > breaks[words.end[:-1]]
    rank = mixed(words.hash * np.uint64(31) + np.roll(words.hash, -1)) >> np.uint64(1)
    rank[~last] |= np.uint64(1 << 63)
    bounds = words.bounds(len(offsets) - 1)
    place, number = np.arange(n), words.row
    inner = (place - bounds[number] >= LEAST_PARAGRAPH - 1) & (bounds[number + 1] - place > LEAST_PARAGRAPH)
    rank[~inner] = np.uint64(2**64 - 1)  # what is near a text's ends has no say, so other texts never matter
    cut = inner.copy()
    for k in range(1, LEAST_PARAGRAPH):
        cut[k:] &= rank[k:] < rank[:-k]
        cut[:-k] &= rank[:-k] <= rank[k:]
    cut[bounds[number + 1] - 1] = True
    end = np.flatnonzero(cut) + 1
    first = np.append(0, end[:-1])
    use = end - first >= LEAST_PARAGRAPH
    first, end = first[use], end[use]
    count = end - first - SHINGLE + 1
    starts = np.append(0, np.cumsum(count))[:-1]
    at = np.repeat(first - starts, count) + np.arange(count.sum())
    _, starts, values, node = distinct_sets(np.repeat(np.arange(len(count)), count), run_hashes(words.hash, SHINGLE)[at])
    size = np.diff(np.append(starts, len(values)))
    size[size < LEAST_COMPARED], shown = 0, np.repeat(size >= LEAST_COMPARED, size)
    before = bounds[words.row[first]]
    return Units(words.row[first], first - before, end - before, node, np.cumsum(size) - size, values[shown])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every passage that another document has, too: ``key``, ``first_word``, ``end_word``, ``n_words``, ``kept``, ``copy_of``.

    Of alike paragraphs, the one of the smallest key (then position) is kept;
    ``copy_of`` is the key that keeps most words of the passage (then the
    smallest), as at its ends two copies can share a few words more. Short sentences between two repeated paragraphs belong to the passage.
    """
    units = repeated_units(docs, paragraphs, BANDS, 1, PERCENT, key, text)
    groups = units.groupBy("part").agg(F.min(F.struct("id", "first")).alias("stays"), F.max("id").alias("other")).where("stays.id != other")
    marked = units.join(groups.select("part", "stays"), "part").withColumn("kept", F.struct("id", "first") == F.col("stays"))
    order = Window.partitionBy("id", "kept").orderBy("first")
    new = F.coalesce(F.col("first") - F.lag("end").over(order) > LARGEST_GAP, F.lit(True))
    runs = marked.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(order))
    sources = runs.groupBy("id", "kept", "run", F.col("stays.id").alias("source")).agg(
        F.min("first").alias("first"), F.max("end").alias("end"), F.sum(F.col("end") - F.col("first")).alias("words"))
    return sources.groupBy("id", "kept", "run").agg(
        F.min("first").alias("first_word"), F.max("end").alias("end_word"), F.max_by("source", F.struct("words", -F.col("source"))).alias("copy_of")).withColumn(
        "n_words", F.col("end_word") - F.col("first_word")).where(F.col("n_words") >= LEAST_PASSAGE).select(
        F.col("id").alias(key), "first_word", "end_word", "n_words", "kept", "copy_of")
