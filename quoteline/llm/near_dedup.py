"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

A document is the set of its distinct shingles, runs of three words unless
asked otherwise. Its signature has MinHash values of 16 bits, in chunks. Two
sets with a similarity of 0.85 differ in 15% of the values on average; with 12
chunks of five values, the chance that they differ in more than 23 of the 60 is
about two in a million. Up to that distance, one of the chunks has at most one
differing value (pigeonhole). So each chunk is indexed five times, each time
without one of its values, and all pairs within the distance share a key. For
another similarity, ``chunks_for`` finds chunks that miss as few pairs.

Links are confirmed on the full shingle sets, and every document is labelled with the smallest id that it is linked to,
directly or through others. Documents with equal sets are one node, by a
64-bit digest of the set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.llm.memory import tidy
from quoteline.llm.minhash import distinct_sets, leave_one_out_keys, long_lists, min_hashes
from quoteline.llm.similar import similar_components
from quoteline.llm.stored import hinted, stored
from quoteline.llm.words import BLANKS, find_words, text_slices

SHINGLE = 3
PERCENT = 85
MISSED = 2.5e-6


def chunks_for(percent: int) -> tuple[int, int]:
    """Number and width of the chunks, so that at most MISSED of the pairs with this similarity lie beyond the guaranteed distance."""
    apart = 1 - percent / 100
    width = min(8, max(2, 80 // max(100 - percent, 1)))
    chunks = 1
    while sum(comb(chunks * width, k) * apart**k * (1 - apart)**(chunks * width - k) for k in range(2 * chunks, chunks * width + 1)) > MISSED:
        chunks += 1
    return chunks, width


def _shingle_sets(batch: pa.RecordBatch, shingle: int) -> Iterator[tuple]:
    for low, high, data, offsets in text_slices(batch.column(1)):
        rows, first, values, digests = distinct_sets(*find_words(data, offsets, BLANKS).shingles(shingle))
        yield batch.column(0).slice(low, high - low), rows, first, values, digests


def _describe(shingle: int, chunks: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows, first, values, digests in _shingle_sets(batch, shingle):
                sizes = np.zeros(len(ids), np.int64)
                sizes[rows] = np.diff(np.append(first, len(values)))
                place = np.full(len(ids), -1)
                place[rows] = np.arange(len(rows))
                at = pa.array(place, mask=place < 0)
                signature = min_hashes(values, first, chunks * width)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.array(digests.view(np.int64)).take(at),
                     long_lists(leave_one_out_keys(signature, chunks, width)).take(at)], ["id", "n_shingles", "node", "keys"])

    return describe


def _full_sets(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, first, values, digests in _shingle_sets(batch, shingle):
                ends = pa.array(np.append(first, len(values)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests.view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))], ["node", "set"])

    return full_sets


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Every row's near-duplicate group: ``key``, ``n_shingles``, ``component_id``, ``kept``.

    Texts are linked if they share ``percent`` of their distinct runs of
    ``shingle`` words. A text with fewer words is one shingle; one without words, or
    NULL, is linked with nothing. Rows that repeat a key share the group of
    the smallest id; a row with a NULL key is linked with nothing.
    """
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = stored(plain.mapInArrow(tidy(_describe(shingle, *chunks_for(percent))), "id long, n_shingles long, node long, keys array<long>"))
    known = described.where("id is not null and node is not null")
    nodes = stored(known.groupBy("node").agg(F.min("id").alias("id")))

    def sets_of(wanted: DataFrame) -> DataFrame:
        reps = hinted(stored(nodes.join(wanted, "node", "left_semi").select("id").distinct()))
        return plain.join(reps, "id", "left_semi").mapInArrow(tidy(_full_sets(shingle)), "node long, set array<long>")

    parts = similar_components(known.select(F.explode("keys").alias("key"), "node"), sets_of, percent)
    linked = stored(nodes.join(parts, "node", "left").select("node", "id", F.coalesce("component", "node").alias("part")))
    smallest = linked.groupBy("part").agg(F.min("id").alias("component_id"))
    labels = linked.join(smallest, "part").select("node", "component_id", F.lit(True).alias("known"))
    found = described.join(labels, (described["node"] == labels["node"]) & described["id"].isNotNull(), "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest key; rows without a key stay."""
    dropped = stored(near_groups(docs, key, text, shingle, percent).where("not kept").select(F.col(key).alias("_dropped")).distinct())
    return docs.join(hinted(dropped), docs[key] == dropped["_dropped"], "left_anti")
