"""Finding test passages in training documents with a positional inverted index.

The index holds, for each document and term, the positions of the term, for
all terms that the test set uses. Every test passage is looked up from its
rarest term: its positions, less the term's offset in the passage, are the
possible starts. The other terms, the next rarest first, must then stand at
their own offsets from a start. Passages with words changed, put in or moved are
found on the same index, by how many of their terms lie near each other.

Words are runs of letters, digits and non-ASCII characters, lower-cased for
A-Z. Terms are 64-bit hashes of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteline.llm.memory import tidy
from quoteline.llm.stored import hinted, stored
from quoteline.llm.words import NOT_ALPHANUMERIC, find_words, run_hashes, text_slices

WINDOW = 10
FILTER_BITS = 20
BLOCK = 100_000
STARTS = 2_000_000
SPAN, LEAST_TERMS = 15, 8


def test_phrases(tests: DataFrame, window: int = WINDOW, key: str = "item_id", text: str = "text") -> DataFrame:
    """``item``, ``phrase`` (hash) and ``terms`` of every ``window`` consecutive words; a shorter text is one phrase."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, NOT_ALPHANUMERIC)
                bounds, rows = words.bounds(high - low), []
                for row in range(high - low):
                    own = words.hash[bounds[row]:bounds[row + 1]]
                    for at in range(max(1, len(own) - window + 1) if len(own) else 0):
                        terms = own[at:at + window]
                        rows.append((low + row, run_hashes(terms, len(terms)).view(np.int64)[0], terms.view(np.int64)))
                item, phrase, terms = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(item, pa.int64())), pa.array(phrase, pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                    ["item", "phrase", "terms"])

    return tests.select(F.col(key).cast("string"), F.col(text)).mapInArrow(cut, "item string, phrase long, terms array<long>")


def _postings(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                numbers = count + np.arange(high - low)
                count += high - low
                words = find_words(data, offsets, NOT_ALPHANUMERIC)
                bounds = words.bounds(high - low)
                use = np.flatnonzero(wanted[(words.hash & np.uint64(len(wanted) - 1)).astype(np.int64)])
                use = use[np.lexsort((words.hash[use], words.row[use]))]
                row, term = words.row[use], words.hash[use]
                new = np.ones(len(use), bool)
                new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
                first = np.flatnonzero(new)
                positions = pa.ListArray.from_arrays(pa.array(np.append(first, len(use)).astype(np.int32)), pa.array((use - bounds[row]).astype(np.int32)))
                lists = pa.StructArray.from_arrays([pa.array(term[first].view(np.int64)), positions], ["term", "positions"])
                ends = np.searchsorted(row[first], np.arange(high - low + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), batch.column(0).slice(low, high - low), batch.column(2).slice(low, high - low), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(ends), lists)], ["row", "doc", "digest", "n_words", "postings"])
    return index


def positional_index(docs: DataFrame, terms: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the index: ``row``, ``doc``, ``digest`` of the text, ``n_words`` and ``postings`` (``term``, ``positions``) of each document.

    ``row`` numbers the texts, so texts with the same key are never mixed up.
    A document's lists lie together, so a search meets them in one task and
    nothing of the index is shuffled. ``terms`` says which terms matter. They are
    sent to the tasks as a bit filter of fixed size, so a few others may be stored.
    """
    bits = terms.select(F.col("term").bitwiseAND(2**FILTER_BITS - 1).alias("bit")).distinct().toPandas()["bit"]
    wanted = np.zeros(2**FILTER_BITS, bool)
    wanted[bits.to_numpy(np.int64)] = True
    return stored(docs.select(F.col(key).cast("long"), F.col(text), text_digest(text)).mapInArrow(
        tidy(_postings(wanted)), "row long, doc long, digest long, n_words long, postings array<struct<term: long, positions: array<int>>>"))


def text_digest(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _lists(index: DataFrame) -> DataFrame:
    """One row for each posting list: ``row``, ``doc``, ``term``, ``positions``."""
    return index.select("row", "doc", F.explode("postings").alias("p")).select("row", "doc", "p.term", "p.positions")


def _search(phrases: np.ndarray, size: np.ndarray, terms: np.ndarray, offsets: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find phrases whose ``terms`` (columns, the rarest first) stand at ``offsets``."""

    def places(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = batch.column("postings")
        each, text = lists.flatten(), np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
        positions = each.field(1)
        count = positions.value_lengths().to_numpy(zero_copy_only=False)
        term, at = np.repeat(each.field(0).to_numpy(), count), positions.flatten().to_numpy().astype(np.int64)
        place = (np.repeat(text, count) << 32) + at
        by_term, by_place = np.argsort(term, kind="stable"), np.argsort(place)
        sorted_terms, sorted_places, there = term[by_term], place[by_place], term[by_place]
        low, high = np.searchsorted(sorted_terms, terms[:, 0], "left"), np.searchsorted(sorted_terms, terms[:, 0], "right")
        total, begin = np.cumsum(high - low), 0
        while begin < len(phrases):  # a bounded number of starts at a time
            end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + STARTS, "right")))
            uses = (high - low)[begin:end]
            which = np.repeat(np.arange(begin, end), uses)
            use = np.arange(len(which)) - np.repeat(np.cumsum(uses) - uses, uses) + low[which]
            start = place[by_term[use]] - offsets[which, 0]
            ok = (start >> 32) == (place[by_term[use]] >> 32)
            which, start = which[ok], start[ok]
            for k in range(1, terms.shape[1]):
                wanted = start + offsets[which, k]
                found = np.minimum(np.searchsorted(sorted_places, wanted), max(len(sorted_places) - 1, 0))
                ok = (size[which] <= k) | ((sorted_places[found] == wanted) & (there[found] == terms[which, k])) if len(which) else np.zeros(0, bool)
                which, start = which[ok], start[ok]
            rows = pa.array(start >> 32)
            yield pa.RecordBatch.from_arrays([pa.array(phrases[which]), batch.column("row").take(rows), batch.column("doc").take(rows),
                                              pa.array(start & 0xFFFFFFFF), pa.array(size[which])], ["phrase", "row", "doc", "start", "size"])
            begin = end

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                yield from places(batch.slice(low, 1000))
    return search


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every exact occurrence: ``phrase``, ``row``, ``doc``, ``start`` and ``size`` in words.

    ``index`` and ``phrases`` (``phrase``, ``terms``, no phrase twice) are stored
    tables. Phrases are searched BLOCK at a time, each block in all documents.
    """
    words = phrases.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    counts = _lists(index).groupBy("term").agg(F.sum(F.size("positions")).alias("uses"))
    ranked = words.join(counts, "term").groupBy("phrase", "size").agg(F.array_sort(F.collect_list(F.struct("uses", "offset", "term"))).alias("order"))
    ranked = stored(ranked.where(F.size("order") == F.col("size")))  # a term without postings rules its phrase out
    blocks, found = -(-ranked.count() // BLOCK), []
    for block in range(blocks):
        own = ranked.where(F.pmod("phrase", F.lit(blocks)) == block).select("phrase", "size", "order.offset", "order.term").toPandas()
        size = own["size"].to_numpy(np.int64)
        terms, offsets = np.zeros((2, len(own), max(size, default=1)), np.int64)
        inside = np.arange(terms.shape[1]) < size[:, None]
        terms[inside], offsets[inside] = (np.concatenate(list(own[c])) if len(own) else [] for c in ("term", "offset"))
        found.append(index.select("row", "doc", "postings").mapInArrow(
            tidy(_search(own["phrase"].to_numpy(np.int64), size, terms, offsets)), "phrase long, row long, doc long, start long, size long"))
    none = index.select(*[F.lit(0).cast("long").alias(c) for c in ("phrase", "row", "doc", "start", "size")]).where("false")
    return stored(reduce(DataFrame.union, found, none))


def proximity_matches(index: DataFrame, phrases: DataFrame, span: int = SPAN, least: int = LEAST_TERMS) -> DataFrame:
    """Where ``least`` different terms of a phrase (all, if it has fewer) lie within ``span`` words, in any order.

    Returns ``phrase``, ``row``, ``doc``, ``start``, ``end`` and ``met`` (how many terms) of every such stretch that begins with
    a term of the phrase; stretches can overlap. The tables are those of ``phrase_matches``.
    """
    kinds = F.array_distinct("terms")
    words = phrases.select("phrase", F.size(kinds).alias("kinds"), F.explode(kinds).alias("term")).withColumn("need", F.least("kinds", F.lit(least)))
    postings = _lists(index)
    counts = postings.join(hinted(stored(words.select("term").distinct())), "term", "left_semi").groupBy("term").agg(
        F.sum(F.size("positions")).alias("uses"))
    rarity = Window.partitionBy("phrase").orderBy(F.coalesce("uses", F.lit(0)), "term")
    ranked = stored(words.join(counts, "term", "left").withColumn("rank", F.row_number().over(rarity)))
    # no more than kinds - need terms may be missing, so one of the rarest kinds - need + 1 is there
    rare = hinted(stored(ranked.where("rank <= kinds - need + 1").select("phrase", "term")))
    likely = stored(postings.join(rare, "term").select("phrase", "row").distinct())
    asked = hinted(stored(likely.join(hinted(stored(ranked.select("phrase", "term", "need"))), "phrase")))
    places = postings.join(asked, ["row", "term"]).select("phrase", "need", "row", "doc", "term", F.explode("positions").alias("start"))
    near = Window.partitionBy("phrase", "row").orderBy("start").rangeBetween(0, span - 1)
    found = places.withColumn("end", F.max("start").over(near) + 1).withColumn("met", F.size(F.collect_set("term").over(near)))
    return stored(found.where("met >= need").select("phrase", "row", "doc", "start", "end", "met"))


def found_tests(docs: DataFrame, tests: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text",
                item: str = "item_id", item_text: str = "text", least: int = 1) -> tuple[DataFrame, DataFrame]:
    """The index of ``docs``, and for each of its rows with a test phrase of ``least`` words or more: ``row``, ``n_hit``, ``items``."""
    phrases = stored(test_phrases(tests, window, item, item_text).where(F.size("terms") >= least))
    unique = stored(phrases.groupBy("phrase").agg(F.first("terms").alias("terms")))
    index = positional_index(docs, unique.select(F.explode("terms").alias("term")), key, text)
    matches = phrase_matches(index, unique)
    by_start = Window.partitionBy("row").orderBy("start", "size")
    end = F.col("start") + F.col("size")
    reached = F.coalesce(F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = matches.select("row", "start", "size").distinct().select("row", F.greatest(F.lit(0), end - F.greatest("start", reached)).alias("new"))
    hits = hits.groupBy("row").agg(F.sum("new").cast("long").alias("n_hit"))
    items = matches.select("row", "phrase").distinct().join(phrases.select("item", "phrase").distinct(), "phrase")
    items = items.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return index, hits.join(items, "row", "left")


def contamination(docs: DataFrame, tests: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every document: ``key``, ``n_words``, ``n_hit`` (words inside test phrases) and ``items`` (sorted, as text).

    Every row is judged by its own text, also where keys repeat or are NULL.
    Tests without words match nothing, and an empty table gives no rows.
    """
    index, found = found_tests(docs, tests, window, key, text, item, item_text)
    return index.select("row", "doc", "n_words").join(found, "row", "left").select(
        F.col("doc").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_TERMS) -> DataFrame:
    """``docs`` without the documents that contain a test passage, whatever their key.

    Tests of fewer than ``least`` words are left out: a single word would drop every document that has it.
    """
    index, found = found_tests(docs, tests, key=key, text=text, least=least)
    found = stored(index.join(found, "row", "left_semi").select(F.col("doc").alias("_doc"), F.col("digest").alias("_digest")).distinct())
    return docs.join(found, docs[key].cast("long").eqNullSafe(found["_doc"]) & (text_digest(text) == found["_digest"]), "left_anti")
