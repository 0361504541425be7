"""Exact and near copies, passages, lines and test passages against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from corpus_pipeline import near_copies
from pyspark.sql import functions as F
from quoteline.llm.components import connected_components
from quoteline.llm import components, decontamination, repeats, similar
from quoteline.llm.decontamination import contamination, drop_contaminated, phrase_matches, positional_index, proximity_matches
from quoteline.llm.decontamination import test_phrases as find_phrases
from quoteline.llm.exact_dedup import drop_copies, exact_groups
from quoteline.llm.line_dedup import drop_repeated_lines, repeated_lines
from quoteline.llm.near_dedup import chunks_for, drop_near_copies, near_groups
from quoteline.llm.passage_dedup import repeated_passages
from quoteline.llm.stored import stored

WORDS = [f"w{k}" for k in range(400)]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text(draw: random.Random, size: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random ones, copies, edited copies, and odd ones."""
    draw = random.Random(3)
    base = [text(draw, draw.randint(40, 120)) for _ in range(30)]
    rows = [*base, *base[:5], base[0].upper(), None, "", "", " \n", "one", "One two", "ÄÖ ä", "äö ä", "x" * 100_000]
    for source in base[:12]:
        for edits in (1, 2, 6):
            words = source.split(" ")
            for _ in range(edits):
                words[draw.randrange(len(words))] = "edited"
            rows.append(" ".join(words))
    return [(k, t, "x") for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, digest string")


def test_exact_groups(docs, rows):
    groups = {}
    for k, t, _ in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(k)
    for frequent in (1, 1000):
        found = {r["doc_id"]: r for r in exact_groups(docs, frequent=frequent).collect()}
        assert len(found) == len(rows)
        for t, ids in groups.items():
            for k in ids:
                assert (found[k]["keep_id"], found[k]["group_size"], found[k]["kept"]) == (max(ids), len(ids), k == max(ids))
                assert found[k]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()
    left = drop_copies(docs.union(docs.limit(3)))
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == sorted(map(max, groups.values()))


def shingles(t: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
    return frozenset(zip(words, words[1:], words[2:], strict=False)) if len(words) > 2 else frozenset([tuple(words)] if words else [])


def test_near_groups(docs, rows):
    sets, label = {k: shingles(t) for k, t, _ in rows}, {k: k for k, *_ in rows}
    for _ in rows:
        for a, b in combinations(sets, 2):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                label[a] = label[b] = min(label[a], label[b])
        if all(label[label[k]] == label[k] for k in label):
            break
    found = near_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        k: (len(sets[k]), label[k], label[k] == k) for k in sets}
    assert drop_near_copies(docs).count() == len(set(label.values()))


def test_training_texts_keep_no_copy_with_a_sixth_added(spark):
    draw = random.Random(12)
    names = [f"n{k}" for k in range(5000)]
    texts = []
    for _ in range(20):  # 496 of 596 shingles are shared: 83%
        source = " ".join(draw.sample(names, 500))
        texts += [source, f"{source} {' '.join(draw.sample(names, 100))}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_copies(spark, docs, "").collect()) == list(range(0, 40, 2))
    assert drop_near_copies(docs).count() == 40
    assert chunks_for(85) == (12, 5)


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 102), (102, 101), (5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100, 102: 100}


def test_contamination(spark):
    draw = random.Random(8)
    tests = [(k, text(draw, n)) for k, n in enumerate((30, 12, 10, 4, 1))] + [(8, None), (9, " . ")]
    texts = [f"{text(draw, 9)} {(tests[k % 5][1])}, {text(draw, 5)}" for k in range(10)] + [text(draw, 50), None, "", tests[0][1].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(tests, "item_id long, text string")

    def words(t: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    found = {r["doc_id"]: r for r in contamination(docs, items).collect()}
    for k, t in enumerate(texts):
        own, hit, named = words(t), set(), set()
        for item, test in tests:
            wanted = words(test)
            for at in range(max(1, len(wanted) - 9) if wanted else 0):
                part = wanted[at:at + 10]
                for start in range(len(own) - len(part) + 1):
                    if own[start:start + len(part)] == part:
                        hit |= set(range(start, start + len(part)))
                        named.add(str(item))
        assert (found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) == (len(own), len(hit), sorted(named))
    assert {r["doc_id"] for r in drop_contaminated(docs, items.where("item_id < 3"), least=1).collect()} == {3, 4, 8, 9, 10, 11, 12}


def test_contamination_of_repeated_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [(1, f"so {passage} it is")] * 2 + [(2, passage), (2, "one two"), (3, "one two three four five"), (3, "a b c d e six seven eight nine ten")]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, passage)], "item_id long, text string")
    found = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in contamination(docs, items).collect())
    assert found == [(1, 13, 10, ["7"])] * 2 + [(2, 2, 0, []), (2, 10, 10, ["7"]), (3, 5, 0, []), (3, 10, 0, [])]


def test_contaminated_rows_go_whatever_their_key(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, passage, 1), (None, "fine", 2), (3, passage, 3), (3, "one", 4), (4, None, 5)], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(7, passage), (8, "fine")], "item_id long, text string")
    assert {r["n_words"] for r in drop_contaminated(docs, items).collect()} == {2, 4, 5}
    assert {r["n_words"] for r in drop_contaminated(docs, items, least=1).collect()} == {4, 5}


def test_phrases_are_searched_in_blocks(spark, monkeypatch):
    draw = random.Random(4)
    texts = [text(draw, 30) for _ in range(20)]
    docs, items = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(texts[:9])), "item_id long, text string")
    whole = sorted(tuple(r) for r in contamination(docs, items).collect())
    monkeypatch.setattr(decontamination, "BLOCK", 50)
    monkeypatch.setattr(decontamination, "STARTS", 3)
    assert sorted(tuple(r) for r in contamination(docs, items).collect()) == whole and sum(r[2] == 30 for r in whole) >= 9


def test_changed_test_passages_are_found_by_proximity(spark):
    passage = [f"p{k}" for k in range(10)]
    changed, longer = ["new" if k == 4 else w for k, w in enumerate(passage)], [x for w in passage for x in ((w, "and") if w in ("p2", "p6") else (w,))]
    apart = [x for w in passage for x in (w, "a", "b", "c")]
    texts = [" ".join(["so", "it", "is", *own, "at", "last"]) for own in (changed, longer, passage[::-1], apart, passage[:7])] + [None, ""]
    docs, items = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(
        [(1, " ".join(passage)), (2, "is it")], "item_id long, text string")
    phrases = stored(find_phrases(items).select("item", "phrase", "terms"))
    index = positional_index(docs, phrases.select(F.explode("terms").alias("term")))
    found = proximity_matches(index, phrases).join(phrases, "phrase").groupBy("item", "doc").agg(F.max("met").alias("met"), F.min("start").alias("start"))
    assert {tuple(r) for r in found.collect()} == {("1", 0, 9, 3), ("1", 1, 10, 3), ("1", 2, 10, 3), *(("2", k, 2, 1) for k in range(5))}
    assert {r["doc"] for r in phrase_matches(index, phrases).collect()} == set()


def test_passages_shared_by_documents_are_found_and_others_left(spark):
    draw = random.Random(5)

    def sentences(n: int) -> str:
        return " ".join(text(draw, 11).capitalize() + "." for _ in range(n))

    shared = sentences(6)
    texts = [f"{text(draw, 20)} {shared} {text(draw, 20)}" for _ in range(5)] + [sentences(9) for _ in range(10)] + [None, ""]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(5))
    assert {r["doc_id"] for r in found if r["kept"]} == {0} and all(r["copy_of"] == 0 for r in found)


def test_passages_in_short_lines_and_inside_sentences(spark):
    draw = random.Random(9)
    names = [f"n{k}" for k in range(20000)]
    verse = "\n".join(" ".join(draw.sample(names, draw.randint(1, 4))) for _ in range(30))
    inside = " ".join(draw.sample(names, 55))
    texts = [f"{' '.join(draw.sample(names, 20 + 7 * k))}{gap}{part}{gap}{' '.join(draw.sample(names, 30))}"
             for part, gap in ((verse, "\n"), (inside, " ")) for k in range(4)]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    longest = {r["doc_id"]: r for r in sorted(found, key=lambda r: r["n_words"])}  # a few words at the ends can be a passage of their own
    assert {(k, r["copy_of"], r["kept"]) for k, r in longest.items()} == {(k, k // 4 * 4, k % 4 == 0) for k in range(8)}
    for k, r in longest.items():
        start, size = 20 + 7 * (k % 4), len((verse, inside)[k // 4].split())
        assert start - 4 <= r["first_word"] and r["end_word"] <= start + size + 4 and r["n_words"] > size / 2


def test_lines(spark):
    line = "All of this line is said again and again in other places"
    texts = [f"{line}\nfirst text has more to say here", f"second text\n{line}.\n\nshort\nshort", None, "", f"{line}\n{line}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["line"], r["kept"]) for r in repeated_lines(docs).collect()} == {
        (0, 0, True), (1, 1, False), (1, 3, True), (1, 4, False), (4, 0, False), (4, 1, False)}
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()} == {
        0: texts[0], 1: "second text\n\nshort", 2: None, 3: "", 4: ""}


def test_short_lines_match_only_as_a_whole(spark):
    texts = ["早上好\n\nyes", "早上好\nyes!\n\n", "a\nyes\n\r\n\r\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {(r["doc_id"], r["line"], r["kept"], r["keep_id"], r["keep_line"]) for r in repeated_lines(docs).collect()} == {
        (0, 0, True, 0, 0), (1, 0, False, 0, 0), (0, 2, True, 0, 2), (2, 1, False, 0, 2)}


@pytest.mark.parametrize("block, links", [(repeats.BLOCK, components.TASK_LINKS), (5, 7)])
def test_changed_lines_are_grouped_as_by_comparing_all(spark, monkeypatch, block, links):
    """Made-up lines around 80% alike, in one task and dealt into many small pieces."""
    monkeypatch.setattr(repeats, "BLOCK", block)
    monkeypatch.setattr(components, "TASK_LINKS", links)
    draw = random.Random(4)
    base, rows = [text(draw, 40) for _ in range(3)], []
    for k in range(60):
        words = base[k % 3].split()
        for at in draw.sample(range(40), draw.randint(0, 3)):
            words[at] = f"x{draw.randint(0, 999)}"
        rows.append(" ".join(words))
    sets, label = [{r[k:k + 8] for k in range(len(r) - 7)} for r in rows], list(range(60))
    for a, b in combinations(range(60), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    found = repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["keep_id"] for r in found} == {k: x for k, x in enumerate(label) if label.count(x) > 1}


@pytest.mark.parametrize("find", [repeated_passages, repeated_lines])
def test_repeats_are_found_in_few_jobs(spark, find):
    draw = random.Random(6)
    shared = text(draw, 60)
    docs = spark.createDataFrame([(k, f"{text(draw, 30)}\n{shared} x{k}\n{text(draw, 30)}") for k in range(20)], "doc_id long, text string")
    group = f"repeats of {find.__name__}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        assert find(docs).count()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) < 80


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for found in (exact_groups(none), drop_copies(none), near_groups(none), contamination(none, items), repeated_passages(none), repeated_lines(none)):
        assert found.count() == 0
    assert contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_near_copies_that_hardly_agree_are_compared_in_full(spark, monkeypatch):
    """Made-up texts around 85% alike: most pairs are near, few agree, and one key spans many blocks."""
    monkeypatch.setattr(similar, "BLOCK", 8)
    draw = random.Random(21)
    names = [f"n{k}" for k in range(100_000)]
    base, texts = draw.sample(names, 300), []
    for _ in range(70):
        words = list(base)
        for at in draw.sample(range(0, 300, 3), draw.randint(4, 13)):
            words[at] = draw.choice(names)
        texts.append(" ".join(words))
    sets, label = [shingles(t) for t in texts], list(range(70))
    for a, b in combinations(range(70), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    assert 5 < len(set(label)) < 65
    found = near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(label))


def test_spanning_forest():
    draw = np.random.default_rng(2)
    a, b = draw.integers(0, 300, (2, 400))
    left, right = similar.spanning_forest(a, b)

    def parts(pairs) -> set:
        root = list(range(300))
        for x, y in pairs:
            root = [root[y] if r == root[x] else r for r in root]
        return {tuple(k for k in range(300) if root[k] == r) for r in root}

    links = list(zip(left.tolist(), right.tolist(), strict=True))
    assert parts(links) == parts(zip(a.tolist(), b.tolist(), strict=True)) and len(links) == 300 - len(parts(links))
