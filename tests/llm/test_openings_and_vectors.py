"""The tree of openings, whitening and language identification against plain Python and held-out rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from quoteline.llm import conversation_tree as tree
from quoteline.llm import jobs
from quoteline.llm.language_id import WINDOW, fit_languages, languages_of, letters_only, phrases, suffix_automaton
from quoteline.llm.whitening import cross_products, fit_whitening, identity_error, usable, whitened

TURNS = "conv_id long, turn long, role string, text string, depth int, a string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, convs in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(convs) - 1) * len(opening[-1][1].encode()) if opening else 0
    return {(convs[0], len(opening), members[opening[:-1]][0] if opening else None, len(convs), children[opening], leaves[opening], saved[opening],
             hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(opening)).encode()).hexdigest())
            for opening, convs in members.items()}


def test_opening_tree_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(tree, "HEIGHT", 2)
    monkeypatch.setattr(tree, "BLOCK", 6)
    # Made-up turns: a long conversation, copies of it that stop earlier or go on differently, and some that share nothing.
    long = [("user" if k % 2 else "assistant", f"thème {k % 3}") for k in range(31)]
    given = {k: long[:1 + 5 * (k % 7)] for k in range(20)} | {k: long[:k % 9] + [("user", str(k))] for k in range(20, 40)} | {40: [("", "")], 41: []}
    rows = [(c, None if k == 0 else k * 3, r or None, t or None, 1, "x") for c, turns in given.items() for k, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", 1, "x"))
    found = tree.opening_tree(spark.createDataFrame(rows[::-1], TURNS), spark.createDataFrame([(41,), (40,), (None,)], "conv_id long"))
    assert {tuple(r) for r in found.collect()} == plain_tree(given)


def test_repeated_turns_and_no_turns(spark):
    rows = [(1, 5, "user", "b", 0, ""), (1, 5, "user", "a", 0, ""), (1, 5, "user", "a", 0, ""), (2, 5, "user", "a", 0, ""), (2, 5, "user", "b", 0, ""), (2, 5, "user", "a", 0, "")]
    found = tree.opening_tree(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in found) == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert tree.opening_tree(spark.createDataFrame([], TURNS)).collect() == []


def test_numbered_splits_a_hot_key(spark):
    rows = spark.range(5000).selectExpr("if(id % 5 = 0, id, 7) as key", "id as at")
    found = tree.numbered(rows, "key", rows["at"]).toPandas().sort_values(["key", "at"])
    assert (found["place"] == found.groupby("key").cumcount()).all()
    assert (found["places"] == found.groupby("key")["at"].transform("size")).all()


@pytest.mark.parametrize("top", [1, 90, 2**44])
def test_cross_products_are_exact(top):
    x = np.random.default_rng(1).integers(-top, top + 1, (131, 5))
    x[:, 2] = 7
    sums, products = cross_products(x)
    exact = x.astype(object)
    assert (sums == exact.sum(0)).all() and (products == exact.T @ exact).all()


VECTORS = "vec_id long, embedding array<double>, whitened string"


def test_whitening(spark):
    x = np.random.default_rng(3).normal(0, 1, (300, 6)) @ np.random.default_rng(4).normal(0, 1, (6, 6))
    x[:, 5] = x[:, 0]  # one direction without variance
    x[100:200] = x[100]
    odd = [(900, None, ""), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (902, [float("nan")] * 6, ""), (903, [float("-inf")] * 6, ""), (904, [], ""), (905, [1.0], "")]
    given = spark.createDataFrame([(k, v.tolist(), "") for k, v in enumerate(x)] + odd, VECTORS).repartition(5)
    rows = usable(given)
    model = fit_whitening(rows)
    found = whitened(rows, model).toPandas().sort_values("vec_id")
    fixed = np.floor(64 * x).astype(int) + 1_000_000
    n, sums = len(fixed), fixed.sum(0)
    assert list(found["vec_id"]) == list(range(300))
    assert [int(v) for v in found["deviation"]] == ((n * fixed - sums) ** 2).sum(1).tolist()
    out = np.array(found["whitened"].tolist())
    assert out.shape[1] == 5 and np.allclose(out.T @ out / n, np.eye(5), atol=1e-9) and identity_error(rows, model) < 1e-9
    values = np.linalg.eigvalsh(np.cov(fixed.T, bias=True))[::-1]
    assert np.allclose(model.explained, values[:5] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], VECTORS)
    none = usable(same.where("false"))
    for rows in same, none:
        model = fit_whitening(rows)
        assert [r["whitened"] for r in whitened(rows, model).collect()] == [[]] * rows.count()
        assert identity_error(rows, model) == 0


def test_suffix_automaton_and_phrases():
    rng = np.random.default_rng(2)
    for _ in range(30):
        sample, text = rng.integers(1, 4, 40).tolist(), rng.integers(1, 5, rng.integers(1, WINDOW)).tolist()
        steps = suffix_automaton(sample)
        table = np.full((len(steps), 5), 1 << 30, np.int32)
        for code, to in steps[0].items():
            table[:, code] = to | 1 << 30
            table[0, code] = to
        for state, following in enumerate(steps):
            for code, to in following.items():
                table[state, code] = to
        at, expected = 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and any(sample[k:k + size + 1] == text[at:at + size + 1] for k in range(len(sample))):
                size += 1
            at, expected = at + size, expected + 1
        found = phrases(np.array(text, np.uint8), np.array([0, len(text), len(text)]), table, np.array([0]))
        # A code that is nowhere in the sample is a phrase of its own and may open one more.
        assert found[1, 0] == 0 and (found[0, 0] == expected or 4 in text and abs(found[0, 0] - expected) <= text.count(4))


def test_letters_only():
    data = "Ab, c!é1  2".encode()
    found, starts = letters_only(np.frombuffer(data + b"  x", np.uint8), np.array([0, len(data), len(data), len(data) + 3]))
    assert found.tobytes().decode() == "ab c é  x" and starts.tolist() == [0, 8, 8, 10]


def test_languages_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = jobs.document_languages(spark, folder).join(jobs.table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows) > 100
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en", "x"), (2, "le chat est sur la table", "fr", "x"), (3, None, "en", "x"), (4, "12 !?", None, "x"),
                                  (5, "", "fr", "x"), (6, "мир", None, "x"), (7, "the mat " * 20_000, None, "x"), (2, "le chat est sur la table", "fr", "x")],
                                 "doc_id long, text string, lang string, score string")
    model = fit_languages(docs)
    found = {r["doc_id"]: r for r in languages_of(docs, model).collect()}
    assert [found[k]["lang_pred"] for k in range(1, 8)] == ["en", "fr", "und", "und", "und", "en", "en"]
    assert [found[k]["score"] for k in (3, 4, 5)] == [0, 0, 0]
    untaught = languages_of(docs, fit_languages(docs.where("false"))).collect()
    assert {(r["lang_pred"], r["score"]) for r in untaught} == {("und", 0.0)}
    assert languages_of(docs.where("false"), model).count() == 0
