"""Quality, packing, language model, personal data and secrets on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from quoteline.llm import packing
from quoteline.llm.jobs import document_quality, tokenizer_file
from quoteline.llm.language_model import EliasFano, text_scores
from quoteline.llm.packing import WordTokens, packed, packing_plan, token_pieces, training_sequences
from quoteline.llm.personal_data import all_spans, labelled_texts, pattern_spans, train
from quoteline.llm.quality import drop_poor
from quoteline.llm.secret_scan import candidates, find_secrets, train_forest, with_features
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_quality_agrees_with_held_out_labels(spark, sf001):
    scores = document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95 and scores.where("score is null or score < 0 or score > 1").count() == 0
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2)], "doc_id long, text string, quality int")
    assert drop_poor(docs, labels.limit(0)).count() == 2  # nothing to learn from: all stay


def test_plans_fill_sequences_and_place_every_piece():
    draw = random.Random(2)
    for capacity, lengths in ((64, [draw.randint(1, 64) for _ in range(3000)]), (10, [6, 6, 6]), (10, [1] * 25), (8, [])):
        plan = packing_plan(Counter(lengths), capacity)
        uses = Counter()
        for length, number in [(x, k) for x, n in Counter(lengths).items() for k in range(n)]:
            own = np.flatnonzero((plan.length == length) & (plan.first <= number))[-1]
            uses[plan.sequence[own] + number - plan.first[own]] += length
        assert len(uses) == plan.sequences and max(uses.values(), default=0) <= capacity
        least = max(math.ceil(sum(lengths) / capacity), sum(2 * x > capacity for x in lengths))
        assert least <= plan.sequences <= 1.01 * least + 1


def test_packed_tokens_give_the_texts_ids(spark, odd):
    model = tokenizer_file()
    texts = [None, "", "Hello  World's\tend", "<|endoftext|> x", "é" * 50, "a b " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = sorted((r["doc_id"], r["piece"], bytes(r["ids"])) for r in packed(token_pieces(docs, model)).collect())
    tokenizer = Tokenizer.from_str(model)
    for k, t in enumerate(texts):
        ids = np.frombuffer(b"".join(p[2] for p in pieces if p[0] == k), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    rows = training_sequences(docs, model).collect()
    assert sorted(x for r in rows for x in r["doc_ids"]) == sorted(p[0] for p in pieces)
    assert all(len(r["ids"]) == 4 * sum(r["lengths"]) <= 4 * 4096 for r in rows)


def test_words_are_tokenised_as_in_their_text():
    model = tokenizer_file()
    plain, tokens = Tokenizer.from_str(model), WordTokens(model)
    texts = ["", None, "It's here, isn't it?.. a|b | c", "İ!# İİ& 9$ x²:", "tabs\tand\r\nlines", "<|endoftext|>, #!a", "a, a. a A, é́!"]
    texts += ["Déjà vu!, naïve.#x &%", "ΑΣ σς Σ", "ŉ x́! é́.", None, "long" * 500]
    wanted = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        ids, start = tokens(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(start[:-1], start[1:])] == wanted


def test_a_text_longer_than_a_slice_comes_in_parts():
    texts = ["one two, three. " * 9, "", None, "x" * 100 + " end", "", "short", "é " * 60]
    found = {}
    rows = [row for part in packing.text_parts(pa.array(texts), 40) for row in zip(part[0], part[1].to_pylist())]
    for row, text in rows:
        found[row] = found.get(row, "") + text
    assert found == {k: t for k, t in enumerate(texts) if t} and all(len(t) <= 40 or " " not in t[:-1] for _, t in rows)


def test_language_model_base_and_gain(spark):
    draw = random.Random(4)
    pairs = {f"a{k}": f"b{k}" for k in range(50)}
    texts = [" ".join(x for a in draw.choices(list(pairs), k=30) for x in (a, pairs[a])) for _ in range(200)] + [None, "", "New words", "A0 B0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in text_scores(docs, F.col("doc_id") % 10 != 0).collect()}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for k, t in enumerate(texts)}
    counts = Counter(x for k, own in tokens.items() if k % 10 for x in own)
    total = sum(counts.values())
    for k, own in tokens.items():
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in own)
        assert found[k]["base_score"] == pytest.approx(base) and found[k]["score"] <= 0
        assert (found[k]["n_tokens"], found[k]["n_known"], found[k]["train_tokens"]) == (len(own), sum(x in counts for x in own), total)
    assert sum(found[k]["score"] - found[k]["base_score"] for k in range(0, 200, 10)) > 20  # the pairs are learnt


def test_long_new_tokens_get_their_full_improbability(spark):
    texts = ["ab ba"] * 50 + ["z" * 100, "z" * 200, "z" * 800]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    short, middle, long = (r["score"] for r in text_scores(docs, F.col("doc_id") < 50).orderBy("doc_id").collect()[50:])
    assert middle - short == pytest.approx(100 * math.log10(1 / 256), abs=0.1)  # no pair with z is known: all bytes are as likely
    assert long - middle == pytest.approx(600 * math.log10(1 / 256), abs=0.1)


def test_elias_fano_returns_its_numbers():
    for top in (10, 2**20, 2**63):
        values = np.sort(np.random.default_rng(top % 97).integers(0, top, 1000, dtype=np.uint64))
        assert (EliasFano(values, lambda x: x)[np.arange(1000)] == values).all()


def test_personal_data(spark, odd):
    # Made-up addresses and numbers.
    text = "é bob.x@mail.example.com 10.0.0.7 999.1.1.1, 4111 1111 1111 1111, +1 (988) 555-2485 a@b"
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "bob.x@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485")]
    field = train(labelled_texts(spark.read.parquet(f"{odd}/documents.parquet")))
    base, spans = next(all_spans(["call (988) 555-2485 in 2019"], field))
    assert base == [] and spans == [("phone", 5, 19)]
    assert list(all_spans(["", "no data here"], field)) == [([], []), ([], [])]


def test_secrets(spark):
    # Made-up credentials and identifiers.
    draw = random.Random(6)
    rows = []
    for k in range(200):
        key = "".join(draw.choice("0123456789abcdef") for _ in range(24))
        rows += [(k, 1, key, key, "password =", 1), (k, 2, f"report-file-2024-{k}", f"report-file-2024-{k}", "see the", 0)]
    forest = train_forest(spark.createDataFrame(rows, "doc_id long, position int, word string, value string, before string, label int"))
    docs = spark.createDataFrame([(1, 'set token = "9f8e7d6c5b4a39281706f5e4" now'), (2, "open report-data-2024-77 first"), (3, None), (4, "")],
                                 "doc_id long, text string")
    assert [(r["doc_id"], r["value"]) for r in find_secrets(docs, forest).collect()] == [(1, "9f8e7d6c5b4a39281706f5e4")]


def test_values_are_never_taken_as_patterns(spark):
    # Made-up credentials with signs that mean something in a regular expression.
    texts = ["token = +1a2b3c4d5e6f7a8b", "key: a+++1b2c3d4e5f6g7", 'x token="(1[2{3\\\\Qab" y', "password = hunter2x9", "password: correct-horse.", "passwd=s3", "the password hunter2x9 works",
             "a key point", "pwd=$ecret!9"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = candidates(docs)
    values = {(r["doc_id"], r["value"]) for r in found.collect()}
    assert values == {(0, "+1a2b3c4d5e6f7a8b"), (1, "a+++1b2c3d4e5f6g7"), (2, "(1[2{3\\\\Qab"), (3, "hunter2x9"), (4, "correct-horse"), (6, "hunter2x9"), (8, "$ecret!9")}
    assert with_features(found).where("announced = 1").count() == 7


def test_secrets_of_an_empty_table_and_without_labels(spark):
    docs = spark.createDataFrame([(1, "token = 9f8e7d6c5b4a39281706f5e4", 1.0)], "doc_id long, text string, chance double")
    labelled = candidates(docs).withColumn("label", F.lit(1))
    assert train_forest(labelled) is None and train_forest(labelled.limit(0)) is None
    assert find_secrets(docs, None).count() == 0 == candidates(docs.limit(0)).count()


def test_every_secret_of_a_word_is_a_candidate(spark):
    # Made-up credentials.
    word = '{"key":"9f8e7d6c5b4a39281706f5e4","id":123456789012345,"token":"a1b2c3d4e5f6+a7b8","long_name_only":"a1b2c3d4e5f6+a7b8"}'
    docs = spark.createDataFrame([(1, f"see this {word} now"), (2, "plain words, 2024")], "doc_id long, text string")
    found = candidates(docs).orderBy("place").collect()
    assert [(r["doc_id"], r["position"], r["place"], r["value"], r["before"]) for r in found] == [
        (1, 2, k, v, "see this") for k, v in enumerate(["9f8e7d6c5b4a39281706f5e4", "a1b2c3d4e5f6+a7b8", "a1b2c3d4e5f6+a7b8"])]
    assert found[0]["word"].startswith('{"key":') and found[2]["word"] == '","long_name_only":"a1b2c3d4e5f6+a7b8"}'
