"""The stages of the corpus pipeline, on made-up documents with known fates and on a whole table."""

from __future__ import annotations

import random

import numpy as np
import pytest

pipeline = pytest.importorskip("corpus_pipeline", reason="the pipeline is an optional part")


def test_copies_near_copies_and_test_passages_go(spark, tmp_path):
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(300)) for _ in range(6)]
    passage = " ".join(f"t{k}" for k in range(30))
    near = texts[1].replace(" ", " more ", 1)
    rows = [*texts, texts[0].upper(), near, f"{texts[2][:400]} {passage} {texts[3][-400:]}", None, ""]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, passage), (2, "w1")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    dropped = {}
    for name, stage in pipeline.STAGES[1:4]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        dropped[name] = {r["doc_id"] for r in docs.select("doc_id").exceptAll(after.select("doc_id")).collect()}
        docs = after
    assert dropped == {"exact_copies": {0, 9}, "near_copies": {7}, "benchmark_passages": {8}}
    packed = pipeline.STAGES[4][1](spark, docs, str(tmp_path)).collect()
    assert sorted(k for r in packed for k in r["doc_ids"]) == [1, 2, 3, 4, 5, 6, 10]


def test_the_whole_run_packs_good_documents_only(spark, sf001):
    packed = pipeline.run(spark, sf001).collect()
    assert all(len(np.frombuffer(r["ids"], "<u4")) == sum(r["lengths"]) <= 4096 for r in packed)
    used = {k for r in packed for k in r["doc_ids"]}
    labels = {q: {r["doc_id"] for r in spark.read.parquet(f"{sf001}/labels.parquet").where(f"quality = {q}").collect()} for q in (0, 1)}
    assert len(labels[0] & used) <= 0.05 * len(labels[0]) and len(labels[1] & used) > 0.5 * len(labels[1])
