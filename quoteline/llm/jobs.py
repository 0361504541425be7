"""Ready-made corpus runs: each takes a session and the folder of the tables and returns one table.

``documents`` has ``doc_id`` and ``text``; ``benchmark`` holds test items;
``labels`` marks some documents as good or bad. All rows and whole texts are
read, and a NULL text counts as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.llm.decontamination import contamination
from quoteline.llm.exact_dedup import exact_groups
from quoteline.llm.language_id import fit_languages, languages_of
from quoteline.llm.language_model import text_scores
from quoteline.llm.line_dedup import repeated_lines
from quoteline.llm.near_dedup import near_groups
from quoteline.llm.packing import packed, token_pieces
from quoteline.llm.passage_dedup import repeated_passages
from quoteline.llm.personal_data import KINDS, labelled_texts, personal_data, train
from quoteline.llm.quality import quality_scores, train_ranking
from quoteline.llm.whitening import COMPONENTS, fit_whitening, identity_error, usable, whitened

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    return exact_groups(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group, at 85% of shared 3-word shingles."""
    return near_groups(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of benchmark items, and of which items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learnt from two of three folds of the labels; the third is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    ranking = train_ranking(docs, labels.where(fold("doc_id", 3) != 1))
    return quality_scores(docs, ranking).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                                                (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document goes in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_file())
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of each document under a model of nine of ten folds; the tenth is held out."""
    found = text_scores(table(spark, folder, "documents"), fold("doc_id", 10) != 0)
    return found.withColumn("held_out", fold("doc_id", 10) == 0)


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has personal data: pattern matches by kind, and all spans with those the random field adds."""
    docs = table(spark, folder, "documents")
    found = personal_data(docs, train(labelled_texts(docs)))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def passages_in_other_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share, and in which document each stays."""
    return repeated_passages(table(spark, folder, "documents"))


def lines_repeated(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that occur more than once, alike, and which of them stays."""
    return repeated_lines(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector in up to 32 whitened components, with their share of the variance and a check of the result."""
    vectors = usable(table(spark, folder, "embeddings"))
    model = fit_whitening(vectors)
    found = whitened(vectors, model)
    shares = F.array(*[F.lit(float(v)) for v in model.explained[:COMPONENTS]]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened", F.get(shares, "place").alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from four of five folds of the labelled ones; the fifth is held out."""
    docs = table(spark, folder, "documents")
    learnt = fit_languages(docs.where(fold("doc_id", 5) != 0))
    return languages_of(docs, learnt).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
