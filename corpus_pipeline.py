"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and its result is
written and read again before the next one starts, so a failed run can go on
from the last finished stage and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteline.llm.decontamination import drop_contaminated
from quoteline.llm.exact_dedup import drop_copies
from quoteline.llm.jobs import table, tokenizer_file
from quoteline.llm.near_dedup import drop_near_copies
from quoteline.llm.packing import training_sequences
from quoteline.llm.quality import drop_poor
from quoteline.llm.stored import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking puts below its cut."""
    return drop_poor(docs, table(spark, sf_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its 5-word shingles."""
    return drop_near_copies(docs, shingle=5, percent=80)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return training_sequences(docs, tokenizer_file())


STAGES = [("quality", quality), ("exact_copies", exact_copies), ("near_copies", near_copies),
          ("benchmark_passages", benchmark_passages), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder; the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
