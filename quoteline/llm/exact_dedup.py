"""Exact de-duplication of texts, with very frequent texts split off.

A frequent-items sketch (Misra-Gries counters) proposes the digests that may
be very frequent. Their exact counts and winners are few and bounded, so they
are broadcast and their copies are settled where they are read. Only the
other digests are shuffled, and none of those can dominate a partition: an
item of more than about 1.4 / ``counters`` of all rows is always proposed.

Two texts are equal when they agree after lower-casing A-Z. NULL counts as
empty. Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.llm.stored import lower_ascii, stored

FREQUENT = 1000
COUNTERS = 16384


def _digest(text: str):
    return F.sha2(lower_ascii(F.col(text)).cast("binary"), 256)


def _winners(digests: DataFrame, frequent: int, counters: int) -> DataFrame:
    """At most ``frequent`` digests with their exact size and largest id."""
    proposed = digests.agg(F.expr(f"approx_top_k(digest, {frequent}, {counters})").alias("top")).select(
        F.explode("top.item").alias("digest"))
    return digests.join(F.broadcast(proposed), "digest").groupBy("digest").agg(
        F.count("*").alias("winner_size"), F.max("id").alias("winner_id")).where("winner_size > 1")


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT,
                 counters: int = COUNTERS) -> DataFrame:
    """Every row's group of equal texts: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    The largest key of a group is kept. Rows that repeat it, and rows of a
    group whose keys are all NULL, are all marked as kept; ``drop_copies``
    leaves one of them. An empty table gives an empty result.
    """
    digests = stored(docs.select(F.col(key).alias("id"), _digest(text).alias("digest")))
    marked = digests.join(F.broadcast(_winners(digests, frequent, counters)), "digest", "left")
    group = Window.partitionBy("digest")
    rest = marked.where("winner_size is null").select(
        "id", "digest", F.count("*").over(group).alias("winner_size"), F.max("id").over(group).alias("winner_id"))
    return marked.where("winner_size is not null").select(rest.columns).union(rest).select(
        F.col("id").alias(key), F.col("winner_id").alias("keep_id"), F.col("winner_size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("winner_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT,
                counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that of the largest key (NULL keys come last).

    If several rows repeat that key, one of them stays. All columns are
    returned as they are, whatever their names.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    packed = docs.select(row.alias("row"), docs[key].alias("id"), _digest(text).alias("digest"))
    winners = _winners(stored(packed.select("id", "digest")), frequent, counters)
    left = packed.join(F.broadcast(winners), "digest", "left").where("winner_size is null or id <=> winner_id")
    newest = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return left.withColumn("place", F.row_number().over(newest)).where("place = 1").select("row.*")
