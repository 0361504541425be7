"""Streaming jobs over the status log, the ledger, new consultations and the change feed.

No watermark is set: rows may arrive late by any amount and none may be
dropped, so de-duplication and aggregation state is kept for all keys (the
RocksDB state store keeps it off the heap). Aggregates are emitted in update
mode, i.e. only the keys a batch changed; the change feed is loaded into the
current copy of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.functions.predicates import CANCELLED, COMPLETED, PENDING
from quoteline.operators.ledger import ACCUMULATE, WITHDRAW
from quoteline.plans.loading import current_copy, load_table
from quoteline.streaming.core import latest_per_key, read_stream, run_to_end, write_batches

MILESTONES_SCHEMA = "counsel_id bigint, pending_at timestamp_ntz, completed_at timestamp_ntz, cancelled_at timestamp_ntz, log_rows bigint"
BALANCES_SCHEMA = "user_id bigint, point_balance bigint, points_used bigint, points_earned bigint"
CHANNEL_SCHEMA = "day date, channel_path string, consultations bigint"


def stream_status_milestones(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None,
                             compact_every: int = 50) -> DataFrame:
    result = os.path.join(work, "result")
    log = read_stream(spark, source, "counsel_status_log", files_per_batch).dropDuplicates(["log_id"])
    status = F.col("new_counsel_status")
    milestones = log.groupBy("counsel_id").agg(
        F.min(F.when(status == PENDING, F.col("created_at"))).alias("pending_at"),
        F.min(F.when(status == COMPLETED, F.col("created_at"))).alias("completed_at"),
        F.max(F.when(status == CANCELLED, F.col("created_at"))).alias("cancelled_at"),
        F.count("*").alias("log_rows"),
    )
    writer = milestones.writeStream.outputMode("update").foreachBatch(write_batches(result, ["counsel_id"], compact_every))
    run_to_end(writer, os.path.join(work, "checkpoint"))
    return latest_per_key(spark, result, ["counsel_id"], MILESTONES_SCHEMA, compact_every)


def stream_point_balances(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None,
                          compact_every: int = 50) -> DataFrame:
    result = os.path.join(work, "result")
    ledger = read_stream(spark, source, "ad_point_transactions", files_per_batch).dropDuplicates(["id"])
    kind = F.col("type")
    balances = ledger.where(F.col("status") == "COMPLETED").groupBy("user_id").agg(
        F.max_by("remaining_amount", "id").alias("point_balance"),
        F.coalesce(F.sum(F.when(kind == WITHDRAW, F.col("amount"))), F.lit(0)).cast("bigint").alias("points_used"),
        F.coalesce(F.sum(F.when(kind == ACCUMULATE, F.col("amount"))), F.lit(0)).cast("bigint").alias("points_earned"),
    )
    writer = balances.writeStream.outputMode("update").foreachBatch(write_batches(result, ["user_id"], compact_every))
    run_to_end(writer, os.path.join(work, "checkpoint"))
    return latest_per_key(spark, result, ["user_id"], BALANCES_SCHEMA, compact_every)


def stream_daily_channel_counts(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None,
                                compact_every: int = 50) -> DataFrame:
    result = os.path.join(work, "result")
    apps = read_stream(spark, source, "counsel_application", files_per_batch).dropDuplicates(["counsel_id"])
    counts = apps.groupBy(F.to_date("created_at").alias("day"), "channel_path").agg(F.count("*").alias("consultations"))
    writer = counts.writeStream.outputMode("update").foreachBatch(write_batches(result, ["day", "channel_path"], compact_every))
    run_to_end(writer, os.path.join(work, "checkpoint"))
    return latest_per_key(spark, result, ["day", "channel_path"], CHANNEL_SCHEMA, compact_every)


def stream_change_merge(spark: SparkSession, start: DataFrame, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert the change feed, as it arrives, into a table that starts as ``start``.

    Each batch of changes is loaded into the current copy like any delivery, so
    it writes only the key ranges that it touches, and any split or repetition of
    the feed gives the same table. Rows that ``start`` has gained are taken on
    each run.
    """
    copy = os.path.join(work, "copy")
    load_table(spark, copy, "counsel_application", start)

    def apply(batch: DataFrame, _: int) -> None:
        load_table(batch.sparkSession, copy, "counsel_application", batch.limit(0), batch)

    changes = read_stream(spark, source, "counsel_application_changes", files_per_batch)
    run_to_end(changes.writeStream.foreachBatch(apply), os.path.join(work, "checkpoint"))
    return current_copy(spark, copy, "counsel_application")
