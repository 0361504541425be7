"""Consultation lifecycle derived from the status history.

The status log is insert-only. Milestones are conditional min/max aggregates
per consultation, so Spark computes them with a partial (map-side) aggregate
before the shuffle on ``counsel_id``; late rows and exact repeats change
nothing because min and max ignore both. The log is never cut by period first:
that would move a consultation's first or last time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.times import hours_between
from quoteline.functions.predicates import CANCELLED, COMPLETED, CONTRACT_STATUSES, PENDING, is_live, ntz


def status_milestones(log: DataFrame) -> DataFrame:
    """Per consultation with a log row: first pending, first completion, last cancellation.

    ``log`` may hold exact repeated rows; ``log_rows`` counts distinct log ids.
    """
    status = F.col("new_counsel_status")
    return log.groupBy("counsel_id").agg(
        F.min(F.when(status == PENDING, F.col("created_at"))).alias("pending_at"),
        F.min(F.when(status == COMPLETED, F.col("created_at"))).alias("completed_at"),
        F.max(F.when(status == CANCELLED, F.col("created_at"))).alias("cancelled_at"),
        F.count_distinct("log_id").alias("log_rows"),
    )


def pending_times(log: DataFrame) -> DataFrame:
    """Per consultation with any log row: earliest entry into payment-pending (or NULL)."""
    return log.groupBy("counsel_id").agg(
        F.min(F.when(F.col("new_counsel_status") == PENDING, F.col("created_at"))).alias("pending_at")
    )


def cancellation_times(log: DataFrame) -> DataFrame:
    """Per consultation with any log row: latest entry into cancelled (or NULL)."""
    return log.groupBy("counsel_id").agg(
        F.max(F.when(F.col("new_counsel_status") == CANCELLED, F.col("created_at"))).alias("cancelled_at")
    )


def deal_at(pending_at="pending_at", completed_at="join_completed_at"):
    """Revenue date: the first pending time whatever the current status, else completion.

    Taking the pending time first stops a contract being counted again when it
    moves from pending to completed.
    """
    return F.coalesce(F.col(pending_at), F.col(completed_at))


def contracts(applications: DataFrame, log: DataFrame, live=is_live) -> DataFrame:
    """Live consultations currently pending or completed that have a log row, with ``deal_at``.

    ``applications`` may hold exact repeated rows: they are dropped after the
    join with the log milestones, whose partitioning on ``counsel_id`` the
    de-duplication reuses. All their columns are kept, plus ``pending_at``
    and ``deal_at``. ``live`` is the deletion test (NULL-tolerant by default).
    """
    current = applications.where(live("is_deleted") & F.col("counsel_status").isin(*CONTRACT_STATUSES))
    return current.join(pending_times(log), "counsel_id", "inner").distinct().withColumn("deal_at", deal_at())


def cancelled_consultations(applications: DataFrame, log: DataFrame, live=is_live, require_log: bool = True) -> DataFrame:
    """Live consultations currently cancelled, with their last cancellation time.

    A consultation that was cancelled and later reinstated has another current
    status and is not listed. With ``require_log`` only those with a
    cancellation entry are kept.
    """
    current = applications.where(live("is_deleted") & (F.col("counsel_status") == CANCELLED))
    joined = current.join(cancellation_times(log), "counsel_id", "left").distinct()
    return joined.where(F.col("cancelled_at").isNotNull()) if require_log else joined


def latest_log_rows(log: DataFrame, as_of=None) -> DataFrame:
    """Per consultation: the log row with the greatest (created_at, log_id), optionally up to ``as_of``.

    Uses ``max_by`` over a struct, a partial aggregate, instead of a sorted window.
    """
    rows = log if as_of is None else log.where(F.col("created_at") <= ntz(as_of))
    order = F.struct("created_at", "log_id")
    latest = F.max_by(F.struct("new_counsel_status", "created_at", "log_id"), order)
    return rows.groupBy("counsel_id").agg(latest.alias("last")).select(
        "counsel_id",
        F.col("last.new_counsel_status").alias("status"),
        F.col("last.created_at").alias("since"),
        F.col("last.log_id").alias("log_id"),
    )


def status_as_of(log: DataFrame, as_of) -> DataFrame:
    return latest_log_rows(log, as_of).select("counsel_id", "status", "since")


def daily_status_counts(log: DataFrame) -> DataFrame:
    """Per calendar day and status: consultations in that status at the end of the day.

    A consultation's status changes only on days with a log row, so it adds +1
    to its status on such a day and -1 to the previous status on the day it
    changes again. A running sum of these changes per status gives the count on
    every change day, which then holds until the status's next change day (or
    the last log day). Work grows with log rows plus output rows, never with
    consultations x days.
    """
    day = F.to_date("created_at")
    last_day = log.agg(F.max(day)).first()[0]
    if last_day is None:
        return log.sparkSession.createDataFrame([], "day date, status string, cnt bigint")
    # Status at the end of each day that has a log row: the day's last row.
    end_of_day = log.groupBy("counsel_id", day.alias("day")).agg(
        F.max_by("new_counsel_status", F.struct("created_at", "log_id")).alias("status")
    )
    by_counsel = Window.partitionBy("counsel_id").orderBy("day")
    spans = end_of_day.withColumn("next_day", F.lead("day").over(by_counsel))
    deltas = spans.select("day", "status", F.lit(1).alias("delta")).unionByName(
        spans.where(F.col("next_day").isNotNull()).select(
            F.col("next_day").alias("day"), "status", F.lit(-1).alias("delta")
        )
    )
    per_day = deltas.groupBy("status", "day").agg(F.sum("delta").alias("delta"))
    by_status = Window.partitionBy("status").orderBy("day")
    running = per_day.select(
        "status",
        "day",
        F.sum("delta").over(by_status.rowsBetween(Window.unboundedPreceding, 0)).alias("cnt"),
        F.lead("day").over(by_status).alias("next_change"),
    )
    held_until = F.coalesce(F.date_sub("next_change", 1), F.lit(last_day))
    held = running.where(F.col("cnt") > 0).select(
        F.explode(F.sequence("day", held_until)).alias("day"), "status", F.col("cnt").cast("bigint").alias("cnt")
    )
    return held


def status_dwell_times(log: DataFrame) -> DataFrame:
    """Per status: how long consultations stayed in it before their next logged change."""
    by_counsel = Window.partitionBy("counsel_id").orderBy("created_at", "log_id")
    with_next = log.withColumn("next_at", F.lead("created_at").over(by_counsel))
    hours = hours_between("created_at", "next_at")
    dwell = with_next.where(F.col("next_at").isNotNull()).withColumn("hours", hours)
    return dwell.groupBy(F.col("new_counsel_status").alias("status")).agg(
        F.count("*").alias("entries"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )


def log_status_mismatch(applications: DataFrame, log: DataFrame) -> DataFrame:
    """Consultations whose current status differs from the last status in their log."""
    last = latest_log_rows(log)
    joined = applications.select("counsel_id", "counsel_status").join(last, "counsel_id", "inner")
    return joined.where(~F.col("counsel_status").eqNullSafe(F.col("status"))).select(
        "counsel_id",
        "counsel_status",
        F.col("status").alias("last_logged_status"),
        F.col("since").alias("last_logged_at"),
    )
