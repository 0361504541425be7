"""Consultation funnel and staff workload.

Log facts are reduced to one row per consultation first (a partial aggregate
on ``counsel_id``), then joined to the consultations on the same key, so the
join never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.labels import channel_label
from quoteline.functions.predicates import CONTRACT_STATUSES, is_live
from quoteline.functions.times import month_start


def channel_monthly_funnel(applications: DataFrame, log: DataFrame) -> DataFrame:
    status = F.col("new_counsel_status")
    reached = log.groupBy("counsel_id").agg(
        F.max(status == "QUOTE_SENT").alias("quoted"),
        F.max(status.isin(*CONTRACT_STATUSES)).alias("contracted"),
    )
    apps = applications.where(is_live("is_deleted")).select(
        "counsel_id", month_start("created_at").alias("month"), channel_label("channel_path").alias("channel"), "counsel_status"
    )
    rows = apps.join(reached, "counsel_id", "left")
    return rows.groupBy("month", "channel").agg(
        F.count("*").alias("created"),
        F.count_if(F.coalesce("quoted", F.lit(False))).alias("quoted"),
        F.count_if(F.coalesce("contracted", F.lit(False))).alias("contracted"),
        F.count_if(F.col("counsel_status") == "JOIN_CANCELLED").alias("cancelled"),
    )


def manager_workload(applications: DataFrame, log: DataFrame, managers: DataFrame) -> DataFrame:
    apps = applications.where(is_live("is_deleted") & F.col("counsel_manager_id").isNotNull())
    handled = apps.groupBy(F.col("counsel_manager_id").alias("manager_id")).agg(
        F.count("*").alias("consultations"),
        F.count_if(F.col("counsel_status").isin(*CONTRACT_STATUSES)).alias("contracts"),
        F.count_if(F.col("counsel_status") == "JOIN_CANCELLED").alias("cancellations"),
    )
    entries = log.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(F.count("*").alias("log_entries"))
    names = F.broadcast(managers.select(F.col("id").alias("manager_id"), F.col("name").alias("manager_name")))
    both = handled.join(entries, "manager_id", "full").join(names, "manager_id", "left")
    return both.select(
        "manager_id",
        "manager_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("consultations", "contracts", "cancellations", "log_entries")],
    )
