"""Labels from the code table instead of hard-coded mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.predicates import is_live, is_true

# Code groups used for each labelled consultation column.
LABELLED_COLUMNS = {
    "channel_label": ("CHANNEL", "channel_path"),
    "status_label": ("COUNSEL_STATUS", "counsel_status"),
    "insurer_label": ("INSURER", "join_insurer_code"),
    "usage_label": ("VEHICLE_USAGE", "vehicle_usage_code"),
}


def valid_codes(codes: DataFrame, as_of) -> DataFrame:
    """One label per (group, code) valid on ``as_of``: lowest sort number, then lowest code id.

    A code is valid when it is not deleted, is active and ``as_of`` lies
    within its inclusive date bounds; a NULL bound is open.
    """
    day = F.lit(as_of).cast("date")
    ok = (
        is_live("is_delete")
        & is_true("is_active")
        & (F.col("active_start_dt").isNull() | (F.col("active_start_dt") <= day))
        & (F.col("active_end_dt").isNull() | (F.col("active_end_dt") >= day))
    )
    return codes.where(ok).groupBy("group_code", "common_code").agg(
        F.min_by("common_code_name", F.struct("sort_number", "code_id")).alias("name")
    )


def resolve_code_labels(applications: DataFrame, codes: DataFrame, as_of) -> DataFrame:
    """Per consultation: channel, status, insurer and vehicle-use labels from the code table.

    The code table has tens of rows, so Spark broadcasts each lookup and the
    consultations are not shuffled.
    """
    valid = valid_codes(codes, as_of)
    out = applications.select("counsel_id", *[col for _, col in LABELLED_COLUMNS.values()])
    for label, (group, col) in LABELLED_COLUMNS.items():
        dim = valid.where(F.col("group_code") == group).select(F.col("common_code").alias(f"{label}__code"), F.col("name").alias(label))
        out = out.join(dim, F.col(col) == F.col(f"{label}__code"), "left").drop(f"{label}__code")
    return out.select("counsel_id", *LABELLED_COLUMNS)


def code_periods(codes: DataFrame, group: str, name: str) -> DataFrame:
    """One row per code of ``group``: ``code`` and, as ``name``, its names with the days on which they hold, the preferred first."""
    usable = codes.where(is_live("is_delete") & is_true("is_active") & (F.col("group_code") == group))
    period = F.struct("sort_number", "code_id", "active_start_dt", "active_end_dt", "common_code_name")
    return usable.groupBy(F.col("common_code").alias("code")).agg(F.array_sort(F.collect_list(period)).alias(name))


def label_on(periods: str, day) -> F.Column:
    """The first of ``periods`` (see ``code_periods``) that holds on ``day``, a column; NULL if none does."""
    valid = F.filter(periods, lambda p: (p["active_start_dt"].isNull() | (p["active_start_dt"] <= day)) & (p["active_end_dt"].isNull() | (p["active_end_dt"] >= day)))
    return F.get(valid, F.lit(0))["common_code_name"]


def with_dated_labels(rows: DataFrame, codes: DataFrame, labelled: dict[str, tuple[str, str]], day) -> DataFrame:
    """``rows`` with a label column for each entry of ``labelled`` (label: (code group, code column)), as the code was named on the row's own ``day``."""
    for label, (group, column) in labelled.items():
        periods = code_periods(codes, group, f"{label}__periods").withColumnRenamed("code", f"{label}__code")
        rows = rows.join(periods, F.col(column) == F.col(f"{label}__code"), "left").withColumn(label, label_on(f"{label}__periods", day))
        rows = rows.drop(f"{label}__periods", f"{label}__code")
    return rows
