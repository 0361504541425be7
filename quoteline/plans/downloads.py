"""Download variants of the reports.

They list the same rows as the reports but export native date and time
values, mask the customer's name and phone before anything is written, and
show a member grade. The grade map is caller data; only two grades are
defined by default (imported and domestic new-car dealers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions import labels as L
from quoteline.functions.predicates import DEFAULT_END, DEFAULT_START, is_true, same_insurer, yn
from quoteline.functions.privacy import mask_text
from quoteline.operators.lifecycle import contracts
from quoteline.plans.reports import cancellation_population, contract_population, dealer_rows
from quoteline.sources.tables import CONTRACT_COLUMNS, Sources


def dealer_download(src: Sources, grades: dict | None = None) -> DataFrame:
    grade = L.grade("business_type", "business_sub_type", grades).alias("grade")
    return dealer_rows(src, grade).orderBy(F.desc("joined_at"), F.asc("member_id"))


def contract_download(src: Sources, start=DEFAULT_START, end=DEFAULT_END, grades: dict | None = None) -> DataFrame:
    rows = contract_population(src, start, end, with_activity=False, with_dealer_manager=True)
    mismatch = F.col("cm_id").isNotNull() & F.col("dm_id").isNotNull() & (F.col("cm_id") != F.col("dm_id"))
    out = rows.select(
        L.channel_label("channel_path").alias("channel"),
        mask_text("customer_name").alias("customer_name"),
        "customer_id",
        "counsel_id",
        "counsel_vehicle_id",
        mask_text("customer_phone").alias("phone"),
        "plate",
        "vin",
        F.col("insurance_end_dt").alias("insurance_end_date"),
        F.col("contract_amount").alias("premium"),
        "deal_at",
        L.insurer_name("join_insurer_code").alias("new_insurer"),
        L.insurer_name("exist_insurer_code").alias("prior_insurer"),
        yn(~same_insurer("exist_insurer_code", "join_insurer_code")).alias("recognized"),
        "subscription_type",
        yn(is_true("is_self_family_contract")).alias("self_family"),
        L.status_label("counsel_status").alias("status"),
        L.counsel_kind("is_renewal").alias("counsel_kind"),
        F.col("cm_name").alias("counsel_manager"),
        F.col("dm_name").alias("dealer_manager"),
        yn(mismatch).alias("manager_mismatch"),
        "dealer_name",
        "dealer_login_id",
        L.grade("business_type", "business_sub_type", grades).alias("grade"),
    )
    return out.orderBy(F.desc("deal_at"), F.asc("counsel_id"), F.asc("counsel_vehicle_id"))


def cancellation_download(src: Sources, start=DEFAULT_START, end=DEFAULT_END, grades: dict | None = None) -> DataFrame:
    rows = cancellation_population(src, start, end)
    out = rows.select(
        L.channel_label("channel_path").alias("channel"),
        mask_text("customer_name").alias("customer_name"),
        "customer_id",
        "counsel_id",
        "counsel_vehicle_id",
        F.lit(None).cast("string").alias("resident_id"),
        mask_text("customer_phone").alias("phone"),
        "plate",
        "vin",
        F.col("insurance_end_dt").alias("insurance_end_date"),
        F.col("contract_amount").alias("premium"),
        F.col("join_completed_at").alias("deal_at"),
        "cancelled_at",
        L.insurer_name("join_insurer_code").alias("new_insurer"),
        L.insurer_name("exist_insurer_code").alias("prior_insurer"),
        yn(~same_insurer("exist_insurer_code", "join_insurer_code")).alias("recognized"),
        "subscription_type",
        yn(is_true("is_self_family_contract")).alias("self_family"),
        F.col("cm_name").alias("counsel_manager"),
        "dealer_name",
        "dealer_login_id",
        L.grade("business_type", "business_sub_type", grades).alias("grade"),
    )
    return out.orderBy(F.desc("cancelled_at"), F.asc("counsel_id"), F.asc("counsel_vehicle_id"))


def manager_mismatches(src: Sources) -> DataFrame:
    """Per contract with a known dealer: whether the counsel manager differs from the dealer's manager (by id)."""
    c = contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events()).select("counsel_id", "user_id", "counsel_manager_id")
    dealers = src.users().select(F.col("id").alias("user_id"), F.col("manager_id").alias("dealer_manager_id"))
    rows = c.join(dealers, "user_id", "inner")
    differs = (
        F.col("counsel_manager_id").isNotNull()
        & F.col("dealer_manager_id").isNotNull()
        & (F.col("counsel_manager_id") != F.col("dealer_manager_id"))
    )
    return rows.select("counsel_id", "user_id", "counsel_manager_id", "dealer_manager_id", yn(differs).alias("manager_mismatch"))
