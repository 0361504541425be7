"""The previous generation of the reports, with their known faults kept.

They are kept so the difference between generations can be measured
(``quoteline.plans.diffs``). Their faults: deals are counted per vehicle, not
per consultation; same-insurer renewals and performance-excluded members are
not excluded; the rejected-card test compares with the label '반려', which no
row holds, so rejected members stay; the lists drop dealers whose card status
is NULL; and the deletion test is strict, so a NULL flag drops the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions import labels as L
from quoteline.functions.predicates import is_false, is_true, not_test_name, yn
from quoteline.operators.ledger import point_balances
from quoteline.operators.lifecycle import cancelled_consultations, contracts
from quoteline.plans.population import legacy_dealer_ok, staff, vehicle_rows
from quoteline.sources.tables import CONTRACT_COLUMNS, Sources

LEGACY_REJECTED = "반려"


def legacy_deal_rows(src: Sources) -> DataFrame:
    """Vehicle rows counted as deals by the old dealer report."""
    c = contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events(), live=is_false)
    veh = src.vehicles().where(is_false("is_deleted")).select("counsel_id", "contract_amount")
    return c.select("counsel_id", "user_id", "deal_at").join(veh, "counsel_id", "inner")


def legacy_dealer_report(src: Sources, ordered: bool = True) -> DataFrame:
    deals = legacy_deal_rows(src).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("deal_count"),
        F.sum("contract_amount").alias("total_premium"),
        F.min("deal_at").alias("first_deal_at"),
        F.max("deal_at").alias("last_deal_at"),
    )
    deals = deals.withColumnRenamed("user_id", "deal_user_id")
    points = point_balances(src.ledger()).select(F.col("user_id").alias("point_user_id"), "point_balance", "points_used")
    users = src.users().join(staff(src.managers(), "m"), F.col("manager_id") == F.col("m_id"), "left")
    members = users.where(
        (F.col("business_card_status").isNull() | (F.col("business_card_status") != LEGACY_REJECTED))
        & not_test_name("m_name")
    )
    joined = members.join(deals, F.col("id") == F.col("deal_user_id"), "left").join(
        points, F.col("id") == F.col("point_user_id"), "left"
    )
    rows = joined.select(
        F.col("id").alias("member_id"),
        F.col("created_at").alias("joined_at"),
        "first_deal_at",
        "last_deal_at",
        F.col("user_name").alias("dealer_name"),
        F.col("user_id").alias("login_id"),
        "phone",
        F.col("m_name").alias("manager_name"),
        "business_type",
        "primary_affiliation",
        "secondary_affiliation",
        L.membership("is_associate").alias("membership"),
        yn(is_true("is_deleted")).alias("withdrawn"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("point_balance", "deal_count", "total_premium", "points_used")],
    )
    return rows.orderBy(F.desc("joined_at"), F.asc("member_id")) if ordered else rows


def legacy_contract_report(src: Sources, ordered: bool = True) -> DataFrame:
    c = contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events(), live=is_false)
    rows = vehicle_rows(c, src, live=is_false, dealer_ok=legacy_dealer_ok).select(
        "deal_at",
        L.channel_label("channel_path").alias("channel"),
        "customer_name",
        "customer_id",
        "counsel_id",
        "counsel_vehicle_id",
        L.excel_text("customer_phone").alias("phone"),
        "plate",
        "vin",
        L.ymd("insurance_end_dt").alias("insurance_end_date"),
        F.col("contract_amount").alias("premium"),
        L.ymd("deal_at").alias("deal_date"),
        L.insurer_name("join_insurer_code").alias("new_insurer"),
        "subscription_type",
        L.status_label("counsel_status").alias("status"),
        L.counsel_kind("is_renewal").alias("counsel_kind"),
        F.col("cm_name").alias("counsel_manager"),
        "dealer_name",
        "dealer_login_id",
    )
    if ordered:
        rows = rows.orderBy(F.desc_nulls_first("deal_at"), F.asc("counsel_id"), F.asc("counsel_vehicle_id"))
    return rows.drop("deal_at")


def legacy_cancellation_report(src: Sources) -> DataFrame:
    cancelled = cancelled_consultations(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events(), live=is_false, require_log=False)
    rows = vehicle_rows(cancelled, src, live=is_false, dealer_ok=legacy_dealer_ok).select(
        "cancelled_at",
        L.channel_label("channel_path").alias("channel"),
        "customer_name",
        "customer_id",
        "counsel_id",
        "counsel_vehicle_id",
        F.lit(None).cast("string").alias("resident_id"),
        L.excel_text("customer_phone").alias("phone"),
        "plate",
        "vin",
        L.ymd("insurance_end_dt").alias("insurance_end_date"),
        F.col("contract_amount").alias("premium"),
        L.ymd("join_completed_at").alias("deal_date"),
        L.ymd("cancelled_at").alias("cancelled_date"),
        L.insurer_name("join_insurer_code").alias("new_insurer"),
        "subscription_type",
        F.col("cm_name").alias("counsel_manager"),
        "dealer_name",
        "dealer_login_id",
    )
    return rows.orderBy(F.desc_nulls_last("cancelled_at"), F.asc("counsel_id"), F.asc("counsel_vehicle_id")).drop(
        "cancelled_at"
    )
