"""The three operational reports: dealers, judged contracts and cancellations.

* ``dealer_report``: one row per eligible partner member, withdrawn members
  included, with deal counts, premium and point measures.
* ``contract_report``: one row per live vehicle of a contract whose deal time
  lies in the period, judged against four eligibility rules.
* ``cancellation_report``: one row per live vehicle of a consultation that is
  currently cancelled and whose last cancellation lies in the period.

Each function returns a lazily planned DataFrame sorted as the report is
read; ``quoteline.sources.sinks.write_report`` writes it for download.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions import labels as L
from quoteline.functions.predicates import (
    DEFAULT_END,
    DEFAULT_START,
    ilike_substring,
    in_period,
    is_true,
    not_test_name,
    same_insurer,
    yn,
)
from quoteline.operators.activity import prior_activity
from quoteline.operators.deals import dealer_rollup, recognized_deals
from quoteline.operators.grades import with_grade
from quoteline.operators.ledger import point_balances
from quoteline.operators.lifecycle import cancelled_consultations, contracts
from quoteline.operators.rules import DEFAULT_MAPS, VERDICT_LABELS, RuleMaps, verdict_label, with_rules
from quoteline.plans.population import staff, vehicle_rows
from quoteline.sources.tables import CONTRACT_COLUMNS, Sources

DEALER_MEASURES = ("point_balance", "deal_count", "self_family_count", "total_premium", "points_used")


def member_measures(src: Sources) -> tuple[DataFrame, DataFrame]:
    """Per dealer id: recognised deal measures, and ledger measures.

    They are joined to the members one after the other (not outer-joined to
    each other first), so both joins reuse the partitioning on the member id.
    """
    deals = recognized_deals(contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events()), src.vehicles())
    rollup = dealer_rollup(deals).withColumnRenamed("user_id", "deal_user_id")
    points = point_balances(src.ledger()).select(F.col("user_id").alias("point_user_id"), "point_balance", "points_used")
    return rollup, points


def eligible_members(src: Sources) -> DataFrame:
    """Members that the dealer report lists, with their own manager's name."""
    users = src.users().join(staff(src.managers(), "m"), F.col("manager_id") == F.col("m_id"), "left")
    return users.where(
        (F.coalesce(F.col("business_card_status"), F.lit("")) != "REJECTED")
        & ~is_true("is_performance_exclude")
        & not_test_name("m_name")
    )


def _member_columns(rows: DataFrame, type_column) -> list:
    return [
        F.col("id").alias("member_id"),
        F.col("created_at").alias("joined_at"),
        "first_deal_at",
        "last_deal_at",
        F.col("user_name").alias("dealer_name"),
        F.col("user_id").alias("login_id"),
        "phone",
        F.col("m_name").alias("manager_name"),
        "business_type",
        type_column,
        "primary_affiliation",
        "secondary_affiliation",
        L.membership("is_associate").alias("membership"),
        yn(is_true("is_deleted")).alias("withdrawn"),
    ] + [F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in DEALER_MEASURES]


def dealer_rows(src: Sources, type_column) -> DataFrame:
    rollup, points = member_measures(src)
    joined = (
        eligible_members(src)
        .join(rollup, F.col("id") == F.col("deal_user_id"), "left")
        .join(points, F.col("id") == F.col("point_user_id"), "left")
    )
    return joined.select(*_member_columns(joined, type_column))


def dealer_report(src: Sources, ordered: bool = True) -> DataFrame:
    """One row per eligible member, newest member first."""
    sub_type = L.dealer_sub_type("business_type", "business_sub_type").alias("dealer_sub_type")
    rows = dealer_rows(src, sub_type)
    return rows.orderBy(F.desc("joined_at"), F.asc("member_id")) if ordered else rows


def dealer_grade_report(src: Sources, day=dt.date(2026, 10, 1)) -> DataFrame:
    """The dealer report's members with their grade on ``day``, their contracts and premium."""
    rollup, _ = member_measures(src)
    members = with_grade(eligible_members(src), src.raw("member_grade_rule"), day)
    return members.join(rollup, F.col("id") == F.col("deal_user_id"), "left").select(
        F.col("id").alias("member_id"), F.col("user_name").alias("dealer_name"), F.col("user_id").alias("login_id"),
        "business_type", "business_sub_type", "grade", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("deal_count", "total_premium")])


def center_judgement_list(src: Sources, **parameters) -> DataFrame:
    """The judged contract list (same parameters) with the centre's latest final judgement of each vehicle.

    A judgement counts for the vehicle only if it names the vehicle's own
    consultation. ``differs`` compares it with the automatic verdict.
    """
    ordered = parameters.pop("ordered", True)
    listed = contract_report(src, ordered=False, keep_deal_time=True, **parameters)
    row = F.struct("final_judgement", "judgement_reason", "manager_id", "created_at")
    latest = src.raw("center_judgement").groupBy("counsel_id", "counsel_vehicle_id").agg(F.max_by(row, F.struct("created_at", "judgement_id")).alias("j"))
    judges = src.managers().groupBy(F.col("id").alias("judge_id")).agg(F.min("name").alias("judged_by"))
    rows = listed.join(latest, ["counsel_id", "counsel_vehicle_id"], "left").join(judges, F.col("j.manager_id") == F.col("judge_id"), "left")
    code = F.col("j.final_judgement")
    final = F.when(code == "PASS", VERDICT_LABELS["PASS"]).when(code == "FAIL", VERDICT_LABELS["FAIL"]).otherwise(code)
    if ordered:
        rows = rows.orderBy(F.desc("deal_at"), F.asc("counsel_id"), F.asc("counsel_vehicle_id"))
    return rows.select(
        *[c for c in listed.columns if c != "deal_at"], final.alias("final_judgement"), F.col("j.judgement_reason").alias("judgement_reason"), "judged_by",
        F.col("j.created_at").alias("judged_at"), F.when(F.col("j").isNotNull(), yn(~final.eqNullSafe(F.col("judgment")))).alias("differs"))


def contract_population(src: Sources, start=DEFAULT_START, end=DEFAULT_END, with_activity: bool = True,
                        with_dealer_manager: bool = False) -> DataFrame:
    """Vehicle rows of contracts dated in ``[start, end)`` after exclusions.

    With ``with_activity`` the rows carry ``prev_60d_count``, computed over
    all contracts before the period, exclusion and vehicle filters, as the
    activity rule requires.
    """
    all_contracts = contracts(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events())
    in_range = all_contracts.where(in_period("deal_at", start, end))
    if with_activity:
        activity = prior_activity(all_contracts, counts_only=True)
        in_range = in_range.join(activity, "counsel_id", "left").withColumn(
            "prev_60d_count", F.coalesce("prev_60d_count", F.lit(0)).cast("bigint")
        )
    return vehicle_rows(in_range, src, with_dealer_manager=with_dealer_manager)


def judged_rows(src: Sources, start=DEFAULT_START, end=DEFAULT_END, maps: RuleMaps = DEFAULT_MAPS) -> DataFrame:
    return with_rules(contract_population(src, start, end), maps)


def contract_rule_checks(src: Sources, start=DEFAULT_START, end=DEFAULT_END, maps: RuleMaps = DEFAULT_MAPS) -> DataFrame:
    cols = ["counsel_vehicle_id"] + [f"r{i}_{k}" for i in range(1, 5) for k in ("status", "text")] + ["overall", "reasons"]
    return judged_rows(src, start, end, maps).select(*cols)


def contract_report(
    src: Sources,
    start=DEFAULT_START,
    end=DEFAULT_END,
    judgment: str | None = None,
    member_type: str | None = None,
    new_insurer: str | None = None,
    counsel_manager: str | None = None,
    dealer_name: str | None = None,
    maps: RuleMaps = DEFAULT_MAPS,
    ordered: bool = True,
    keep_deal_time: bool = False,
) -> DataFrame:
    """Judged contract list. A filter left as None is not applied."""
    judged = judged_rows(src, start, end, maps)
    rule_flag = {
        "active_member": F.when(F.col("r1_status") == "UNKNOWN", None).otherwise(yn(F.col("r1_status") == "PASS")),
        "commercial": F.when(F.col("r3_status") == "UNKNOWN", None).otherwise(yn(F.col("r3_status") == "FAIL")),
        "same_insurer": F.when(F.col("r4_status") == "UNKNOWN", None).otherwise(yn(F.col("r4_status") == "FAIL")),
    }
    rows = judged.select(
        "deal_at",
        L.ymd("deal_at").alias("deal_date"),
        "customer_name",
        "plate",
        F.col("contract_amount").alias("premium"),
        L.insurer_name("join_insurer_code").alias("new_insurer"),
        L.insurer_name("exist_insurer_code").alias("prior_insurer"),
        "dealer_name",
        F.coalesce("member_label", "business_type").alias("member_type"),
        verdict_label("overall").alias("judgment"),
        "reasons",
        F.col("cm_name").alias("counsel_manager"),
        rule_flag["active_member"].alias("active_member"),
        F.col("prev_60d_count").cast("bigint").alias("prev_60d_count"),
        rule_flag["commercial"].alias("commercial"),
        rule_flag["same_insurer"].alias("same_insurer"),
        yn(is_true("is_self_family_contract")).alias("self_family"),
        "counsel_id",
        "counsel_vehicle_id",
    )
    if judgment is not None:
        rows = rows.where(F.col("judgment") == judgment)
    if member_type is not None:
        rows = rows.where(F.col("member_type") == member_type)
    if new_insurer is not None:
        rows = rows.where(F.col("new_insurer") == new_insurer)
    if counsel_manager is not None:
        rows = rows.where(ilike_substring("counsel_manager", counsel_manager))
    if dealer_name is not None:
        rows = rows.where(ilike_substring("dealer_name", dealer_name))
    if ordered:
        rows = rows.orderBy(F.desc("deal_at"), F.asc("counsel_id"), F.asc("counsel_vehicle_id"))
    return rows if keep_deal_time else rows.drop("deal_at")


def cancellation_population(src: Sources, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    cancelled = cancelled_consultations(src.applications(CONTRACT_COLUMNS, distinct=False), src.log_events()).where(
        in_period("cancelled_at", start, end)
    )
    return vehicle_rows(cancelled, src)


def cancellation_report(src: Sources, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    rows = cancellation_population(src, start, end).select(
        "cancelled_at",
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
        L.ymd("join_completed_at").alias("deal_date"),
        L.ymd("cancelled_at").alias("cancelled_date"),
        L.insurer_name("join_insurer_code").alias("new_insurer"),
        L.insurer_name("exist_insurer_code").alias("prior_insurer"),
        yn(~same_insurer("exist_insurer_code", "join_insurer_code")).alias("recognized"),
        "subscription_type",
        yn(is_true("is_self_family_contract")).alias("self_family"),
        F.col("cm_name").alias("counsel_manager"),
        "dealer_name",
        "dealer_login_id",
    )
    return rows.orderBy(F.desc("cancelled_at"), F.asc("counsel_id"), F.asc("counsel_vehicle_id")).drop("cancelled_at")


def verdict_summary_monthly(src: Sources, start=DEFAULT_START, end=DEFAULT_END, maps: RuleMaps = DEFAULT_MAPS) -> DataFrame:
    """Per deal month and member type: judged vehicle rows by verdict, and their premium.

    The same rows and rules as the judged contract list, rolled up with one
    partial aggregate.
    """
    judged = judged_rows(src, start, end, maps).select(
        F.trunc(F.to_date("deal_at"), "month").alias("month"),
        F.coalesce("member_label", "business_type").alias("member_type"),
        "overall",
        "contract_amount",
    )
    return judged.groupBy("month", "member_type").agg(
        F.count("*").alias("vehicles"),
        F.count_if(F.col("overall") == "PASS").alias("passed"),
        F.count_if(F.col("overall") == "FAIL").alias("failed"),
        F.count_if(F.col("overall") == "UNKNOWN").alias("to_check"),
        F.coalesce(F.sum(F.when(F.col("overall") == "PASS", F.col("contract_amount"))), F.lit(0)).cast("bigint").alias("passed_premium"),
    )
