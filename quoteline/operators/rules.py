"""Eligibility rules of the judged contract list.

Each contract vehicle gets four rules, each PASS, FAIL or UNKNOWN with a
text. The overall verdict is FAIL if any rule fails, else UNKNOWN if any is
unknown, else PASS; the reasons are the texts of the rules whose status equals
the verdict, in rule order, joined by ' / '. Everything is a projection over
columns, so the rules add no shuffle.

The member-type and vehicle-use maps are caller data. Member-map entries with
a NULL sub-type match every sub-type of their business type; a business type
must not have both a wildcard and a specific entry, since a vehicle row would
then match twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, FAIL, UNKNOWN = "PASS", "FAIL", "UNKNOWN"

# Verdict labels: conditions met, conditions not met, needs checking.
VERDICT_LABELS = {PASS: "조건 충족", FAIL: "조건 미충족", UNKNOWN: "확인 필요"}
REASON_SEPARATOR = " / "

# Rule texts as shown in the report.
NO_DEALER = "유치회원 없음"
ACTIVE_YES = "활동회원 Y"
ACTIVE_NO = "활동회원 N"
UNKNOWN_MEMBER = "회원유형 미확인"
NOT_COMMERCIAL = "영업용 아님"
COMMERCIAL = "영업용"
NO_USAGE = "차량용도 정보 없음"
UNKNOWN_USAGE = "차량용도 미확인"
NO_NEW_INSURER = "새가입보험사 정보 없음"
NO_PRIOR_INSURER = "기존보험사 정보 없음"
SAME_INSURER = "동일 보험사 갱신"
OTHER_INSURER = "타사 갱신"

# Member map: (business_type, business_sub_type or None for any) -> (label, eligible).
DEFAULT_MEMBER_MAP = {
    ("NEW_CAR_DEALER", "DOMESTIC"): ("신차딜러(국산)", True),
    ("NEW_CAR_DEALER", "IMPORTED"): ("신차딜러(수입)", True),
    ("PLANNER", None): ("보험설계사", True),
    ("USED_CAR_DEALER", None): ("중고차 딜러", False),
    ("AGENT", None): ("에이전트", False),
}

# Vehicle-use map: code -> is commercial.
DEFAULT_USAGE_MAP = {"PRIVATE": False, "COMMERCIAL": True}


@dataclass(frozen=True)
class RuleMaps:
    members: dict
    usage: dict

    def __post_init__(self):
        wildcard = {t for (t, s) in self.members if s is None}
        clash = sorted({t for (t, s) in self.members if s is not None and t in wildcard})
        if clash:
            raise ValueError(f"member map has both a wildcard and specific entries for {clash}")


DEFAULT_MAPS = RuleMaps(DEFAULT_MEMBER_MAP, DEFAULT_USAGE_MAP)


def _member_lookup(business_type: Column, sub_type: Column, members: dict):
    """(label, eligible) columns from the member map; NULL when unmapped."""
    label = F.lit(None).cast("string")
    eligible = F.lit(None).cast("boolean")
    for (btype, bsub), (text, ok) in members.items():
        hit = (business_type == btype) if bsub is None else ((business_type == btype) & (sub_type == bsub))
        label = F.when(hit, F.lit(text)).otherwise(label)
        eligible = F.when(hit, F.lit(ok)).otherwise(eligible)
    return label, eligible


def _usage_lookup(code: Column, usage: dict) -> Column:
    commercial = F.lit(None).cast("boolean")
    for value, flag in usage.items():
        commercial = F.when(code == value, F.lit(flag)).otherwise(commercial)
    return commercial


def with_rules(df: DataFrame, maps: RuleMaps = DEFAULT_MAPS) -> DataFrame:
    """Add rule, verdict and helper columns.

    ``df`` needs ``dealer_id`` (NULL without dealer), ``business_type``,
    ``business_sub_type``, ``prev_60d_count``, ``vehicle_usage_code``,
    ``join_insurer_code`` and ``exist_insurer_code``. Adds ``member_label``,
    ``is_eligible``, ``is_commercial``, ``r1_status`` .. ``r4_text``,
    ``overall`` and ``reasons``.
    """
    btype, bsub = F.col("business_type"), F.col("business_sub_type")
    member_label, eligible = _member_lookup(btype, bsub, maps.members)
    df = df.withColumns(
        {
            "member_label": member_label,
            "is_eligible": eligible,
            "is_commercial": _usage_lookup(F.col("vehicle_usage_code"), maps.usage),
        }
    )
    no_dealer = F.col("dealer_id").isNull()
    active = F.col("prev_60d_count") > 0
    elig = F.col("is_eligible")
    comm = F.col("is_commercial")
    usage = F.col("vehicle_usage_code")
    new, prior = F.col("join_insurer_code"), F.col("exist_insurer_code")
    unknown_member = F.concat(
        F.lit(UNKNOWN_MEMBER + "("), F.coalesce(btype, F.lit("-")), F.lit("/"), F.coalesce(bsub, F.lit("-")), F.lit(")")
    )
    df = df.withColumns(
        {
            "r1_status": F.when(no_dealer, UNKNOWN).when(active, PASS).otherwise(FAIL),
            "r1_text": F.when(no_dealer, NO_DEALER).when(active, ACTIVE_YES).otherwise(ACTIVE_NO),
            "r2_status": F.when(no_dealer, UNKNOWN).when(elig.eqNullSafe(True), PASS).when(elig.eqNullSafe(False), FAIL).otherwise(UNKNOWN),
            "r2_text": F.when(no_dealer, F.lit(None).cast("string")).when(elig.isNotNull(), F.col("member_label")).otherwise(unknown_member),
            "r3_status": F.when(comm.eqNullSafe(False), PASS).when(comm.eqNullSafe(True), FAIL).otherwise(UNKNOWN),
            "r3_text": F.when(usage.isNull(), NO_USAGE)
            .when(comm.eqNullSafe(False), NOT_COMMERCIAL)
            .when(comm.eqNullSafe(True), COMMERCIAL)
            .otherwise(F.concat(F.lit(UNKNOWN_USAGE + "("), usage, F.lit(")"))),
            "r4_status": F.when(new.isNull() | prior.isNull(), UNKNOWN).when(new == prior, FAIL).otherwise(PASS),
            "r4_text": F.when(new.isNull(), NO_NEW_INSURER)
            .when(prior.isNull(), NO_PRIOR_INSURER)
            .when(new == prior, SAME_INSURER)
            .otherwise(OTHER_INSURER),
        }
    )
    statuses = [F.col(f"r{i}_status") for i in range(1, 5)]
    overall = (
        F.when(F.array_contains(F.array(*statuses), FAIL), FAIL)
        .when(F.array_contains(F.array(*statuses), UNKNOWN), UNKNOWN)
        .otherwise(PASS)
    )
    df = df.withColumn("overall", overall)
    reasons = F.concat_ws(
        REASON_SEPARATOR,
        *[F.when(F.col(f"r{i}_status") == F.col("overall"), F.col(f"r{i}_text")) for i in range(1, 5)],
    )
    return df.withColumn("reasons", reasons)


def verdict_label(overall: str | Column = "overall") -> Column:
    c = F.col(overall) if isinstance(overall, str) else overall
    return F.when(c == PASS, VERDICT_LABELS[PASS]).when(c == FAIL, VERDICT_LABELS[FAIL]).otherwise(VERDICT_LABELS[UNKNOWN])
