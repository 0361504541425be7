"""Diagnostic checks that test the reports' assumptions about the data.

Each check is a small grouped aggregate, anti-join or reconciliation. They
answer questions such as: which card statuses exist, which contracts have no
status log and so drop out of the reports, and whether stored balances agree
with the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.labels import CHANNEL_NAMES, INSURER_NAMES
from quoteline.functions.predicates import CONTRACT_STATUSES, is_false, is_live
from quoteline.operators.ledger import balance_mismatches as _balance_mismatches
from quoteline.sources.tables import Sources

# Codes looked up in the code table to see whether labels could come from it.
SAMPLE_CODES = ("AXA", "SAMSUNG", "DEALER_APP", "CS", "ACCUMULATE_PENDING")


def _counts(df: DataFrame, *cols) -> DataFrame:
    return df.groupBy(*cols).agg(F.count("*").alias("cnt"))


def card_status_counts(src: Sources) -> DataFrame:
    return _counts(src.users().select(F.col("business_card_status").alias("status")), "status").orderBy(
        F.desc("cnt"), F.asc_nulls_first("status")
    )


def counsel_status_counts(src: Sources) -> DataFrame:
    apps = src.applications(["counsel_id", "counsel_status", "is_deleted"])
    rows = apps.where(is_false("is_deleted")).select(F.col("counsel_status").alias("status"))
    return _counts(rows, "status").orderBy(F.desc("cnt"), F.asc_nulls_first("status"))


def status_transitions(src: Sources) -> DataFrame:
    rows = src.status_log().select(
        F.col("previous_counsel_status").alias("previous"), F.col("new_counsel_status").alias("new")
    )
    return _counts(rows, "previous", "new").orderBy(F.desc("cnt"), "previous", "new")


def contracts_without_log(src: Sources) -> DataFrame:
    apps = src.applications(["counsel_id", "counsel_status", "is_deleted"])
    apps = apps.where(is_false("is_deleted") & F.col("counsel_status").isin(*CONTRACT_STATUSES))
    logged = src.log_events().select("counsel_id")
    missing = apps.join(logged, "counsel_id", "left_anti")
    return missing.groupBy(F.col("counsel_status").alias("status")).agg(
        F.count_distinct("counsel_id").alias("missing_cnt")
    )


def vehicles_per_contract(src: Sources) -> DataFrame:
    apps = src.applications(["counsel_id", "counsel_status", "is_deleted"])
    apps = apps.where(is_false("is_deleted") & F.col("counsel_status").isin(*CONTRACT_STATUSES))
    veh = src.vehicles().where(is_false("is_deleted")).select("counsel_id")
    per_counsel = apps.select("counsel_id").join(veh, "counsel_id", "inner").groupBy("counsel_id").agg(
        F.count("*").alias("vehicle_cnt")
    )
    return per_counsel.groupBy("vehicle_cnt").agg(F.count("*").alias("counsel_cnt")).orderBy("vehicle_cnt")


def balance_mismatches(src: Sources) -> DataFrame:
    return _balance_mismatches(src.users(), src.ledger()).orderBy(F.desc(F.abs("diff")), "id")


def unmapped_codes(src: Sources) -> DataFrame:
    apps = src.applications(["counsel_id", "channel_path", "join_insurer_code"])
    channels = apps.where(
        F.col("channel_path").isNull() | ~F.col("channel_path").isin(*CHANNEL_NAMES)
    ).groupBy(F.lit("channel_path").alias("col"), F.col("channel_path").alias("val")).agg(F.count("*").alias("cnt"))
    insurers = apps.where(
        F.col("join_insurer_code").isNotNull() & ~F.col("join_insurer_code").isin(*INSURER_NAMES)
    ).groupBy(F.lit("join_insurer_code").alias("col"), F.col("join_insurer_code").alias("val")).agg(
        F.count("*").alias("cnt")
    )
    return channels.unionByName(insurers)


def code_lookup(src: Sources, codes=SAMPLE_CODES) -> DataFrame:
    rows = src.codes().where(is_false("is_delete") & F.col("common_code").isin(*codes))
    return rows.select("group_code", "common_code", "common_code_name").orderBy("group_code", "common_code", "common_code_name")


def member_type_counts(src: Sources) -> DataFrame:
    return _counts(src.users(), "business_type", "business_sub_type", "role").orderBy(
        F.desc("cnt"), "business_type", "business_sub_type", "role"
    )


def test_accounts(src: Sources) -> DataFrame:
    users = src.users()
    hit = F.col("user_name").contains("테스트") | F.lower(F.col("user_id")).contains("test")
    return users.where(hit).select("id", "user_id", "user_name", "business_type", "is_deleted")


def code_profile(src: Sources) -> DataFrame:
    users = src.users().select(
        F.lit("business_type").alias("col"),
        F.concat(F.col("business_type"), F.lit(" / "), F.coalesce(F.col("business_sub_type"), F.lit("-"))).alias("val"),
    )
    apps = src.applications(["counsel_id", "vehicle_usage_code", "subscription_type", "insurance_type"])
    stacked = apps.drop("counsel_id").unpivot([], ["vehicle_usage_code", "subscription_type", "insurance_type"], "col", "val")
    both = users.unionByName(stacked)
    return _counts(both, "col", "val").orderBy("col", F.desc("cnt"), "val")


def missing_prior_insurer(src: Sources) -> DataFrame:
    apps = src.applications(["counsel_id", "counsel_status", "is_deleted"])
    apps = apps.where(is_live("is_deleted") & F.col("counsel_status").isin(*CONTRACT_STATUSES))
    veh = src.vehicles().where(is_live("is_deleted")).select("counsel_id", "registration_type", "exist_insurer_code")
    rows = apps.select("counsel_id").join(veh, "counsel_id", "inner")
    return rows.groupBy("registration_type").agg(
        F.count("*").alias("total"), F.count_if(F.col("exist_insurer_code").isNull()).alias("exist_null")
    ).orderBy(F.desc("total"), "registration_type")


def associate_values(src: Sources) -> DataFrame:
    return src.users().select("is_associate").distinct()
