"""Deals recognised for dealer performance and their roll-ups.

A vehicle renewed with the same insurer earns no credit. Recognition is
decided per vehicle, aggregated per contract first (so a fleet contract is
one deal, not one per vehicle), then per dealer. Every step is a grouped
aggregate with a partial aggregate before its shuffle, so a dealer with a large
share of all contracts costs no more than its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.labels import channel_label
from quoteline.functions.predicates import CONTRACT_STATUSES, is_live, is_true, same_insurer
from quoteline.functions.times import days_between, month_start


def live_vehicles(vehicles: DataFrame, live=is_live) -> DataFrame:
    return vehicles.where(live("is_deleted"))


def recognized_deals(contracts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per contract with a recognised live vehicle: their number and premium."""
    veh = live_vehicles(vehicles).select("counsel_id", "exist_insurer_code", "contract_amount")
    joined = contracts.select("counsel_id", "user_id", "deal_at", "is_self_family_contract", "join_insurer_code").join(
        veh, "counsel_id", "inner"
    )
    recognised = ~same_insurer("exist_insurer_code", "join_insurer_code")
    # The extra keys depend on counsel_id alone, so the join's partitioning on
    # counsel_id already satisfies this grouping and no new shuffle is planned.
    per_contract = joined.groupBy("counsel_id", "user_id", "deal_at", "is_self_family_contract").agg(
        F.count_if(recognised).alias("recognized_vehicles"),
        F.sum(F.when(recognised, F.col("contract_amount"))).alias("recognized_premium"),
    )
    return per_contract.where(F.col("recognized_vehicles") > 0)


def dealer_rollup(deals: DataFrame) -> DataFrame:
    """Per non-NULL dealer: contracts, self/family contracts, premium, first and last deal."""
    return (
        deals.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("deal_count"),
            F.count_if(is_true("is_self_family_contract")).alias("self_family_count"),
            F.sum("recognized_premium").alias("total_premium"),
            F.min("deal_at").alias("first_deal_at"),
            F.max("deal_at").alias("last_deal_at"),
        )
    )


def monthly_dealer_performance(deals: DataFrame) -> DataFrame:
    rows = deals.where(F.col("user_id").isNotNull() & F.col("deal_at").isNotNull())
    return rows.groupBy("user_id", month_start("deal_at").alias("month")).agg(
        F.count("*").alias("contracts"),
        F.sum("recognized_vehicles").cast("bigint").alias("vehicles"),
        F.coalesce(F.sum("recognized_premium"), F.lit(0)).cast("bigint").alias("premium"),
        F.count_if(is_true("is_self_family_contract")).alias("self_family"),
    )


def insurer_switch_matrix(contracts: DataFrame, vehicles: DataFrame) -> DataFrame:
    veh = live_vehicles(vehicles).select("counsel_id", "exist_insurer_code", "contract_amount")
    joined = contracts.select("counsel_id", "join_insurer_code").join(veh, "counsel_id", "inner")
    return joined.groupBy(
        F.col("exist_insurer_code").alias("prior_insurer"), F.col("join_insurer_code").alias("new_insurer")
    ).agg(
        F.count("*").alias("vehicles"),
        F.coalesce(F.sum("contract_amount"), F.lit(0)).cast("bigint").alias("premium"),
    ).withColumn("same_insurer", same_insurer("prior_insurer", "new_insurer"))


def top_dealers_by_affiliation(users: DataFrame, rollup: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` dealers by recognised premium within each primary affiliation.

    The per-affiliation ranking keeps only the first ``k`` rows of each group
    (Spark plans a window group limit), which is the report's purpose.
    """
    candidates = users.where(F.col("primary_affiliation").isNotNull()).select(
        "primary_affiliation", F.col("id").alias("user_id")
    ).join(rollup.where(F.col("total_premium").isNotNull()).select("user_id", "total_premium"), "user_id", "inner")
    ranking = Window.partitionBy("primary_affiliation").orderBy(F.desc("total_premium"), F.asc("user_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(ranking))
    return ranked.where(F.col("rank") <= k).select(
        "primary_affiliation", F.col("rank").cast("int").alias("rank"), "user_id", "total_premium"
    )


def dealer_deal_gaps(contracts: DataFrame) -> DataFrame:
    """Per dealer with two or more contracts: the longest pause between consecutive deals.

    The previous deal time is found with a lag window per dealer. To keep a
    dealer with very many contracts from landing in a single task, the window
    is partitioned by (dealer, month); the first deal of each month takes its
    predecessor from the dealer's last deal in an earlier month, found by a
    small window over per-month maxima.
    """
    rows = contracts.where(F.col("user_id").isNotNull() & F.col("deal_at").isNotNull()).select(
        "user_id", "deal_at", "counsel_id"
    )
    rows = rows.withColumn("month", month_start("deal_at"))
    in_month = Window.partitionBy("user_id", "month").orderBy("deal_at", "counsel_id")
    with_prev = rows.withColumn("prev", F.lag("deal_at").over(in_month))
    monthly_last = rows.groupBy("user_id", "month").agg(F.max("deal_at").alias("month_last"))
    by_dealer = Window.partitionBy("user_id").orderBy("month")
    carried = monthly_last.select("user_id", "month", F.lag("month_last").over(by_dealer).alias("carry"))
    gaps = with_prev.join(carried, ["user_id", "month"], "left").withColumn(
        "gap", days_between(F.coalesce("prev", "carry"), "deal_at")
    )
    return gaps.groupBy("user_id").agg(
        F.count("*").alias("contracts"),
        F.max("gap").alias("max_gap_days"),
        F.max("deal_at").alias("last_deal_at"),
    ).where(F.col("contracts") >= 2)


def active_dealers_monthly(activity: DataFrame) -> DataFrame:
    """Per month: dealers with contracts, those passing the 60-day test, first-time dealers."""
    rows = activity.where(F.col("user_id").isNotNull() & F.col("deal_at").isNotNull()).withColumn(
        "month", month_start("deal_at")
    )
    per_dealer_month = rows.groupBy("month", "user_id").agg(F.max(F.col("prev_60d_count") > 0).alias("active"))
    first_month = rows.groupBy("user_id").agg(F.min("month").alias("first_month"))
    joined = per_dealer_month.join(first_month, "user_id", "left")
    return joined.groupBy("month").agg(
        F.count("*").alias("dealers"),
        F.count_if("active").alias("active_dealers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_dealers"),
    )


def dealer_cohort_activity(users: DataFrame, contracts: DataFrame) -> DataFrame:
    members = users.select(F.col("id").alias("user_id"), month_start("created_at").alias("cohort"))
    sizes = members.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    deal_months = (
        contracts.where(F.col("user_id").isNotNull() & F.col("deal_at").isNotNull())
        .select("user_id", month_start("deal_at").alias("month"))
        .distinct()
    )
    active = members.where(F.col("cohort").isNotNull()).join(deal_months, "user_id", "inner").withColumn(
        "offset", (F.months_between("month", "cohort")).cast("int")
    )
    # Each member has one cohort and each (member, month) appears once, so a
    # plain count is the number of distinct members.
    counts = active.groupBy("cohort", "offset").agg(F.count("*").alias("active"))
    return counts.join(sizes, "cohort", "left").select(
        "cohort", F.col("offset").cast("int").alias("offset"), "cohort_size", "active"
    )


def dealer_cancellation_rates(applications: DataFrame, log: DataFrame) -> DataFrame:
    """Per dealer: consultations that ever reached a contract, and how many are now cancelled."""
    reached = (
        log.where(F.col("new_counsel_status").isin("ACCUMULATE_PENDING", "JOIN_COMPLETED"))
        .select("counsel_id")
        .distinct()
    )
    rows = applications.where(is_live("is_deleted") & F.col("user_id").isNotNull()).join(reached, "counsel_id", "left_semi")
    return rows.groupBy("user_id").agg(
        F.count("*").alias("contracted"),
        F.count_if(F.col("counsel_status") == "JOIN_CANCELLED").alias("cancelled"),
    ).withColumn("cancel_rate", F.col("cancelled") / F.col("contracted"))


def renewal_candidates(applications: DataFrame, vehicles: DataFrame, start, days: int = 60) -> DataFrame:
    live_apps = applications.where(is_live("is_deleted"))
    due = live_apps.where(
        (F.col("counsel_status") == "JOIN_COMPLETED")
        & (F.col("insurance_end_dt") >= F.lit(start).cast("date"))
        & (F.col("insurance_end_dt") < F.date_add(F.lit(start).cast("date"), days))
    )
    renewed = live_apps.where(F.col("renewal_origin_counsel_id").isNotNull()).select(
        F.col("renewal_origin_counsel_id").alias("counsel_id")
    )
    open_due = due.join(renewed, "counsel_id", "left_anti")
    veh = live_vehicles(vehicles).join(due.select("counsel_id"), "counsel_id", "left_semi").groupBy("counsel_id").agg(
        F.count("*").alias("vehicles"), F.sum("contract_amount").alias("premium")
    )
    return open_due.join(veh, "counsel_id", "left").select(
        "counsel_id",
        "customer_id",
        "user_id",
        "insurance_end_dt",
        "join_insurer_code",
        F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
        F.coalesce("premium", F.lit(0)).cast("bigint").alias("premium"),
    )


def renewal_conversion_monthly(applications: DataFrame) -> DataFrame:
    """Per policy-expiry month and channel: completed contracts expiring, and how many were renewed.

    A contract counts as renewed when some live consultation names it as its
    renewal origin. The renewals are reduced to distinct origin ids before the
    join, so a contract renewed several times counts once.
    """
    live_apps = applications.where(is_live("is_deleted"))
    expiring = live_apps.where((F.col("counsel_status") == "JOIN_COMPLETED") & F.col("insurance_end_dt").isNotNull())
    renewed = live_apps.where(F.col("renewal_origin_counsel_id").isNotNull()).select(
        F.col("renewal_origin_counsel_id").alias("counsel_id"), F.lit(True).alias("renewed")
    ).distinct()
    rows = expiring.join(renewed, "counsel_id", "left").select(
        F.trunc("insurance_end_dt", "month").alias("month"), channel_label("channel_path").alias("channel"), "renewed"
    )
    return rows.groupBy("month", "channel").agg(
        F.count("*").alias("expiring"), F.count_if(F.coalesce("renewed", F.lit(False))).alias("renewed")
    ).withColumn("renewal_rate", F.col("renewed") / F.col("expiring"))


def renewal_conversion_by_dealer(applications: DataFrame, contracts: DataFrame, before, days: int = 60) -> DataFrame:
    """Per dealer: completed contracts whose time to renew ended before ``before``, and those renewed within ``days`` of expiry.

    A renewal is another contract that names this one as its origin, with a
    deal from ``days`` before to ``days`` after the expiry date, both included;
    several renewals of one contract count once, whoever referred them.
    """
    due = applications.where(
        is_live("is_deleted") & (F.col("counsel_status") == "JOIN_COMPLETED") & F.col("user_id").isNotNull()
        & (F.date_add("insurance_end_dt", days) < F.lit(before).cast("date"))
    ).select("counsel_id", "user_id", "insurance_end_dt")
    renewals = contracts.where(F.col("renewal_origin_counsel_id").isNotNull() & (F.col("renewal_origin_counsel_id") != F.col("counsel_id"))).select(
        F.col("renewal_origin_counsel_id").alias("counsel_id"), F.to_date("deal_at").alias("renewed_on"))
    in_time = F.abs(F.date_diff("renewed_on", "insurance_end_dt")) <= days
    once = due.join(renewals, "counsel_id", "left").groupBy("counsel_id", "user_id").agg(F.max(F.coalesce(in_time, F.lit(False)).cast("int")).alias("renewed"))
    return once.groupBy("user_id").agg(F.count("*").alias("expiring"), F.sum("renewed").alias("renewed")).withColumn(
        "renewal_rate", F.col("renewed") / F.col("expiring"))


def closed_month_restatement(applications: DataFrame, log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per deal month: contracts and premium as they stood when the month closed, those lost and added since, and today's.

    A month closes when the next begins. How a consultation stood then is its
    last status before the close, in the order of time and log id; premiums are today's.
    """
    pending = F.min(F.when(F.col("new_counsel_status") == "ACCUMULATE_PENDING", F.col("created_at"))).alias("pending_at")
    live = applications.where(is_live("is_deleted")).select("counsel_id", "counsel_status", "join_completed_at").distinct()
    dated = live.join(log.groupBy("counsel_id").agg(pending), "counsel_id").select(
        "counsel_id", F.col("counsel_status").isin(*CONTRACT_STATUSES).alias("current"),
        F.trunc(F.coalesce("pending_at", "join_completed_at"), "month").alias("month")).where("month is not null")
    closing = F.add_months("month", 1).cast("timestamp_ntz")
    before_close = F.when(F.col("created_at") < closing, F.struct("created_at", "log_id"))
    status = F.max_by("new_counsel_status", before_close)
    stood = dated.join(log.select("counsel_id", "new_counsel_status", "created_at", "log_id"), "counsel_id").groupBy("counsel_id", "month", "current").agg(
        F.coalesce(status.isin(*CONTRACT_STATUSES), F.lit(False)).alias("closed"))
    premium = live_vehicles(vehicles).groupBy("counsel_id").agg(F.sum("contract_amount").alias("premium"))
    rows = stood.where("closed or current").join(premium, "counsel_id", "left")
    kinds = {"closed": "closed", "lost": "closed and not current", "added": "current and not closed", "current": "current"}
    counts = [F.count_if(F.expr(rule)).alias(f"{kind}_contracts") for kind, rule in kinds.items()]
    sums = [F.coalesce(F.sum(F.when(F.expr(rule), F.col("premium"))), F.lit(0)).cast("bigint").alias(f"{kind}_premium") for kind, rule in kinds.items()]
    return rows.groupBy("month").agg(*counts, *sums)
