"""Approximate aggregates for dashboards: sketches instead of exact distinct counts and sorts.

Distinct customers use an HLL sketch (``hll_sketch_agg``, Apache DataSketches)
with 2^16 buckets: small groups are counted nearly exactly in its list and set
modes, large ones with a relative standard error of about 0.4%, so the 5%
bound holds at more than ten standard errors; a sketch never exceeds about
32 KB. Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary) whose
rank error is at most n / accuracy. Both merge partial sketches per
partition, so a large group costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.labels import channel_label
from quoteline.functions.predicates import is_live
from quoteline.functions.times import hours_between
from quoteline.operators.deals import live_vehicles

# log2 of the number of HLL buckets of the distinct-count sketch.
DISTINCT_LG_K = 16
# Rank accuracy of the quantile summaries: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_dealer(applications: DataFrame) -> DataFrame:
    """Per dealer; ``applications`` has one row for each consultation."""
    rows = applications.where(is_live("is_deleted") & F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", DISTINCT_LG_K)).cast("double").alias("approx_customers"),
        F.count("counsel_id").alias("consultations"),
    )


def approx_premium_quantiles(contracts: DataFrame, vehicles: DataFrame) -> DataFrame:
    veh = live_vehicles(vehicles).where(F.col("contract_amount").isNotNull()).select("counsel_id", "contract_amount")
    rows = contracts.select("counsel_id", F.col("join_insurer_code").alias("insurer")).join(veh, "counsel_id", "inner")
    q = F.percentile_approx("contract_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("insurer").agg(F.count("*").alias("vehicles"), q.alias("q")).select(
        "insurer", "vehicles", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_deal_lag_quantiles(contracts: DataFrame) -> DataFrame:
    rows = contracts.where(F.col("deal_at").isNotNull()).select(
        channel_label("channel_path").alias("channel"), hours_between("created_at", "deal_at").alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("channel").agg(F.count("*").alias("contracts"), q.alias("q")).select(
        "channel", "contracts", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")
    )
