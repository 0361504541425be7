"""Quote requests and insurer estimates.

Estimates store their insurer amounts as JSON text; ``quoteline.functions.
amounts`` turns that text into rows on the JVM. The latest revision per
requested vehicle is chosen with ``max_by`` over (created_at, estimate_id), a
partial aggregate, so no per-vehicle sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.amounts import explode_amounts, is_json_object
from quoteline.functions.predicates import is_live
from quoteline.functions.times import hours_between


def estimate_insurer_amounts(estimates: DataFrame) -> DataFrame:
    """One row per (estimate, insurer) with an integer yearly amount."""
    return explode_amounts(estimates, keep=["estimate_id", "request_vehicle_id", "counsel_id"]).select(
        "estimate_id", "insurer", "request_vehicle_id", "counsel_id", "amount"
    )


def invalid_estimates(estimates: DataFrame) -> DataFrame:
    """Estimates whose amount text is not a valid JSON object: the quarantine."""
    return estimates.where(~is_json_object("insurer_amounts")).select("estimate_id", "request_vehicle_id", "insurer_amounts")


def latest_estimates(estimates: DataFrame) -> DataFrame:
    """Per requested vehicle: its newest estimate (greatest created_at, then estimate_id)."""
    latest = estimates.groupBy("request_vehicle_id").agg(
        F.max_by("estimate_id", F.struct("created_at", "estimate_id")).alias("estimate_id")
    )
    return estimates.join(latest, ["request_vehicle_id", "estimate_id"], "left_semi")


def best_quote_per_vehicle(estimates: DataFrame) -> DataFrame:
    amounts = explode_amounts(latest_estimates(estimates), keep=["request_vehicle_id", "estimate_id", "counsel_id"])
    best = F.min_by("insurer", F.struct("amount", "insurer"))
    return amounts.groupBy("request_vehicle_id", "estimate_id").agg(
        best.alias("best_insurer"),
        F.min("amount").alias("best_amount"),
        F.count("*").alias("quotes"),
        (F.max("amount") - F.min("amount")).alias("spread"),
    )


def insurer_quote_win_rate(estimates: DataFrame, applications: DataFrame) -> DataFrame:
    latest = latest_estimates(estimates)
    amounts = explode_amounts(latest, keep=["request_vehicle_id", "estimate_id", "counsel_id"])
    best = amounts.groupBy("estimate_id").agg(F.min_by("insurer", F.struct("amount", "insurer")).alias("best_insurer"))
    joined_codes = applications.where(is_live("is_deleted")).select("counsel_id", "join_insurer_code")
    rows = amounts.join(best, "estimate_id", "left").join(joined_codes, "counsel_id", "left")
    return rows.groupBy("insurer").agg(
        F.count("*").alias("quoted"),
        F.count_if(F.col("insurer") == F.col("best_insurer")).alias("cheapest"),
        F.count_if(F.col("insurer") == F.col("join_insurer_code")).alias("joined"),
    ).withColumn("cheapest_share", F.col("cheapest") / F.col("quoted"))


def quote_turnaround(requests: DataFrame, request_vehicles: DataFrame, estimates: DataFrame) -> DataFrame:
    per_vehicle = estimates.groupBy("request_vehicle_id").agg(
        F.min("created_at").alias("first_at"), F.count("*").alias("n")
    )
    per_request = (
        request_vehicles.select("request_vehicle_id", "request_id")
        .join(per_vehicle, "request_vehicle_id", "inner")
        .groupBy("request_id")
        .agg(F.min("first_at").alias("first_estimate_at"), F.sum("n").alias("estimates"))
    )
    return requests.select("request_id", "counsel_id", "request_status", "created_at").join(
        per_request, "request_id", "inner"
    ).select(
        "request_id",
        "counsel_id",
        "request_status",
        "first_estimate_at",
        hours_between("created_at", "first_estimate_at").alias("hours_to_first_estimate"),
        F.col("estimates").cast("bigint").alias("estimates"),
    )


def quoted_premium_gaps(contracts: DataFrame, vehicles: DataFrame, request_vehicles: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per contracted vehicle: the joined insurer's latest quote and the premium agreed.

    The latest estimate that quotes the joined insurer counts; a newer one
    without that insurer doesn't hide it. Vehicles never quoted by it are left out.
    """
    agreed = vehicles.where(is_live("is_deleted") & F.col("contract_amount").isNotNull()).select(
        "counsel_vehicle_id", "counsel_id", F.col("contract_amount").alias("premium"))
    agreed = agreed.join(contracts.select("counsel_id", F.col("join_insurer_code").alias("insurer")), "counsel_id")
    # An estimate's size says little of the amounts in its text, so they are spread out after the join, and no side is sent through the driver.
    requested = request_vehicles.select("request_vehicle_id", "counsel_vehicle_id").distinct().hint("merge")
    quotes = explode_amounts(estimates.join(requested, "request_vehicle_id"), keep=["estimate_id", "counsel_vehicle_id", "created_at"])
    latest = quotes.groupBy("counsel_vehicle_id", "insurer").agg(
        F.max_by(F.struct("estimate_id", "amount"), F.struct("created_at", "estimate_id")).alias("quote"))
    return agreed.join(latest.hint("merge"), ["counsel_vehicle_id", "insurer"]).select(
        "counsel_vehicle_id", "counsel_id", "insurer", F.col("quote.estimate_id").alias("estimate_id"), F.col("quote.amount").alias("quoted_amount"), "premium",
        (F.col("premium") - F.col("quote.amount")).alias("gap"))
