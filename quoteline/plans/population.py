"""Shared row populations of the contract and cancellation lists.

The lists are at vehicle grain: one row per live vehicle of a qualifying
consultation, joined to its customer (inner, live only), its dealer (left)
and its counsel manager (left). Dealer exclusions are applied after the left
join: filtering the dealers first would turn an excluded dealer into "no
dealer" and keep the row.

Join strategy: consultations, milestones and vehicles are all keyed by
``counsel_id`` and share one hash partitioning; customers and dealers are
joined on their own keys. Spark picks broadcast or sort-merge from the measured
size of a side, and AQE splits a skewed dealer partition. Consultations without
dealer are dealt out evenly instead of meeting in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.predicates import is_false, is_live, is_true, not_test_name
from quoteline.sources.tables import Sources


def dealer_columns(users: DataFrame) -> DataFrame:
    """Dealer attributes under names that cannot clash with consultation columns."""
    return users.select(
        F.col("id").alias("dealer_id"),
        F.col("user_name").alias("dealer_name"),
        F.col("user_id").alias("dealer_login_id"),
        "business_type",
        "business_sub_type",
        F.col("is_deleted").alias("dealer_is_deleted"),
        F.col("business_card_status").alias("card_status"),
        F.col("is_performance_exclude").alias("dealer_perf_exclude"),
        F.col("manager_id").alias("dealer_manager_id"),
    )


def staff(managers: DataFrame, prefix: str) -> DataFrame:
    """The staff table with prefixed columns."""
    return managers.select(F.col("id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"))


def customer_columns(customers: DataFrame, live=is_live) -> DataFrame:
    return customers.where(live("is_deleted")).select(
        "customer_id",
        "customer_name",
        F.col("customer_phone_number").alias("customer_phone"),
    )


def vehicle_columns(vehicles: DataFrame, live=is_live) -> DataFrame:
    return vehicles.where(live("is_deleted")).select(
        "counsel_id",
        "counsel_vehicle_id",
        F.col("license_plate_number").alias("plate"),
        "vin",
        "contract_amount",
        "exist_insurer_code",
        "registration_type",
    )


def current_dealer_ok() -> F.Column:
    """No matching dealer, or a dealer that is live, not rejected and not performance-excluded."""
    return F.col("dealer_id").isNull() | (
        is_live("dealer_is_deleted")
        & (F.coalesce(F.col("card_status"), F.lit("")) != "REJECTED")
        & ~is_true("dealer_perf_exclude")
    )


def legacy_dealer_ok() -> F.Column:
    """The production rule: a NULL card status drops the row and only '반려' counts as rejected."""
    return F.col("dealer_id").isNull() | (is_false("dealer_is_deleted") & (F.col("card_status") != "반려"))


def _dealer_of_consultation() -> F.Column:
    """Join condition on the dealer. Without one the key is a number that depends on the consultation and matches nobody."""
    nobody = -1 - F.pmod("counsel_id", F.lit(1000))
    return (F.coalesce(F.col("user_id"), nobody) == F.col("dealer_id")) & F.col("user_id").isNotNull()


def vehicle_rows(consultations: DataFrame, src: Sources, live=is_live, dealer_ok=current_dealer_ok,
                 with_dealer_manager: bool = False) -> DataFrame:
    """Vehicle-grain rows of ``consultations`` with customer, dealer and counsel manager."""
    rows = (
        consultations.join(vehicle_columns(src.vehicles(), live), "counsel_id", "inner")
        .join(customer_columns(src.customers(), live), "customer_id", "inner")
        .join(dealer_columns(src.users()), _dealer_of_consultation(), "left")
        .join(staff(src.managers(), "cm"), F.col("counsel_manager_id") == F.col("cm_id"), "left")
    )
    if with_dealer_manager:
        rows = rows.join(staff(src.managers(), "dm"), F.col("dealer_manager_id") == F.col("dm_id"), "left")
    return rows.where(dealer_ok() & not_test_name("cm_name"))
