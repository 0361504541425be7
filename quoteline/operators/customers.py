"""Customer records: shared phone numbers and masked exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.privacy import mask_text, normalize_phone


def customer_phone_duplicates(customers: DataFrame) -> DataFrame:
    """Normalised phone numbers held by two or more distinct customers.

    Shared numbers are found first, from the smallest and greatest customer of
    each, so ids are gathered for these numbers only.
    """
    phones = customers.select("customer_id", normalize_phone("customer_phone_number").alias("phone")).where(
        F.col("phone").isNotNull()
    )
    shared = phones.groupBy("phone").agg((F.min("customer_id") < F.max("customer_id")).alias("shared")).where("shared")
    grouped = phones.join(shared, "phone", "left_semi").groupBy("phone").agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
    return grouped.select("phone", F.size("customer_ids").cast("bigint").alias("customer_cnt"), "customer_ids")


def mask_customer_pii(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        "customer_number",
        "customer_type",
        mask_text("customer_name").alias("customer_name"),
        mask_text("customer_phone_number").alias("customer_phone_number"),
        mask_text("customer_sub_phone_number").alias("customer_sub_phone_number"),
        "is_deleted",
        "created_at",
    )
