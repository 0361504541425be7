"""The analysts' table: one wide row for each live consultation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.predicates import is_live
from quoteline.operators.codes import with_dated_labels
from quoteline.operators.deals import live_vehicles
from quoteline.operators.ledger import ACCUMULATE, completed
from quoteline.operators.lifecycle import cancellation_times, pending_times
from quoteline.sources.tables import Sources

LABELS = {
    "channel_label": ("CHANNEL", "channel_path"),
    "insurer_label": ("INSURER", "join_insurer_code"),
    "usage_label": ("VEHICLE_USAGE", "vehicle_usage_code"),
    "dealer_type_label": ("BUSINESS_TYPE", "business_type"),
}
COUNTED = ("vehicles", "premium", "estimates", "points_credited")


def consultation_mart(src: Sources) -> DataFrame:
    """Consultations with the code names of the day they were created, milestones, vehicles, premium, quotes and credited points.

    Every other table is reduced to one row for each consultation first, on the
    key that the joins use, so nothing that is missing or repeated there drops
    or repeats a consultation.
    """
    rows = src.applications(["counsel_id", "customer_id", "user_id", "created_at", "counsel_status", "channel_path", "join_insurer_code",
                             "vehicle_usage_code", "is_deleted"]).where(is_live("is_deleted"))
    parts = [
        pending_times(src.log_events()),
        cancellation_times(src.log_events()),
        live_vehicles(src.vehicles()).groupBy("counsel_id").agg(F.count("*").alias("vehicles"), F.sum("contract_amount").alias("premium")),
        src.estimates().groupBy("counsel_id").agg(F.count("*").alias("estimates"), F.min("created_at").alias("first_estimate_at")),
        completed(src.ledger()).where(F.col("type") == ACCUMULATE).groupBy("counsel_id").agg(F.sum("amount").alias("points_credited")),
    ]
    for part in parts:
        rows = rows.join(part, "counsel_id", "left")
    dealers = src.users().groupBy(F.col("id").alias("dealer_id")).agg(F.min("business_type").alias("business_type"))
    rows = rows.join(dealers, F.col("user_id") == F.col("dealer_id"), "left")
    rows = with_dated_labels(rows, src.codes(), LABELS, F.to_date("created_at"))
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in COUNTED})
    return rows.select("counsel_id", "customer_id", "user_id", "created_at", "counsel_status", *LABELS, "pending_at", "cancelled_at", "vehicles", "premium",
                       "estimates", "first_estimate_at", "points_credited")
