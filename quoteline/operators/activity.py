"""Trailing activity of a dealer: other contracts in the 60 days before each one.

The count for a contract at time t is the number of the same dealer's
contracts in [t - 60 days, t). A window partitioned by dealer would put all
contracts of a dealer into one task, and a single dealer can hold a large
share of all contracts. Instead time is cut into fixed buckets (one hour by
default, which divides 60 days evenly):

* buckets strictly between the bucket of t - 60 days and the bucket of t are
  covered whole, so their contracts are summed from per-(dealer, bucket)
  counts with a range window over bucket numbers. That window sees one row
  per non-empty bucket of a dealer, a few thousand per year at most;
* the bucket of t contributes its contracts strictly earlier than t;
* the bucket of t - 60 days contributes its contracts at or after t - 60 days.

The last two are windows partitioned by (dealer, bucket), so no task ever
holds more than one dealer-hour of contracts. The result equals the
self-join of the definition, without its quadratic pair count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.predicates import ntz
from quoteline.functions.times import MICROS_PER_DAY, epoch_micros

WINDOW_DAYS = 60


def prior_activity(contracts: DataFrame, days: int = WINDOW_DAYS, bucket_seconds: int = 3600,
                   counts_only: bool = False) -> DataFrame:
    """``counsel_id, user_id, deal_at, prev_60d_count`` for every contract.

    With ``counts_only`` just ``counsel_id, prev_60d_count`` is returned, and
    only for contracts with a dealer and a deal time (the others count 0), to
    be left-joined by a caller that already holds the contracts.

    ``contracts`` holds one row per contract with ``counsel_id``, ``user_id``
    and ``deal_at``. A NULL dealer or deal time gives 0, and contracts with a
    NULL deal time are never counted.

    Each contract is read once and exploded into two rows: itself in its own
    bucket, and a probe at the same offset in the bucket 60 days earlier. One
    window pass per (dealer, bucket), ordered by offset, then gives both the
    contracts strictly before each contract and those at or after each probe,
    plus the bucket's size for the whole-bucket sums.
    """
    bucket_micros = bucket_seconds * 1_000_000
    span_micros = days * MICROS_PER_DAY
    if span_micros % bucket_micros:
        raise ValueError("bucket_seconds must divide the window length")
    span_buckets = span_micros // bucket_micros

    t = epoch_micros("deal_at")
    bucket = F.floor(t / F.lit(bucket_micros))
    active = F.col("user_id").isNotNull() & F.col("deal_at").isNotNull()
    rows = contracts.where(active).select(
        "counsel_id",
        "user_id",
        (t - bucket * F.lit(bucket_micros)).alias("offset"),
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("is_deal"), bucket.alias("bucket")),
                F.struct(F.lit(0).alias("is_deal"), (bucket - F.lit(span_buckets)).alias("bucket")),
            )
        ).alias("row"),
    ).select("counsel_id", "user_id", "offset", "row.is_deal", "row.bucket")

    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("offset")
    counted = rows.select(
        "counsel_id",
        "user_id",
        "bucket",
        "is_deal",
        # For a contract: contracts of the bucket strictly earlier (ties at the same instant excluded).
        F.sum("is_deal").over(in_bucket.rangeBetween(Window.unboundedPreceding, -1)).alias("before"),
        # For a probe: contracts of the bucket 60 days back at or after the same offset.
        F.sum("is_deal").over(in_bucket.rangeBetween(0, Window.unboundedFollowing)).alias("at_or_after"),
        F.sum("is_deal").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("bucket_n"),
    )

    # Whole buckets strictly between: one row per non-empty (dealer, bucket).
    per_bucket = counted.where(F.col("is_deal") == 1).groupBy("user_id", "bucket").agg(F.max("bucket_n").alias("n"))
    by_dealer = Window.partitionBy("user_id").orderBy("bucket").rangeBetween(-(span_buckets - 1), -1)
    whole = per_bucket.select("user_id", "bucket", F.coalesce(F.sum("n").over(by_dealer), F.lit(0)).alias("whole"))

    deal_side = counted.where(F.col("is_deal") == 1).join(whole, ["user_id", "bucket"], "left").select(
        "counsel_id", (F.coalesce("before", F.lit(0)) + F.coalesce("whole", F.lit(0))).alias("n")
    )
    probe_side = counted.where(F.col("is_deal") == 0).select("counsel_id", F.coalesce("at_or_after", F.lit(0)).alias("n"))
    totals = deal_side.unionByName(probe_side).groupBy("counsel_id").agg(F.sum("n").cast("bigint").alias("prev_60d_count"))
    if counts_only:
        return totals

    return contracts.select("counsel_id", "user_id", "deal_at").join(totals, "counsel_id", "left").select(
        "counsel_id", "user_id", "deal_at", F.coalesce("prev_60d_count", F.lit(0)).cast("bigint").alias("prev_60d_count")
    )


def active_dealers_as_of(contracts: DataFrame, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    """Dealers that count as active on ``as_of``: a contract in ``[as_of - days, as_of)``.

    ``contracts`` needs ``user_id`` and ``deal_at``. The period filter is
    pushed towards the scan and the count is a partial aggregate per dealer.
    """
    end = ntz(as_of)
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    recent = contracts.where(F.col("user_id").isNotNull() & (F.col("deal_at") >= start) & (F.col("deal_at") < end))
    return recent.groupBy("user_id").agg(
        F.count("*").alias("contracts"),
        F.max("deal_at").alias("last_deal_at"),
    )
