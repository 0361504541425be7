"""Advertising-point ledger: balances, usage and replays.

The ledger stores a running balance on every entry. The current balance is
that of the completed entry with the highest id (ledger order, not time):
``max_by`` over the id is a partial aggregate, so even a dealer holding a
large share of the ledger is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.predicates import ntz

from quoteline.functions.times import month_start

COMPLETED = "COMPLETED"
ACCUMULATE = "ACCUMULATE"
WITHDRAW = "WITHDRAW"


def completed(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("status") == COMPLETED)


def point_balances(ledger: DataFrame) -> DataFrame:
    """Per dealer with a completed entry: balance, points used and points earned."""
    kind = F.col("type")
    return completed(ledger).groupBy("user_id").agg(
        F.max_by("remaining_amount", "id").alias("point_balance"),
        F.coalesce(F.sum(F.when(kind == WITHDRAW, F.col("amount"))), F.lit(0)).cast("bigint").alias("points_used"),
        F.coalesce(F.sum(F.when(kind == ACCUMULATE, F.col("amount"))), F.lit(0)).cast("bigint").alias("points_earned"),
    )


def point_balance_as_of(ledger: DataFrame, as_of) -> DataFrame:
    rows = completed(ledger).where(F.col("created_at") <= ntz(as_of))
    return rows.groupBy("user_id").agg(
        F.max_by("remaining_amount", "id").alias("point_balance"), F.count("*").alias("entries")
    )


def balance_mismatches(users: DataFrame, ledger: DataFrame) -> DataFrame:
    latest = completed(ledger).groupBy("user_id").agg(F.max_by("remaining_amount", "id").alias("remaining_amount"))
    joined = users.select("id", "user_name", "ad_point").join(latest, users["id"] == latest["user_id"], "inner")
    return joined.where(F.col("ad_point") != F.col("remaining_amount")).select(
        "id", "user_name", "ad_point", "remaining_amount", (F.col("ad_point") - F.col("remaining_amount")).alias("diff")
    )


def ledger_balance_replay(ledger: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Completed entries whose stored balance differs from a replay in ledger order.

    The replayed balance is a running sum per dealer in id order. A running
    window per dealer would sort a dealer's whole ledger in one task, so the
    sum is split in two: ids are cut into blocks of ``block_size``; a running
    window within (dealer, block) gives the in-block sum, and a running sum
    over the dealer's per-block totals (one row per block) gives the carry from
    earlier blocks.
    """
    signed = F.when(F.col("type") == ACCUMULATE, F.col("amount")).when(F.col("type") == WITHDRAW, -F.col("amount")).otherwise(0)
    rows = completed(ledger).select(
        "id", "user_id", "remaining_amount", signed.alias("delta"), F.floor(F.col("id") / block_size).alias("block")
    )
    in_block = Window.partitionBy("user_id", "block").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    partial = rows.withColumn("in_block", F.sum("delta").over(in_block))
    totals = rows.groupBy("user_id", "block").agg(F.sum("delta").alias("total"))
    earlier = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("user_id", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carry"))
    replay = partial.join(carry, ["user_id", "block"], "inner").withColumn(
        "replayed_balance", (F.col("carry") + F.col("in_block")).cast("bigint")
    )
    return replay.where(F.col("remaining_amount") != F.col("replayed_balance")).select(
        "id", "user_id", "remaining_amount", "replayed_balance"
    )


def dealer_point_flows_monthly(ledger: DataFrame) -> DataFrame:
    status, kind, amount = F.col("status"), F.col("type"), F.col("amount")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, amount)), F.lit(0)).cast("bigint")

    return ledger.groupBy("user_id", month_start("created_at").alias("month")).agg(
        total((kind == ACCUMULATE) & (status == COMPLETED)).alias("earned"),
        total((kind == WITHDRAW) & (status == COMPLETED)).alias("used"),
        total(status == "PENDING").alias("pending"),
        total(status == "REJECTED").alias("rejected"),
    )


def point_liability_monthly(ledger: DataFrame) -> DataFrame:
    """Per month end: the balance of all dealers, split into what is owed to dealers and what they have overdrawn.

    Each dealer's months with completed entries give the changes of the
    positive and of the negative part of their balance. Adding up the changes
    gives every month end, so no row per dealer and month is ever made.
    """
    kind = F.col("type")
    net = F.coalesce(F.sum(F.when(kind == ACCUMULATE, F.col("amount")).when(kind == WITHDRAW, -F.col("amount"))), F.lit(0))
    months = completed(ledger).groupBy("user_id", month_start("created_at").alias("month")).agg(net.alias("net"))
    after = F.sum("net").over(Window.partitionBy("user_id").orderBy("month"))
    moves = months.select("month", "net", after.alias("after")).withColumn("before", F.col("after") - F.col("net"))

    def change(part) -> F.Column:
        return F.sum(part(F.col("after")) - part(F.col("before")))

    per_month = moves.groupBy("month").agg(
        change(lambda b: F.greatest(b, F.lit(0))).alias("owed"), change(lambda b: F.least(b, F.lit(0))).alias("overdrawn"),
        change(lambda b: (b > 0).cast("int")).alias("dealers_owed"))
    calendar = per_month.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month")  # one row for each month
    ends = calendar.join(per_month, "month", "left").select(
        "month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("owed", "overdrawn", "dealers_owed")])
    return ends.select("month", (F.col("owed") + F.col("overdrawn")).alias("balance"), "owed", "overdrawn", "dealers_owed")


def cancelled_point_credits(ledger: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Per cancelled consultation and credited member: points credited so far, to be reclaimed.

    ``cancelled`` has ``counsel_id`` and ``cancelled_at``. Credits are added up
    before the join, so repeated consultation rows can't change a sum.
    """
    credits = completed(ledger).where((F.col("type") == ACCUMULATE) & F.col("counsel_id").isNotNull()).groupBy("counsel_id", "user_id").agg(
        F.count("*").alias("credits"), F.sum("amount").alias("credited_points"), F.max("created_at").alias("last_credited_at"))
    once = cancelled.groupBy("counsel_id").agg(F.max("cancelled_at").alias("cancelled_at"))
    return credits.join(once, "counsel_id").select("counsel_id", "user_id", "credits", "credited_points", "last_credited_at", "cancelled_at")
