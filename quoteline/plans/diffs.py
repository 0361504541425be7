"""Differences between report generations.

A full outer join on the report key, with NULL-safe comparison of the chosen
measures; identical rows drop out. Both inputs are keyed (one row per key),
so the join never fans out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.plans.legacy import legacy_contract_report, legacy_dealer_report
from quoteline.plans.reports import contract_report, dealer_report
from quoteline.sources.tables import Sources


def report_diff(legacy: DataFrame, current: DataFrame, key: str, measures: list[str], carry: list[str] | None = None) -> DataFrame:
    """Keys present in one side only, or in both with a differing measure."""
    carry = carry or []
    def side(df: DataFrame, name: str) -> DataFrame:
        cols = [key, F.lit(True).alias(f"in_{name}")]
        cols += [F.col(c).alias(f"{name}__{c}") for c in carry]
        cols += [F.col(m).alias(f"{name}_{m}") for m in measures]
        return df.select(*cols)

    left, right = side(legacy, "legacy"), side(current, "current")
    joined = left.join(right, key, "full").withColumns(
        {"in_legacy": F.coalesce("in_legacy", F.lit(False)), "in_current": F.coalesce("in_current", F.lit(False))}
    )
    differs = reduce(
        lambda a, b: a | b,
        [~F.col(f"legacy_{m}").eqNullSafe(F.col(f"current_{m}")) for m in measures],
        F.col("in_legacy") != F.col("in_current"),
    )
    out = joined.where(differs)
    for c in carry:
        out = out.withColumn(c, F.coalesce(F.col(f"current__{c}"), F.col(f"legacy__{c}")))
    return out


def report_diff_dealers(src: Sources) -> DataFrame:
    measures = ["deal_count", "total_premium", "first_deal_at", "last_deal_at"]
    diff = report_diff(legacy_dealer_report(src, ordered=False), dealer_report(src, ordered=False), "member_id", measures)
    return diff.select("member_id", "in_legacy", "in_current", *[f"{side}_{m}" for m in measures for side in ("legacy", "current")])


def report_diff_contracts(src: Sources) -> DataFrame:
    measures = ["deal_date", "premium"]
    diff = report_diff(
        legacy_contract_report(src, ordered=False), contract_report(src, ordered=False), "counsel_vehicle_id", measures, ["counsel_id"]
    )
    return diff.select(
        "counsel_vehicle_id", "counsel_id", "in_legacy", "in_current",
        *[f"{side}_{m}" for m in measures for side in ("legacy", "current")],
    )
