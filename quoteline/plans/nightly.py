"""The nightly run: merge the day's changes, rebuild the reports, publish them together.

Each run writes its reports to a folder of its own. They become the published
ones by one row that is added to ``published`` after the last report is
complete, so readers see either all reports of a run or none, and a run that
stops leaves the earlier ones in place.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.plans.loading import current_copy, load_table
from quoteline.plans.reports import cancellation_report, contract_report, dealer_report
from quoteline.sources.tables import Sources

COMPARED = ("deal_count", "self_family_count", "total_premium", "first_deal_at", "last_deal_at")


def published_run(spark: SparkSession, out: str) -> int | None:
    """Number of the run whose reports are published, or None before the first."""
    try:
        return spark.read.schema("run bigint").parquet(os.path.join(out, "published")).agg(F.max("run")).first()[0]
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published_report(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A report as last published."""
    return spark.read.parquet(os.path.join(out, f"run={published_run(spark, out)}", name))


def publish(spark: SparkSession, out: str, reports: dict[str, DataFrame]) -> None:
    """Write all ``reports`` and then make them the published ones."""
    run = (published_run(spark, out) or 0) + 1
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(os.path.join(out, f"run={run}", name))
    spark.createDataFrame([(run,)], "run bigint").coalesce(1).write.mode("append").parquet(os.path.join(out, "published"))


def moved_figures(old: DataFrame, new: DataFrame, columns=COMPARED) -> DataFrame:
    """Members whose ``columns`` differ between two dealer reports, with both values; NULL equals NULL."""
    sides = [report.select("member_id", *[F.col(c).alias(f"{side}_{c}") for c in columns]) for side, report in (("old", old), ("new", new))]
    same = F.lit(True)
    for c in columns:
        same &= F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    pairs = [f"{side}_{c}" for c in columns for side in ("old", "new")]
    return sides[0].join(sides[1], "member_id", "full").where(~same).select("member_id", *pairs)


def nightly_refresh(src: Sources, warehouse: str, out: str) -> DataFrame:
    """Merge the change feed, publish the three reports from the merged table, and list the members whose figures moved."""
    spark = src.spark
    load_table(spark, warehouse, "counsel_application", src.raw("counsel_application"), src.changes())
    merged = src.with_table("counsel_application", current_copy(spark, warehouse, "counsel_application"))
    publish(spark, out, {"dealer_report": dealer_report(merged), "contract_report": contract_report(merged), "cancellation_report": cancellation_report(merged)})
    return moved_figures(dealer_report(src, ordered=False), published_report(spark, out, "dealer_report"))
