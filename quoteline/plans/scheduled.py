"""Scheduled monthly run: the three reports for the month before the run date.

Each report is written under ``<out>/period=<yyyy-MM>/<report>`` with
overwrite, so running again for the same date replaces the earlier output
instead of adding to it, and a run that stopped half-way is completed by
running it again. The returned summary counts the rows actually written.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from quoteline.plans.reports import cancellation_report, contract_report, dealer_report
from quoteline.sources.sinks import write_report
from quoteline.sources.tables import Sources

REPORTS = ("dealer_report", "contract_report", "cancellation_report")


def previous_month(run_date: dt.date) -> tuple[dt.date, dt.date]:
    end = run_date.replace(day=1)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    return start, end


def scheduled_report_run(spark: SparkSession, src: Sources, run_date: dt.date, out: str) -> DataFrame:
    start, end = previous_month(run_date)
    folder = os.path.join(out, f"period={start:%Y-%m}")
    start_ts = dt.datetime.combine(start, dt.time())
    end_ts = dt.datetime.combine(end, dt.time())
    reports = {
        "dealer_report": dealer_report(src),
        "contract_report": contract_report(src, start_ts, end_ts),
        "cancellation_report": cancellation_report(src, start_ts, end_ts),
    }
    def write(name: str):
        path = os.path.join(folder, name)
        write_report(reports[name], path)
        return name, start, end, spark.read.parquet(path).count()

    # The three reports are independent jobs; they are submitted together.
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        summary = list(pool.map(write, REPORTS))
    return spark.createDataFrame(summary, "report string, period_start date, period_end date, rows bigint")
