"""Erasing deleted customers' personal data from every table that holds a copy of it."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.predicates import is_true
from quoteline.sources.tables import Sources

# Personal columns to erase, by table.
ERASED = {
    "customers": ("customer_name", "customer_phone_number", "customer_sub_phone_number"),
    "ad_point_transactions": ("customer_name", "customer_phone_number"),
    "counsel_vehicle": ("license_plate_number", "vin"),
    "comparison_request_vehicle": ("owner_name", "license_plate_number", "vin"),
    "comparison_estimate": ("owner_name",),
}


def _marked(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``_erase`` set where ``column`` is one of ``ids`` (a single column), or was set before."""
    ids = ids.select(F.col(ids.columns[0]).alias("_id"), F.lit(True).alias("_found")).where("_id is not null").distinct()
    before = F.col("_erase") if "_erase" in rows.columns else F.lit(False)
    return rows.join(ids, F.col(column) == F.col("_id"), "left").withColumn("_erase", before | F.coalesce("_found", F.lit(False))).drop("_id", "_found")


def affected_rows(src: Sources) -> dict[str, DataFrame]:
    """The five tables with ``_erase``: whether the row holds data of a deleted customer.

    The trail goes from customers to their consultations, those consultations'
    vehicles, the quote requests for these vehicles, and the estimates for either.
    """
    customers = src.customers().where(is_true("is_deleted")).select("customer_id")
    consultations = src.applications(["counsel_id", "customer_id"]).join(customers.distinct(), "customer_id", "left_semi").select("counsel_id")
    vehicles = _marked(src.vehicles(), "counsel_id", consultations)
    requested = _marked(src.request_vehicles(), "counsel_vehicle_id", vehicles.where("_erase").select("counsel_vehicle_id"))
    estimates = _marked(src.estimates(), "request_vehicle_id", requested.where("_erase").select("request_vehicle_id"))
    return {
        "customers": src.customers().withColumn("_erase", is_true("is_deleted")),
        "ad_point_transactions": _marked(src.ledger(), "customer_id", customers),
        "counsel_vehicle": vehicles,
        "comparison_request_vehicle": requested,
        "comparison_estimate": _marked(estimates, "counsel_id", consultations),
    }


def erase_deleted_customers(src: Sources, out: str) -> DataFrame:
    """Write the list of rows to change, with how many values each loses, and the five tables with the data erased.

    The list names rows only, never what they held. The tables are written from
    it, so a run that stops can be repeated. All lies below ``out``.
    """
    spark, lists = src.spark, []
    for table, marked in affected_rows(src).items():
        lost = sum((F.col(c).isNotNull().cast("int") for c in ERASED[table]), F.lit(0)).cast("bigint")
        lists.append(marked.where("_erase").select(F.lit(table).alias("table_name"), F.col(marked.columns[0]).alias("row_id"), lost.alias("values_erased")))
    path = os.path.join(out, "changed_rows")
    reduce(DataFrame.unionByName, lists).where("values_erased > 0").write.mode("overwrite").parquet(path)
    changed = spark.read.parquet(path)
    for table, columns in ERASED.items():
        rows, ids = src.raw(table), changed.where(F.col("table_name") == table).select("row_id")
        marked = _marked(rows, rows.columns[0], ids)
        marked.withColumns({c: F.when(~F.col("_erase"), F.col(c)) for c in columns}).select(*rows.columns).write.mode("overwrite").parquet(os.path.join(out, table))
    return changed
