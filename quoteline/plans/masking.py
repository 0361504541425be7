"""Copies of the tables for analysts, with every personal column replaced by tokens.

The policy is data: which column of which table holds what kind of personal
value. Everything else is copied as it is.
"""

from __future__ import annotations

import os
import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.privacy import token
from quoteline.sources.tables import Sources

# Personal columns by table, and the kind of value each holds (see ``quoteline.functions.privacy.SAME_FORM``).
POLICY = {
    "customers": {"customer_name": "name", "customer_phone_number": "phone", "customer_sub_phone_number": "phone"},
    "ad_point_transactions": {"customer_name": "name", "customer_phone_number": "phone"},
    "counsel_vehicle": {"license_plate_number": "plate", "vin": "vin"},
    "comparison_request_vehicle": {"owner_name": "name", "license_plate_number": "plate", "vin": "vin"},
    "comparison_estimate": {"owner_name": "name"},
    "users": {"phone": "phone", "email": "email"},
    "manager": {"phone": "phone", "email": "email"},
}

# Session setting that names the key of the tokens. Exports with the same key can be joined with each other.
KEY_CONF = "quoteline.masking.key"

SUMMARY = "table_name string, column_name string, row_count bigint, masked_count bigint"


def masked(rows: DataFrame, columns: dict[str, str], key: str) -> DataFrame:
    return rows.withColumns({name: token(name, kind, key) for name, kind in columns.items()})


def masked_export(src: Sources, out: str, policy: dict[str, dict[str, str]] = POLICY, key: str | None = None) -> DataFrame:
    """Write a masked copy of each table of ``policy`` below ``out``; one row for each masked column.

    Without ``key`` and ``quoteline.masking.key``, the tokens get a new random
    key that is kept nowhere: they are equal within this export only.
    """
    spark = src.spark
    key = key or spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)

    def export(table: str) -> list[tuple]:
        columns, path = policy[table], os.path.join(out, table)
        masked(src.raw(table), columns, key).write.mode("overwrite").parquet(path)
        counts = spark.read.schema(src.raw(table).schema).parquet(path).agg(F.count("*"), *[F.count(c) for c in columns]).first()
        return [(table, column, counts[0], count) for column, count in zip(columns, counts[1:], strict=True)]

    with ThreadPoolExecutor(max_workers=4) as pool:
        return spark.createDataFrame([row for rows in pool.map(export, policy) for row in rows], SUMMARY)
