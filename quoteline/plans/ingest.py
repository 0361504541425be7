"""Conformed extracts, and the rules by which changes are merged.

* ``conform_sources`` reads each extract with its declared schema, keeps its
  distinct rows and writes one conformed table per extract, replacing earlier
  output.
* ``merge_changes`` is the upsert rule: per consultation, the version with the
  greatest ``coalesce(updated_at, created_at)``; at equal time a later source
  beats an earlier one. Splitting or repeating the feed changes nothing but
  which of several distinct changes with the same time is taken.
* ``merge_table`` applies it, or the append of keys not yet held, to any table.

``quoteline.plans.loading`` keeps stored copies current by the same rules.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.sources.schemas import EXTRACTS, SCHEMAS
from quoteline.sources.tables import read_table

# Independent table jobs submitted at the same time.
CONCURRENT_JOBS = 4


# Version time of each mutable extract: its update stamp, else its creation stamp.
VERSION_COLUMNS = {
    "counsel_application": ("updated_at", "created_at"),
    "counsel_vehicle": ("updated_at", "created_at"),
    "customers": ("updated_at", "created_at"),
    "users": ("update_at", "created_at"),
    "manager": ("updated_at", "created_at"),
    "ad_point_transactions": ("updated_at", "created_at"),
    "comparison_request": ("updated_at", "created_at"),
    "common_code": ("updated_at", "created_at"),
}

# Keys of the insert-only extracts, whose rows are appended once and never changed.
INSERT_ONLY_KEYS = {
    "counsel_status_log": "log_id",
    "comparison_estimate": "estimate_id",
    "comparison_request_vehicle": "request_vehicle_id",
    "manager_permission": "id",
}


def version_time(columns=("updated_at", "created_at")):
    """Version time of a row: the first non-NULL of ``columns``."""
    return F.coalesce(*[F.col(c) for c in columns])


def conform_sources(spark: SparkSession, root: str, out: str, tables=EXTRACTS) -> DataFrame:
    """Write the distinct rows of each extract below ``out``; one summary row per extract."""
    def conform(name: str):
        raw = read_table(spark, root, name)
        target = os.path.join(out, name)
        raw.distinct().write.mode("overwrite").parquet(target)
        written = spark.read.schema(SCHEMAS[name]).parquet(target)
        return name, raw.count(), written.count()

    # The extracts are independent; submitting their jobs concurrently keeps
    # the executors busy while small tables finish.
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        summary = list(pool.map(conform, tables))
    return spark.createDataFrame(summary, "table_name string, rows_read bigint, rows_written bigint")


def merge_changes(current: DataFrame, *changes: DataFrame, key: str = "counsel_id",
                  time_columns=("updated_at", "created_at")) -> DataFrame:
    """Upsert each of ``changes`` into ``current``: one row per ``key``, its latest version.

    Versions of the same time go to the last source that has one. ``max_by``
    over (version time, source, row hash) is a partial aggregate, so the merge
    is one shuffle on the key.
    """
    cols = current.columns
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    both = current.select(*cols, F.lit(0).alias("source"))
    for number, source in enumerate(changes, 1):
        both = both.unionByName(source.select(*cols, F.lit(number).alias("source")))
    rank = F.struct(version_time(time_columns).alias("t"), F.col("source"), row_hash.alias("h"))
    best = both.groupBy(key).agg(F.max_by(F.struct(*cols), rank).alias("row"))
    return best.select("row.*")


def merge_table(name: str, current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change extract to table ``name``: upsert for mutable tables, append for insert-only ones."""
    if name in INSERT_ONLY_KEYS:
        return current.unionByName(append_new_log_rows(current, changes, INSERT_ONLY_KEYS[name]))
    key = current.columns[0]
    return merge_changes(current, changes, key=key, time_columns=VERSION_COLUMNS.get(name, ("updated_at", "created_at")))


def append_new_log_rows(history: DataFrame | None, batch: DataFrame, key: str = "log_id") -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not yet in ``history``, one per key."""
    fresh = batch.dropDuplicates([key])
    if history is not None:
        fresh = fresh.join(history.select(key), key, "left_anti")
    return fresh
