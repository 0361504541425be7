"""Current copies of the source tables, kept from repeated deliveries.

A delivery may hold any part of any table, in any order, with late, stale and
repeated rows. Below the warehouse folder lie

* ``arrivals/<table>``: every row version that was new when it came, one
  folder for each load and key range. Rows are only ever added.
* ``current/<table>``: one row for each key. Only key ranges with new arrivals
  are written again, always from all their arrivals.
* ``loads/<table>``: for each finished load its number and the high-water mark,
  the greatest row time so far. The next load starts from it: rows above the
  mark are new, only the others are compared with the current copy.

A load that stops is completed by the next one: its arrivals carry a load
number that was never finished, so their ranges are written again, and rows
that were added twice still give one row.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.functions.predicates import ntz
from quoteline.plans.ingest import INSERT_ONLY_KEYS, VERSION_COLUMNS, version_time
from quoteline.sources.schemas import EXTRACTS, SCHEMAS
from quoteline.sources.tables import read_table

# Keys in one range. Later keys are younger, so new rows fill few ranges.
KEY_SPAN = 5_000_000

# Tables without a reliable key: each delivery replaces the copy.
REPLACED = ("common_code",)

# Extracts that deliver later versions of another table.
CHANGE_FEEDS = {"counsel_application": "counsel_application_changes"}

COPIES = tuple(name for name in EXTRACTS if name not in CHANGE_FEEDS.values())

LOADS = "load bigint, high_water_mark timestamp_ntz"
SUMMARY = "table_name string, row_count bigint, high_water_mark timestamp_ntz"
CONCURRENT_LOADS = 4


def row_time(name: str) -> Column:
    """When a row of table ``name`` was last changed, else created."""
    return version_time(VERSION_COLUMNS.get(name, ("created_at",)))


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _held(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    return _read(spark, os.path.join(warehouse, "current", name), _with(schema, "feed int, key_range bigint"))


def _with(schema, more: str):
    return f"{schema.toDDL()}, {more}"


def current_copy(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The copy of table ``name`` after the last load; empty if none was loaded."""
    return _held(spark, warehouse, name).select(*SCHEMAS[name].names)


def last_load(spark: SparkSession, warehouse: str, name: str):
    """Number and high-water mark of the last finished load of ``name``; (0, NULL) before the first."""
    loads = _read(spark, os.path.join(warehouse, "loads", name), LOADS)
    last = loads.agg(F.max("load").alias("load"), F.max_by("high_water_mark", "load").alias("mark")).first()
    return last["load"] or 0, last["mark"]


def _finish(spark: SparkSession, warehouse: str, name: str, load: int, mark) -> None:
    spark.createDataFrame([(load, mark)], LOADS).coalesce(1).write.mode("append").parquet(os.path.join(warehouse, "loads", name))


def _rank(name: str, load: Column | None = None) -> Column:
    """What decides between rows of one key; the greatest wins, whatever order they came in.

    The latest version counts, of equal times that of the change feed. Rows of
    insert-only tables keep the version that was loaded first.
    """
    order = [row_time(name), F.col("feed")] if name not in INSERT_ONLY_KEYS else [-load] if load is not None else []
    return F.struct(*order, F.xxhash64(*SCHEMAS[name].names))


def _one_per_key(rows: DataFrame, name: str, rank: Column) -> DataFrame:
    columns = [*SCHEMAS[name].names, "feed", "key_range"]
    return rows.groupBy("key_range", F.col(columns[0]).alias("_key")).agg(F.max_by(F.struct(*columns), rank).alias("row")).select("row.*")


def current_rows(versions: DataFrame, name: str) -> DataFrame:
    """The version of each key that counts, of all that arrived.

    Rows are dealt out once, by key range and key: that serves choosing the
    versions as well as writing each range in few files.
    """
    return _one_per_key(versions.repartitionByRange("key_range", SCHEMAS[name].names[0]), name, _rank(name, F.col("load")))


def new_rows(delivered: DataFrame, held: DataFrame, name: str, mark) -> DataFrame:
    """Of the delivered rows (with ``feed`` and ``key_range``), one for each key that the current copy lacks or holds in an older version."""
    key = SCHEMAS[name].names[0]
    rows = _one_per_key(delivered.where(F.col(key).isNotNull()), name, _rank(name))
    if mark is None:
        return rows
    above = row_time(name) > ntz(mark)
    known = held.select(F.col("key_range").alias("_range"), F.col(key).alias("_key"), _rank(name).alias("_held"))
    late = rows.where(~F.coalesce(above, F.lit(False))).withColumn("_rank", _rank(name))
    late = late.join(known, (F.col("key_range") == F.col("_range")) & (F.col(key) == F.col("_key")), "left")
    newer = F.lit(False) if name in INSERT_ONLY_KEYS else F.col("_rank") > F.col("_held")
    return rows.where(above).unionByName(late.where(F.col("_key").isNull() | newer).select(*rows.columns))


def load_table(spark: SparkSession, warehouse: str, name: str, *feeds: DataFrame, key_span: int = KEY_SPAN) -> tuple:
    """Load a delivery of table ``name`` and return (name, rows, high-water mark) of its current copy.

    ``feeds`` are the delivered rows, later feeds beating earlier ones at equal
    time. Rows without key are left out. Delivering anything again changes nothing.
    """
    done, mark = last_load(spark, warehouse, name)
    load, current = done + 1, os.path.join(warehouse, "current", name)
    columns = SCHEMAS[name].names
    delivered = feeds[0].select(*columns, F.lit(0).alias("feed"))
    for number, feed in enumerate(feeds[1:], 1):
        delivered = delivered.unionByName(feed.select(*columns, F.lit(number).alias("feed")))

    if name in REPLACED:
        delivered.distinct().withColumn("key_range", F.lit(0).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(current)
        copy = current_copy(spark, warehouse, name)
        count, mark = copy.agg(F.count("*"), F.max(row_time(name))).first()
        _finish(spark, warehouse, name, load, mark)
        return name, count, mark

    arrivals = os.path.join(warehouse, "arrivals", name)
    delivered = delivered.withColumn("key_range", F.floor(F.col(columns[0]) / key_span))
    fresh = new_rows(delivered, _held(spark, warehouse, name), name, mark)
    fresh.write.mode("append").partitionBy("key_range").parquet(os.path.join(arrivals, f"load={load}"))

    versions = _read(spark, arrivals, _with(SCHEMAS[name], "feed int, load bigint, key_range bigint"))
    changed = [r["key_range"] for r in versions.where(F.col("load") == load).select("key_range").distinct().collect()]
    if changed:
        ranges = F.col("key_range").isin(changed)
        current_rows(versions.where(ranges), name).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("key_range").parquet(current)
        latest = _held(spark, warehouse, name).where(ranges).agg(F.max(row_time(name))).first()[0]
        mark = max((t for t in (mark, latest) if t is not None), default=None)
        _finish(spark, warehouse, name, load, mark)
    return name, current_copy(spark, warehouse, name).count(), mark


def load_delivery(spark: SparkSession, folder: str, warehouse: str, tables=COPIES, key_span: int = KEY_SPAN) -> DataFrame:
    """Load the extracts in ``folder`` into the warehouse; one summary row for each copy.

    ``tables`` names the copies to load where a delivery doesn't hold all.
    """
    def load(name: str) -> tuple:
        feeds = [name, *([CHANGE_FEEDS[name]] if name in CHANGE_FEEDS else [])]
        return load_table(spark, warehouse, name, *[read_table(spark, folder, feed) for feed in feeds], key_span=key_span)

    # The tables are independent; small ones don't wait for large ones.
    with ThreadPoolExecutor(max_workers=CONCURRENT_LOADS) as pool:
        return spark.createDataFrame(list(pool.map(load, tables)), SUMMARY)
