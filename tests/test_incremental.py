"""Laws of the loading and streaming jobs: any split, replays and restarts give the batch result."""

from __future__ import annotations

import os

import compare
import pytest
from pyspark.sql import functions as F

from quoteline import catalog
from quoteline.plans import ingest as IN
from quoteline.plans import loading as LD
from quoteline.plans import reference_sql
from quoteline.sources.tables import read_table
from quoteline.streaming import jobs as ST


def split_into_files(df, folder, name, parts, seed=7, repeat_fraction=0.05):
    """Write ``df`` as ``parts`` files in shuffled order, some rows delivered twice."""
    shuffled = df.withColumn("__part", (F.rand(seed) * parts).cast("int"))
    repeats = df.sample(fraction=repeat_fraction, seed=seed).withColumn("__part", F.lit(parts - 1))
    both = shuffled.unionByName(repeats)
    target = os.path.join(folder, f"{name}.parquet")
    for i in range(parts):
        both.where(F.col("__part") == i).drop("__part").write.mode("overwrite").parquet(os.path.join(target, f"part={i:03d}"))
    return target


def flat_folder(spark, folder, name, files):
    """A folder holding the given part folders' files directly, for a file stream."""
    target = os.path.join(folder, "stream", f"{name}.parquet")
    for i, f in enumerate(files):
        spark.read.parquet(f).write.mode("append").parquet(target)
    return os.path.join(folder, "stream")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_is_idempotent_and_split_invariant(spark, sf001):
    current = read_table(spark, sf001, "counsel_application")
    changes = read_table(spark, sf001, "counsel_application_changes")
    once = IN.merge_changes(current, changes)
    again = IN.merge_changes(once, changes)
    assert sorted_rows(once) == sorted_rows(again)
    # The versions of one consultation come in different batches.
    first, second = (changes.where(F.pmod(F.xxhash64(*changes.columns), F.lit(2)) == k) for k in (0, 1))
    stepwise = IN.merge_changes(IN.merge_changes(current, second), first)
    key_time = "counsel_id", F.coalesce("updated_at", "created_at").alias("t")
    assert sorted_rows(stepwise.select(*key_time)) == sorted_rows(once.select(*key_time))
    assert once.groupBy("counsel_id").count().where("count > 1").count() == 0


def test_merge_keeps_newer_current_rows_and_prefers_changes_on_ties(spark):
    cols = "counsel_id bigint, counsel_status string, updated_at timestamp_ntz, created_at timestamp_ntz"
    import datetime as dt

    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    current = spark.createDataFrame([(1, "A", t1, t0), (2, "A", t0, t0), (3, "A", None, t0)], cols)
    changes = spark.createDataFrame([(1, "stale", t0, t0), (2, "tie", t0, t0), (3, "new", t1, t0), (4, "insert", None, t1)], cols)
    merged = {r["counsel_id"]: r["counsel_status"] for r in IN.merge_changes(current, changes).collect()}
    assert merged == {1: "A", 2: "tie", 3: "new", 4: "insert"}


def test_history_append_replays_and_splits(spark, sf001, scratch):
    log = read_table(spark, sf001, "counsel_status_log")
    halves = [log.where(F.col("log_id") % 2 == 0), log.where(F.col("log_id") % 2 == 1)]
    for batch in halves[1], halves[0].unionByName(halves[1].limit(50)), halves[0]:
        LD.load_table(spark, scratch, "counsel_status_log", batch)
    history = LD.current_copy(spark, scratch, "counsel_status_log")
    assert history.count() == log.dropDuplicates(["log_id"]).count()
    assert sorted_rows(history) == sorted_rows(log.distinct())


@pytest.mark.parametrize("job,name,batch_sql,key", [
    ("stream_status_milestones", "counsel_status_log", "status_milestones", "counsel_id"),
    ("stream_point_balances", "ad_point_transactions", "point_balances", "user_id"),
])
@pytest.mark.parametrize("compact_every", [50, 3])
def test_stream_equals_batch_after_restart(spark, sf001, scratch, job, name, batch_sql, key, compact_every):
    parts = 4
    split = split_into_files(read_table(spark, sf001, name), scratch, name, parts)
    files = [os.path.join(split, f"part={i:03d}") for i in range(parts)]
    work = os.path.join(scratch, "work")
    fn = getattr(ST, job)
    # First run sees half the files; the restart sees all of them.
    fn(spark, flat_folder(spark, os.path.join(scratch, "a"), name, files[:2]), work, 1, compact_every)
    source = flat_folder(spark, os.path.join(scratch, "a"), name, files[2:])
    result = fn(spark, source, work, 1, compact_every)
    assert result.groupBy(key).count().where("count > 1").count() == 0
    con = compare.duck(sf001)
    problem = compare.diff(result, con, reference_sql(batch_sql))
    assert problem is None, problem


def test_stream_daily_channel_counts_match_batch(spark, sf001, scratch):
    split = split_into_files(read_table(spark, sf001, "counsel_application"), scratch, "counsel_application", 3)
    files = [os.path.join(split, f"part={i:03d}") for i in range(3)]
    source = flat_folder(spark, os.path.join(scratch, "a"), "counsel_application", files)
    result = ST.stream_daily_channel_counts(spark, source, os.path.join(scratch, "work"), 1)
    expected = (
        read_table(spark, sf001, "counsel_application").dropDuplicates(["counsel_id"])
        .groupBy(F.to_date("created_at").alias("day"), "channel_path").agg(F.count("*").alias("consultations"))
    )
    assert sorted_rows(result) == sorted_rows(expected)


def test_stream_change_merge_equals_batch_merge(spark, sf001, scratch):
    changes = read_table(spark, sf001, "counsel_application_changes")
    split = split_into_files(changes, scratch, "counsel_application_changes", 3)
    files = [os.path.join(split, f"part={i:03d}") for i in range(3)]
    work = os.path.join(scratch, "work")
    start = read_table(spark, sf001, "counsel_application")
    ST.stream_change_merge(spark, start, flat_folder(spark, os.path.join(scratch, "a"), "counsel_application_changes", files[:1]), work, 1)
    source = flat_folder(spark, os.path.join(scratch, "a"), "counsel_application_changes", files[1:])
    streamed = ST.stream_change_merge(spark, start, source, work, 1)
    batch = IN.merge_changes(start, changes)
    key_time = "counsel_id", F.coalesce("updated_at", "created_at").alias("t")
    assert sorted_rows(streamed.select(*key_time)) == sorted_rows(batch.select(*key_time))


SMALL_FILES = {
    "stream_daily_channel_counts": ("counsel_application", "id counsel_id", "timestamp_ntz'2025-01-01' created_at", "'WEB' channel_path"),
    "stream_point_balances": ("ad_point_transactions", "id", "id user_id", "'COMPLETED' status"),
    "stream_status_milestones": ("counsel_status_log", "id log_id", "id counsel_id"),
    "stream_change_merge": ("counsel_application_changes", "id counsel_id", "timestamp_ntz'2025-01-01' created_at"),
}


@pytest.mark.parametrize("job", SMALL_FILES)
def test_small_files_share_a_batch(spark, scratch, job):
    name, *columns = SMALL_FILES[job]
    rows = spark.range(60, numPartitions=6).selectExpr(*columns)
    rows.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    work = os.path.join(scratch, "work")
    start = [read_table(spark, scratch, name).limit(0)] if job == "stream_change_merge" else []
    result = getattr(ST, job)(spark, *start, scratch, work)
    assert result.count() == (1 if job == "stream_daily_channel_counts" else 60)
    assert [f for f in os.listdir(os.path.join(work, "checkpoint", "commits")) if not f.startswith(".")] == ["0"]


def test_conform_twice_writes_the_same_tables(spark, sf001, scratch):
    out = os.path.join(scratch, "conformed")
    first = sorted_rows(IN.conform_sources(spark, sf001, out, tables=("counsel_application", "users")))
    before = sorted_rows(spark.read.parquet(os.path.join(out, "counsel_application")))
    second = sorted_rows(IN.conform_sources(spark, sf001, out, tables=("counsel_application", "users")))
    assert first == second
    assert before == sorted_rows(spark.read.parquet(os.path.join(out, "counsel_application")))
    assert dict((r[0], r[2]) for r in first)["counsel_application"] == read_table(spark, sf001, "counsel_application").distinct().count()


def test_scheduled_run_replaces_and_counts(spark, sf001):
    first = sorted_rows(catalog.scheduled_report_run(spark, sf001))
    second = sorted_rows(catalog.scheduled_report_run(spark, sf001))
    assert first == second
    counts = {r[0]: r[3] for r in first}
    assert counts["dealer_report"] == catalog.dealer_report(spark, sf001).count()
