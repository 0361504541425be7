"""Current copies kept from deliveries: splits, late rows, stops half-way, and what is written again."""

from __future__ import annotations

import glob
import os

import pytest
from builders import consultation, log_row, ts, write_extracts
from pyspark.sql import functions as F

from quoteline import catalog
from quoteline.plans import loading as LD
from quoteline.plans.ingest import merge_changes
from quoteline.sources.schemas import SCHEMAS
from quoteline.sources.tables import read_table


def frame(spark, name, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS[name].names) for row in rows], SCHEMAS[name])


def version(key, status, at):
    return consultation(key, status, updated_at=ts(at))


def copy_of(spark, warehouse, column="counsel_status", name="counsel_application"):
    rows = LD.current_copy(spark, warehouse, name).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[column] for r in rows}


def test_late_stale_tied_and_repeated_versions(spark, scratch):
    def load(current, changes=()):
        return LD.load_table(spark, scratch, "counsel_application", frame(spark, "counsel_application", current), frame(spark, "counsel_application", changes))

    assert load([version(1, "A", "2025-03-01"), version(1, "A", "2025-03-01"), version(2, "A", "2025-01-05")])[1:] == (2, ts("2025-03-01"))
    # Older than the mark: an unknown key, a newer and an older version; of the same time: a change beats the table's own row.
    late = [version(3, "late", "2024-06-01"), version(2, "newer", "2025-01-06"), version(1, "older", "2025-02-01")]
    assert load(late, [version(2, "change", "2025-01-06")])[1:] == (3, ts("2025-03-01"))
    assert copy_of(spark, scratch) == {1: "A", 2: "change", 3: "late"}
    files = glob.glob(os.path.join(scratch, "**", "*.parquet"), recursive=True)
    assert load(late, [version(2, "change", "2025-01-06")])[1:] == (3, ts("2025-03-01"))
    assert copy_of(spark, scratch) == {1: "A", 2: "change", 3: "late"}
    added = {os.path.relpath(f, scratch).split(os.sep)[0] for f in set(glob.glob(os.path.join(scratch, "**", "*.parquet"), recursive=True)) - set(files)}
    assert added <= {"arrivals"}  # nothing new, so no range and no mark is written


def test_only_key_ranges_with_new_rows_are_written_again(spark, scratch):
    LD.load_table(spark, scratch, "counsel_application", frame(spark, "counsel_application", [version(k, "A", "2025-01-01") for k in range(30)]), key_span=10)
    files = lambda: {f for f in glob.glob(os.path.join(scratch, "current", "*", "*", "*.parquet"))}
    before = files()
    LD.load_table(spark, scratch, "counsel_application", frame(spark, "counsel_application", [version(12, "B", "2025-01-02"), version(3, "B", "2024-01-02")]), key_span=10)
    assert {os.path.basename(os.path.dirname(f)) for f in before - files()} == {"key_range=1"}
    assert copy_of(spark, scratch) == {k: "B" if k == 12 else "A" for k in range(30)}


def test_insert_only_rows_never_change_and_codes_are_replaced(spark, scratch):
    def load(name, rows):
        return LD.load_table(spark, scratch, name, frame(spark, name, rows))[1:]

    load("counsel_status_log", [log_row(5, 1, "FIRST", "2025-01-05")])
    assert load("counsel_status_log", [log_row(5, 1, "AGAIN", "2025-02-05"), log_row(4, 1, "LATE", "2025-01-01"), log_row(None, 1, "NO KEY", "2025-01-01")]) == (2, ts("2025-01-05"))
    assert copy_of(spark, scratch, "new_counsel_status", "counsel_status_log") == {5: "FIRST", 4: "LATE"}
    code = {"group_code": "CHANNEL", "common_code": "CS", "created_at": ts("2024-01-01")}
    assert load("common_code", [code, code, code | {"common_code": "WEB"}]) == (2, ts("2024-01-01"))
    assert load("common_code", [code | {"updated_at": ts("2025-01-01")}]) == (1, ts("2025-01-01"))
    assert load("common_code", []) == (0, None)


@pytest.mark.parametrize("step", ["_one_per_key", "_finish"])
def test_a_stopped_load_is_completed_by_the_next(spark, scratch, monkeypatch, step):
    def load(rows):
        return LD.load_table(spark, scratch, "counsel_application", frame(spark, "counsel_application", rows), key_span=10)

    load([version(k, "A", "2025-01-01") for k in range(20)])
    whole, calls = getattr(LD, step), []

    def stops(*given):
        calls.append(given)
        if len(calls) == (2 if step == "_one_per_key" else 1):  # after the arrivals, or before the mark
            raise RuntimeError("stopped")
        return whole(*given)

    monkeypatch.setattr(LD, step, stops)
    with pytest.raises(RuntimeError, match="stopped"):
        load([version(2, "B", "2025-01-03"), version(11, "B", "2025-01-03")])
    monkeypatch.undo()
    # The stop may have come while ranges were replaced: both are gone from the copy.
    LD._held(spark, scratch, "counsel_application").limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("key_range").parquet(
        os.path.join(scratch, "current", "counsel_application"))
    assert load([version(12, "C", "2025-01-02")])[1:] == (20, ts("2025-01-03"))
    assert copy_of(spark, scratch) == {k: {2: "B", 11: "B", 12: "C"}.get(k, "A") for k in range(20)}


def test_deliveries_in_any_split_give_the_batch_result(spark, sf001, scratch):
    name = "counsel_application"
    current, changes = read_table(spark, sf001, name), read_table(spark, sf001, "counsel_application_changes")
    part = F.pmod(F.xxhash64("counsel_id", "updated_at"), F.lit(3))
    for k in (2, 0, 1, 0):
        LD.load_table(spark, scratch, name, current.where(part == k), changes.where(part == (k + 1) % 3), key_span=500)
    times = "counsel_id", F.coalesce("updated_at", "created_at").alias("t")
    rows = lambda df: sorted(tuple(r) for r in df.select(*times).collect())
    assert rows(LD.current_copy(spark, scratch, name)) == rows(merge_changes(current, changes))


def test_all_tables_and_a_later_delivery_into_the_same_folder(spark, scratch):
    folder = os.path.join(scratch, "in")
    write_extracts(spark, folder, counsel_application=[version(1, "A", "2025-01-01")])
    first = {r["table_name"]: (r["row_count"], r["high_water_mark"]) for r in catalog.incremental_load(spark, folder).collect()}
    assert len(first) == 11 and first["counsel_application"] == (1, ts("2025-01-01")) and first["users"] == (0, None)
    write_extracts(spark, folder, counsel_application_changes=[version(2, "B", "2024-01-01")])
    spark.catalog.clearCache()
    second = {r["table_name"]: (r["row_count"], r["high_water_mark"]) for r in catalog.incremental_load(spark, folder).collect()}
    assert second["counsel_application"] == (2, ts("2025-01-01"))
