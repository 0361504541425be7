"""The nightly run, masked and erased copies, and the list of rows to repair."""

from __future__ import annotations

import os
import re

import pytest
from builders import consultation, customer, dealer, ledger_row, log_row, staff, ts, vehicle, write_extracts
from business import write_business
from pyspark.sql import functions as F

from quoteline import catalog
from quoteline.functions.privacy import token
from quoteline.plans import nightly
from quoteline.plans.erasure import ERASED
from quoteline.plans.masking import POLICY, masked_export
from quoteline.plans.repairs import Rule, source_repair_list
from quoteline.sources.tables import sources


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_nightly_run_lists_moved_figures_and_publishes_all_reports(spark, scratch):
    folder, out = write_business(spark, os.path.join(scratch, "in")), os.path.join(scratch, "out")

    def refresh(*changes):
        write_extracts_of_changes(spark, folder, changes)
        return rows_of(nightly.nightly_refresh(sources(spark, folder), os.path.join(scratch, "warehouse"), out))

    assert refresh() == []
    before = rows_of(nightly.published_report(spark, out, "contract_report"))
    stale = consultation(2, "CLOSED", 1, updated_at=ts("2020-01-01"))
    assert refresh(stale, stale) == []
    # Consultation 2 is cancelled: dealer 1 keeps one deal of 500.
    cancelled = consultation(2, "JOIN_CANCELLED", 1, updated_at=ts("2026-07-01"))
    moved = (1, 2, 1, 1, 1, 1200, 500, ts("2026-05-05"), ts("2026-05-05"), ts("2026-05-20"), ts("2026-05-05"))
    assert refresh(cancelled, stale) == refresh(cancelled, stale) == [moved]
    listed = nightly.published_report(spark, out, "contract_report")
    assert len(before) == 5 and rows_of(listed) != before and listed.where("counsel_id = 2").count() == 0
    assert nightly.published_report(spark, out, "dealer_report").where("member_id = 1").first()["total_premium"] == 500


def write_extracts_of_changes(spark, folder, changes):
    empty = write_extracts(spark, os.path.join(folder, "changes"), counsel_application_changes=changes)
    spark.read.parquet(os.path.join(empty, "counsel_application_changes.parquet")).write.mode("overwrite").parquet(
        os.path.join(folder, "counsel_application_changes.parquet"))


def test_a_stop_between_two_reports_leaves_the_old_ones_published(spark, scratch):
    old, new = spark.range(1), spark.range(2)
    nightly.publish(spark, scratch, {"dealers": old, "contracts": old})
    breaks = spark.range(2).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        nightly.publish(spark, scratch, {"dealers": new, "contracts": breaks})
    assert [nightly.published_report(spark, scratch, name).count() for name in ("dealers", "contracts")] == [1, 1]
    nightly.publish(spark, scratch, {"dealers": new, "contracts": new})
    assert [nightly.published_report(spark, scratch, name).count() for name in ("dealers", "contracts")] == [2, 2]


def test_masked_copies_hold_no_readable_character(spark, data_dir, scratch):
    src = sources(spark, os.path.join(data_dir, "odd"))
    summary = {(r["table_name"], r["column_name"]): (r["row_count"], r["masked_count"]) for r in masked_export(src, scratch).collect()}
    assert len(summary) == 15
    for table, columns in POLICY.items():
        raw, copy = src.raw(table), spark.read.parquet(os.path.join(scratch, table))
        assert copy.columns == raw.columns
        others = [c for c in raw.columns if c not in columns]
        assert raw.select(others).exceptAll(copy.select(others)).isEmpty() and raw.count() == copy.count()
        for column in columns:
            assert copy.where(F.col(column).rlike(r"[\p{L}\p{N}]")).isEmpty()
            assert summary[table, column] == (raw.count(), raw.where(F.col(column).isNotNull()).count())


def test_tokens_join_equal_values_only(spark):
    # Made-up phone numbers, names and a plate.
    values = [("phone", "010-1234-5678"), ("phone", "+82 10-1234-5678"), ("phone", "01012345679"), ("phone", "-"), ("phone", ""), ("phone", None),
              ("name", "김"), ("name", " 김 "), ("plate", "12가 3456"), ("plate", "12가3456")]
    found = [spark.range(1).select(token(F.lit(v).cast("string"), kind, "key")).first()[0] for kind, v in values]
    assert found[0] == found[1] != found[2] and found[3] != found[4] and found[5] is None
    assert found[6] == found[7] and found[8] == found[9]
    assert all(len(t) == 32 and not re.search(r"[\w=+@-]", t.replace("_", "")) for t in found if t is not None)
    assert spark.range(1).select(token(F.lit("김"), "name", "other")).first()[0] != found[6]


def test_erased_tables_keep_everything_else(spark, scratch):
    folder = write_extracts(
        spark, os.path.join(scratch, "in"), customers=[customer(1, is_deleted=True), customer(2), customer(3, is_deleted=True, customer_name=None, customer_phone_number=None)],
        counsel_application=[consultation(1, "CLOSED", customer_id=1, is_deleted=True), consultation(2, "CLOSED", customer_id=2)],
        counsel_vehicle=[vehicle(1, 1, vin=""), vehicle(2, 2)],
        ad_point_transactions=[ledger_row(1, 1, "ACCUMULATE", "COMPLETED", 5, 5) | {"customer_id": 1, "customer_name": "김가나"}],
        comparison_request_vehicle=[{"request_vehicle_id": 1, "counsel_vehicle_id": 1, "owner_name": "김가나"}, {"request_vehicle_id": 2, "counsel_vehicle_id": 2, "owner_name": "박"}],
        comparison_estimate=[{"estimate_id": k, "request_vehicle_id": r, "counsel_id": c, "owner_name": "김"} for k, r, c in [(1, 1, 2), (2, 2, 1), (3, 2, 2), (4, None, None)]])
    out = catalog.output_folder(spark, "erased", folder)
    assert rows_of(catalog.erase_deleted_customers(spark, folder)) == [
        ("ad_point_transactions", 1, 1), ("comparison_estimate", 1, 1), ("comparison_estimate", 2, 1), ("comparison_request_vehicle", 1, 1),
        ("counsel_vehicle", 1, 2), ("customers", 1, 2)]
    for table, columns in ERASED.items():
        before, after = sources(spark, folder).raw(table), spark.read.parquet(os.path.join(out, table))
        assert rows_of(before.drop(*columns)) == rows_of(after.drop(*columns))
        after.write.mode("overwrite").parquet(os.path.join(scratch, "again", f"{table}.parquet"))
    sources(spark, folder).raw("counsel_application").write.parquet(os.path.join(scratch, "again", "counsel_application.parquet"))
    assert catalog.erase_deleted_customers(spark, os.path.join(scratch, "again")).count() == 0


def test_repair_list(spark, scratch):
    twice = consultation(1, "CLOSED", 7, is_deleted=None, renewal_origin_counsel_id=99)
    folder = write_extracts(
        spark, scratch, customers=[customer(1, customer_manager_id=5)], manager=[staff(employment_status="GONE")], users=[dealer(7, business_card_status=None, manager_id=None)],
        counsel_application=[twice, twice], counsel_status_log=[log_row(1, 1, "CLOSED", "2025-01-01"), log_row(2, 3, "CLOSED", "2025-01-01", manager_id=None)],
        counsel_vehicle=[vehicle(1, 1, registration_type="renewal")], ad_point_transactions=[ledger_row(1, 8, "ACCUMULATE", "DONE", 1, 1)])
    expected = [
        ("ad_point_transactions", 1, "counsel_vehicle_id", "required", None), ("ad_point_transactions", 1, "status", "code", "DONE"),
        ("ad_point_transactions", 1, "user_id", "reference", "8"), ("counsel_application", 1, "is_deleted", "required", None),
        ("counsel_application", 1, "renewal_origin_counsel_id", "reference", "99"), ("counsel_status_log", 2, "counsel_id", "reference", "3"),
        ("counsel_vehicle", 1, "registration_type", "code", "renewal"), ("customers", 1, "customer_manager_id", "reference", "5"),
        ("manager", 1, "employment_status", "code", "GONE"), ("users", 7, "business_card_status", "required", None)]
    assert rows_of(catalog.source_repair_list(spark, folder)) == sorted(expected, key=repr)
    # A new rule needs no new code.
    own = source_repair_list(sources(spark, folder), (Rule("code", "role", codes=("ADMIN",)),))
    assert rows_of(own) == [("users", 7, "role", "code", "USER")]
    assert source_repair_list(sources(spark, folder), ()).count() == 0
