"""Report parameters, rule maps, exports and crash-safe table writes."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest

from builders import consultation, customer, dealer, log_row, staff, ts, vehicle, write_extracts
from quoteline import catalog
from quoteline.operators.rules import RuleMaps
from quoteline.plans import ingest as IN
from quoteline.plans.headers import DISPLAY_HEADERS
from quoteline.plans.reports import contract_report
from quoteline.sources.sinks import write_report
from quoteline.sources.tables import sources


@pytest.fixture()
def two_dealers(spark, scratch):
    # Made-up consultations, customers, dealers and staff for the test.
    return write_extracts(
        spark, scratch,
        counsel_application=[
            consultation(1, "ACCUMULATE_PENDING", user_id=7, join_insurer_code="KB", vehicle_usage_code="PRIVATE"),
            consultation(2, "ACCUMULATE_PENDING", user_id=8, join_insurer_code="SAMSUNG", vehicle_usage_code="PRIVATE",
                         counsel_manager_id=2),
        ],
        counsel_status_log=[log_row(1, 1, "ACCUMULATE_PENDING", "2025-03-01 00:00:00"),
                            log_row(2, 2, "ACCUMULATE_PENDING", "2025-03-02 00:00:00")],
        counsel_vehicle=[vehicle(1, 1, 100, "DB"), vehicle(2, 2, 100, "SAMSUNG")],
        customers=[customer()],
        users=[dealer(7, user_name="Kim_50%"), dealer(8, user_name="Lee", business_type="USED_CAR_DEALER", business_sub_type=None)],
        manager=[staff(1, "박담당"), staff(2, "최상담")],
    )


def ids(df):
    return sorted(r["counsel_id"] for r in df.collect())


def test_optional_filters(spark, two_dealers):
    src = sources(spark, two_dealers)
    assert ids(contract_report(src)) == [1, 2]
    assert ids(contract_report(src, judgment="조건 미충족")) == [1, 2]
    assert ids(contract_report(src, member_type="중고차 딜러")) == [2]
    assert ids(contract_report(src, new_insurer="삼성화재")) == [2]
    assert ids(contract_report(src, counsel_manager="상담")) == [2]
    assert ids(contract_report(src, dealer_name="kim_50%")) == [1]
    # Wildcard characters in a filter value match literally.
    assert ids(contract_report(src, dealer_name="k_m")) == []
    assert ids(contract_report(src, dealer_name="%")) == [1]


def test_member_map_rejects_overlapping_entries():
    with pytest.raises(ValueError):
        RuleMaps({("PLANNER", None): ("x", True), ("PLANNER", "A"): ("y", False)}, {})


def test_custom_maps_change_the_verdict(spark, two_dealers):
    src = sources(spark, two_dealers)
    maps = RuleMaps({("USED_CAR_DEALER", None): ("중고차 딜러", True), ("NEW_CAR_DEALER", None): ("신차", True)}, {"PRIVATE": False})
    rows = {r["counsel_id"]: r for r in contract_report(src, maps=maps).collect()}
    assert rows[2]["member_type"] == "중고차 딜러"
    assert rows[1]["member_type"] == "신차"


def test_csv_export_with_display_headers(spark, two_dealers, scratch):
    out = os.path.join(scratch, "export")
    write_report(contract_report(sources(spark, two_dealers)), out, fmt="csv", header_names=DISPLAY_HEADERS["contract_report"])
    files = glob.glob(os.path.join(out, "*.csv"))
    rows = [row for f in files for row in csv.DictReader(open(f, encoding="utf-8"))]
    assert len(rows) == 2
    assert {"체결일자", "자동 조건 판정", "상담차량ID"} <= set(rows[0])


def test_generic_merge_for_users_and_insert_only_tables(spark):
    users = spark.createDataFrame([(1, "a", dt.datetime(2025, 1, 1), dt.datetime(2024, 1, 1))],
                                  "id bigint, user_name string, update_at timestamp_ntz, created_at timestamp_ntz")
    changes = spark.createDataFrame([(1, "b", dt.datetime(2025, 2, 1), dt.datetime(2024, 1, 1)),
                                     (2, "c", None, dt.datetime(2025, 3, 1))], users.schema)
    merged = {r["id"]: r["user_name"] for r in IN.merge_table("users", users, changes).collect()}
    assert merged == {1: "b", 2: "c"}
    log = spark.createDataFrame([(1, "x")], "log_id bigint, new_counsel_status string")
    more = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], log.schema)
    assert sorted(tuple(r) for r in IN.merge_table("counsel_status_log", log, more).collect()) == [(1, "x"), (2, "y")]


def test_moving_to_completed_keeps_the_deal_time(spark, scratch):
    pending = write_extracts(
        spark, os.path.join(scratch, "pending"),
        counsel_application=[consultation(1, "ACCUMULATE_PENDING")],
        counsel_status_log=[log_row(1, 1, "ACCUMULATE_PENDING", "2025-03-01 00:00:00")],
    )
    completed = write_extracts(
        spark, os.path.join(scratch, "completed"),
        counsel_application=[consultation(1, "JOIN_COMPLETED", join_completed_at=ts("2025-03-20 00:00:00"))],
        counsel_status_log=[log_row(1, 1, "ACCUMULATE_PENDING", "2025-03-01 00:00:00"),
                            log_row(2, 1, "JOIN_COMPLETED", "2025-03-20 00:00:00")],
    )
    before = catalog.contract_deals(spark, pending).first()["deal_at"]
    after = catalog.contract_deals(spark, completed).first()["deal_at"]
    assert before == after == ts("2025-03-01 00:00:00")


@pytest.mark.parametrize("name", ["status_as_of", "point_balance_as_of", "daily_status_counts",
                                  "status_dwell_times", "dealer_deal_gaps", "monthly_dealer_performance"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    import compare
    from quoteline.plans import reference_sql

    con = compare.duck(sf001)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        problem = compare.diff(getattr(catalog, name)(spark, sf001), con, reference_sql(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert problem is None, problem


def test_download_jobs_write_csv_with_display_headers(spark, two_dealers):
    rows = catalog.contract_download(spark, two_dealers).count()
    folder = os.path.join(catalog.output_folder(spark, "downloads", two_dealers), "contract_download")
    written = [row for f in glob.glob(os.path.join(folder, "*.csv")) for row in csv.DictReader(open(f, encoding="utf-8"))]
    assert len(written) == rows == 2
    assert {"유입채널", "새가입보험사", "고객명", "담당자상이", "유치회원유형"} <= set(written[0])
    # The download holds masked customer data only.
    assert all(r["고객명"] != "김가나" for r in written)
