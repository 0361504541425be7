"""Grades, judgements, points, quotes, renewals and dated code names, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from builders import consultation, customer, dealer, ledger_row, log_row, staff, ts, vehicle, write_extracts
from business import write_business

from quoteline import catalog


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def rule(key, grade, business_type, sub_type=None, since="2021-01-01", until=None) -> dict:
    return {"grade_rule_id": key, "grade": grade, "business_type": business_type, "business_sub_type": sub_type, "valid_from": day(since),
            "valid_to": until and day(until), "created_at": ts("2020-12-01")}


def test_the_most_specific_then_newest_grade_rule_wins(spark, scratch):
    rules = [rule(1, "G3", "PLANNER"), rule(2, "G4", "PLANNER", since="2024-01-01"), rule(3, "G5", "PLANNER", since="2024-01-01", until="2026-09-30"),
             rule(4, "G1", "PLANNER", "UNKNOWN", "2022-01-01"), rule(5, "G2", "AGENT", since="2026-10-02"), rule(6, "G2", "ETC", since="2026-10-01", until="2026-10-01"),
             rule(7, "G5", "ETC", since="2026-10-01")]
    members = [dealer(k, business_type=t, business_sub_type=s) for k, (t, s) in enumerate(
        [("PLANNER", None), ("PLANNER", "UNKNOWN"), ("PLANNER", "unknown"), ("AGENT", None), ("ETC", "UNKNOWN")])]
    folder = write_extracts(spark, scratch, users=members, manager=[staff()], member_grade_rule=rules)
    assert {r["member_id"]: r["grade"] for r in catalog.dealer_grade_report(spark, folder).collect()} == {0: "G4", 1: "G1", 2: "G4", 3: None, 4: "G5"}
    assert catalog.dealer_grade_report(spark, folder).count() == 5


def test_judgement_list(spark, scratch):
    def judged(key, counsel, car, code, at, **extra):
        return {"judgement_id": key, "counsel_id": counsel, "counsel_vehicle_id": car, "final_judgement": code, "manager_id": 1, "created_at": ts(at)} | extra

    rows = [judged(1, 1, 1, "PASS", "2026-06-01"), judged(2, 1, 1, "FAIL", "2026-06-01"), judged(3, 1, 1, "PASS", "2026-05-30"), judged(4, 9, 3, "PASS", "2026-06-01"),
            judged(5, 6, 8, "HOLD", "2026-06-20", manager_id=77, judgement_reason="later"), judged(6, 4, 5, "PASS", "2026-06-01")]
    folder = write_business(spark, scratch)
    spark.createDataFrame([tuple(r.get(c) for c in ("judgement_id", "counsel_id", "counsel_vehicle_id", "final_judgement", "judgement_reason", "manager_id", "created_at"))
                           for r in rows], "judgement_id bigint, counsel_id bigint, counsel_vehicle_id bigint, final_judgement string, judgement_reason string, "
                          "manager_id bigint, created_at timestamp_ntz").write.parquet(f"{folder}/center_judgement.parquet")
    found = catalog.center_judgement_list(spark, folder).collect()
    assert [r["counsel_vehicle_id"] for r in found] == [8, 7, 3, 1, 2]
    final = {r["counsel_vehicle_id"]: (r["final_judgement"], r["judged_by"], r["judgement_reason"], r["differs"]) for r in found}
    assert final == {8: ("HOLD", None, "later", "Y"), 7: (None,) * 4, 3: (None,) * 4, 1: ("조건 미충족", "담당자", None, "N"), 2: (None,) * 4}


def test_point_liability_keeps_balances_through_months_without_entries(spark, scratch):
    ledger = [ledger_row(1, 1, "ACCUMULATE", "COMPLETED", 100, 0, "2025-01-31 23:59:59"), ledger_row(2, 1, "WITHDRAW", "COMPLETED", 130, 0, "2025-03-01 00:00:00"),
              ledger_row(3, 2, "ACCUMULATE", "COMPLETED", 50, 0, "2025-03-05 00:00:00"), ledger_row(4, 2, "ACCUMULATE", "PENDING", 7, 0, "2025-06-05 00:00:00"),
              ledger_row(5, 1, "ACCUMULATE", "COMPLETED", 30, 0, "2025-04-05 00:00:00"), ledger_row(6, 1, "OTHER", "COMPLETED", 30, 0, "2025-05-05 00:00:00")]
    found = catalog.dealer_point_liability_monthly(spark, write_extracts(spark, scratch, ad_point_transactions=ledger)).collect()
    assert sorted(tuple(r) for r in found) == [
        (day("2025-01-01"), 100, 100, 0, 1), (day("2025-02-01"), 100, 100, 0, 1), (day("2025-03-01"), 20, 50, -30, 1), (day("2025-04-01"), 50, 50, 0, 1),
        (day("2025-05-01"), 50, 50, 0, 1)]


def test_a_newer_estimate_without_the_insurer_does_not_hide_its_quote(spark, scratch):
    def estimate(key, request, at, amounts):
        return {"estimate_id": key, "request_vehicle_id": request, "counsel_id": 1, "insurer_amounts": amounts, "created_at": ts(at)}

    folder = write_extracts(
        spark, scratch, counsel_application=[consultation(1, "JOIN_COMPLETED", 1, join_insurer_code="KB")], counsel_status_log=[log_row(1, 1, "JOIN_COMPLETED", "2025-01-09")],
        counsel_vehicle=[vehicle(1, 1, 900), vehicle(2, 1, 800), vehicle(3, 1, None)],
        comparison_request_vehicle=[{"request_vehicle_id": r, "counsel_vehicle_id": v} for r, v in [(1, 1), (2, 1), (3, 2), (4, 3)]],
        comparison_estimate=[estimate(1, 1, "2025-01-01", '{"KB": 700}'), estimate(2, 2, "2025-01-02", '{"KB": 950, "DB": 1}'), estimate(3, 1, "2025-01-03", '{"DB": 500}'),
                             estimate(4, 3, "2025-01-03", '{"kb": 500}'), estimate(5, 4, "2025-01-03", '{"KB": 500}')])
    assert [tuple(r) for r in catalog.quoted_premium_gaps(spark, folder).collect()] == [(1, 1, "KB", 2, 950, 900, -50)]


def test_both_boundary_days_of_a_renewal_count(spark, scratch):
    expiry = day("2026-03-01")

    def old(key, end=expiry):
        return consultation(key, "JOIN_COMPLETED", 7, insurance_end_dt=end)

    def renewal(key, origin, days):
        at = dt.datetime.combine(expiry + dt.timedelta(days=days), dt.time(23, 59))
        return consultation(key, "JOIN_COMPLETED", None, renewal_origin_counsel_id=origin, join_completed_at=at)

    renewals = [renewal(11, 1, -60), renewal(12, 2, 60), renewal(13, 3, -61), renewal(14, 4, 61), renewal(15, 1, 0)]
    late = [old(5, day("2026-08-01")), old(6, day("2026-08-02")), old(7, None)]  # only the first had its 60 days before 2026-10-01
    apps = [old(1), old(1), *[old(k) for k in (2, 3, 4)], *late, *renewals]
    folder = write_extracts(spark, scratch, counsel_application=apps, counsel_status_log=[log_row(k, k, "JOIN_COMPLETED", "2026-01-01") for k in range(1, 16)])
    assert [tuple(r) for r in catalog.renewal_conversion_by_dealer(spark, folder).collect()] == [(7, 5, 2, 0.4)]


def test_a_renamed_code_shows_its_old_name_on_old_consultations(spark, scratch):
    def code(key, name, since, until, sort=1):
        return {"code_id": key, "group_code": "CHANNEL", "common_code": "CS", "common_code_name": name, "sort_number": sort, "is_active": True,
                "active_start_dt": since and day(since), "active_end_dt": until and day(until)}

    codes = [code(1, "old", None, "2025-06-30"), code(2, "new", "2025-07-01", None), code(3, "also new", "2025-07-01", None, 2)]
    apps = [consultation(k, "CLOSED", 9, channel_path="CS", created_at=ts(at)) for k, at in [(1, "2025-06-30 23:59:59"), (2, "2025-07-01 00:00:00")]]
    folder = write_extracts(spark, scratch, common_code=codes, counsel_application=[*apps, apps[0]], counsel_vehicle=[vehicle(1, 1, None), vehicle(2, 1, 5)], customers=[customer()])
    found = {r["counsel_id"]: (r["channel_label"], r["vehicles"], r["premium"], r["points_credited"], r["pending_at"]) for r in catalog.consultation_mart(spark, folder).collect()}
    assert found == {1: ("old", 2, 5, 0, None), 2: ("new", 0, 0, 0, None)} and catalog.consultation_mart(spark, folder).count() == 2


def test_closed_month(spark, scratch):
    def log(key, *steps):
        return [log_row(10 * key + k, key, status, at) for k, (status, at) in enumerate(steps)]

    pending, done, gone = "ACCUMULATE_PENDING", "JOIN_COMPLETED", "JOIN_CANCELLED"
    folder = write_extracts(
        spark, scratch, counsel_application=[consultation(1, done), consultation(1, done), consultation(2, gone), consultation(3, done), consultation(4, gone)],
        counsel_status_log=[*log(1, (pending, "2025-01-10"), (done, "2025-02-01")), *log(2, (pending, "2025-01-10"), (gone, "2025-02-01")),
                            *log(3, (pending, "2025-01-10"), (gone, "2025-01-31"), (done, "2025-02-02")), *log(4, (pending, "2025-01-10"), (gone, "2025-01-31"))],
        counsel_vehicle=[vehicle(k, k, 10**k) for k in (1, 2, 3, 4)])
    assert [tuple(r) for r in catalog.closed_month_restatement(spark, folder).collect()] == [(day("2025-01-01"), 2, 1, 1, 2, 110, 100, 1000, 1010)]
