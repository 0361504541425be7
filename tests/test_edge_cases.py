"""Edge cases of the contract rules on small hand-built extracts."""

from __future__ import annotations

import datetime as dt

from builders import consultation, customer, dealer, ledger_row, log_row, staff, ts, vehicle, write_extracts
from quoteline import catalog
from quoteline.plans import reports as R
from quoteline.sources.tables import sources


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_deal_time_prefers_first_pending_entry(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        counsel_application=[
            consultation(1, "JOIN_COMPLETED", join_completed_at=ts("2025-02-01 00:00:00")),
            consultation(2, "JOIN_COMPLETED", join_completed_at=ts("2025-02-01 00:00:00")),
            consultation(3, "JOIN_COMPLETED", join_completed_at=ts("2025-02-01 00:00:00")),
        ],
        counsel_status_log=[
            log_row(10, 1, "ACCUMULATE_PENDING", "2025-01-10 00:00:00"),
            log_row(11, 1, "ACCUMULATE_PENDING", "2025-01-20 00:00:00"),
            log_row(12, 1, "JOIN_COMPLETED", "2025-02-01 00:00:00"),
            log_row(20, 2, "CONSULTING", "2025-01-05 00:00:00"),
        ],
    )
    deals = rows_by(catalog.contract_deals(spark, folder), "counsel_id")
    assert deals[1]["deal_at"] == ts("2025-01-10 00:00:00")
    assert deals[2]["deal_at"] == ts("2025-02-01 00:00:00")
    assert 3 not in deals
    missing = {r["status"]: r["missing_cnt"] for r in catalog.contracts_without_log(spark, folder).collect()}
    assert missing == {"JOIN_COMPLETED": 1}


def test_same_insurer_vehicles_are_not_recognised(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        counsel_application=[consultation(1, "ACCUMULATE_PENDING", user_id=7, join_insurer_code="KB")],
        counsel_status_log=[log_row(1, 1, "ACCUMULATE_PENDING", "2025-03-01 00:00:00")],
        counsel_vehicle=[vehicle(1, 1, 100, "KB"), vehicle(2, 1, 200, "DB"), vehicle(3, 1, 300, None)],
        customers=[customer()], users=[dealer(7)], manager=[staff()],
    )
    roll = rows_by(catalog.dealer_rollup(spark, folder), "user_id")[7]
    assert (roll["deal_count"], roll["total_premium"]) == (1, 500)
    legacy = rows_by(catalog.legacy_dealer_report(spark, folder), "member_id")[7]
    assert (legacy["deal_count"], legacy["total_premium"]) == (3, 600)
    rules = rows_by(catalog.contract_rule_checks(spark, folder), "counsel_vehicle_id")
    assert [rules[i]["r4_status"] for i in (1, 2, 3)] == ["FAIL", "PASS", "UNKNOWN"]


def test_all_same_insurer_contract_gives_no_credit_but_is_listed(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        counsel_application=[consultation(1, "ACCUMULATE_PENDING", user_id=7, join_insurer_code="KB")],
        counsel_status_log=[log_row(1, 1, "ACCUMULATE_PENDING", "2025-03-01 00:00:00")],
        counsel_vehicle=[vehicle(1, 1, 100, "KB")],
        customers=[customer()], users=[dealer(7)], manager=[staff()],
    )
    assert catalog.dealer_rollup(spark, folder).count() == 0
    report = rows_by(catalog.dealer_report(spark, folder), "member_id")[7]
    assert report["deal_count"] == 0 and report["first_deal_at"] is None
    assert catalog.contract_report(spark, folder).count() == 1


def test_sixty_day_window_bounds(spark, scratch):
    base = "2025-06-01 12:00:00"
    folder = write_extracts(
        spark, scratch,
        counsel_application=[consultation(i, "ACCUMULATE_PENDING", user_id=7) for i in range(1, 6)],
        counsel_status_log=[
            log_row(1, 1, "ACCUMULATE_PENDING", base),
            log_row(2, 2, "ACCUMULATE_PENDING", "2025-04-02 12:00:00"),  # exactly 60 days earlier
            log_row(3, 3, "ACCUMULATE_PENDING", "2025-04-02 11:59:59.999999"),  # 60 days and 1 microsecond
            log_row(4, 4, "ACCUMULATE_PENDING", base),  # the same instant
            log_row(5, 5, "ACCUMULATE_PENDING", "2025-05-31 23:00:00"),
        ],
    )
    counts = {r["counsel_id"]: r["prev_60d_count"] for r in catalog.prior_activity_60d(spark, folder).collect()}
    # Contract 1 sees 2 (exactly 60 days) and 5; not 3 (too early) nor 4 (same instant).
    assert counts[1] == 2
    assert counts[4] == 2
    assert counts[2] == 1  # contract 3 lies 1 microsecond before it
    assert counts[3] == 0


def test_no_dealer_rules_and_reasons(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        counsel_application=[
            consultation(1, "ACCUMULATE_PENDING", join_insurer_code="KB", vehicle_usage_code="PRIVATE"),
            consultation(2, "ACCUMULATE_PENDING", join_insurer_code="KB", vehicle_usage_code="PRIVATE"),
        ],
        counsel_status_log=[log_row(1, 1, "ACCUMULATE_PENDING", "2025-03-01 00:00:00"),
                            log_row(2, 2, "ACCUMULATE_PENDING", "2025-03-02 00:00:00")],
        counsel_vehicle=[vehicle(1, 1, 100, "DB"), vehicle(2, 2, 100, "DB")],
        customers=[customer()], manager=[staff()],
    )
    report = rows_by(catalog.contract_report(spark, folder), "counsel_vehicle_id")
    for row in report.values():
        assert row["prev_60d_count"] == 0
        assert row["judgment"] == "확인 필요"
        assert row["reasons"] == "유치회원 없음"
        assert row["active_member"] is None


def test_fail_beats_unknown_and_lists_only_failures(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        counsel_application=[consultation(1, "ACCUMULATE_PENDING", user_id=7, join_insurer_code="KB", vehicle_usage_code=None)],
        counsel_status_log=[log_row(1, 1, "ACCUMULATE_PENDING", "2025-03-01 00:00:00")],
        counsel_vehicle=[vehicle(1, 1, 100, "KB")],
        customers=[customer()], users=[dealer(7)], manager=[staff()],
    )
    row = catalog.contract_report(spark, folder).first()
    assert row["judgment"] == "조건 미충족"
    assert row["reasons"] == "활동회원 N / 동일 보험사 갱신"
    assert (row["active_member"], row["commercial"], row["same_insurer"]) == ("N", None, "Y")


def test_period_is_half_open(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        counsel_application=[consultation(1, "ACCUMULATE_PENDING"), consultation(2, "ACCUMULATE_PENDING")],
        counsel_status_log=[log_row(1, 1, "ACCUMULATE_PENDING", "2025-03-01 00:00:00"),
                            log_row(2, 2, "ACCUMULATE_PENDING", "2025-04-01 00:00:00")],
        counsel_vehicle=[vehicle(1, 1), vehicle(2, 2)],
        customers=[customer()], manager=[staff()],
    )
    src = sources(spark, folder)
    rows = R.contract_report(src, dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1)).collect()
    assert [r["counsel_id"] for r in rows] == [1]


def test_cancellation_uses_last_cancellation_and_needs_one(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        counsel_application=[consultation(1, "JOIN_CANCELLED"), consultation(2, "JOIN_CANCELLED"),
                             consultation(3, "JOIN_COMPLETED")],
        counsel_status_log=[
            log_row(1, 1, "JOIN_CANCELLED", "2025-03-01 00:00:00"),
            log_row(2, 1, "JOIN_CANCELLED", "2025-03-09 00:00:00"),
            log_row(3, 2, "CONSULTING", "2025-03-01 00:00:00"),
            log_row(4, 3, "JOIN_CANCELLED", "2025-03-01 00:00:00"),  # reinstated since
        ],
        counsel_vehicle=[vehicle(1, 1), vehicle(2, 2), vehicle(3, 3)],
        customers=[customer(customer_phone_number=None)], manager=[staff()],
    )
    current = catalog.cancellation_report(spark, folder).collect()
    assert [(r["counsel_id"], r["cancelled_date"], r["phone"]) for r in current] == [(1, "2025-03-09", None)]
    legacy = catalog.legacy_cancellation_report(spark, folder).collect()
    assert [(r["counsel_id"], r["cancelled_date"]) for r in legacy] == [(1, "2025-03-09"), (2, None)]


def test_card_status_rules_differ_between_generations(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        counsel_application=[consultation(1, "ACCUMULATE_PENDING", user_id=7), consultation(2, "ACCUMULATE_PENDING", user_id=8),
                             consultation(3, "ACCUMULATE_PENDING", user_id=9)],
        counsel_status_log=[log_row(i, i, "ACCUMULATE_PENDING", "2025-03-01 00:00:00") for i in (1, 2, 3)],
        counsel_vehicle=[vehicle(i, i) for i in (1, 2, 3)],
        customers=[customer()],
        users=[dealer(7, business_card_status=None), dealer(8, business_card_status="REJECTED"), dealer(9, is_deleted=True)],
        manager=[staff()],
    )
    current = {r["counsel_id"] for r in catalog.contract_report(spark, folder).collect()}
    legacy = {r["counsel_id"] for r in catalog.legacy_contract_report(spark, folder).collect()}
    assert current == {1}
    assert legacy == {2}
    members = rows_by(catalog.dealer_report(spark, folder), "member_id")
    assert set(members) == {7, 9} and members[9]["withdrawn"] == "Y"


def test_ledger_balance_follows_id_order(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        ad_point_transactions=[
            ledger_row(1, 7, "ACCUMULATE", "COMPLETED", 100, 100, "2025-01-01 00:00:00"),
            ledger_row(2, 7, "WITHDRAW", "COMPLETED", 30, 70, "2025-01-02 00:00:00"),
            ledger_row(3, 7, "WITHDRAW", "PENDING", 10, 60, "2025-01-03 00:00:00"),
            ledger_row(4, 8, "ACCUMULATE", "COMPLETED", 50, 50, "2025-02-01 00:00:00"),
            ledger_row(5, 8, "ACCUMULATE", "COMPLETED", 5, 55, "2025-01-01 00:00:00"),  # booked late
        ],
        users=[dealer(7), dealer(8), dealer(9)], manager=[staff()],
    )
    balances = rows_by(catalog.point_balances(spark, folder), "user_id")
    assert (balances[7]["point_balance"], balances[7]["points_used"], balances[7]["points_earned"]) == (70, 30, 100)
    assert balances[8]["point_balance"] == 55
    members = rows_by(catalog.dealer_report(spark, folder), "member_id")
    assert members[9]["point_balance"] == 0 and members[9]["deal_count"] == 0 and members[9]["last_deal_at"] is None


def test_unmapped_codes_keep_null_channel_but_not_null_insurer(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        counsel_application=[consultation(1, "CONSULTING", channel_path=None, join_insurer_code=None),
                             consultation(2, "CONSULTING", channel_path="dealer_app", join_insurer_code="kb")],
    )
    found = {(r["col"], r["val"]) for r in catalog.unmapped_codes(spark, folder).collect()}
    assert found == {("channel_path", None), ("channel_path", "dealer_app"), ("join_insurer_code", "kb")}


def test_test_manager_excludes_rows(spark, scratch):
    folder = write_extracts(
        spark, scratch,
        counsel_application=[consultation(1, "ACCUMULATE_PENDING", counsel_manager_id=2), consultation(2, "ACCUMULATE_PENDING")],
        counsel_status_log=[log_row(1, 1, "ACCUMULATE_PENDING", "2025-03-01 00:00:00"),
                            log_row(2, 2, "ACCUMULATE_PENDING", "2025-03-01 00:00:00")],
        counsel_vehicle=[vehicle(1, 1), vehicle(2, 2)],
        customers=[customer()], manager=[staff(1), staff(2, "김테스트")],
    )
    assert [r["counsel_id"] for r in catalog.contract_report(spark, folder).collect()] == [2]
