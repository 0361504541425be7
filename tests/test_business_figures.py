"""Reports, checks and downloads of a small business, against figures worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import ts
from business import write_business

from quoteline import catalog

MAY_5, MAY_20, JUNE_1, JUNE_10 = ts("2026-05-05"), ts("2026-05-20"), ts("2026-06-01"), ts("2026-06-10")


@pytest.fixture(scope="module")
def business(spark, tmp_path_factory):
    return write_business(spark, str(tmp_path_factory.mktemp("business")))


EXPECTED = {
    "unmapped_codes": {("channel_path", "PHONE", 1), ("channel_path", None, 1), ("join_insurer_code", "XX", 1)},
    "balance_mismatches": {(1, "딜러1", 100, 70, 30)},
    "code_profile": {
        ("business_type", "NEW_CAR_DEALER / DOMESTIC", 4), ("business_type", "PLANNER / -", 1), ("insurance_type", "INDIVIDUAL", 1), ("insurance_type", None, 5),
        ("subscription_type", "NEW", 1), ("subscription_type", None, 5), ("vehicle_usage_code", "PRIVATE", 3), ("vehicle_usage_code", "RENTAL", 1),
        ("vehicle_usage_code", None, 2)},
    "vehicles_per_contract": {(1, 4), (2, 1)},
    "missing_prior_insurer": {("RENEWAL", 3, 1), ("NEW_CAR", 1, 1), ("USED_CAR", 2, 0)},
    "contracts_without_log": {("JOIN_COMPLETED", 1)},
    "contract_deals": {(1, 1, 1, "KB", True, MAY_5, MAY_5), (2, 1, 1, "XX", None, MAY_20, MAY_20), (5, 5, 1, "KB", None, JUNE_1, JUNE_1),
                       (6, 5, 1, "KB", None, JUNE_10, JUNE_10)},
    # Vehicle 2 stayed with its insurer and earns nothing.
    "recognized_deals": {(1, 1, MAY_5, True, 1, 500), (2, 1, MAY_20, None, 1, 700), (5, 5, JUNE_1, None, 1, 400), (6, 5, JUNE_10, None, 1, 450)},
    "dealer_rollup": {(1, 2, 1, 1200, MAY_5, MAY_20), (5, 2, 0, 850, JUNE_1, JUNE_10)},
    "prior_activity_60d": {(1, 1, MAY_5, 0), (2, 1, MAY_20, 1), (5, 5, JUNE_1, 0), (6, 5, JUNE_10, 1)},
    # The earlier report counts vehicles and lists rejected dealers.
    "report_diff_dealers": {(1, True, True, 3, 2, 1500, 1200, MAY_5, MAY_5, MAY_20, MAY_20), (3, True, False, 0, None, 0, None, None, None, None, None)},
    # The earlier list loses dealers without card status.
    "report_diff_contracts": {(7, 5, False, True, None, "2026-06-01", None, 400), (8, 6, False, True, None, "2026-06-10", None, 450)},
    # Only vehicle 8 passes: a dealer active before, a domestic dealer, private use, another insurer. Vehicle 3 has no prior insurer but is a rental car.
    "verdict_summary_monthly": {(dt.date(2026, 5, 1), "신차딜러(국산)", 3, 0, 2, 1, 0), (dt.date(2026, 6, 1), "신차딜러(국산)", 2, 1, 1, 0, 450)},
}


@pytest.mark.parametrize("job", EXPECTED)
def test_figures(spark, business, job):
    rows = [tuple(r) for r in getattr(catalog, job)(spark, business).collect()]
    assert len(rows) == len(EXPECTED[job]) and set(rows) == EXPECTED[job]


def test_dealer_download_has_the_report_measures_and_grades(spark, business):
    rows = {r["member_id"]: r for r in catalog.dealer_download(spark, business).collect()}
    measures = ("grade", "point_balance", "points_used", "deal_count", "self_family_count", "total_premium", "first_deal_at", "last_deal_at", "withdrawn", "manager_name")
    assert {k: tuple(r[m] for m in measures) for k, r in rows.items()} == {
        1: ("G2", 70, 30, 2, 1, 1200, MAY_5, MAY_20, "N", "담당자"),
        2: (None, 0, 0, 0, 0, 0, None, None, "N", "둘째"),
        4: ("G2", 0, 0, 0, 0, 0, None, None, "Y", "담당자"),
        5: ("G2", 0, 0, 2, 0, 850, JUNE_1, JUNE_10, "N", "담당자")}


def test_cancellation_download_masks_the_customer(spark, business):
    (row,) = catalog.cancellation_download(spark, business).collect()
    assert (row["counsel_id"], row["counsel_vehicle_id"], row["premium"], row["cancelled_at"], row["deal_at"]) == (4, 5, 900, ts("2026-05-02"), ts("2026-04-03"))
    assert (row["insurance_end_date"], row["recognized"], row["new_insurer"], row["prior_insurer"]) == (dt.date(2027, 4, 3), "Y", "DB손해보험", "KB손해보험")
    assert (row["grade"], row["resident_id"], row["vin"], row["dealer_login_id"]) == ("G2", None, "VIN5", "login1")
    assert set(row["customer_name"] + row["phone"]) == {"*"}
