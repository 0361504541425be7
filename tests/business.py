"""A small business whose figures can be worked out by hand. All people and numbers are made up for the tests."""

from __future__ import annotations

from builders import consultation, customer, dealer, ledger_row, log_row, staff, ts, vehicle, write_extracts


def write_business(spark, folder: str) -> str:
    """Six consultations of three dealers.

    1: completed with KB on 2026-05-10, payment pending from the 5th, delivered twice; vehicle 1 came from DB, vehicle 2 was with KB before.
    2: payment pending since 2026-05-20 with an unknown insurer; vehicle 3 is new.
    3: completed, but without any log row; vehicle 4 lacks its prior insurer.
    4: cancelled on 2026-05-02, pending since 2026-04-01.
    5, 6: payment pending since 2026-06-01 and 2026-06-10, both from DB to KB, for a dealer without business-card status.
    """
    first = consultation(1, "JOIN_COMPLETED", 1, join_insurer_code="KB", join_completed_at=ts("2026-05-10 00:00:00"), channel_path="DEALER_APP",
                         vehicle_usage_code="PRIVATE", insurance_type="INDIVIDUAL", subscription_type="NEW", is_self_family_contract=True)
    return write_extracts(
        spark, folder,
        counsel_application=[
            first, first,
            consultation(2, "ACCUMULATE_PENDING", 1, join_insurer_code="XX", channel_path="PHONE", vehicle_usage_code="RENTAL"),
            consultation(3, "JOIN_COMPLETED", 2, join_insurer_code="DB", join_completed_at=ts("2026-05-01 00:00:00"), channel_path="CS", counsel_manager_id=2),
            consultation(4, "JOIN_CANCELLED", 1, join_insurer_code="DB", join_completed_at=ts("2026-04-03 00:00:00"), insurance_end_dt=ts("2027-04-03").date()),
            *[consultation(k, "ACCUMULATE_PENDING", 5, join_insurer_code="KB", channel_path="RENEWAL", vehicle_usage_code="PRIVATE") for k in (5, 6)]],
        counsel_status_log=[
            log_row(1, 1, "ACCUMULATE_PENDING", "2026-05-05 00:00:00"), log_row(2, 1, "JOIN_COMPLETED", "2026-05-10 00:00:00"),
            log_row(3, 2, "ACCUMULATE_PENDING", "2026-05-20 00:00:00"), log_row(4, 4, "ACCUMULATE_PENDING", "2026-04-01 00:00:00"),
            log_row(5, 4, "JOIN_CANCELLED", "2026-05-02 00:00:00"), log_row(6, 5, "ACCUMULATE_PENDING", "2026-06-01 00:00:00"),
            log_row(7, 6, "ACCUMULATE_PENDING", "2026-06-10 00:00:00")],
        counsel_vehicle=[
            vehicle(1, 1, 500, "DB", registration_type="RENEWAL"), vehicle(2, 1, 300, "KB", registration_type="RENEWAL"),
            vehicle(3, 2, 700, registration_type="NEW_CAR"), vehicle(4, 3, 100, registration_type="RENEWAL"), vehicle(5, 4, 900, "KB", vin="VIN5"),
            vehicle(6, 1, 50, "DB", is_deleted=True), vehicle(7, 5, 400, "DB", registration_type="USED_CAR"), vehicle(8, 6, 450, "DB", registration_type="USED_CAR")],
        customers=[customer()], manager=[staff(), staff(2, "둘째")],
        users=[dealer(1, ad_point=100), dealer(2, business_type="PLANNER", business_sub_type=None, manager_id=2), dealer(3, business_card_status="REJECTED"),
               dealer(4, business_card_status=None, is_deleted=True), dealer(5, business_card_status=None)],
        ad_point_transactions=[ledger_row(1, 1, "ACCUMULATE", "COMPLETED", 100, 100), ledger_row(2, 1, "WITHDRAW", "COMPLETED", 30, 70),
                               ledger_row(3, 1, "ACCUMULATE", "PENDING", 999, 1069)])
