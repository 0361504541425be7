"""Extract folders that are delivered again, broken quote texts, and repeated consultations."""

from __future__ import annotations

import os

from builders import consultation, customer, dealer, log_row, staff, ts, vehicle, write_extracts
from quoteline import catalog
from quoteline.operators.quotes import invalid_estimates
from quoteline.operators.risk import contract_features
from quoteline.sources.tables import read_table, sources
from quoteline.streaming import jobs as ST


def test_a_folder_delivered_again_with_more_rows_loses_none(spark, scratch):
    log = [log_row(k, k, "CONSULTING", "2025-01-01 00:00:00") for k in range(1, 7)]
    apps = [consultation(k, "CONSULTING", updated_at=ts("2025-01-02 00:00:00")) for k in range(1, 7)]
    change = [consultation(2, "CLOSED", updated_at=ts("2025-01-03 00:00:00"))]
    write_extracts(spark, scratch, counsel_status_log=log[:3], counsel_application=apps[:3], counsel_application_changes=change)
    assert catalog.append_status_log(spark, scratch).count() == 3
    assert catalog.incremental_merge(spark, scratch).count() == 3
    write_extracts(spark, scratch, counsel_status_log=log, counsel_application=apps, counsel_application_changes=[])
    spark.catalog.clearCache()
    assert sorted(r["log_id"] for r in catalog.append_status_log(spark, scratch).collect()) == [1, 2, 3, 4, 5, 6]
    merged = {r["counsel_id"]: r["counsel_status"] for r in catalog.incremental_merge(spark, scratch).collect()}
    assert merged == {1: "CONSULTING", 2: "CLOSED", 3: "CONSULTING", 4: "CONSULTING", 5: "CONSULTING", 6: "CONSULTING"}


def test_the_change_stream_takes_new_rows_of_its_starting_table(spark, scratch):
    changes = [consultation(2, "CLOSED", updated_at=ts("2025-01-03 00:00:00"))]
    apps = [consultation(k, "CONSULTING") for k in (1, 2, 3)]
    write_extracts(spark, scratch, counsel_application=apps, counsel_application_changes=changes)
    start, work = read_table(spark, scratch, "counsel_application"), os.path.join(scratch, "work")
    ST.stream_change_merge(spark, start.where("counsel_id < 3"), scratch, work)
    merged = ST.stream_change_merge(spark, start, scratch, work)
    assert {r["counsel_id"]: r["counsel_status"] for r in merged.collect()} == {1: "CONSULTING", 2: "CLOSED", 3: "CONSULTING"}


def test_broken_quote_texts_give_no_amounts(spark, scratch):
    # Made-up texts, most of them damaged on purpose.
    texts = ['{"KB": 5}', '{"KB": 5} junk', '{"KB": 5}{"DB": 6}', '{"KB": 5}}', '{"KB": 5', "[1]", "{}", ' {"DB": 7, "KB": "8"} ', "", None]
    rows = [{"estimate_id": k, "request_vehicle_id": k, "counsel_id": 1, "insurer_amounts": text, "created_at": ts("2025-01-01 00:00:00")}
            for k, text in enumerate(texts)]
    write_extracts(spark, scratch, comparison_estimate=rows)
    found = {(r["estimate_id"], r["insurer"], r["amount"]) for r in catalog.estimate_insurer_amounts(spark, scratch).collect()}
    assert found == {(0, "KB", 5), (7, "DB", 7)}
    assert {(r["request_vehicle_id"], r["best_insurer"]) for r in catalog.best_quote_per_vehicle(spark, scratch).collect()} == {
        (0, "KB"), (7, "DB")}
    assert {1, 2, 3, 4, 5} <= {r["estimate_id"] for r in invalid_estimates(read_table(spark, scratch, "comparison_estimate")).collect()}


def small_business(spark, folder: str) -> str:
    repeated = consultation(1, "JOIN_COMPLETED", 7, join_insurer_code="KB", join_completed_at=ts("2026-05-10 00:00:00"),
                            insurance_type="INDIVIDUAL", vehicle_usage_code="PRIVATE", channel_path="DEALER_APP")
    return write_extracts(
        spark, folder, counsel_application=[repeated, repeated, consultation(2, "JOIN_CANCELLED", None, channel_path="WEB")],
        counsel_status_log=[log_row(1, 1, "ACCUMULATE_PENDING", "2026-05-05 00:00:00"), log_row(2, 1, "JOIN_COMPLETED", "2026-05-10 00:00:00"),
                            log_row(3, 2, "ACCUMULATE_PENDING", "2026-05-01 00:00:00"), log_row(4, 2, "JOIN_CANCELLED", "2026-05-20 00:00:00")],
        counsel_vehicle=[vehicle(1, 1, 500, "DB"), vehicle(2, 1, 300, "KB"), vehicle(3, 2, 900)], customers=[customer()],
        users=[dealer(7), dealer(8, business_card_status="REJECTED")], manager=[staff()])


def test_a_repeated_consultation_is_one_row_of_the_risk_features(spark, scratch):
    src = sources(spark, small_business(spark, scratch))
    rows = contract_features(src.applications(distinct=False), src.log_events(), src.vehicles(), src.users()).collect()
    assert sorted(r["counsel_id"] for r in rows) == [1, 2]
    assert round(next(r["vehicles_log"] for r in rows if r["counsel_id"] == 1), 4) == 1.0986  # two vehicles


def test_the_reports_of_a_small_business(spark, scratch):
    folder = small_business(spark, scratch)
    listed = catalog.contract_report(spark, folder).collect()
    assert [(r["counsel_id"], r["counsel_vehicle_id"]) for r in sorted(listed, key=lambda r: r["counsel_vehicle_id"])] == [(1, 1), (1, 2)]
    cancelled = catalog.cancellation_report(spark, folder).collect()
    assert [(r["counsel_id"], r["counsel_vehicle_id"]) for r in cancelled] == [(2, 3)]
    assert catalog.dealer_report(spark, folder).count() == 1  # the rejected dealer is left out
    deals = {r["counsel_id"]: (r["recognized_premium"], r["recognized_vehicles"]) for r in catalog.recognized_deals(spark, folder).collect()}
    assert deals[1] == (500, 1)  # the vehicle that stays with its insurer earns nothing
