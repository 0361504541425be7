"""Build small extract folders from hand-written rows for edge-case tests."""

from __future__ import annotations

import datetime as dt
import os

from quoteline.sources.schemas import EXTRACTS, SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_extracts(spark, folder: str, **tables) -> str:
    """Write every extract below ``folder``, and other tables if given; extracts not given are written empty."""
    for name in dict.fromkeys([*EXTRACTS, *tables]):
        schema = SCHEMAS[name]
        rows = [tuple(row.get(f.name) for f in schema.fields) for row in tables.get(name, [])]
        unknown = {k for row in tables.get(name, []) for k in row} - set(schema.fieldNames())
        if unknown:
            raise KeyError(f"{name}: unknown columns {sorted(unknown)}")
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def consultation(counsel_id, status, user_id=None, customer_id=1, **extra) -> dict:
    row = {
        "counsel_id": counsel_id,
        "customer_id": customer_id,
        "user_id": user_id,
        "counsel_status": status,
        "product_type": "CAR_INSURANCE",
        "is_renewal": False,
        "is_deleted": False,
        "created_at": ts("2025-01-01 00:00:00"),
        "counsel_manager_id": 1,
    }
    row.update(extra)
    return row


def log_row(log_id, counsel_id, status, at, **extra) -> dict:
    row = {"log_id": log_id, "counsel_id": counsel_id, "customer_id": 1, "manager_id": 1, "new_counsel_status": status,
           "log_type": "STATUS_CHANGE", "created_at": ts(at)}
    row.update(extra)
    return row


def vehicle(vehicle_id, counsel_id, amount=100, prior=None, **extra) -> dict:
    row = {"counsel_vehicle_id": vehicle_id, "counsel_id": counsel_id, "counsel_vehicle_number": "1", "contract_amount": amount,
           "exist_insurer_code": prior, "is_deleted": False, "created_at": ts("2025-01-01 00:00:00"),
           "license_plate_number": f"12가{vehicle_id:04d}"}
    row.update(extra)
    return row


def customer(customer_id=1, **extra) -> dict:
    # Invented customer record for the tests.
    row = {"customer_id": customer_id, "customer_number": f"C{customer_id:05d}", "customer_type": "INDIVIDUAL",
           "customer_name": "김가나", "customer_phone_number": "010-1234-5678", "customer_phone_type": "MOBILE",
           "is_deleted": False, "created_at": ts("2024-01-01 00:00:00")}
    row.update(extra)
    return row


def dealer(user_pk, **extra) -> dict:
    # Invented partner-member record for the tests.
    row = {"id": user_pk, "user_id": f"login{user_pk}", "user_name": f"딜러{user_pk}", "role": "USER", "phone": "010-0000-0000",
           "business_type": "NEW_CAR_DEALER", "business_sub_type": "DOMESTIC", "ad_point": 0, "business_card_status": "APPROVED",
           "manager_id": 1, "is_associate": False, "join_at": ts("2024-01-01 00:00:00"), "is_deleted": False,
           "update_at": ts("2024-01-01 00:00:00"), "created_at": ts("2024-01-01 00:00:00")}
    row.update(extra)
    return row


def staff(manager_id=1, name="담당자", **extra) -> dict:
    row = {"id": manager_id, "email": f"m{manager_id}@example.com", "name": name, "employee_number": f"E{manager_id}",
           "employment_status": "EMPLOYED", "is_active": True, "created_at": ts("2024-01-01 00:00:00")}
    row.update(extra)
    return row


def ledger_row(entry_id, user_pk, kind, status, amount, balance, at="2025-01-01 00:00:00") -> dict:
    return {"id": entry_id, "user_id": user_pk, "type": kind, "status": status, "amount": amount, "remaining_amount": balance,
            "source": "SYSTEM", "created_at": ts(at)}
