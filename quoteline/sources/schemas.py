"""Declared schemas of the source extracts.

Every field is nullable: the source system declares NOT NULL columns that
production data break (for example a NULL business-card status), so the
schemas only fix names and types. Datetimes are wall-clock values without a
time zone and load as TIMESTAMP_NTZ. Two columns that reports query but the
source DDL lacks are declared here too: ``users.is_performance_exclude`` and
``counsel_application.is_self_family_contract``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "tinyint": T.ByteType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


COUNSEL_APPLICATION = _schema(
    "counsel_id bigint, customer_id bigint, user_id bigint, channel_path string, "
    "counsel_status string, product_type string, subscription_type string, vehicle_type string, "
    "vehicle_usage_code string, ownership_type string, insurance_type string, "
    "join_insurer_code string, insurance_end_dt date, join_completed_at timestamp, gift_id bigint, "
    "gift_quantity int, counsel_manager_id bigint, is_renewal boolean, "
    "renewal_origin_counsel_id bigint, is_deleted boolean, updated_at timestamp, "
    "created_at timestamp, is_self_family_contract boolean"
)

COUNSEL_VEHICLE = _schema(
    "counsel_vehicle_id bigint, counsel_id bigint, counsel_vehicle_number string, "
    "license_plate_number string, vin string, registration_type string, "
    "vehicle_additional_info string, contract_amount bigint, review_id bigint, "
    "exist_insurer_code string, exist_insurance_end_dt date, is_deleted boolean, "
    "updated_at timestamp, created_at timestamp"
)

COUNSEL_STATUS_LOG = _schema(
    "log_id bigint, counsel_id bigint, customer_id bigint, manager_id bigint, "
    "previous_counsel_status string, new_counsel_status string, log_type string, "
    "description string, created_at timestamp"
)

CUSTOMERS = _schema(
    "customer_id bigint, customer_number string, customer_type string, customer_name string, "
    "customer_phone_number string, customer_phone_type string, customer_sub_phone_number string, "
    "customer_sub_phone_type string, customer_gender_code string, customer_manager_id bigint, "
    "is_marketing_agreed boolean, marketing_agreed_at timestamp, is_deleted boolean, "
    "updated_at timestamp, created_at timestamp"
)

USERS = _schema(
    "id bigint, user_id string, user_name string, role string, phone string, email string, "
    "business_type string, business_sub_type string, referral_code string, ad_point bigint, "
    "business_card_id bigint, business_card_status string, primary_affiliation string, "
    "secondary_affiliation string, sido_code string, sigungu_code string, manager_id bigint, "
    "is_associate boolean, join_at timestamp, is_deleted boolean, deleted_at timestamp, "
    "sales_channel_id bigint, update_at timestamp, created_at timestamp, "
    "is_performance_exclude boolean"
)

MANAGER = _schema(
    "id bigint, email string, name string, phone string, employee_number string, "
    "employment_status string, manager_role string, is_active boolean, updated_at timestamp, "
    "created_at timestamp"
)

AD_POINT_TRANSACTIONS = _schema(
    "id bigint, counsel_id bigint, counsel_vehicle_id bigint, user_id bigint, type string, "
    "status string, amount bigint, customer_id bigint, customer_name string, "
    "customer_phone_number string, remaining_amount bigint, source string, updated_at timestamp, "
    "created_at timestamp"
)

COMMON_CODE = _schema(
    "code_id bigint, group_code string, common_code string, common_code_name string, "
    "parent_code_id bigint, code_depth tinyint, sort_number int, is_active boolean, "
    "active_start_dt date, active_end_dt date, code_description string, is_delete boolean, "
    "delete_at timestamp, updated_at timestamp, created_at timestamp"
)

COMPARISON_REQUEST = _schema(
    "request_id bigint, counsel_id bigint, manager_id bigint, message_content string, "
    "request_status string, updated_at timestamp, created_at timestamp"
)

COMPARISON_REQUEST_VEHICLE = _schema(
    "request_vehicle_id bigint, request_id bigint, counsel_vehicle_id bigint, "
    "counsel_vehicle_number string, owner_name string, owner_gender_code string, "
    "owner_type string, license_plate_number string, vin string, "
    "vehicle_additional_info string, created_at timestamp"
)

COMPARISON_ESTIMATE = _schema(
    "estimate_id bigint, request_vehicle_id bigint, counsel_id bigint, parent_estimate_id bigint, "
    "manager_id bigint, vehicle_name string, owner_name string, driver_range string, "
    "coverage_info string, insurer_amounts string, created_at timestamp"
)

GIFT = _schema("gift_id bigint, gift_name string, is_active boolean, updated_at timestamp, created_at timestamp")

PERMISSION = _schema("id bigint, permission_name string, updated_at timestamp, created_at timestamp")

MANAGER_PERMISSION = _schema("id bigint, manager_id bigint, permission_id bigint, created_at timestamp")

CENTER_JUDGEMENT = _schema(
    "judgement_id bigint, counsel_id bigint, counsel_vehicle_id bigint, final_judgement string, "
    "judgement_reason string, manager_id bigint, created_at timestamp"
)

MEMBER_GRADE_RULE = _schema(
    "grade_rule_id bigint, grade string, business_type string, business_sub_type string, "
    "valid_from date, valid_to date, created_at timestamp"
)

# Source extracts by file name. The change feed shares the consultation layout.
SCHEMAS: dict[str, T.StructType] = {
    "counsel_application": COUNSEL_APPLICATION,
    "counsel_application_changes": COUNSEL_APPLICATION,
    "counsel_status_log": COUNSEL_STATUS_LOG,
    "counsel_vehicle": COUNSEL_VEHICLE,
    "customers": CUSTOMERS,
    "users": USERS,
    "manager": MANAGER,
    "ad_point_transactions": AD_POINT_TRANSACTIONS,
    "common_code": COMMON_CODE,
    "comparison_request": COMPARISON_REQUEST,
    "comparison_request_vehicle": COMPARISON_REQUEST_VEHICLE,
    "comparison_estimate": COMPARISON_ESTIMATE,
    "gift": GIFT,
    "permission": PERMISSION,
    "manager_permission": MANAGER_PERMISSION,
    "center_judgement": CENTER_JUDGEMENT,
    "member_grade_rule": MEMBER_GRADE_RULE,
}

# The twelve extracts that are delivered as files.
EXTRACTS = (
    "counsel_application",
    "counsel_application_changes",
    "counsel_status_log",
    "counsel_vehicle",
    "customers",
    "users",
    "manager",
    "ad_point_transactions",
    "common_code",
    "comparison_request",
    "comparison_request_vehicle",
    "comparison_estimate",
)
