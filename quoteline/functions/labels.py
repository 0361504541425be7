"""Display labels for codes.

The mappings are small literal tables; they become ``map`` literals looked up
with ``try_element_at``, so labelling needs no join at all.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteline.functions.predicates import col_of

# Insurer code -> insurer display name (report values, kept as issued).
INSURER_NAMES = {
    "AXA": "AXA손해보험",
    "CARROT": "캐롯손해보험",
    "DB": "DB손해보험",
    "HANA": "하나손해보험",
    "HANHWA": "한화손해보험",
    "HEUNGKUK": "흥국화재",
    "HYUNDAI": "현대해상",
    "KB": "KB손해보험",
    "LOTTE": "롯데손해보험",
    "MERITZ": "메리츠화재",
    "SAMSUNG": "삼성화재",
}

# Sales channel code -> label; any other value, NULL included, is '기타' (other).
CHANNEL_NAMES = {"DEALER_APP": "딜러앱", "RENEWAL": "갱신", "CS": "CS"}
CHANNEL_OTHER = "기타"

# Contract status code -> label: payment pending, join completed.
STATUS_NAMES = {"ACCUMULATE_PENDING": "지급대기", "JOIN_COMPLETED": "가입완료"}

# Consultation kind: renewal or new.
RENEWAL_LABEL = "갱신"
NEW_LABEL = "신규"

# Dealer sub-type labels for new-car dealers: imported, domestic, unclassified.
SUB_TYPE_NAMES = {"IMPORTED": "수입", "DOMESTIC": "국산"}
SUB_TYPE_OTHER = "미분류"

# Membership: associate or regular member.
ASSOCIATE_LABEL = "준회원"
REGULAR_LABEL = "정회원"

# Default member grade map: (business_type, business_sub_type) -> grade.
DEFAULT_GRADES = {("NEW_CAR_DEALER", "IMPORTED"): "G1", ("NEW_CAR_DEALER", "DOMESTIC"): "G2"}


def map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(v) for v in itertools.chain.from_iterable(mapping.items())])


def lookup(code: str | Column, mapping: dict) -> Column:
    """Mapped value of ``code``, NULL when unmapped or NULL."""
    c = col_of(code)
    return F.when(c.isNotNull(), F.try_element_at(map_literal(mapping), c))


def insurer_name(code: str | Column) -> Column:
    """Insurer display name, falling back to the raw code."""
    return F.coalesce(lookup(code, INSURER_NAMES), col_of(code))


def channel_label(code: str | Column) -> Column:
    return F.coalesce(lookup(code, CHANNEL_NAMES), F.lit(CHANNEL_OTHER))


def status_label(code: str | Column) -> Column:
    """Contract status label, falling back to the raw code."""
    return F.coalesce(lookup(code, STATUS_NAMES), col_of(code))


def counsel_kind(is_renewal: str | Column) -> Column:
    return F.when(col_of(is_renewal).eqNullSafe(True), RENEWAL_LABEL).otherwise(NEW_LABEL)


def dealer_sub_type(business_type: str | Column, sub_type: str | Column) -> Column:
    """Sub-type label for new-car dealers, NULL for other member types."""
    return F.when(
        col_of(business_type) == "NEW_CAR_DEALER",
        F.coalesce(lookup(sub_type, SUB_TYPE_NAMES), F.lit(SUB_TYPE_OTHER)),
    )


def membership(is_associate: str | Column) -> Column:
    return F.when(col_of(is_associate).eqNullSafe(True), ASSOCIATE_LABEL).otherwise(REGULAR_LABEL)


def grade(business_type: str | Column, sub_type: str | Column, grades: dict | None = None) -> Column:
    """Member grade from an exact (type, sub-type) map; NULL when unmapped."""
    grades = DEFAULT_GRADES if grades is None else grades
    keyed = {f"{t}\u0000{s}": g for (t, s), g in grades.items()}
    key = F.concat(col_of(business_type), F.lit("\u0000"), col_of(sub_type))
    return lookup(key, keyed) if keyed else F.lit(None).cast("string")


def excel_text(value: str | Column) -> Column:
    """Wrap a value as ="..." so spreadsheets keep it as text; NULL stays NULL."""
    return F.concat(F.lit('="'), col_of(value), F.lit('"'))


def ymd(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "yyyy-MM-dd")
