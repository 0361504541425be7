"""Display headers of the downloadable reports.

The reports use English snake_case column names; the spreadsheet downloads
carry the Korean titles below. Pass one of these maps to
``quoteline.sources.sinks.write_report(..., header_names=...)``.
"""

from __future__ import annotations

# Dealer list: column -> display title.
DEALER_REPORT = {
    "member_id": "회원번호",
    "joined_at": "가입일시",
    "first_deal_at": "최초계약일",
    "last_deal_at": "최종계약일",
    "dealer_name": "딜러이름",
    "login_id": "로그인ID",
    "phone": "연락처",
    "manager_name": "담당매니저",
    "business_type": "소속구분",
    "dealer_sub_type": "딜러세부유형",
    "grade": "회원유형",
    "primary_affiliation": "1차소속",
    "secondary_affiliation": "2차소속",
    "membership": "회원구분",
    "withdrawn": "탈퇴여부",
    "point_balance": "잔여광고비",
    "deal_count": "누적계약체결수",
    "self_family_count": "본인가족계약건수",
    "total_premium": "누적총원수보험료",
    "points_used": "누적광고비",
}

# Judged contract list: column -> display title.
CONTRACT_REPORT = {
    "deal_date": "체결일자",
    "customer_name": "고객명",
    "plate": "차량번호",
    "premium": "보험료",
    "new_insurer": "새가입보험사",
    "prior_insurer": "기존보험사",
    "dealer_name": "유치회원명",
    "member_type": "유치회원유형",
    "judgment": "자동 조건 판정",
    "reasons": "조건 판정 사유",
    "counsel_manager": "상담(체결)매니저",
    "active_member": "활동회원",
    "prev_60d_count": "직전60일체결수",
    "commercial": "영업용",
    "same_insurer": "동일보험사",
    "self_family": "본인가족계약여부",
    "counsel_id": "상담번호",
    "counsel_vehicle_id": "상담차량ID",
}

# Cancellation list and the contract and cancellation downloads: column -> display title.
CANCELLATION_REPORT = {
    "channel": "영업채널",
    "customer_name": "고객명",
    "customer_id": "고객번호",
    "counsel_id": "상담번호",
    "counsel_vehicle_id": "상담차량ID",
    "resident_id": "주민번호",
    "phone": "연락처",
    "plate": "차량번호",
    "vin": "차대번호",
    "insurance_end_date": "새보험만기일",
    "premium": "보험료",
    "deal_date": "체결일자",
    "deal_at": "체결일자",
    "cancelled_date": "가입취소일자",
    "cancelled_at": "가입취소일자",
    "new_insurer": "가입보험사",
    "prior_insurer": "기존보험사",
    "recognized": "실적인정여부",
    "subscription_type": "가입유형",
    "self_family": "본인가족계약여부",
    "status": "현재상태",
    "counsel_kind": "상담구분",
    "counsel_manager": "상담(체결)매니저",
    "dealer_manager": "딜러전담매니저",
    "manager_mismatch": "담당자상이",
    "dealer_name": "유치회원명",
    "dealer_login_id": "유치회원ID",
    "grade": "유치회원유형",
}

# The downloads name the channel and the new insurer differently.
DOWNLOAD = {**CANCELLATION_REPORT, "channel": "유입채널", "new_insurer": "새가입보험사"}

DISPLAY_HEADERS = {
    "dealer_report": DEALER_REPORT,
    "dealer_download": DEALER_REPORT,
    "legacy_dealer_report": DEALER_REPORT,
    "contract_report": CONTRACT_REPORT,
    "cancellation_report": CANCELLATION_REPORT,
    "contract_download": DOWNLOAD,
    "cancellation_download": DOWNLOAD,
    "legacy_contract_report": CANCELLATION_REPORT,
    "legacy_cancellation_report": CANCELLATION_REPORT,
}
