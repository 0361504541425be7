"""Approximate aggregates stay within their error bounds; masking never leaks the original."""

from __future__ import annotations

import math

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteline import catalog
from quoteline.functions.privacy import mask_text
from quoteline.functions.times import hours_between
from quoteline.operators.lifecycle import contracts
from quoteline.sources.tables import sources


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_customers_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    approx = {r["user_id"]: r for r in catalog.approx_distinct_customers_by_dealer(spark, folder).collect()}
    src = sources(spark, folder)
    exact = (
        src.raw("counsel_application").where(~F.col("is_deleted").eqNullSafe(True) & F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count_distinct("customer_id").alias("n"), F.count_distinct("counsel_id").alias("c"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[r["user_id"]]
        assert abs(got["approx_customers"] - r["n"]) <= 0.05 * r["n"], (r["user_id"], got["approx_customers"], r["n"])
        assert got["consultations"] == r["c"]


def _rank_ok(values, got, q):
    n = len(values)
    ordered = sorted(values)
    lo = max(0, math.floor(q * n - 0.01 * n) - 1)
    hi = min(n - 1, math.ceil(q * n + 0.01 * n))
    return got in ordered[lo:hi + 1]


def test_premium_quantiles_within_rank_bounds(spark, sf001):
    src = sources(spark, sf001)
    c = contracts(src.applications(), src.status_log()).select("counsel_id", "join_insurer_code")
    veh = src.vehicles().where(~F.col("is_deleted").eqNullSafe(True) & F.col("contract_amount").isNotNull())
    values = {}
    for r in c.join(veh, "counsel_id").select("join_insurer_code", "contract_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in catalog.approx_premium_quantiles(spark, sf001).collect():
        group = values[r["insurer"]]
        assert r["vehicles"] == len(group)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(group, r[col], q), (r["insurer"], col)


def test_deal_lag_quantiles_within_rank_bounds(spark, sf001):
    src = sources(spark, sf001)
    rows = contracts(src.applications(), src.status_log()).where(F.col("deal_at").isNotNull())
    lags = {}
    for r in rows.select("channel_path", hours_between("created_at", "deal_at").alias("h")).collect():
        label = {"DEALER_APP": "딜러앱", "RENEWAL": "갱신", "CS": "CS"}.get(r[0], "기타")
        lags.setdefault(label, []).append(r[1])
    for r in catalog.approx_deal_lag_quantiles(spark, sf001).collect():
        assert r["contracts"] == len(lags[r["channel"]])
        assert _rank_ok(lags[r["channel"]], r["p50_hours"], 0.5)
        assert _rank_ok(lags[r["channel"]], r["p90_hours"], 0.9)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=60), min_size=1, max_size=200))
def test_masked_values_never_contain_the_original(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "v string")
    for original, masked in df.select("v", mask_text("v").alias("m")).collect():
        if original is None:
            assert masked is None
            continue
        assert len(masked) <= 40
        if len(original) >= 2:
            assert original not in masked


def test_mask_job_keeps_other_columns(spark, sf001):
    masked = {r["customer_id"]: r for r in catalog.mask_customer_pii(spark, sf001).collect()}
    raw = sources(spark, sf001).customers().collect()
    assert len(masked) == len(raw)
    for r in raw:
        m = masked[r["customer_id"]]
        assert (m["customer_number"], m["customer_type"], m["is_deleted"], m["created_at"]) == (
            r["customer_number"], r["customer_type"], r["is_deleted"], r["created_at"])
        for col in ("customer_name", "customer_phone_number", "customer_sub_phone_number"):
            if r[col] is None:
                assert m[col] is None
            elif len(r[col]) >= 2:
                assert r[col] not in m[col]
