"""The bucketed 60-day activity equals a brute-force count on skewed, tied and edge-case times."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quoteline.operators.activity import prior_activity


def brute(rows):
    out = {}
    for cid, user, at in rows:
        if user is None or at is None:
            out[cid] = 0
            continue
        lo = at - dt.timedelta(days=60)
        out[cid] = sum(1 for c2, u2, a2 in rows if c2 != cid and u2 == user and a2 is not None and lo <= a2 < at)
    return out


@pytest.mark.parametrize("seed,bucket_seconds", [(1, 3600), (2, 3600), (3, 86400), (4, 1800)])
def test_matches_brute_force(spark, seed, bucket_seconds):
    rng = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for cid in range(1, 1201):
        # One dealer holds about 70% of the contracts; some have no dealer or no deal time.
        user = 1 if rng.random() < 0.7 else rng.choice([2, 3, 4, None])
        kind = rng.random()
        if kind < 0.3:
            at = base + dt.timedelta(hours=rng.randint(0, 24 * 200))  # whole hours: many ties and bucket edges
        elif kind < 0.4 and rows:
            prev = rng.choice(rows)[2] or base
            at = prev - dt.timedelta(days=60) + dt.timedelta(microseconds=rng.choice([-1, 0, 1]))
        else:
            at = base + dt.timedelta(seconds=rng.randint(0, 86400 * 200), microseconds=rng.randint(0, 999_999))
        if rng.random() < 0.03:
            at = None
        rows.append((cid, user, at))
    df = spark.createDataFrame(rows, "counsel_id bigint, user_id bigint, deal_at timestamp_ntz")
    got = {r["counsel_id"]: r["prev_60d_count"] for r in prior_activity(df, bucket_seconds=bucket_seconds).collect()}
    assert got == brute(rows)
