"""The risk model on held-out contracts; plans stay on the JVM."""

from __future__ import annotations

import contextlib
import io

import pytest
from builders import consultation, write_extracts
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quoteline import catalog
from quoteline.operators.risk import contract_features, fit_risk_model, score
from quoteline.plans import loading, quality
from quoteline.sources.tables import sources


def _held_out(features):
    held_out = F.xxhash64("counsel_id") % 5 == 0
    model = fit_risk_model(features.where(~held_out))
    return score(model, features.where(held_out)).cache()


def test_held_out_predictions_are_calibrated(spark, data_dir):
    # In the given tables the cancellation rate does not depend on the
    # features, so the held-out check is calibration and log loss no worse
    # than always predicting the training base rate.
    src = sources(spark, f"{data_dir}/sf0.1")
    features = contract_features(src.applications(), src.status_log(), src.vehicles(), src.users()).cache()
    scored = _held_out(features)
    base = features.where(F.xxhash64("counsel_id") % 5 != 0).agg(F.avg("label")).first()[0]
    p = F.least(F.greatest(F.col("cancel_probability"), F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    base_loss = -(F.col("label") * F.log(F.lit(base)) + (1 - F.col("label")) * F.log(F.lit(1 - base)))
    stats = scored.agg(F.avg("label").alias("rate"), F.avg("cancel_probability").alias("mean_p"),
                       F.avg(loss).alias("loss"), F.avg(base_loss).alias("base_loss")).first()
    assert abs(stats["mean_p"] - stats["rate"]) < 0.03
    assert stats["loss"] <= stats["base_loss"] * 1.02


def test_held_out_ranking_finds_a_planted_signal(spark, sf001):
    src = sources(spark, sf001)
    features = contract_features(src.applications(), src.status_log(), src.vehicles(), src.users())
    # Labels made up for the test: cancellations concentrate in one channel and one insurer.
    noise = F.rand(11) < 0.1
    planted = ((F.col("channel") == "CS") | (F.col("join_insurer_code") == "HANA") | noise).cast("double")
    scored = _held_out(features.withColumn("label", planted).cache())
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc > 0.8


def test_risk_job_scores_every_current_contract(spark, sf001):
    scored = catalog.cancellation_risk_model(spark, sf001)
    current = catalog.contract_deals(spark, sf001)
    assert scored.where(F.col("cancel_probability").between(0, 1)).count() == scored.count()
    assert set(r[0] for r in scored.select("counsel_id").collect()) <= set(r[0] for r in current.select("counsel_id").collect())


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PLANNED = ["dealer_report", "contract_report", "cancellation_report", "prior_activity_60d", "ledger_balance_replay",
           "daily_status_counts", "dealer_deal_gaps", "report_diff_contracts", "integrity_report", "resolve_code_labels"]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = plan_text(getattr(catalog, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    plan = plan_text(catalog.contract_deals(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("In(counsel_status, [ACCUMULATE_PENDING,JOIN_COMPLETED])" in line for line in pushed)
    assert any("Not(EqualNullSafe(is_deleted,true))" in line for line in pushed)
    # The long free-text column of the log is never read.
    assert "description" not in plan


def test_amounts_of_estimates_are_not_broadcast(spark, sf001):
    details = plan_text(catalog.quoted_premium_gaps(spark, sf001)).split("\n\n")
    joins = [part for part in details if "_vehicle_id" in part.partition("Left keys")[2].partition("Right keys")[0]]
    assert len(joins) == 2 and all("SortMergeJoin" in part for part in joins), joins


def test_integrity_counts_in_fixed_width_sums(spark, scratch):
    # Invented rows with one fault of each kind, delivered twice.
    rows = [consultation(1, "CLOSED", user_id=7), consultation(2, "NO_SUCH_STATUS", user_id=8), consultation(2, "CLOSED", user_id=8),
            consultation(None, "CLOSED", user_id=7)]
    folder = write_extracts(spark, scratch, counsel_application=rows * 2, users=[{"id": 7}], customers=[{"customer_id": 1}], manager=[{"id": 1}])
    report = quality.integrity_report(sources(spark, folder))
    assert sorted(map(tuple, report.collect())) == [
        ("null_key", "counsel_application", 2), ("orphan", "counsel_application.user_id->users.id", 2),
        ("repeated_key", "counsel_application", 1), ("unknown_code", "counsel_application.counsel_status", 1)]
    plan = plan_text(report)
    assert "ObjectHashAggregate" not in plan and "collect_list" not in plan


def test_current_copies_are_written_after_one_shuffle(spark, sf001):
    versions = sources(spark, sf001).raw("customers").selectExpr("*", "0 feed", "1L load", "customer_id div 1000 key_range")
    plan = plan_text(loading.current_rows(versions, "customers"))
    assert sum(part.startswith("(") and ") Exchange" in part.split("\n")[0] for part in plan.split("\n\n")) == 1, plan
