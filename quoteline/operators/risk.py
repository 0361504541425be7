"""Cancellation risk: learn from past contracts, score current ones.

Past contracts are consultations that entered a contract status in the log
with a deal time before a cutoff (by default 90 days before the newest deal);
their label is whether they are cancelled now. Features are the contract's
codes (channel, insurers, vehicle use, subscription, insurance and product
type, dealer type), its flags, fleet size, premium, share of same-insurer
vehicles and the hours from consultation to deal. A logistic regression from
Spark ML is fitted on the executors; every current pending or completed
contract is scored with its cancellation probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.labels import channel_label
from quoteline.functions.predicates import CONTRACT_STATUSES, is_live, is_true, ntz, same_insurer
from quoteline.functions.times import hours_between
from quoteline.operators.deals import live_vehicles
from quoteline.operators.lifecycle import deal_at

CATEGORICAL = ("channel", "join_insurer_code", "vehicle_usage_code", "subscription_type", "insurance_type",
               "product_type", "business_type")
NUMERIC = ("is_renewal_f", "self_family_f", "has_dealer_f", "vehicles_log", "premium_log", "same_share", "lag_log")
HOLDOUT_DAYS = 90


def contract_features(applications: DataFrame, log: DataFrame, vehicles: DataFrame, users: DataFrame) -> DataFrame:
    """One row per live consultation that ever entered a contract status, with features and label."""
    status = F.col("new_counsel_status")
    reached = log.groupBy("counsel_id").agg(
        F.min(F.when(status == "ACCUMULATE_PENDING", F.col("created_at"))).alias("pending_at"),
        F.max(status.isin(*CONTRACT_STATUSES)).alias("reached"),
    ).where("reached")
    apps = applications.where(is_live("is_deleted")).join(reached, "counsel_id", "inner").distinct()
    veh = live_vehicles(vehicles).select("counsel_id", "contract_amount", "exist_insurer_code")
    fleet = apps.select("counsel_id", "join_insurer_code").join(veh, "counsel_id", "inner").groupBy("counsel_id").agg(
        F.count("*").alias("vehicles"),
        F.coalesce(F.sum("contract_amount"), F.lit(0)).alias("premium"),
        F.avg(same_insurer("exist_insurer_code", "join_insurer_code").cast("double")).alias("same_share"),
    )
    dealers = users.select(F.col("id").alias("user_id"), "business_type")
    rows = apps.join(fleet, "counsel_id", "left").join(dealers, "user_id", "left").withColumn(
        "deal_at", deal_at()
    )
    lag = hours_between("created_at", "deal_at")
    return rows.select(
        "counsel_id",
        "user_id",
        "deal_at",
        "counsel_status",
        (F.col("counsel_status") == "JOIN_CANCELLED").cast("double").alias("label"),
        channel_label("channel_path").alias("channel"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL if c != "channel"],
        is_true("is_renewal").cast("double").alias("is_renewal_f"),
        is_true("is_self_family_contract").cast("double").alias("self_family_f"),
        F.col("user_id").isNotNull().cast("double").alias("has_dealer_f"),
        F.log1p(F.coalesce(F.col("vehicles"), F.lit(0))).alias("vehicles_log"),
        F.log1p(F.greatest(F.coalesce(F.col("premium"), F.lit(0)), F.lit(0)) / 1000.0).alias("premium_log"),
        F.coalesce(F.col("same_share"), F.lit(0.0)).alias("same_share"),
        F.log1p(F.greatest(F.coalesce(lag, F.lit(0.0)), F.lit(0.0))).alias("lag_log"),
    )


def risk_pipeline() -> Pipeline:
    # One indexer for all code columns: their vocabularies are found in a single pass.
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def fit_risk_model(train: DataFrame) -> PipelineModel:
    """Fit on ``train``, kept in executor memory (spilling to disk) for the optimiser's passes."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return risk_pipeline().fit(cached)
    finally:
        cached.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("cancel_probability", vector_to_array("probability")[1])


def cancellation_risk_model(applications: DataFrame, log: DataFrame, vehicles: DataFrame, users: DataFrame,
                            cutoff: dt.datetime | None = None) -> DataFrame:
    """Score current pending and completed contracts with a model fitted on past contracts.

    The feature table is checkpointed once to the shared checkpoint folder:
    the cutoff, the fit and the scoring all read it instead of recomputing
    the joins behind it.
    """
    features = contract_features(applications, log, vehicles, users).checkpoint()
    if cutoff is None:
        newest = features.agg(F.max("deal_at")).first()[0]
        cutoff = (newest or dt.datetime(2100, 1, 1)) - dt.timedelta(days=HOLDOUT_DAYS)
    train = features.where(F.col("deal_at") < ntz(cutoff))
    model = fit_risk_model(train)
    current = features.where(F.col("counsel_status").isin(*CONTRACT_STATUSES))
    return score(model, current).select(
        "counsel_id", "user_id", "deal_at", "counsel_status",
        F.col("cancel_probability").cast("double").alias("cancel_probability"),
        (F.col("deal_at") < ntz(cutoff)).alias("in_training"),
    )
