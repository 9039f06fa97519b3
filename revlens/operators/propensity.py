"""Churn propensity: what customers looked like on a past day, learned against who churned in the months after it.

Features are aggregated per customer on the cluster from data up to a snapshot day only, for customers who had not churned
by then. The label is a churn event within HORIZON_DAYS after that day. A standardized logistic regression (distributed
L-BFGS) fitted on the last snapshot whose outcome is known scores active customers as of the report date.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import lit_date
from revlens.functions.money import arr
from revlens.operators.arr import in_force_at_period_end

FEATURES = ("weeks_active", "weeks_silent", "mean_logins", "mean_active_users", "mean_workflows", "mean_usage_score",
            "tickets", "recent_tickets", "surveys", "mean_score", "min_score", "subscriptions", "arr_in_force",
            "tenure_days", "is_smb", "is_mid_market", "is_enterprise")

HORIZON_DAYS = 180
FIRST_WEEK = date(2023, 1, 2)


def customer_features(customers: DataFrame, usage: DataFrame, tickets: DataFrame, nps: DataFrame,
                      subs: DataFrame, churn: DataFrame, as_of: date = config.AS_OF) -> DataFrame:
    """One row per customer not churned by `as_of`: features from data up to that day, `label` (1.0 when a churn event
    follows within HORIZON_DAYS) and `status`.

    Every source is reduced to one row per customer by a partial aggregate before the joins.
    """
    day, week = lit_date(as_of), (as_of - FIRST_WEEK).days // 7
    u = (usage.where(F.col("customer_id").isNotNull() & (F.col("week") < week)).dropDuplicates(["customer_id", "week"])
         .groupBy("customer_id").agg(
             F.count(F.lit(1)).alias("weeks_active"), (F.lit(week) - F.max("week")).alias("weeks_silent"),
             F.avg("logins").alias("mean_logins"), F.avg("active_users").alias("mean_active_users"),
             F.avg("workflows_run").alias("mean_workflows"), F.avg("usage_score").alias("mean_usage_score")))
    t = (tickets.where(F.col("customer_id").isNotNull() & (F.col("created_at") <= day)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("created_at") > F.date_sub(day, 90)).alias("recent_tickets")))
    n = (nps.where(F.col("customer_id").isNotNull() & (F.col("date") <= day)).groupBy("customer_id").agg(
        F.count("score").alias("surveys"), F.avg("score").cast("double").alias("mean_score"),
        F.min("score").cast("double").alias("min_score")))
    s = (subs.where(F.col("customer_id").isNotNull() & (F.col("start_date") <= day)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum(F.when(in_force_at_period_end(as_of), arr(F.col("monthly_value")))).cast("double").alias("arr_in_force"),
        F.datediff(day, F.min("start_date")).alias("tenure_days")))
    events = churn.where(F.col("customer_id").isNotNull())
    churned = (events.where((F.col("churn_date") > day) & (F.col("churn_date") <= F.date_add(day, HORIZON_DAYS)))
               .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    gone = events.where(F.col("churn_date") <= day).select("customer_id").distinct()
    customers = customers.where(F.coalesce(F.col("onboard_date") <= day, F.lit(True))).join(gone, "customer_id", "left_anti")
    base = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "segment", "status")
    joined = (base.join(u, "customer_id", "left").join(t, "customer_id", "left").join(n, "customer_id", "left")
              .join(s, "customer_id", "left").join(churned, "customer_id", "left"))
    seg = F.lower(F.trim(F.col("segment")))
    filled = joined.select(
        "customer_id", "segment", "status", F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
          ("weeks_active", "mean_logins", "mean_active_users", "mean_workflows", "mean_usage_score", "tickets",
           "recent_tickets", "surveys", "subscriptions", "arr_in_force", "tenure_days")],
        F.coalesce(F.col("weeks_silent").cast("double"), F.lit(float(week))).alias("weeks_silent"),
        F.coalesce(F.col("mean_score"), F.lit(0.0)).alias("mean_score"),
        F.coalesce(F.col("min_score"), F.lit(0.0)).alias("min_score"),
        *[F.coalesce((seg == value).cast("double"), F.lit(0.0)).alias(name)
          for name, value in (("is_smb", "smb"), ("is_mid_market", "mid-market"), ("is_enterprise", "enterprise"))])
    return filled


def fit_churn_model(features: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Fit a standardized logistic regression of `label` on the feature columns."""
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
              StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
              LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                                 probabilityCol="_probability", rawPredictionCol="_raw_prediction",
                                 predictionCol="_prediction")]
    return Pipeline(stages=stages).fit(features)


def score_customers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of churn per customer and a risk band (high >= 0.5, medium >= 0.2, else low)."""
    p = vector_to_array(F.col("_probability"))[1]
    return model.transform(features).select(
        "customer_id", "segment", "status", p.alias("churn_probability"),
        F.when(p >= 0.5, "high").when(p >= 0.2, "medium").otherwise("low").alias("risk_band"))


def churn_propensity(customers: DataFrame, usage: DataFrame, tickets: DataFrame, nps: DataFrame, subs: DataFrame,
                     churn: DataFrame, as_of: date = config.AS_OF) -> DataFrame:
    """Active customers (status exactly 'active', no churn event by `as_of`) with their learned probability of churning
    within HORIZON_DAYS.

    The optimiser passes over the features once per iteration, so they are checkpointed to the session's
    checkpoint folder first: an executor lost mid-fit re-reads the saved features instead of recomputing
    every per-customer aggregate.
    """
    sources = (customers, usage, tickets, nps, subs, churn)
    past = customer_features(*sources, as_of - timedelta(days=HORIZON_DAYS)).checkpoint(eager=True)
    now = customer_features(*sources, as_of)
    return score_customers(fit_churn_model(past), now.where(F.col("status") == "active"))
