"""The churn model learns from what was known on a day, and is judged on held-out customers beside the base rate."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from revlens.operators import propensity
from revlens.sources.tables import Warehouse
from tests.conftest import data_dir

DAY = date(2024, 7, 4)


def _sources(spark, scale):
    wh = Warehouse(spark, data_dir(scale))
    return [wh.customers, wh.product_usage, wh.support_tickets, wh.nps_scores, wh.subscriptions, wh.churn_events]


def test_later_rows_leave_features_unchanged(spark):
    customers, usage, tickets, nps, subs, churn = _sources(spark, "sf0.001")
    columns = ["customer_id", *propensity.FEATURES]
    full = propensity.customer_features(customers, usage, tickets, nps, subs, churn, DAY).select(columns)
    known = propensity.customer_features(
        customers, usage.where("week < 78"), tickets.where(F.col("created_at") <= DAY), nps.where(F.col("date") <= DAY),
        subs.where(F.col("start_date") <= DAY), churn.where(F.col("churn_date") <= DAY), DAY).select(columns)
    assert full.count() > 0 and full.exceptAll(known).count() == 0 and known.exceptAll(full).count() == 0


def test_held_out_scores_beside_the_base_rate(spark):
    features = propensity.customer_features(*_sources(spark, "sf0.1"), DAY).cache()
    train, test = features.randomSplit([0.7, 0.3], seed=3)
    scored = propensity.fit_churn_model(train).transform(test).withColumn("score", vector_to_array(F.col("_probability"))[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    rates = scored.agg(F.avg("label").alias("base"), F.avg("score").alias("mean")).first()
    print(f"held-out AUC {auc:.3f}, base rate {rates['base']:.3f}, mean score {rates['mean']:.3f}")
    assert 0.35 < auc <= 1 and abs(rates["base"] - rates["mean"]) < 0.05  # calibrated, however weak the signal


def test_scores_only_active_customers(spark):
    sources = _sources(spark, "sf0.001")
    rows = propensity.churn_propensity(*sources).collect()
    active = {r.customer_id for r in sources[0].where("status = 'active'").collect()}
    assert rows and {r.customer_id for r in rows} <= active
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
