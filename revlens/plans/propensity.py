"""Churn-propensity job over a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import propensity
from revlens.sources.tables import Warehouse


def churn_propensity(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return propensity.churn_propensity(wh.customers, wh.product_usage, wh.support_tickets, wh.nps_scores,
                                       wh.subscriptions, wh.churn_events)
