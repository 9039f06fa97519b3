"""Sales pipeline jobs over a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import deal_review, sales
from revlens.plans.marts import deals_mart
from revlens.sources.tables import Warehouse


def sales_opportunities(spark: SparkSession, path: str) -> DataFrame:
    return deals_mart(Warehouse(spark, path))


def bookings(spark: SparkSession, path: str) -> DataFrame:
    return sales.bookings(deals_mart(Warehouse(spark, path)))


def win_rate(spark: SparkSession, path: str) -> DataFrame:
    return sales.win_rate(deals_mart(Warehouse(spark, path)))


def open_deal_coverage(spark: SparkSession, path: str) -> DataFrame:
    return sales.open_deal_coverage(deals_mart(Warehouse(spark, path)))


def deal_age_buckets(spark: SparkSession, path: str) -> DataFrame:
    return sales.deal_age_buckets(deals_mart(Warehouse(spark, path)))


def open_deal_aging(spark: SparkSession, path: str) -> DataFrame:
    return sales.open_deal_aging(sales.deal_age_buckets(deals_mart(Warehouse(spark, path))))


def fresh_stage_funnel(spark: SparkSession, path: str) -> DataFrame:
    return sales.fresh_stage_funnel(deals_mart(Warehouse(spark, path)))


def sales_velocity(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_velocity(deals_mart(Warehouse(spark, path)))


def approx_deal_velocity(spark: SparkSession, path: str) -> DataFrame:
    return sales.approx_deal_velocity(deals_mart(Warehouse(spark, path)))


def touches_per_won_deal(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return sales.touches_per_won_deal(deals_mart(wh), wh.sales_activities)


def account_overview(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return sales.account_overview(wh.accounts, wh.opportunities, wh.sales_activities, wh.customers,
                                     wh.subscriptions)


def open_deals_by_owner(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return sales.open_deals_by_owner(deals_mart(wh), wh.accounts)


def open_deal_bridge(spark: SparkSession, path: str) -> DataFrame:
    return deal_review.open_deal_bridge(deals_mart(Warehouse(spark, path)))


def stale_deal_worklist(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return deal_review.stale_deal_worklist(deals_mart(wh), wh.sales_activities, wh.sales_reps)
