"""Marketing jobs over a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import journey, marketing, reach
from revlens.plans.marts import funnel_mart
from revlens.session import work_dir
from revlens.sources.tables import Warehouse


def marketing_funnel(spark: SparkSession, path: str) -> DataFrame:
    return funnel_mart(Warehouse(spark, path))


def funnel_conversion(spark: SparkSession, path: str) -> DataFrame:
    return marketing.funnel_conversion(funnel_mart(Warehouse(spark, path)))


def monthly_funnel(spark: SparkSession, path: str) -> DataFrame:
    return marketing.monthly_funnel(funnel_mart(Warehouse(spark, path)))


def qualified_lead_growth(spark: SparkSession, path: str) -> DataFrame:
    return marketing.qualified_lead_growth(funnel_mart(Warehouse(spark, path)))


def cost_per_qualified_lead(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return marketing.cost_per_qualified_lead(funnel_mart(wh), wh.marketing_spend, wh.campaigns)


def approx_monthly_leads(spark: SparkSession, path: str) -> DataFrame:
    return marketing.approx_monthly_leads(Warehouse(spark, path).leads)


def campaign_influenced_bookings(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return marketing.campaign_influenced_bookings(wh.campaigns, wh.leads, wh.opportunities, wh.accounts, wh.marketing_spend)


def campaign_reach(spark: SparkSession, path: str, summaries: str | None = None) -> DataFrame:
    """Summarise the leads into the folder `summaries` (default: a fresh one under the shared checkpoint folder) and answer
    every period from there."""
    wh = Warehouse(spark, path)
    summaries = summaries or work_dir(spark, "campaign_reach")
    reach.add_leads(wh.leads, wh.campaigns, summaries)
    return reach.campaign_reach(reach.stored_summaries(spark, summaries))


def lead_to_cash(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return journey.lead_to_cash(wh.leads, wh.accounts, wh.campaigns, wh.opportunities, wh.customers, wh.subscriptions)
