"""The four marts, built from a warehouse folder; the other jobs start from these."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens import config
from revlens.operators import finance, health, marketing, sales
from revlens.sources.tables import Warehouse


def funnel_mart(wh: Warehouse) -> DataFrame:
    return marketing.marketing_funnel(wh.leads, wh.accounts, wh.opportunities, wh.marketing_spend)


def deals_mart(wh: Warehouse) -> DataFrame:
    return sales.sales_opportunities(wh.opportunities, wh.accounts)


def health_mart(wh: Warehouse) -> DataFrame:
    return health.customer_health(wh.product_usage, wh.customers, wh.support_tickets, wh.nps_scores,
                                  wh.subscriptions)


def finance_mart(wh: Warehouse, years=config.YEARS) -> DataFrame:
    return finance.finance_overview(wh.subscriptions, wh.churn_events, years)


MART_BUILDERS = {
    "marketing_funnel": funnel_mart,
    "sales_opportunities": deals_mart,
    "customer_health": health_mart,
    "finance_overview": finance_mart,
}


def all_marts(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: build(wh) for name, build in MART_BUILDERS.items()}
