"""Cross-domain report jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import reporting, slices
from revlens.plans.marts import finance_mart, funnel_mart, deals_mart
from revlens.session import work_dir
from revlens.sources.export import KPI_SCHEMA, write_fiscal_year_kpis
from revlens.sources.tables import RAW_TABLES, Warehouse


def fiscal_year_kpis(spark: SparkSession, path: str, dest: str | None = None) -> DataFrame:
    """Compute the KPI extract, write one CSV per year and one combined CSV to `dest` (default: a fresh
    folder under the shared checkpoint folder) and return the combined extract as read back."""
    wh = Warehouse(spark, path)
    kpis = reporting.fiscal_year_kpis(funnel_mart(wh), deals_mart(wh), finance_mart(wh))
    dest = dest or work_dir(spark, "fiscal_year_kpis")
    write_fiscal_year_kpis(kpis, dest)
    return spark.read.csv(f"{dest}/combined", header=True, schema=KPI_SCHEMA)


def _headline(wh: Warehouse) -> DataFrame:
    return reporting.headline_measures(
        wh.subscriptions, wh.churn_events, wh.opportunities, wh.accounts, wh.leads, wh.marketing_spend,
        wh.sales_activities, wh.customers, wh.nps_scores, wh.support_tickets)


def headline_measures(spark: SparkSession, path: str) -> DataFrame:
    return _headline(Warehouse(spark, path))


def headline_measures_by_dimension(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return slices.headline_measures_by_dimension(
        wh.subscriptions, wh.churn_events, wh.opportunities, wh.accounts, wh.leads, wh.sales_activities, wh.customers,
        wh.nps_scores, wh.support_tickets)


def kpi_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return reporting.kpi_reconciliation(_headline(Warehouse(spark, path)), reporting.expected_cards(spark))


def calendar_dimension(spark: SparkSession, path: str) -> DataFrame:
    return reporting.calendar_dimension(Warehouse(spark, path).subscriptions, "start_date")


def date_rollup(spark: SparkSession, path: str) -> DataFrame:
    return reporting.date_rollup(Warehouse(spark, path).leads, "created_at")


def slice_by_dimension(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return reporting.slice_by_dimension(wh.subscriptions, wh.customers, "customer_id",
                                        F.col("segment") == "Enterprise")


def profile_tables(spark: SparkSession, path: str) -> DataFrame:
    return reporting.profile_tables(Warehouse(spark, path).tables(RAW_TABLES))
