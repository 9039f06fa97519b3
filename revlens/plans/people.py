"""Jobs about sellers and contacts over a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import people
from revlens.plans.marts import deals_mart
from revlens.session import work_dir
from revlens.sources import account_merge
from revlens.sources.tables import Warehouse


def lead_account_matching(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return people.lead_account_matching(wh.leads, wh.contacts, wh.accounts)


def people_link_audit(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return people.people_link_audit(wh.accounts, wh.contacts, wh.sales_reps, wh.opportunities, wh.sales_activities)


def seller_scorecard(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return people.seller_scorecard(wh.sales_reps, deals_mart(wh), wh.sales_activities)


def merge_duplicate_accounts(spark: SparkSession, path: str, dest: str | None = None) -> DataFrame:
    """Write the tables with each company's accounts merged into one under `dest` (default: a fresh folder under the shared
    checkpoint folder) and report where every account went."""
    return account_merge.merge_duplicate_accounts(spark, Warehouse(spark, path), dest or work_dir(spark, "merged_accounts"))
