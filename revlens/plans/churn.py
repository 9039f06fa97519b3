"""Churn jobs over a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import churn
from revlens.session import work_dir
from revlens.sources.tables import Warehouse


def churn_slice(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_slice(Warehouse(spark, path).churn_events)


def churn_arr_detail(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return churn.churn_arr_detail(wh.churn_events, wh.subscriptions)


def top_churn_reasons(spark: SparkSession, path: str) -> DataFrame:
    return churn.top_churn_reasons(Warehouse(spark, path).churn_events)


def churn_by_region(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_by_region(Warehouse(spark, path).churn_events)


def churn_region_quarter_matrix(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_region_quarter_matrix(Warehouse(spark, path).churn_events)


def quarterly_churn_arr(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return churn.quarterly_churn_arr(wh.churn_events, wh.subscriptions)


def churn_arr_by_region(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return churn.churn_arr_by_region(wh.churn_events, wh.subscriptions)


def customer_churn_rate(spark: SparkSession, path: str) -> DataFrame:
    return churn.customer_churn_rate(Warehouse(spark, path).customers)


def churn_deep_dive(spark: SparkSession, path: str, dest: str | None = None) -> DataFrame:
    """Write the event-by-subscription detail of the slice to `dest` (default: a fresh folder under the
    shared checkpoint folder) and summarise the written extract."""
    wh = Warehouse(spark, path)
    dest = dest or work_dir(spark, "churn_deep_dive")
    churn.churn_arr_detail(wh.churn_events, wh.subscriptions).write.mode("overwrite").parquet(f"{dest}/detail")
    detail = spark.read.parquet(f"{dest}/detail")
    return churn.churn_deep_dive(wh.churn_events, wh.subscriptions, detail=detail)
