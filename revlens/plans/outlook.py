"""Forecast and retention jobs over a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import outlook
from revlens.plans.marts import deals_mart
from revlens.sources.tables import Warehouse


def bookings_forecast(spark: SparkSession, path: str) -> DataFrame:
    return outlook.bookings_forecast(deals_mart(Warehouse(spark, path)))


def arr_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return outlook.arr_cohort_retention(Warehouse(spark, path).subscriptions)
