"""Streaming jobs over a warehouse folder: each runs its feed over every file available now, under a fresh
folder of the shared checkpoint folder, and returns the sink table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import work_dir
from revlens.streaming import feeds


def streaming_activity_dedupe(spark: SparkSession, path: str) -> DataFrame:
    dest = work_dir(spark, "activity_dedupe")
    feeds.start_activity_dedupe(spark, path, dest)
    return feeds.activity_table(spark, dest)


def streaming_weekly_tickets(spark: SparkSession, path: str) -> DataFrame:
    dest = work_dir(spark, "weekly_tickets")
    feeds.start_weekly_tickets(spark, path, dest)
    return feeds.weekly_tickets_table(spark, dest)


def streaming_weekly_usage(spark: SparkSession, path: str) -> DataFrame:
    dest = work_dir(spark, "weekly_usage")
    feeds.start_weekly_usage(spark, path, dest)
    return feeds.weekly_usage_table(spark, dest)


def streaming_monthly_funnel(spark: SparkSession, path: str) -> DataFrame:
    dest = work_dir(spark, "monthly_funnel")
    feeds.start_monthly_funnel(spark, path, dest)
    return feeds.monthly_funnel_table(spark, dest)


def stored_counts(spark: SparkSession, dests: dict[str, str]) -> DataFrame:
    """Rows and total count of the stored results of streaming counters (dests: counter to its folder)."""
    tables = {"weekly_tickets": (feeds.weekly_tickets_table, "tickets"), "weekly_usage": (feeds.weekly_usage_table, "logins"),
              "monthly_funnel": (feeds.monthly_funnel_table, "leads")}
    parts = [tables[name][0](spark, dest).agg(F.count("*").alias("result_rows"), F.coalesce(F.sum(tables[name][1]), F.lit(0)).alias("counted"))
             .select(F.lit(f"streaming_{name}").alias("result_name"), "result_rows", "counted") for name, dest in dests.items()]
    return reduce(DataFrame.union, parts)
