"""How many different accounts and people campaigns reached, over any run of months, from stored monthly summaries.

A summary is a pair of HyperLogLog sketches per month and campaign source, a few kilobytes whatever the number of leads. Sketches
merge: those of three months give the quarter's count, with an account reached in each month counted once. Merging a sketch
with itself changes nothing, so a batch of leads that is summarised twice, or late leads of an old month, do no harm.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import in_half_open
from revlens.operators.people import normal_email

SKETCH_SIZE = 14  #: log2 of a sketch's registers; the standard error is under 1%
SUMMARIES = "month date, source string, accounts binary, people binary"


def monthly_reach(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sketches of the accounts and e-mail addresses of the leads of each month and campaign source (NULL if unknown)."""
    sources = campaigns.select("campaign_id", "source")
    per_campaign = (leads.where(F.col("created_at").isNotNull()).groupBy("campaign_id", F.trunc("created_at", "month").alias("month"))
                    .agg(F.hll_sketch_agg("account_id", F.lit(SKETCH_SIZE)).alias("accounts"), F.hll_sketch_agg(normal_email("email"), F.lit(SKETCH_SIZE)).alias("people")))
    return (per_campaign.join(sources, "campaign_id", "left").groupBy("month", "source")
            .agg(F.hll_union_agg("accounts").alias("accounts"), F.hll_union_agg("people").alias("people")))


def add_leads(leads: DataFrame, campaigns: DataFrame, folder: str) -> None:
    """Store the summaries of some leads, such as a new month's, beside those already in the folder."""
    monthly_reach(leads, campaigns).coalesce(1).write.mode("append").parquet(folder)  # a row per month and source


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(folder)


def reach_between(summaries: DataFrame, first: date, end: date) -> DataFrame:
    """Accounts and people that each source reached in the months from `first` to before `end`."""
    return _counts(summaries.where(in_half_open(F.col("month"), first, end)), "source")


def campaign_reach(summaries: DataFrame) -> DataFrame:
    """Accounts and people that each source reached in every month, quarter and year, and in all."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in ("month", "quarter", "year")],
                      F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("period_start")))
    return _counts(summaries.select(F.inline(periods), "source", "accounts", "people"), "period", "period_start", "source")


def _counts(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(*[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("accounts", "people")])
