"""The way of accounts from their first lead to a deal, a win and a paid subscription."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dates(df: DataFrame, date: str, kind: str) -> DataFrame:
    return df.select("account_id", F.col(date).alias(kind)).where(F.col("account_id").isNotNull() & F.col(kind).isNotNull())


def lead_to_cash(leads: DataFrame, accounts: DataFrame, campaigns: DataFrame, opps: DataFrame, customers: DataFrame, subs: DataFrame) -> DataFrame:
    """Accounts per source of their first lead's campaign: how many got to each stage, and the median days from the one before.

    A stage counts from the earliest date on or after the stage before; without one the account's way ends. Leads, deals and
    subscriptions meet in one grouping by account, which keeps each stage's different dates only. So an account with a third of all
    deals is reduced where its rows are read, and its sets hold no more than one entry per day.
    """
    first_leads = (leads.where("account_id is not null and created_at is not null")
                   .select("account_id", F.struct("created_at", "lead_id", "campaign_id").alias("lead")))
    paid = subs.select("customer_id", "start_date").distinct().join(customers.select("customer_id", "account_id"), "customer_id")
    events = accounts.select("account_id", F.lit(True).alias("known"))
    for part in (first_leads, _dates(opps, "created_at", "deal"), _dates(opps.where("status = 'won'"), "actual_close", "win"), _dates(paid, "start_date", "paid")):
        events = events.unionByName(part, allowMissingColumns=True)
    stages = ("deal", "win", "paid")
    ways = (events.groupBy("account_id").agg(F.max("known").alias("known"), F.min("lead").alias("lead"), *[F.collect_set(s).alias(f"_{s}") for s in stages])
            .where("known and lead is not null").withColumn("reached", F.col("lead.created_at")))

    def earliest(dates: str, since: Column) -> Column:
        return F.array_min(F.filter(dates, lambda d: d >= since))

    for stage in stages:
        ways = ways.withColumn(stage, earliest(f"_{stage}", F.col("reached"))).withColumn(f"days_to_{stage}", F.date_diff(stage, "reached")).withColumn("reached", F.col(stage))
    days = [f"days_to_{s}" for s in stages]
    return (ways.select(F.col("lead.campaign_id").alias("campaign_id"), *days).join(campaigns.select("campaign_id", "source"), "campaign_id", "left")
            .groupBy("source").agg(F.count("*").alias("accounts"), *[F.count(d).alias(n) for d, n in zip(days, ("with_deal", "with_win", "paying"))],
                                   *[F.median(d).alias(d) for d in days]))


# Reference SQL (DuckDB, tables registered as views under their names).

LEAD_TO_CASH_SQL = """
WITH l AS (SELECT account_id, created_at, campaign_id FROM leads
           WHERE created_at IS NOT NULL AND account_id IN (SELECT account_id FROM accounts)
           QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_at, lead_id) = 1),
d AS (SELECT l.*, (SELECT MIN(o.created_at) FROM opportunities o WHERE o.account_id = l.account_id AND o.created_at >= l.created_at) AS deal FROM l),
w AS (SELECT d.*, (SELECT MIN(o.actual_close) FROM opportunities o
                   WHERE o.account_id = d.account_id AND o.status = 'won' AND o.actual_close >= d.deal) AS win FROM d),
p AS (SELECT w.*, (SELECT MIN(s.start_date) FROM subscriptions s JOIN customers c USING (customer_id)
                   WHERE c.account_id = w.account_id AND s.start_date >= w.win) AS paid FROM w)
SELECT c.source, COUNT(*) AS accounts, COUNT(deal) AS with_deal, COUNT(win) AS with_win, COUNT(paid) AS paying,
       CAST(median(deal - created_at) AS DOUBLE) AS days_to_deal, CAST(median(win - deal) AS DOUBLE) AS days_to_win,
       CAST(median(paid - win) AS DOUBLE) AS days_to_paid
FROM p LEFT JOIN campaigns c ON c.campaign_id = p.campaign_id GROUP BY 1
"""
