"""Sales pipeline: the deal mart, bookings, win rate, coverage, aging, velocity and activity measures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import in_years, lit_date, year_spine
from revlens.functions.keys import row_fingerprints
from revlens.functions.money import arr, mean, ratio, zero_if_null
from revlens.operators.arr import in_force_at_period_end

DEAL_COLUMNS = ("opportunity_id", "created_at", "account_id", "account_name", "segment", "industry", "account_region",
                "amount_usd", "pipeline_stage", "current_stage", "forecast_category", "next_step_date", "status",
                "actual_close", "loss_reason", "sales_rep_id")


def sales_opportunities(opps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deal mart: every opportunity whose account exists, with the account's attributes, values as stored."""
    acc = accounts.select("account_id", "account_name", "segment", "industry",
                          F.col("region").alias("account_region"))
    return (opps.where(F.col("account_id").isNotNull()).join(acc, "account_id", "inner")
            .select(*[F.col("amount").alias("amount_usd") if c == "amount_usd" else F.col(c) for c in DEAL_COLUMNS]))


def _wins(deals: DataFrame, years) -> DataFrame:
    """Deals with status exactly 'won' closed in one of `years`, tagged with the close year."""
    return (deals.where((F.col("status") == "won") & in_years(F.col("actual_close"), years))
            .withColumn("fiscal_year", F.year("actual_close")))


def bookings(deals: DataFrame, years=config.YEARS) -> DataFrame:
    """Won bookings, mean won deal and number of wins by close year."""
    per_year = _wins(deals, years).groupBy("fiscal_year").agg(
        F.sum("amount_usd").cast("decimal(22,2)").alias("bookings"),
        mean("amount_usd").alias("avg_deal"), F.count(F.lit(1)).alias("won_deals"))
    return (year_spine(deals.sparkSession, years).join(per_year, "fiscal_year", "left")
            .select("fiscal_year", "bookings", "avg_deal", F.coalesce("won_deals", F.lit(0)).alias("won_deals")))


def win_rate(deals: DataFrame, years=config.YEARS) -> DataFrame:
    """Won and lost deals by close year and won / (won + lost)."""
    per_year = (deals.where(in_years(F.col("actual_close"), years))
                .groupBy(F.year("actual_close").alias("fiscal_year"))
                .agg(F.count_if(F.col("status") == "won").alias("won"),
                     F.count_if(F.col("status") == "lost").alias("lost")))
    return (year_spine(deals.sparkSession, years).join(per_year, "fiscal_year", "left")
            .select("fiscal_year", F.coalesce("won", F.lit(0)).alias("won"), F.coalesce("lost", F.lit(0)).alias("lost"))
            .withColumn("win_rate", ratio(F.col("won"), F.col("won") + F.col("lost"))))


def open_deal_coverage(deals: DataFrame, as_of: date = config.AS_OF, fresh_days: int = config.FRESH_DAYS,
                       target: float = config.BOOKINGS_TARGET) -> DataFrame:
    """Open pipeline, fresh open pipeline (created within `fresh_days` of `as_of`) and their target coverage."""
    fresh_from = F.date_sub(lit_date(as_of), fresh_days)
    is_open = F.col("status") == "open"
    sums = deals.agg(
        F.sum(F.when(is_open, F.col("amount_usd"))).cast("decimal(22,2)").alias("open_amount"),
        F.sum(F.when(is_open & (F.col("created_at") >= fresh_from), F.col("amount_usd")))
        .cast("decimal(22,2)").alias("fresh_open_amount"))
    return sums.select("open_amount", "fresh_open_amount",
                       ratio(F.col("open_amount"), F.lit(float(target))).alias("raw_coverage"),
                       ratio(F.col("fresh_open_amount"), F.lit(float(target))).alias("qualified_coverage"))


def deal_age_buckets(deals: DataFrame, as_of: date = config.AS_OF, edges=config.AGE_EDGES) -> DataFrame:
    """Every deal's age at `as_of` and its bucket: 0-e1 days, e1+1-e2 days, over e2 (upper edges inclusive)."""
    e1, e2 = edges
    age = F.datediff(lit_date(as_of), F.col("created_at"))
    return deals.select(
        "opportunity_id", "status", F.col("amount_usd").alias("amount"), age.cast("int").alias("age_days"),
        F.when(age <= e1, f"0-{e1}d").when(age <= e2, f"{e1 + 1}-{e2}d").when(age.isNotNull(), f">{e2}d")
        .alias("age_bucket"),
        F.when(age <= e1, 1).when(age <= e2, 2).when(age.isNotNull(), 3).cast("int").alias("age_order"))


def open_deal_aging(buckets: DataFrame) -> DataFrame:
    """Open deal value, count and share of value per age bucket, in bucket order (NULL bucket last)."""
    per_bucket = (buckets.where(F.col("status") == "open").groupBy("age_bucket", "age_order")
                  .agg(F.sum("amount").cast("decimal(22,2)").alias("open_amount"), F.count(F.lit(1)).alias("deals")))
    # At most four bucket rows reach this window.
    total = F.sum("open_amount").over(Window.partitionBy())
    return (per_bucket.withColumn("amount_share", ratio(F.col("open_amount"), total))
            .orderBy(F.asc_nulls_last("age_order")))


def fresh_stage_funnel(deals: DataFrame, as_of: date = config.AS_OF,
                       fresh_days: int = config.FRESH_DAYS) -> DataFrame:
    """Fresh open deals per current stage, largest first (not cumulative)."""
    fresh_from = F.date_sub(lit_date(as_of), fresh_days)
    return (deals.where((F.col("status") == "open") & (F.col("created_at") >= fresh_from))
            .groupBy("current_stage").agg(F.count(F.lit(1)).alias("open_deals"))
            .orderBy(F.desc("open_deals"), F.asc("current_stage")))


def _wins_by_days(deals: DataFrame, years) -> DataFrame:
    """Per year and days from creation to close: wins (n), wins up to that many days (upto) and the year's wins (total)."""
    counts = (_wins(deals, years).where(F.col("created_at").isNotNull())
              .groupBy("fiscal_year", F.datediff("actual_close", "created_at").alias("days"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("fiscal_year")
    return (counts.withColumn("total", F.sum("n").over(w))
            .withColumn("upto", F.sum("n").over(w.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))))


def sales_velocity(deals: DataFrame, years=config.YEARS) -> DataFrame:
    """Exact median days from creation to close of each year's wins (mean of the middle two when even).

    Wins are first counted per (year, day count), a partial aggregate whose size is bounded by the number
    of distinct day counts, and the median is read off the cumulative counts. No group ever holds the raw
    list of a year's wins.
    """
    hist = _wins_by_days(deals, years)
    lo_rank = F.floor((F.col("total") + 1) / 2)
    hi_rank = F.floor(F.col("total") / 2) + 1
    per_year = hist.groupBy("fiscal_year").agg(
        F.min(F.when(F.col("upto") >= lo_rank, F.col("days"))).alias("lo"),
        F.min(F.when(F.col("upto") >= hi_rank, F.col("days"))).alias("hi"),
        F.first("total").alias("wins"))
    return (year_spine(deals.sparkSession, years).join(per_year, "fiscal_year", "left")
            .select("fiscal_year", ((F.col("lo") + F.col("hi")) / 2).cast("double").alias("median_velocity_days"),
                    F.coalesce(F.col("wins"), F.lit(0)).cast("bigint").alias("wins")))


def approx_deal_velocity(deals: DataFrame, years=config.YEARS) -> DataFrame:
    """Quartiles of days from creation to close of each year's wins: of the day counts that occur, the one with the share
    of faster wins nearest to the quartile, or the smaller of two as near. Wins are counted per day count first."""
    def nearest(share: float):
        off = F.abs(F.col("upto") - F.col("n") - share * F.col("total"))
        return F.min(F.struct(off.alias("off"), "days"))["days"].cast("int")

    return (_wins_by_days(deals, years).groupBy(F.col("fiscal_year").cast("int").alias("fiscal_year"))
            .agg(nearest(0.25).alias("p25"), nearest(0.5).alias("p50"), nearest(0.75).alias("p75")))


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """`columns` of each distinct row: rows equal in every column (NULL equal to NULL) collapse into one. Rows are told apart
    by 128-bit fingerprints, so only those and `columns` are shuffled, not long texts."""
    return df.select(*columns, *row_fingerprints(df)).distinct().drop("_fp1", "_fp2")


def touches_per_won_deal(deals: DataFrame, activities: DataFrame, years=config.YEARS) -> DataFrame:
    """Activities of any date per won deal of a close year, counting wins without activity as 0."""
    wins = _wins(deals, years).select("fiscal_year", "opportunity_id")
    per_deal = (distinct_rows(activities, "opportunity_id").where(F.col("opportunity_id").isNotNull())
                .groupBy("opportunity_id").agg(F.count(F.lit(1)).alias("touches")))
    per_year = (wins.join(per_deal, "opportunity_id", "left").groupBy("fiscal_year")
                .agg(F.count_distinct("opportunity_id").alias("won_deals"),
                     F.coalesce(F.sum("touches"), F.lit(0)).alias("touches")))
    return (year_spine(deals.sparkSession, years).join(per_year, "fiscal_year", "left")
            .select("fiscal_year", F.coalesce("won_deals", F.lit(0)).alias("won_deals"),
                    F.coalesce("touches", F.lit(0)).cast("bigint").alias("touches"))
            .withColumn("touches_per_won_deal", ratio(F.col("touches"), F.col("won_deals"))))


def account_overview(accounts: DataFrame, opps: DataFrame, activities: DataFrame, customers: DataFrame,
                     subs: DataFrame, as_of: date = config.AS_OF) -> DataFrame:
    """One row per account: open and won deal value, distinct activities and last touch, ARR in force.

    Every fact is reduced to one row per account before the joins; the activity log (the largest and most
    skewed table) is deduplicated and counted with map-side partial aggregation.
    """
    deals = (opps.where(F.col("account_id").isNotNull()).groupBy("account_id")
             .agg(F.sum(F.when(F.col("status") == "open", F.col("amount"))).cast("decimal(22,2)").alias("open_amount"),
                  F.sum(F.when(F.col("status") == "won", F.col("amount"))).cast("decimal(22,2)").alias("won_amount")))
    touches = (distinct_rows(activities, "account_id", "timestamp").where(F.col("account_id").isNotNull()).groupBy("account_id")
               .agg(F.count(F.lit(1)).alias("activities"), F.max("timestamp").alias("last_touch")))
    arr_per_customer = (subs.where(F.col("customer_id").isNotNull() & in_force_at_period_end(as_of))
                        .groupBy("customer_id").agg(F.sum(arr(F.col("monthly_value"))).alias("arr")))
    arr_per_account = (customers.where(F.col("account_id").isNotNull()).select("customer_id", "account_id")
                       .join(arr_per_customer, "customer_id", "inner")
                       .groupBy("account_id").agg(F.sum("arr").alias("arr_in_force")))
    return (accounts.select("account_id", "segment", "region")
            .join(deals, "account_id", "left").join(touches, "account_id", "left")
            .join(arr_per_account, "account_id", "left")
            .select("account_id", "segment", "region", "open_amount", "won_amount",
                    F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities"), "last_touch",
                    zero_if_null(F.col("arr_in_force")).alias("arr_in_force")))


# Reference SQL (DuckDB, tables registered as views under their names) at the default parameters.

SALES_OPPORTUNITIES_SQL = """
SELECT o.opportunity_id, o.created_at, o.account_id, a.account_name, a.segment, a.industry, a.region AS account_region,
       o.amount AS amount_usd, o.pipeline_stage, o.current_stage, o.forecast_category, o.next_step_date, o.status,
       o.actual_close, o.loss_reason, o.sales_rep_id
FROM opportunities o JOIN accounts a ON a.account_id = o.account_id
"""

_YEARS = "(VALUES (2023), (2024)) t(y)"

BOOKINGS_SQL = f"""
SELECT CAST(y AS INTEGER) AS fiscal_year, CAST(SUM(p.amount_usd) AS DECIMAL(22,2)) AS bookings,
       AVG(CAST(p.amount_usd AS DOUBLE)) AS avg_deal, COUNT(p.opportunity_id) AS won_deals
FROM {_YEARS} LEFT JOIN ({SALES_OPPORTUNITIES_SQL}) p ON p.status = 'won' AND year(p.actual_close) = y GROUP BY 1
"""

WIN_RATE_SQL = f"""
SELECT CAST(y AS INTEGER) AS fiscal_year, COUNT(*) FILTER (WHERE p.status = 'won') AS won,
       COUNT(*) FILTER (WHERE p.status = 'lost') AS lost,
       CAST(COUNT(*) FILTER (WHERE p.status = 'won') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE p.status IN ('won', 'lost')), 0) AS win_rate
FROM {_YEARS} LEFT JOIN ({SALES_OPPORTUNITIES_SQL}) p ON year(p.actual_close) = y GROUP BY 1
"""

OPEN_DEAL_COVERAGE_SQL = f"""
SELECT CAST(SUM(amount_usd) AS DECIMAL(22,2)) AS open_amount,
       CAST(SUM(amount_usd) FILTER (WHERE created_at >= DATE '2024-07-04') AS DECIMAL(22,2)) AS fresh_open_amount,
       CAST(SUM(amount_usd) AS DOUBLE) / 15000000 AS raw_coverage,
       CAST(SUM(amount_usd) FILTER (WHERE created_at >= DATE '2024-07-04') AS DOUBLE) / 15000000 AS qualified_coverage
FROM ({SALES_OPPORTUNITIES_SQL}) WHERE status = 'open'
"""

DEAL_AGE_BUCKETS_SQL = f"""
SELECT opportunity_id, status, amount_usd AS amount, CAST(DATE '2024-12-31' - created_at AS INTEGER) AS age_days,
       CASE WHEN DATE '2024-12-31' - created_at <= 90 THEN '0-90d' WHEN DATE '2024-12-31' - created_at <= 180 THEN '91-180d'
            WHEN created_at IS NOT NULL THEN '>180d' END AS age_bucket,
       CAST(CASE WHEN DATE '2024-12-31' - created_at <= 90 THEN 1 WHEN DATE '2024-12-31' - created_at <= 180 THEN 2
            WHEN created_at IS NOT NULL THEN 3 END AS INTEGER) AS age_order
FROM ({SALES_OPPORTUNITIES_SQL})
"""

OPEN_DEAL_AGING_SQL = f"""
SELECT age_bucket, age_order, CAST(SUM(amount) AS DECIMAL(22,2)) AS open_amount, COUNT(*) AS deals,
       CAST(SUM(amount) AS DOUBLE) / NULLIF(CAST(SUM(SUM(amount)) OVER () AS DOUBLE), 0) AS amount_share
FROM ({DEAL_AGE_BUCKETS_SQL}) WHERE status = 'open' GROUP BY 1, 2 ORDER BY age_order NULLS LAST
"""

FRESH_STAGE_FUNNEL_SQL = f"""
SELECT current_stage, COUNT(*) AS open_deals FROM ({SALES_OPPORTUNITIES_SQL})
WHERE status = 'open' AND created_at >= DATE '2024-07-04' GROUP BY 1 ORDER BY open_deals DESC, current_stage
"""

SALES_VELOCITY_SQL = f"""
SELECT CAST(y AS INTEGER) AS fiscal_year, CAST(median(p.actual_close - p.created_at) AS DOUBLE) AS median_velocity_days,
       COUNT(p.opportunity_id) AS wins
FROM {_YEARS} LEFT JOIN ({SALES_OPPORTUNITIES_SQL}) p
  ON p.status = 'won' AND year(p.actual_close) = y AND p.created_at IS NOT NULL
GROUP BY 1
"""

TOUCHES_PER_WON_DEAL_SQL = f"""
WITH w AS (SELECT year(actual_close) AS y, opportunity_id FROM ({SALES_OPPORTUNITIES_SQL})
           WHERE status = 'won' AND year(actual_close) IN (2023, 2024)),
a AS (SELECT opportunity_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM sales_activities) GROUP BY 1),
per AS (SELECT w.y, COUNT(DISTINCT w.opportunity_id) AS won_deals, COALESCE(SUM(a.n), 0) AS touches
        FROM w LEFT JOIN a ON a.opportunity_id = w.opportunity_id GROUP BY 1)
SELECT CAST(t.y AS INTEGER) AS fiscal_year, COALESCE(won_deals, 0) AS won_deals, CAST(COALESCE(touches, 0) AS BIGINT) AS touches,
       CAST(touches AS DOUBLE) / NULLIF(won_deals, 0) AS touches_per_won_deal
FROM {_YEARS} LEFT JOIN per ON per.y = t.y
"""

ACCOUNT_OVERVIEW_SQL = """
WITH d AS (SELECT account_id, SUM(amount) FILTER (WHERE status = 'open') AS open_amount,
                  SUM(amount) FILTER (WHERE status = 'won') AS won_amount FROM opportunities GROUP BY 1),
t AS (SELECT account_id, COUNT(*) AS activities, MAX(timestamp) AS last_touch
      FROM (SELECT DISTINCT * FROM sales_activities) GROUP BY 1),
r AS (SELECT c.account_id, SUM(s.monthly_value * 12) AS arr FROM customers c JOIN subscriptions s
        ON s.customer_id = c.customer_id AND s.start_date <= DATE '2024-12-31'
       AND (s.end_date IS NULL OR s.end_date > DATE '2024-12-31') GROUP BY 1)
SELECT a.account_id, a.segment, a.region, CAST(d.open_amount AS DECIMAL(22,2)) AS open_amount,
       CAST(d.won_amount AS DECIMAL(22,2)) AS won_amount, COALESCE(t.activities, 0) AS activities, t.last_touch,
       CAST(COALESCE(r.arr, 0) AS DECIMAL(38,2)) AS arr_in_force
FROM accounts a LEFT JOIN d ON d.account_id = a.account_id LEFT JOIN t ON t.account_id = a.account_id
LEFT JOIN r ON r.account_id = a.account_id
"""


def open_deals_by_owner(deals: DataFrame, accounts: DataFrame, as_of: date = config.AS_OF,
                      fresh_days: int = config.FRESH_DAYS, year: int = config.YEAR) -> DataFrame:
    """Per account owner (NULL owner included): open deals and value, fresh open value, and won value of
    deals closed in `year`, for routing pipeline reviews. Deals are summed per account first, so only one
    row per account meets the accounts table."""
    fresh_from = F.date_sub(lit_date(as_of), fresh_days)
    is_open = F.col("status") == "open"
    won_in_year = (F.col("status") == "won") & in_years(F.col("actual_close"), [year])
    per_account = deals.groupBy("account_id").agg(
        F.count_if(is_open).alias("open_deals"),
        F.sum(F.when(is_open, F.col("amount_usd"))).alias("open_amount"),
        F.sum(F.when(is_open & (F.col("created_at") >= fresh_from), F.col("amount_usd"))).alias("fresh_open_amount"),
        F.sum(F.when(won_in_year, F.col("amount_usd"))).alias("won_amount"))
    owners = accounts.select("account_id", "owner_id")
    return (per_account.join(owners, "account_id", "inner").groupBy("owner_id")
            .agg(F.sum("open_deals").cast("bigint").alias("open_deals"),
                 F.sum("open_amount").cast("decimal(22,2)").alias("open_amount"),
                 F.sum("fresh_open_amount").cast("decimal(22,2)").alias("fresh_open_amount"),
                 F.sum("won_amount").cast("decimal(22,2)").alias("won_amount")))


OPEN_DEALS_BY_OWNER_SQL = f"""
SELECT a.owner_id, COUNT(*) FILTER (WHERE p.status = 'open') AS open_deals,
       CAST(SUM(p.amount_usd) FILTER (WHERE p.status = 'open') AS DECIMAL(22,2)) AS open_amount,
       CAST(SUM(p.amount_usd) FILTER (WHERE p.status = 'open' AND p.created_at >= DATE '2024-07-04') AS DECIMAL(22,2))
         AS fresh_open_amount,
       CAST(SUM(p.amount_usd) FILTER (WHERE p.status = 'won' AND year(p.actual_close) = 2024) AS DECIMAL(22,2)) AS won_amount
FROM ({SALES_OPPORTUNITIES_SQL}) p JOIN accounts a ON a.account_id = p.account_id
GROUP BY 1
"""
