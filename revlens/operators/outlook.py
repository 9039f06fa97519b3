"""What is likely to come: expected bookings of open deals, and how long new customers' revenue stays."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import lit_date
from revlens.functions.money import ARR_TYPE, arr, ratio, zero_if_null
from revlens.operators.sales import SALES_OPPORTUNITIES_SQL


def bookings_forecast(deals: DataFrame, as_of: date = config.AS_OF, horizon: int = config.FORECAST_DAYS) -> DataFrame:
    """Expected bookings within `horizon` days of each open deal, judged by how past deals of the same age fared.

    A past deal is comparable at every age at which it was still open and the horizon after it is known. So it counts for one
    range of ages, and for another one if it was won in time. Ranges become +1 at their first age and -1 after their last, and
    running sums over the ages (one row for each) serve all open deals: no deal is paired with another. Deals that are
    'won' or 'lost' without a close date, or of another status, are not comparable; open ones never closed.
    """
    age = F.datediff(lit_date(as_of), F.col("created_at"))
    closed_at = F.when(F.col("status").isin("won", "lost"), F.datediff("actual_close", "created_at"))
    last = F.least(age - horizon, closed_at - 1)  # the last comparable age; least() skips the NULL of open deals
    known = deals.where((F.col("status") == "open") | closed_at.isNotNull()).select(
        last.alias("last"), F.when(F.col("status") == "won", F.greatest(closed_at - horizon, F.lit(0))).alias("won_from")).where("last >= 0")
    compared = F.struct(F.lit(1).alias("deals"), F.lit(0).alias("won"))
    in_time = F.struct(F.lit(0).alias("deals"), F.lit(1).alias("won"))
    is_won = F.col("won_from") <= F.col("last")

    def change(at: Column, what: Column, sign: int) -> Column:
        return F.struct(at.cast("int").alias("age_days"), (what["deals"] * sign).alias("deals"), (what["won"] * sign).alias("won"))

    changes = known.select(F.inline(F.array_compact(F.array(
        change(F.lit(0), compared, 1), change(F.col("last") + 1, compared, -1),
        F.when(is_won, change(F.col("won_from"), in_time, 1)), F.when(is_won, change(F.col("last") + 1, in_time, -1))))))
    open_deals = deals.where((F.col("status") == "open") & (age >= 0)).select("opportunity_id", F.col("amount_usd").alias("amount"), age.cast("int").alias("age_days"))
    ages = (changes.unionByName(open_deals.select("age_days", F.lit(0).alias("deals"), F.lit(0).alias("won")))
            .groupBy("age_days").agg(F.sum("deals").alias("deals"), F.sum("won").alias("won")))
    so_far = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)  # a row for each age in days
    chances = ages.select("age_days", F.sum("deals").over(so_far).alias("comparable_deals"), F.sum("won").over(so_far).alias("won"))
    chance = ratio(F.col("won"), F.col("comparable_deals"))
    return open_deals.join(chances, "age_days").select(
        "opportunity_id", "amount", "age_days", "comparable_deals", chance.alias("win_chance"), (F.col("amount").cast("double") * chance).alias("expected_bookings"))


def _quarter_number(d: Column) -> Column:
    return F.year(d) * 4 + F.quarter(d) - 1


def _quarter_day(number: str) -> Column:
    return F.make_date(F.floor(F.col(number) / 4).cast("int"), (F.col(number) % 4 * 3 + 1).cast("int"), F.lit(1))


def arr_cohort_retention(subs: DataFrame, as_of: date = config.AS_OF) -> DataFrame:
    """ARR and customers that each quarter's new customers still bring in every later quarter up to `as_of`.

    A subscription is in force at the ends of the quarters from its start's to the one before its end's. So it adds its ARR in
    one quarter and takes it away in another. Per customer, these changes merge overlapping subscriptions into periods: the
    customer is won when the first one begins and lost when the last one ends. A customer has no more rows than quarters.
    """
    after = as_of + timedelta(days=1)
    last = after.year * 4 + (after.month - 1) // 3 - 1  # the last quarter that is over
    dated = subs.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
    begins, ends = _quarter_number(F.col("start_date")), _quarter_number(F.col("end_date"))
    value = zero_if_null(arr(F.col("monthly_value")))
    counts = F.coalesce(ends > begins, F.lit(True))  # else it is over before a quarter ends
    zero = F.lit(0).cast(ARR_TYPE)
    changes = dated.select("customer_id", F.inline(F.array_compact(F.array(
        F.struct(begins.alias("q"), F.when(counts, value).otherwise(zero).alias("arr"), counts.cast("int").alias("n")),
        F.when(ends > begins, F.struct(ends.alias("q"), (-value).cast(ARR_TYPE).alias("arr"), F.lit(-1).alias("n")))))))
    per_customer = changes.groupBy("customer_id", "q").agg(F.sum("arr").alias("arr"), F.sum("n").alias("n"))
    whole = Window.partitionBy("customer_id")
    running = F.sum("n").over(whole.orderBy("q").rowsBetween(Window.unboundedPreceding, 0))
    moves = (per_customer.select("q", "arr", "n", running.alias("now"), F.min("q").over(whole).alias("cohort"))
             .select("cohort", "q", "arr", ((F.col("now") > 0).cast("int") - (F.col("now") > F.col("n")).cast("int")).alias("kept"),
                     (F.col("q") == F.col("cohort")).cast("int").alias("new")))
    cohorts = (moves.where(F.col("q") <= last).groupBy("cohort", "q")
               .agg(F.sum("arr").alias("arr"), F.sum("kept").alias("kept"), F.sum("new").alias("new")))
    every = cohorts.where("q = cohort").select("cohort", F.explode(F.sequence("cohort", F.lit(last))).alias("q"), zero.alias("arr"), F.lit(0).alias("kept"), F.lit(0).alias("new"))
    by_quarter = cohorts.unionByName(every).groupBy("cohort", "q").agg(F.sum("arr").alias("arr"), F.sum("kept").alias("kept"), F.sum("new").alias("new"))
    so_far = Window.partitionBy("cohort").orderBy("q").rowsBetween(Window.unboundedPreceding, 0)  # a row for each quarter
    totals = by_quarter.select("cohort", "q", *[F.sum(c).over(so_far).alias(c) for c in ("arr", "kept", "new")])
    return totals.select(
        _quarter_day("cohort").alias("cohort_quarter"), _quarter_day("q").alias("quarter"), (F.col("q") - F.col("cohort")).cast("int").alias("quarters_since"),
        F.col("new").alias("customers"), F.col("kept").alias("retained_customers"), F.col("arr").cast(ARR_TYPE).alias("arr"),
        ratio(F.col("arr"), F.first("arr").over(so_far)).alias("arr_retention"))


# Reference SQL (DuckDB, tables registered as views under their names) at the default parameters.

BOOKINGS_FORECAST_SQL = f"""
WITH p AS ({SALES_OPPORTUNITIES_SQL}),
d AS (SELECT *, CASE WHEN status = 'open' THEN NULL ELSE actual_close - created_at END AS closed_at FROM p
      WHERE status = 'open' OR (status IN ('won', 'lost') AND actual_close IS NOT NULL)),
o AS (SELECT opportunity_id, amount_usd AS amount, CAST(DATE '2024-12-31' - created_at AS INTEGER) AS age_days FROM p
      WHERE status = 'open' AND created_at <= DATE '2024-12-31'),
g AS (SELECT a.age_days, COUNT(d.opportunity_id) AS n, COUNT(*) FILTER (WHERE d.status = 'won' AND d.closed_at <= a.age_days + 90) AS won
      FROM (SELECT DISTINCT age_days FROM o) a LEFT JOIN d
        ON d.created_at <= DATE '2024-12-31' - a.age_days - 90 AND (d.status = 'open' OR d.closed_at > a.age_days) GROUP BY 1)
SELECT o.opportunity_id, o.amount, o.age_days, g.n AS comparable_deals, CAST(g.won AS DOUBLE) / NULLIF(g.n, 0) AS win_chance,
       CAST(o.amount AS DOUBLE) * g.won / NULLIF(g.n, 0) AS expected_bookings
FROM o JOIN g ON g.age_days = o.age_days
"""

ARR_COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, date_trunc('quarter', MIN(start_date)) AS cohort FROM subscriptions
           WHERE customer_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1),
q AS (SELECT CAST(range AS DATE) AS quarter, CAST(range + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS last_day
      FROM range((SELECT MIN(cohort) FROM c)::TIMESTAMP, TIMESTAMP '2025-01-01', INTERVAL 3 MONTH)),
n AS (SELECT cohort, COUNT(*) AS customers FROM c GROUP BY 1),
r AS (SELECT c.cohort, q.quarter, COUNT(DISTINCT s.customer_id) AS kept, SUM(s.monthly_value * 12) AS arr
      FROM c JOIN subscriptions s ON s.customer_id = c.customer_id JOIN q ON s.start_date <= q.last_day AND (s.end_date IS NULL OR s.end_date > q.last_day)
      GROUP BY 1, 2),
t AS (SELECT n.cohort, q.quarter, n.customers, COALESCE(r.kept, 0) AS kept, COALESCE(r.arr, 0) AS arr
      FROM n JOIN q ON q.quarter >= n.cohort LEFT JOIN r ON r.cohort = n.cohort AND r.quarter = q.quarter)
SELECT CAST(cohort AS DATE) AS cohort_quarter, quarter, CAST(date_diff('quarter', cohort, quarter) AS INTEGER) AS quarters_since, customers,
       kept AS retained_customers, CAST(arr AS DECIMAL(38,2)) AS arr,
       CAST(arr AS DOUBLE) / NULLIF(CAST(first(arr) OVER (PARTITION BY cohort ORDER BY quarter) AS DOUBLE), 0) AS arr_retention
FROM t
"""
