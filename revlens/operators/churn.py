"""Churn: the region-and-period deep dive, churn ARR breakdowns and the customer churn rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import in_half_open, in_years, lit_date, quarter_spine
from revlens.functions.money import ARR_TYPE, arr, ratio, zero_if_null
from revlens.operators.arr import arr_in_force_at_events


def churn_slice(churn: DataFrame, region: str = config.CHURN_REGION,
                period: tuple[date, date] = config.CHURN_PERIOD) -> DataFrame:
    """Churn events of one region (exact, case-sensitive) dated inside a half-open period."""
    return churn.where((F.col("region") == F.lit(region)) & in_half_open(F.col("churn_date"), *period)).select(
        "churn_event_id", "customer_id", "churn_date", "reason", "region")


def churn_arr_detail(churn: DataFrame, subs: DataFrame, region: str = config.CHURN_REGION,
                     period: tuple[date, date] = config.CHURN_PERIOD) -> DataFrame:
    """Each selected churn event with each of its customer's subscriptions in force at churn and the ARR lost.

    An event with no subscription in force keeps one row with a NULL subscription and 0 lost. The event
    slice is small next to the subscriptions, so adaptive execution broadcasts it when its measured size
    allows; the range test rides on the equi-join as a residual condition.
    """
    events = churn_slice(churn, region, period).alias("e")
    s = subs.select("subscription_id", "customer_id", "start_date", "end_date", "monthly_value").alias("s")
    cond = (F.col("e.customer_id") == F.col("s.customer_id")) & (F.col("s.start_date") <= F.col("e.churn_date")) & (
        F.col("s.end_date").isNull() | (F.col("s.end_date") >= F.col("e.churn_date")))
    return events.join(s, cond, "left").select(
        F.col("e.churn_event_id").alias("churn_event_id"), F.col("e.customer_id").alias("customer_id"),
        F.col("e.churn_date").alias("churn_date"), F.col("e.reason").alias("reason"),
        F.col("s.subscription_id").alias("subscription_id"),
        zero_if_null(arr(F.col("s.monthly_value"))).alias("arr_lost"))


def top_churn_reasons(churn: DataFrame, region: str = config.CHURN_REGION,
                      period: tuple[date, date] = config.CHURN_PERIOD, k: int | None = None,
                      without_customer: bool = False) -> DataFrame:
    """Reasons ranked by distinct churned customers (ties by reason), keeping the first `k` (all by default).
    `without_customer` also ranks reasons that only events without a customer give, with 0 customers."""
    counted = (churn_slice(churn, region, period)
               .where(F.col("reason").isNotNull() & (F.col("customer_id").isNotNull() | F.lit(without_customer)))
               .groupBy("reason").agg(F.count_distinct("customer_id").alias("customers")))
    # One row per reason value reaches the ranking window.
    ranked = counted.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("customers"), F.asc("reason"))).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("reason", "customers", "rank")


def churn_summary(detail: DataFrame) -> DataFrame:
    """Distinct churned customers and total ARR lost of an event-by-subscription detail (0 and 0 if empty).
    The detail keeps at least one row per event, so its distinct customers are the slice's."""
    return detail.agg(F.count_distinct("customer_id").alias("churned_customers"),
                      zero_if_null(F.sum("arr_lost")).alias("arr_lost"))


def churn_deep_dive(churn: DataFrame, subs: DataFrame, region: str = config.CHURN_REGION,
                    period: tuple[date, date] = config.CHURN_PERIOD, k: int = config.TOP_REASONS,
                    detail: DataFrame | None = None) -> DataFrame:
    """One row for a region and period: churned customers, ARR in force lost at churn, top `k` reasons.

    `detail` may be passed in when the event-by-subscription rows were already written out, so the summary
    is read from the stored extract instead of recomputing the join. The detail keeps one row per event at
    least, so its distinct customers are the slice's. Detail rows and the (at most k) reason rows are stacked
    and folded by one aggregate; an empty slice gives 0, 0 and an empty list.
    """
    detail = detail if detail is not None else churn_arr_detail(churn, subs, region, period)
    reasons = top_churn_reasons(churn, region, period, k, without_customer=True)
    stacked = detail.select(
        "customer_id", "arr_lost", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("reason"),
    ).unionByName(reasons.select(
        F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast(ARR_TYPE).alias("arr_lost"),
        "rank", "reason"))
    ranked_reason = F.when(F.col("rank").isNotNull(), F.struct("rank", "reason"))
    return stacked.agg(
        F.count_distinct("customer_id").alias("churned_customers"),
        zero_if_null(F.sum("arr_lost")).alias("arr_lost"),
        F.transform(F.array_sort(F.collect_list(ranked_reason)), lambda x: x["reason"]).alias("top_reasons"),
    ).select(
        F.lit(region).alias("region"), lit_date(period[0]).alias("period_start"),
        lit_date(period[1]).alias("period_end"), "churned_customers", "arr_lost", "top_reasons")


def churn_by_region(churn: DataFrame, period: tuple[date, date] = config.CHURN_PERIOD) -> DataFrame:
    """Distinct churned customers and churn events per region (NULL included) in a period, largest first."""
    return (churn.where(in_half_open(F.col("churn_date"), *period))
            .groupBy("region")
            .agg(F.count_distinct("customer_id").alias("churned_customers"), F.count(F.lit(1)).alias("churn_events"))
            .orderBy(F.desc("churned_customers"), F.asc("region")))


def churn_region_quarter_matrix(churn: DataFrame, years=config.YEARS) -> DataFrame:
    """Churn events per calendar quarter and region, with the region's share of the quarter's events."""
    counts = (churn.where(in_years(F.col("churn_date"), years))
              .groupBy(F.trunc("churn_date", "quarter").alias("quarter_start"), "region")
              .agg(F.count(F.lit(1)).alias("events")))
    quarter_total = F.sum("events").over(Window.partitionBy("quarter_start"))
    return counts.select("quarter_start", "region", "events", ratio(F.col("events"), quarter_total).alias("share"))


def quarterly_churn_arr(churn: DataFrame, subs: DataFrame, years=config.YEARS) -> DataFrame:
    """ARR in force at churn summed by calendar quarter of the churn event; every quarter of `years` appears."""
    events = churn.where(in_years(F.col("churn_date"), years))
    per_quarter = (arr_in_force_at_events(events, subs, "churn_date")
                   .groupBy(F.trunc("churn_date", "quarter").alias("quarter_start"))
                   .agg(F.sum("arr_in_force").alias("churn_arr")))
    return (quarter_spine(churn.sparkSession, years).join(per_quarter, "quarter_start", "left")
            .select("quarter_start", zero_if_null(F.col("churn_arr")).alias("churn_arr")))


def churn_arr_by_region(churn: DataFrame, subs: DataFrame, years=config.YEARS) -> DataFrame:
    """ARR in force at churn and distinct churned customers by fiscal year and event region."""
    events = churn.where(in_years(F.col("churn_date"), years))
    return (arr_in_force_at_events(events, subs, "churn_date")
            .groupBy(F.year("churn_date").cast("int").alias("fiscal_year"), "region")
            .agg(zero_if_null(F.sum("arr_in_force")).alias("churn_arr"),
                 F.count_distinct("customer_id").alias("churned_customers")))


def customer_churn_rate(customers: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Share of customers whose status is exactly 'churned', overall or per combination of `by` columns."""
    by = list(by or [])
    return (customers.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("status") == "churned").alias("churned"))
            .select(*by, "customers", "churned", ratio(F.col("churned"), F.col("customers")).alias("churn_rate")))


# Reference SQL (DuckDB, tables registered as views under their names) at the default parameters.

_SLICE = ("region = 'South' AND churn_date >= DATE '2024-07-01' AND churn_date < DATE '2024-10-01'")

CHURN_SLICE_SQL = f"""
SELECT churn_event_id, customer_id, churn_date, reason, region FROM churn_events WHERE {_SLICE}
"""

CHURN_ARR_DETAIL_SQL = f"""
SELECT e.churn_event_id, e.customer_id, e.churn_date, e.reason, s.subscription_id,
       CAST(COALESCE(s.monthly_value * 12, 0) AS DECIMAL(38,2)) AS arr_lost
FROM (SELECT * FROM churn_events WHERE {_SLICE}) e
LEFT JOIN subscriptions s ON s.customer_id = e.customer_id AND s.start_date <= e.churn_date
  AND (s.end_date IS NULL OR s.end_date >= e.churn_date)
"""

TOP_CHURN_REASONS_SQL = f"""
SELECT reason, customers, CAST(row_number() OVER (ORDER BY customers DESC, reason) AS INTEGER) AS rank
FROM (SELECT reason, COUNT(DISTINCT customer_id) AS customers FROM churn_events
      WHERE {_SLICE} AND reason IS NOT NULL AND customer_id IS NOT NULL GROUP BY reason)
"""

CHURN_DEEP_DIVE_SQL = f"""
SELECT 'South' AS region, DATE '2024-07-01' AS period_start, DATE '2024-10-01' AS period_end,
  (SELECT COUNT(DISTINCT customer_id) FROM churn_events WHERE {_SLICE}) AS churned_customers,
  (SELECT CAST(COALESCE(SUM(arr_lost), 0) AS DECIMAL(38,2)) FROM ({CHURN_ARR_DETAIL_SQL})) AS arr_lost,
  (SELECT COALESCE(list(reason ORDER BY rank), []) FROM ({TOP_CHURN_REASONS_SQL}) WHERE rank <= 3) AS top_reasons
"""

CHURN_BY_REGION_SQL = """
SELECT region, COUNT(DISTINCT customer_id) AS churned_customers, COUNT(*) AS churn_events
FROM churn_events WHERE churn_date >= DATE '2024-07-01' AND churn_date < DATE '2024-10-01'
GROUP BY region ORDER BY churned_customers DESC, region
"""

CHURN_REGION_QUARTER_MATRIX_SQL = """
SELECT quarter_start, region, events, CAST(events AS DOUBLE) / SUM(events) OVER (PARTITION BY quarter_start) AS share
FROM (SELECT CAST(date_trunc('quarter', churn_date) AS DATE) AS quarter_start, region, COUNT(*) AS events
      FROM churn_events WHERE year(churn_date) IN (2023, 2024) GROUP BY 1, 2)
"""

QUARTERLY_CHURN_ARR_SQL = """
WITH q AS (SELECT make_date(y, m, 1) AS quarter_start FROM (VALUES (2023), (2024)) a(y), (VALUES (1), (4), (7), (10)) b(m))
SELECT q.quarter_start, CAST(COALESCE(SUM(s.monthly_value * 12), 0) AS DECIMAL(38,2)) AS churn_arr
FROM q LEFT JOIN churn_events c ON CAST(date_trunc('quarter', c.churn_date) AS DATE) = q.quarter_start
LEFT JOIN subscriptions s ON s.customer_id = c.customer_id AND s.start_date <= c.churn_date
  AND (s.end_date IS NULL OR s.end_date >= c.churn_date)
GROUP BY 1 ORDER BY 1
"""

CHURN_ARR_BY_REGION_SQL = """
SELECT CAST(year(c.churn_date) AS INTEGER) AS fiscal_year, c.region,
       CAST(COALESCE(SUM(s.monthly_value * 12), 0) AS DECIMAL(38,2)) AS churn_arr,
       COUNT(DISTINCT c.customer_id) AS churned_customers
FROM churn_events c LEFT JOIN subscriptions s ON s.customer_id = c.customer_id AND s.start_date <= c.churn_date
  AND (s.end_date IS NULL OR s.end_date >= c.churn_date)
WHERE year(c.churn_date) IN (2023, 2024)
GROUP BY 1, 2
"""

CUSTOMER_CHURN_RATE_SQL = """
SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE status = 'churned') AS churned,
       CAST(COUNT(*) FILTER (WHERE status = 'churned') AS DOUBLE) / NULLIF(COUNT(*), 0) AS churn_rate
FROM customers
"""
