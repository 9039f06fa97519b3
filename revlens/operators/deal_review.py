"""Open deals under review: how their value moves from month to month, and which ones have gone stale."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import in_half_open, lit_date, month_ends
from revlens.operators.sales import DEAL_AGE_BUCKETS_SQL, SALES_OPPORTUNITIES_SQL, deal_age_buckets, distinct_rows


def open_deal_bridge(deals: DataFrame, year: int = config.YEAR, fresh_days: int = config.FRESH_DAYS) -> DataFrame:
    """Per month: open value at its start, plus created, minus won and lost deals, gives that at its end; and how much of it is fresh.

    A deal is open from its creation to the day before it is won or lost. Deals closed without a date or before they were created are
    left out. All months are conditional sums over one scan.
    """
    is_open, closed = F.col("status") == "open", F.col("status").isin("won", "lost") & (F.col("actual_close") >= F.col("created_at"))
    counted = deals.where(F.col("created_at").isNotNull() & (is_open | closed)).select(
        "created_at", "status", "amount_usd", F.when(closed, F.col("actual_close")).alias("closed_at"))

    def open_on(day: date):
        return (F.col("created_at") <= lit_date(day)) & (F.col("closed_at").isNull() | (F.col("closed_at") > lit_date(day)))

    ends = month_ends(year)
    sums = []
    for i, end in enumerate(ends):
        start, after = end.replace(day=1), end + timedelta(days=1)
        closed_now = in_half_open(F.col("closed_at"), start, after)
        which = {"opening_amount": open_on(start - timedelta(days=1)), "created_amount": in_half_open(F.col("created_at"), start, after),
                 "won_amount": closed_now & (F.col("status") == "won"), "lost_amount": closed_now & (F.col("status") == "lost"), "closing_amount": open_on(end),
                 "fresh_amount": open_on(end) & (F.col("created_at") >= lit_date(end - timedelta(days=fresh_days)))}
        sums += [F.coalesce(F.sum(F.when(w, F.col("amount_usd"))), F.lit(0)).cast("decimal(22,2)").alias(f"{name}_{i}") for name, w in which.items()]
        sums.append(F.count_if(open_on(end)).alias(f"open_deals_{i}"))
    columns = ("opening_amount", "created_amount", "won_amount", "lost_amount", "closing_amount", "open_deals", "fresh_amount")
    return counted.agg(*sums).select(F.inline(F.array(*[
        F.struct(lit_date(end).alias("month_end"), *[F.col(f"{c}_{i}").alias(c) for c in columns]) for i, end in enumerate(ends)])))


def stale_deal_worklist(deals: DataFrame, activities: DataFrame, reps: DataFrame, as_of: date = config.AS_OF, edges=config.AGE_EDGES) -> DataFrame:
    """Every open deal older than the last age edge with its seller, touches up to `as_of` and next step."""
    stale = deal_age_buckets(deals, as_of, edges).where((F.col("status") == "open") & (F.col("age_order") == 3)).select("opportunity_id", "age_days")
    touches = (distinct_rows(activities, "opportunity_id", "timestamp").where(F.col("timestamp") < lit_date(as_of + timedelta(days=1)))
               .groupBy("opportunity_id").agg(F.count("*").alias("touches"), F.max("timestamp").alias("last_touch")))
    sellers = reps.select(F.col("rep_id").alias("sales_rep_id"), F.col("name").alias("rep_name"), F.col("is_active").alias("rep_active"))
    rows = (deals.select("opportunity_id", "account_id", F.col("amount_usd").alias("amount"), "sales_rep_id", "next_step_date").join(stale, "opportunity_id")
            .join(touches, "opportunity_id", "left").join(sellers, "sales_rep_id", "left"))
    step = F.when(F.col("next_step_date") < lit_date(as_of), "overdue").when(F.col("next_step_date").isNotNull(), "planned").otherwise("none")
    return rows.select("opportunity_id", "account_id", "amount", "age_days", "sales_rep_id", "rep_name", "rep_active", F.coalesce("touches", F.lit(0)).alias("touches"),
                       "last_touch", F.datediff(lit_date(as_of), F.col("last_touch").cast("date")).alias("quiet_days"), step.alias("next_step"))


# Reference SQL (DuckDB, tables registered as views under their names) at the default parameters.

OPEN_DEAL_BRIDGE_SQL = f"""
WITH d AS (SELECT *, CASE WHEN status <> 'open' THEN actual_close END AS x FROM ({SALES_OPPORTUNITIES_SQL})
           WHERE created_at IS NOT NULL AND (status = 'open' OR (status IN ('won', 'lost') AND actual_close >= created_at))),
m AS (SELECT CAST(range AS DATE) AS a, CAST(range + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS b FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH))
SELECT b AS month_end, COALESCE(SUM(amount_usd) FILTER (WHERE created_at < a AND (x IS NULL OR x >= a)), 0) AS opening_amount,
       COALESCE(SUM(amount_usd) FILTER (WHERE created_at BETWEEN a AND b), 0) AS created_amount,
       COALESCE(SUM(amount_usd) FILTER (WHERE status = 'won' AND x BETWEEN a AND b), 0) AS won_amount,
       COALESCE(SUM(amount_usd) FILTER (WHERE status = 'lost' AND x BETWEEN a AND b), 0) AS lost_amount,
       COALESCE(SUM(amount_usd) FILTER (WHERE created_at <= b AND (x IS NULL OR x > b)), 0) AS closing_amount,
       COUNT(*) FILTER (WHERE created_at <= b AND (x IS NULL OR x > b)) AS open_deals,
       COALESCE(SUM(amount_usd) FILTER (WHERE created_at BETWEEN b - 180 AND b AND (x IS NULL OR x > b)), 0) AS fresh_amount
FROM m LEFT JOIN d ON TRUE GROUP BY a, b
"""

STALE_DEAL_WORKLIST_SQL = f"""
WITH b AS ({DEAL_AGE_BUCKETS_SQL}),
t AS (SELECT opportunity_id, COUNT(*) AS n, MAX(timestamp) AS last_touch FROM (SELECT DISTINCT * FROM sales_activities)
      WHERE timestamp < TIMESTAMP '2025-01-01' GROUP BY 1)
SELECT b.opportunity_id, o.account_id, b.amount, b.age_days, o.sales_rep_id, r.name AS rep_name, r.is_active AS rep_active, COALESCE(t.n, 0) AS touches,
       t.last_touch, CAST(DATE '2024-12-31' - CAST(t.last_touch AS DATE) AS INTEGER) AS quiet_days,
       CASE WHEN o.next_step_date < DATE '2024-12-31' THEN 'overdue' WHEN o.next_step_date IS NULL THEN 'none' ELSE 'planned' END AS next_step
FROM b JOIN opportunities o ON o.opportunity_id = b.opportunity_id LEFT JOIN t ON t.opportunity_id = b.opportunity_id
LEFT JOIN sales_reps r ON r.rep_id = o.sales_rep_id WHERE b.status = 'open' AND b.age_order = 3
"""
