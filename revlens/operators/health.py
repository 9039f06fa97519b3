"""Customer health and renewals: the weekly health mart, survey and ticket measures, renewal risk flags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import in_half_open, in_years, lit_date, week_index, week_start, year_spine
from revlens.functions.money import arr, mean, zero_if_null


def active_share(active_users, logins):
    """active_users / logins x 100 in exact decimal, rounded half-up to 2 places; NULL unless logins > 0."""
    return F.when(logins > 0, F.round(
        active_users.cast("decimal(12,0)") * F.lit(100) / logins.cast("decimal(12,0)"), 2)).cast("decimal(10,2)")


def weekly_usage(usage: DataFrame, anchor: date = config.ANCHOR) -> DataFrame:
    """Distinct usage rows with their week's Monday and the active-user share (not capped at 100)."""
    return usage.dropDuplicates().select(
        "customer_id", F.col("week").alias("week_idx"), week_start(F.col("week"), anchor).alias("week_start"),
        "active_users", "logins", "workflows_run",
        active_share(F.col("active_users"), F.col("logins")).alias("active_users_pct"))


def weekly_tickets(tickets: DataFrame, anchor: date = config.ANCHOR) -> DataFrame:
    """Tickets opened per customer and week index (days since `anchor` div 7, truncated toward zero)."""
    return (tickets.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("customer_id", week_index(F.col("created_at"), anchor).alias("week_idx"))
            .agg(F.count(F.lit(1)).alias("ticket_volume")))


def weekly_latest_nps(nps: DataFrame, anchor: date = config.ANCHOR) -> DataFrame:
    """Score of each customer's latest survey in each week (latest date, then highest nps_id).

    A max over a (date, id, score) struct is a partial aggregate, so a customer with many surveys is folded
    on the map side instead of being gathered into one task for a sort.
    """
    latest = F.max(F.struct("date", "nps_id", "score"))
    return (nps.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("customer_id", week_index(F.col("date"), anchor).alias("week_idx"))
            .agg(latest["score"].alias("latest_nps_score")))


def latest_subscription(subs: DataFrame) -> DataFrame:
    """Plan and monthly value of each customer's last-started subscription, active or not.

    A NULL start date ranks latest; ties go to the highest subscription_id.
    """
    ranked = F.max(F.struct(F.col("start_date").isNull().alias("open_start"), "start_date", "subscription_id",
                            "plan", "monthly_value"))
    return (subs.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(ranked.alias("s"))
            .select("customer_id", F.col("s.plan").alias("plan"), F.col("s.monthly_value").alias("monthly_value")))


def customer_health(usage: DataFrame, customers: DataFrame, tickets: DataFrame, nps: DataFrame,
                    subs: DataFrame, anchor: date = config.ANCHOR) -> DataFrame:
    """Weekly health mart: one row per distinct usage row of a known customer.

    Usage share = active_users / logins x 100 (exact decimal, half-up, NULL unless logins > 0, not capped);
    tickets and the latest survey score of the same week index; the customer's latest plan on every week.
    Tickets and surveys dated in weeks without a usage row do not appear. Tickets, surveys and plans are
    reduced to one row per (customer, week) or per customer before they meet the usage panel, which is shuffled by
    customer and week once, and once more by customer if the customers are too many to broadcast.
    """
    by_week = ["customer_id", "week_idx"]
    panel = (usage.select("customer_id", F.col("week").cast("int").alias("week_idx"), "active_users", "logins", "workflows_run",
                          "usage_score", "feature_x_events", "feature_y_events").repartition(*by_week).dropDuplicates())
    weekly = weekly_tickets(tickets, anchor).join(weekly_latest_nps(nps, anchor), by_week, "full")
    known = customers.select("customer_id", "account_id", "segment", "status").join(latest_subscription(subs), "customer_id", "left")
    return (panel.join(weekly, by_week, "left").join(known, "customer_id")
            .select("customer_id", "account_id", "segment", "status", F.col("week_idx").cast("int"),
                    week_start(F.col("week_idx"), anchor).alias("week_start"),
                    "active_users", "logins", "workflows_run",
                    active_share(F.col("active_users"), F.col("logins")).alias("active_users_pct"),
                    F.coalesce(F.col("ticket_volume"), F.lit(0)).cast("bigint").alias("ticket_volume"),
                    "latest_nps_score", "plan", "monthly_value"))


def weekly_health_trend(health: DataFrame) -> DataFrame:
    """Per week: ticket volume, mean of the non-NULL weekly survey scores, and panel rows."""
    return health.groupBy("week_start").agg(
        F.sum("ticket_volume").cast("bigint").alias("ticket_volume"),
        mean("latest_nps_score").alias("avg_nps_panel"),
        F.count(F.lit(1)).alias("customers"))


def weekly_active_share(health: DataFrame) -> DataFrame:
    """Per week: total logins and active users and the mean active-user share (values over 100 kept)."""
    return health.groupBy("week_idx", "week_start").agg(
        F.sum("logins").cast("bigint").alias("logins"),
        F.sum("active_users").cast("bigint").alias("active_users"),
        mean("active_users_pct").alias("mean_active_users_pct"))


def average_nps(nps: DataFrame, years=config.YEARS) -> DataFrame:
    """Plain mean of all survey scores answered in each year (not promoters minus detractors)."""
    per_year = (nps.where(in_years(F.col("date"), years))
                .groupBy(F.year("date").alias("fiscal_year"))
                .agg(mean("score").alias("avg_score"), F.count("score").alias("responses")))
    return (year_spine(nps.sparkSession, years).join(per_year, "fiscal_year", "left")
            .select("fiscal_year", "avg_score", F.coalesce("responses", F.lit(0)).alias("responses")))


def monthly_nps(nps: DataFrame) -> DataFrame:
    """Mean survey score and responses per calendar month."""
    return (nps.where(F.col("date").isNotNull() & F.col("score").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month"))
            .agg(mean("score").alias("avg_score"), F.count(F.lit(1)).alias("responses")))


def latest_nps_per_customer(nps: DataFrame) -> DataFrame:
    """Latest survey date and score per customer id; the highest score wins a same-day tie."""
    latest = F.max(F.struct("date", "score"))
    return (nps.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull() & F.col("score").isNotNull())
            .groupBy("customer_id").agg(latest.alias("l"))
            .select("customer_id", F.col("l.date").alias("latest_date"), F.col("l.score").alias("latest_nps")))


def latest_nps(customers: DataFrame, nps: DataFrame) -> DataFrame:
    """Each customer's latest survey score (no date cutoff), NULL without a scored survey."""
    return customers.select("customer_id").join(latest_nps_per_customer(nps), "customer_id", "left")


def recent_ticket_counts(tickets: DataFrame, since: date = config.TICKETS_SINCE) -> DataFrame:
    return (tickets.where(F.col("customer_id").isNotNull() & (F.col("created_at") >= lit_date(since)))
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("recent_tickets")))


def recent_tickets(customers: DataFrame, tickets: DataFrame, since: date = config.TICKETS_SINCE) -> DataFrame:
    """Tickets per customer created on or after `since`, with no upper bound; 0 when none."""
    return (customers.select("customer_id").join(recent_ticket_counts(tickets, since), "customer_id", "left")
            .select("customer_id", F.coalesce("recent_tickets", F.lit(0)).cast("bigint").alias("recent_tickets")))


def _renewing(subs: DataFrame, as_of: date, window: tuple[date, date]) -> DataFrame:
    return subs.where((F.col("start_date") <= lit_date(as_of)) & in_half_open(F.col("end_date"), *window))


def customer_renewal_arr(subs: DataFrame, as_of: date = config.AS_OF,
                         window: tuple[date, date] = config.RENEWAL_WINDOW) -> DataFrame:
    """Per customer: ARR and count of subscriptions started by `as_of` that end inside the renewal window."""
    return (_renewing(subs, as_of, window).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(zero_if_null(F.sum(arr(F.col("monthly_value")))).alias("renewal_arr"),
                 F.count(F.lit(1)).alias("subscriptions")))


def renewal_exposure(subs: DataFrame, as_of: date = config.AS_OF,
                     window: tuple[date, date] = config.RENEWAL_WINDOW) -> DataFrame:
    """Total ARR, distinct customers and subscriptions up for renewal in the window."""
    return _renewing(subs, as_of, window).agg(
        zero_if_null(F.sum(arr(F.col("monthly_value")))).alias("renewal_arr"),
        F.count_distinct("customer_id").alias("renewing_customers"),
        F.count(F.lit(1)).alias("renewing_subscriptions"))


def renewal_flags(customers: DataFrame, subs: DataFrame, nps: DataFrame, tickets: DataFrame,
                  as_of: date = config.AS_OF, window: tuple[date, date] = config.RENEWAL_WINDOW,
                  nps_below: float = config.NPS_BELOW, min_tickets: int = config.MIN_TICKETS,
                  since: date = config.TICKETS_SINCE) -> DataFrame:
    """Per customer: renewal ARR, latest score, recent tickets and 'FLAG' when a renewal looks at risk.

    Flagged: renewal ARR > 0 and (latest score below `nps_below`, or at least `min_tickets` recent tickets).
    Churned customers are not excluded.
    """
    renewals = customer_renewal_arr(subs, as_of, window).select("customer_id", "renewal_arr")
    joined = (customers.select("customer_id", "segment", "status")
              .join(renewals, "customer_id", "left")
              .join(latest_nps_per_customer(nps).select("customer_id", "latest_nps"), "customer_id", "left")
              .join(recent_ticket_counts(tickets, since), "customer_id", "left")
              .withColumn("recent_tickets", F.coalesce("recent_tickets", F.lit(0)).cast("bigint")))
    at_risk = (F.col("renewal_arr") > 0) & (
        (F.col("latest_nps").isNotNull() & (F.col("latest_nps") < F.lit(nps_below)))
        | (F.col("recent_tickets") >= F.lit(min_tickets)))
    return joined.select("customer_id", "segment", "status", "renewal_arr", "latest_nps", "recent_tickets",
                         F.when(at_risk, F.lit("FLAG")).alias("renewal_flag"))


def renewal_call_list(flags: DataFrame) -> DataFrame:
    """Flagged renewals with what the success team needs for the call."""
    return flags.where(F.col("renewal_flag") == "FLAG").select(
        "customer_id", "segment", "renewal_arr", "latest_nps", "recent_tickets")


def renewal_flag_reasons(flags: DataFrame, nps_below: float = config.NPS_BELOW,
                         min_tickets: int = config.MIN_TICKETS) -> DataFrame:
    """Why each renewal was flagged: 'low_nps', 'tickets' or 'both'."""
    low = F.col("latest_nps").isNotNull() & (F.col("latest_nps") < F.lit(nps_below))
    many = F.col("recent_tickets") >= F.lit(min_tickets)
    return flags.where(F.col("renewal_flag") == "FLAG").select(
        "customer_id", F.when(low & many, "both").when(low, "low_nps").when(many, "tickets").alias("reason"))


def renewal_risk_by_owner(flags: DataFrame, customers: DataFrame, accounts: DataFrame, reps: DataFrame) -> DataFrame:
    """Flagged customers and their renewal ARR per account owner, so that each renewal at risk reaches who must call.

    Customers without an account, with an unknown one or one without an owner form the row of owner NULL. Name and
    whether the owner still works here are NULL for owners that the seller table lacks.
    """
    account_of = customers.groupBy("customer_id").agg(F.min("account_id").alias("account_id"))
    owner_of = accounts.groupBy("account_id").agg(F.min("owner_id").alias("owner_id"))
    sellers = reps.groupBy(F.col("rep_id").alias("owner_id")).agg(F.min("name").alias("owner_name"), F.min("is_active").alias("owner_active"))
    per_owner = (renewal_call_list(flags).select("customer_id", "renewal_arr").join(account_of, "customer_id", "left")
                 .join(owner_of, "account_id", "left").groupBy("owner_id")
                 .agg(F.count(F.lit(1)).alias("flagged_customers"), F.sum("renewal_arr").cast("decimal(38,2)").alias("flagged_arr")))
    return per_owner.join(sellers, "owner_id", "left").select("owner_id", "owner_name", "owner_active", "flagged_customers", "flagged_arr")


# Reference SQL (DuckDB, tables registered as views under their names) at the default parameters.

CUSTOMER_HEALTH_SQL = """
SELECT customer_id, account_id, segment, status, CAST(week AS INTEGER) AS week_idx, DATE '2023-01-02' + CAST(7 * week AS INTEGER) AS week_start,
       active_users, logins, workflows_run,
       CAST(round(CAST(active_users AS DECIMAL(18,0)) * 100 / CASE WHEN logins > 0 THEN logins END, 2) AS DECIMAL(10,2)) AS active_users_pct,
       (SELECT COUNT(*) FROM support_tickets t
        WHERE t.customer_id = p.customer_id AND (t.created_at - DATE '2023-01-02') // 7 = p.week) AS ticket_volume,
       (SELECT max({'day': n.date, 'id': n.nps_id, 'score': n.score}).score FROM nps_scores n
        WHERE n.customer_id = p.customer_id AND (n.date - DATE '2023-01-02') // 7 = p.week) AS latest_nps_score,
       newest.plan, newest.monthly_value
FROM (SELECT DISTINCT * FROM product_usage) p JOIN customers USING (customer_id)
LEFT JOIN (SELECT customer_id, max({'start': COALESCE(start_date, DATE '9999-01-01'), 'id': subscription_id, 'plan': plan,
                                    'monthly_value': monthly_value}) AS newest
           FROM subscriptions GROUP BY customer_id) USING (customer_id)
"""

WEEKLY_HEALTH_TREND_SQL = f"""
SELECT week_start, CAST(SUM(ticket_volume) AS BIGINT) AS ticket_volume,
       AVG(CAST(latest_nps_score AS DOUBLE)) AS avg_nps_panel, COUNT(*) AS customers
FROM ({CUSTOMER_HEALTH_SQL}) GROUP BY 1
"""

WEEKLY_ACTIVE_SHARE_SQL = f"""
SELECT week_idx, week_start, CAST(SUM(logins) AS BIGINT) AS logins, CAST(SUM(active_users) AS BIGINT) AS active_users,
       AVG(CAST(active_users_pct AS DOUBLE)) AS mean_active_users_pct
FROM ({CUSTOMER_HEALTH_SQL}) GROUP BY 1, 2
"""

AVERAGE_NPS_SQL = """
SELECT CAST(y AS INTEGER) AS fiscal_year, AVG(CAST(n.score AS DOUBLE)) AS avg_score, COUNT(n.score) AS responses
FROM (VALUES (2023), (2024)) t(y) LEFT JOIN nps_scores n ON year(n.date) = y GROUP BY 1
"""

MONTHLY_NPS_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, AVG(CAST(score AS DOUBLE)) AS avg_score, COUNT(*) AS responses
FROM nps_scores WHERE date IS NOT NULL AND score IS NOT NULL GROUP BY 1
"""

LATEST_NPS_SQL = """
WITH d AS (SELECT customer_id, MAX(date) AS latest_date FROM nps_scores
           WHERE date IS NOT NULL AND score IS NOT NULL GROUP BY 1),
s AS (SELECT d.customer_id, d.latest_date, MAX(n.score) AS latest_nps FROM d JOIN nps_scores n
        ON n.customer_id = d.customer_id AND n.date = d.latest_date AND n.score IS NOT NULL GROUP BY 1, 2)
SELECT c.customer_id, s.latest_date, s.latest_nps FROM customers c LEFT JOIN s ON s.customer_id = c.customer_id
"""

RECENT_TICKETS_SQL = """
SELECT c.customer_id, COUNT(t.ticket_id) AS recent_tickets
FROM customers c LEFT JOIN support_tickets t ON t.customer_id = c.customer_id AND t.created_at >= DATE '2024-12-01'
GROUP BY 1
"""

_RENEWING = ("start_date <= DATE '2024-12-31' AND end_date >= DATE '2025-01-01' AND end_date < DATE '2025-04-01'")

CUSTOMER_RENEWAL_ARR_SQL = f"""
SELECT customer_id, CAST(COALESCE(SUM(monthly_value * 12), 0) AS DECIMAL(38,2)) AS renewal_arr, COUNT(*) AS subscriptions
FROM subscriptions WHERE {_RENEWING} AND customer_id IS NOT NULL GROUP BY 1
"""

RENEWAL_EXPOSURE_SQL = f"""
SELECT CAST(COALESCE(SUM(monthly_value * 12), 0) AS DECIMAL(38,2)) AS renewal_arr,
       COUNT(DISTINCT customer_id) AS renewing_customers, COUNT(*) AS renewing_subscriptions
FROM subscriptions WHERE {_RENEWING}
"""

RENEWAL_FLAGS_SQL = f"""
WITH r AS ({CUSTOMER_RENEWAL_ARR_SQL}), l AS ({LATEST_NPS_SQL}), t AS ({RECENT_TICKETS_SQL})
SELECT c.customer_id, c.segment, c.status, r.renewal_arr, l.latest_nps, COALESCE(t.recent_tickets, 0) AS recent_tickets,
       CASE WHEN r.renewal_arr > 0 AND ((l.latest_nps IS NOT NULL AND l.latest_nps < 6)
                                        OR COALESCE(t.recent_tickets, 0) >= 2) THEN 'FLAG' END AS renewal_flag
FROM customers c LEFT JOIN r ON r.customer_id = c.customer_id LEFT JOIN l ON l.customer_id = c.customer_id
LEFT JOIN t ON t.customer_id = c.customer_id
"""

RENEWAL_CALL_LIST_SQL = f"""
SELECT customer_id, segment, renewal_arr, latest_nps, recent_tickets FROM ({RENEWAL_FLAGS_SQL}) WHERE renewal_flag = 'FLAG'
"""

RENEWAL_FLAG_REASONS_SQL = f"""
SELECT customer_id,
       CASE WHEN latest_nps < 6 AND recent_tickets >= 2 THEN 'both' WHEN latest_nps < 6 THEN 'low_nps'
            ELSE 'tickets' END AS reason
FROM ({RENEWAL_FLAGS_SQL}) WHERE renewal_flag = 'FLAG'
"""


def support_response_times(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ticket category (trimmed, lower-cased; NULL kept) and month of creation: tickets, tickets with a
    resolution, and approximate quartiles of first-response and resolution minutes.

    Quartiles come from mergeable percentile sketches, so a category-month of any size is summarised with
    fixed memory; each reported value occurs in the data and sits within 1/accuracy of its exact rank.
    """
    q = [0.25, 0.5, 0.75]
    return (tickets.where(F.col("created_at").isNotNull())
            .groupBy(F.lower(F.trim(F.col("category"))).alias("category"), F.trunc("created_at", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.count("resolution_mins").alias("resolved"),
                 F.percentile_approx("first_response_mins", q, accuracy).alias("fr"),
                 F.percentile_approx("resolution_mins", q, accuracy).alias("rs"))
            .select("category", "month", "tickets", "resolved",
                    *[F.col("fr")[i].alias(f"first_response_p{p}") for i, p in enumerate((25, 50, 75))],
                    *[F.col("rs")[i].alias(f"resolution_p{p}") for i, p in enumerate((25, 50, 75))]))


def weekly_health_by_segment(health: DataFrame) -> DataFrame:
    """Weekly health panel split by customer segment (as stored; NULL kept): panel rows, tickets, mean
    active-user share and mean weekly survey score, so success teams can compare segments week by week."""
    return health.groupBy("week_start", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("ticket_volume").cast("bigint").alias("ticket_volume"),
        mean("active_users_pct").alias("mean_active_users_pct"),
        mean("latest_nps_score").alias("avg_nps_panel"))


WEEKLY_HEALTH_BY_SEGMENT_SQL = f"""
SELECT week_start, segment, COUNT(*) AS customers, CAST(SUM(ticket_volume) AS BIGINT) AS ticket_volume,
       AVG(CAST(active_users_pct AS DOUBLE)) AS mean_active_users_pct,
       AVG(CAST(latest_nps_score AS DOUBLE)) AS avg_nps_panel
FROM ({CUSTOMER_HEALTH_SQL}) GROUP BY 1, 2
"""

RENEWAL_RISK_BY_OWNER_SQL = f"""
SELECT owner_id, (SELECT min(name) FROM sales_reps WHERE rep_id = owner_id) AS owner_name,
       (SELECT min(is_active) FROM sales_reps WHERE rep_id = owner_id) AS owner_active, COUNT(*) AS flagged_customers, SUM(renewal_arr) AS flagged_arr
FROM (SELECT renewal_arr, (SELECT min(owner_id) FROM accounts a WHERE a.account_id = (
        SELECT min(account_id) FROM customers c WHERE c.customer_id = f.customer_id)) AS owner_id
      FROM ({RENEWAL_CALL_LIST_SQL}) f)
GROUP BY owner_id
"""
