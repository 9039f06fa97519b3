"""Marketing: the lead funnel mart, conversion measures, qualified-lead growth and cost per SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import in_year
from revlens.functions.keys import key_text, spread_key
from revlens.functions.money import ratio


def campaign_month_spend(spend: DataFrame) -> DataFrame:
    """Spend per campaign and `month` value as stored (a mid-month day stays its own month value). Campaigns are grouped by the
    text key that leads join on, so that Spark sees it is unique and leaves the join out where nobody reads the spend."""
    return (spend.where(F.col("campaign_id").isNotNull() & F.col("month").isNotNull())
            .groupBy(key_text("campaign_id").alias("_campaign"), "month").agg(F.sum("amount").alias("spend_usd")))


def account_milestones(accounts: DataFrame, opps: DataFrame) -> DataFrame:
    """Per account id: MQL date (account creation) and SQL date (earliest opportunity of any status)."""
    first_deal = (opps.where(F.col("account_id").isNotNull()).groupBy("account_id")
                  .agg(F.min("created_at").alias("sql_date")))
    created = accounts.where(F.col("account_id").isNotNull()).select(
        "account_id", F.col("created_date").alias("mql_date"))
    return created.join(first_deal, "account_id", "full")


def marketing_funnel(leads: DataFrame, accounts: DataFrame, opps: DataFrame, spend: DataFrame) -> DataFrame:
    """Lead funnel mart, one row per lead.

    MQL = the lead has an account id; SQL = that account has an opportunity. spend_usd is the campaign's
    spend in the lead's month and repeats on every lead of that campaign-month, so it must not be summed.
    Most leads carry no account and some no campaign: their join keys are spread, so that no one task gets them all.
    """
    base = leads.select(
        "lead_id", F.col("created_at").alias("lead_created"), "utm_source", "utm_medium", "utm_campaign",
        "campaign_id", "account_id", F.trunc("created_at", "month").alias("month"))
    milestones = account_milestones(accounts, opps).select(key_text("account_id").alias("_account"), "mql_date", "sql_date")
    keyed = base.withColumns({"_account": spread_key("account_id", "lead_id"), "_campaign": spread_key("campaign_id", "lead_id")})
    return (keyed.join(milestones, "_account", "left").join(campaign_month_spend(spend), ["_campaign", "month"], "left")
            .select("lead_id", "lead_created", "utm_source", "utm_medium", "utm_campaign", "campaign_id", "month",
                    F.col("account_id").isNotNull().alias("mql_flag"), F.col("sql_date").isNotNull().alias("sql_flag"),
                    "mql_date", "sql_date", F.col("spend_usd").cast("decimal(22,2)").alias("spend_usd")))


def funnel_conversion(funnel: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Leads, MQLs and SQLs with lead-to-MQL and MQL-to-SQL fractions, whole history, optionally grouped."""
    by = list(by or [])
    return (funnel.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("leads"), F.count_if("mql_flag").alias("mqls"),
                 F.count_if("sql_flag").alias("sqls"))
            .select(*by, "leads", "mqls", "sqls", ratio(F.col("mqls"), F.col("leads")).alias("lead_to_mql_pct"),
                    ratio(F.col("sqls"), F.col("mqls")).alias("mql_to_sql_pct")))


def monthly_funnel(funnel: DataFrame) -> DataFrame:
    """Leads, MQLs and SQLs by month of lead creation (a NULL month row holds undated leads)."""
    return funnel.groupBy("month").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("mql_flag").alias("mqls"), F.count_if("sql_flag").alias("sqls"))


def qualified_lead_growth(funnel: DataFrame, years=config.YEARS) -> DataFrame:
    """SQLs by lead-creation year and the fraction of growth over year - 1 (counted even if not listed)."""
    years = sorted(set(int(y) for y in years))
    wanted = sorted(set(years) | {y - 1 for y in years})
    counts = funnel.where(F.col("sql_flag")).agg(
        *[F.count_if(in_year(F.col("lead_created"), y)).alias(f"y{y}") for y in wanted])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(y).alias("fiscal_year"), F.col(f"y{y}").alias("sqls"), F.col(f"y{y - 1}").alias("prior"))
        for y in years])))
    return rows.select("fiscal_year", "sqls",
                       ratio(F.col("sqls") - F.col("prior"), F.col("prior")).alias("sql_growth_pct"))


def cost_per_qualified_lead(funnel: DataFrame, spend: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Raw spend, SQLs and cost per SQL by campaign source (NULL for missing or unknown campaigns).

    Spend is the raw spend table (mid-month and repeated rows included), not the funnel's repeated
    spend_usd. Both facts are reduced to per-campaign rows first, then to per-source rows, then matched
    with a NULL-safe full join so a NULL source keeps its own row. Cheapest first, NULLs last.
    """
    sources = campaigns.select("campaign_id", "source").where(F.col("campaign_id").isNotNull())
    spend_by_source = (spend.groupBy("campaign_id").agg(F.sum("amount").alias("spend"))
                       .join(sources, "campaign_id", "left")
                       .groupBy("source").agg(F.sum("spend").alias("spend")))
    sqls_by_source = (funnel.groupBy("campaign_id").agg(F.count_if("sql_flag").alias("sqls"))
                      .join(sources, "campaign_id", "left")
                      .groupBy("source").agg(F.sum("sqls").alias("sqls")))
    a, b = spend_by_source.alias("a"), sqls_by_source.alias("b")
    joined = a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")), "full").select(
        F.coalesce(F.col("a.source"), F.col("b.source")).alias("source"),
        F.col("a.spend").cast("decimal(22,2)").alias("spend"),
        F.coalesce(F.col("b.sqls"), F.lit(0)).cast("bigint").alias("sqls"))
    return (joined.withColumn("cost_per_sql", ratio(F.col("spend"), F.col("sqls")))
            .orderBy(F.asc_nulls_last("cost_per_sql"), F.asc("source")))


def campaign_influenced_bookings(campaigns: DataFrame, leads: DataFrame, opps: DataFrame, accounts: DataFrame,
                                 spend: DataFrame) -> DataFrame:
    """Per campaign: its spend, the known accounts its leads name, and the won deals of those accounts that closed on or
    after the day of its first lead there.

    Several campaigns may influence one deal, and each gets its full amount. Wins are added up per account and day, then
    running totals from the latest day back serve every campaign that reached the account: deals are never paired with
    leads. return_on_spend is NULL unless the campaign's spend is positive.
    """
    known = accounts.select("account_id").where(F.col("account_id").isNotNull())
    reached = (leads.where(F.col("campaign_id").isNotNull() & F.col("account_id").isNotNull())
               .groupBy("campaign_id", "account_id").agg(F.min("created_at").cast("date").alias("day"))
               .join(known, "account_id", "left_semi"))
    wins = (opps.where((F.col("status") == "won") & F.col("actual_close").isNotNull())
            .groupBy("account_id", F.col("actual_close").alias("day"))
            .agg(F.count(F.lit(1)).alias("deals"), F.sum("amount").alias("amount")))
    since = Window.partitionBy("account_id").orderBy(F.desc("day"))  # the wins of a day include those of its ties
    totals = (reached.where(F.col("day").isNotNull()).unionByName(wins, allowMissingColumns=True)
              .select("campaign_id", F.sum("deals").over(since).alias("deals"), F.sum("amount").over(since).alias("amount"))
              .where(F.col("campaign_id").isNotNull())
              .groupBy("campaign_id").agg(F.sum("deals").alias("deals"), F.sum("amount").alias("amount")))
    spent = spend.groupBy("campaign_id").agg(F.sum("amount").cast("decimal(22,2)").alias("spend"))
    accounts_of = reached.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("reached_accounts"))
    out = (campaigns.select("campaign_id", "source").join(spent, "campaign_id", "left")
           .join(accounts_of, "campaign_id", "left").join(totals, "campaign_id", "left"))
    booked = F.coalesce("amount", F.lit(0)).cast("decimal(22,2)")
    return out.select("campaign_id", "source", "spend", F.coalesce("reached_accounts", F.lit(0)).alias("reached_accounts"),
                      F.coalesce("deals", F.lit(0)).alias("influenced_deals"), booked.alias("influenced_bookings"),
                      F.when(F.col("spend") > 0, booked.cast("double") / F.col("spend").cast("double")).alias("return_on_spend"))


def approx_monthly_leads(leads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct leads and distinct linked accounts per lead month (HyperLogLog++ sketches).

    The sketches merge map-side, so memory per month is fixed however many leads arrive; rsd=0.01 keeps
    the relative error well inside 5%.
    """
    return (leads.where(F.col("created_at").isNotNull())
            .groupBy(F.trunc("created_at", "month").alias("month"))
            .agg(F.approx_count_distinct("lead_id", rsd).cast("bigint").alias("leads"),
                 F.approx_count_distinct("account_id", rsd).cast("bigint").alias("accounts")))


# Reference SQL (DuckDB, tables registered as views under their names) at the default parameters.

MARKETING_FUNNEL_SQL = """
SELECT lead_id, lead_created, utm_source, utm_medium, utm_campaign, campaign_id, month, account_id IS NOT NULL AS mql_flag,
       sql_date IS NOT NULL AS sql_flag, created_date AS mql_date, sql_date,
       (SELECT CAST(SUM(amount) AS DECIMAL(22,2)) FROM marketing_spend s
        WHERE s.campaign_id = dated.campaign_id AND s.month = dated.month) AS spend_usd
FROM (SELECT leads.*, created_at AS lead_created, created_at - CAST(day(created_at) - 1 AS INTEGER) AS month, created_date,
             (SELECT MIN(o.created_at) FROM opportunities o WHERE o.account_id = leads.account_id) AS sql_date
      FROM leads LEFT JOIN (SELECT account_id, created_date FROM accounts) USING (account_id)) dated
"""

FUNNEL_CONVERSION_SQL = f"""
SELECT COUNT(*) AS leads, COUNT(*) FILTER (WHERE mql_flag) AS mqls, COUNT(*) FILTER (WHERE sql_flag) AS sqls,
       CAST(COUNT(*) FILTER (WHERE mql_flag) AS DOUBLE) / NULLIF(COUNT(*), 0) AS lead_to_mql_pct,
       CAST(COUNT(*) FILTER (WHERE sql_flag) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE mql_flag), 0) AS mql_to_sql_pct
FROM ({MARKETING_FUNNEL_SQL})
"""

MONTHLY_FUNNEL_SQL = f"""
SELECT month, COUNT(*) AS leads, COUNT(*) FILTER (WHERE mql_flag) AS mqls, COUNT(*) FILTER (WHERE sql_flag) AS sqls
FROM ({MARKETING_FUNNEL_SQL}) GROUP BY 1
"""

QUALIFIED_LEAD_GROWTH_SQL = f"""
WITH f AS ({MARKETING_FUNNEL_SQL}),
c AS (SELECT y, (SELECT COUNT(*) FROM f WHERE sql_flag AND year(lead_created) = y) AS sqls,
             (SELECT COUNT(*) FROM f WHERE sql_flag AND year(lead_created) = y - 1) AS prior
      FROM (VALUES (2023), (2024)) t(y))
SELECT CAST(y AS INTEGER) AS fiscal_year, sqls, CAST(sqls - prior AS DOUBLE) / NULLIF(prior, 0) AS sql_growth_pct FROM c
"""

COST_PER_QUALIFIED_LEAD_SQL = f"""
WITH sp AS (SELECT c.source, SUM(s.amount) AS spend FROM marketing_spend s
            LEFT JOIN campaigns c ON c.campaign_id = s.campaign_id GROUP BY 1),
q AS (SELECT c.source, COUNT(*) FILTER (WHERE f.sql_flag) AS sqls FROM ({MARKETING_FUNNEL_SQL}) f
      LEFT JOIN campaigns c ON c.campaign_id = f.campaign_id GROUP BY 1),
j AS (SELECT COALESCE(sp.source, q.source) AS source, sp.spend, COALESCE(q.sqls, 0) AS sqls
      FROM sp FULL JOIN q ON sp.source IS NOT DISTINCT FROM q.source)
SELECT source, CAST(spend AS DECIMAL(22,2)) AS spend, sqls, CAST(spend AS DOUBLE) / NULLIF(sqls, 0) AS cost_per_sql
FROM j ORDER BY cost_per_sql NULLS LAST, source
"""

CAMPAIGN_INFLUENCED_BOOKINGS_SQL = """
WITH influenced AS (
  SELECT DISTINCT l.campaign_id, o.opportunity_id, o.amount
  FROM opportunities o JOIN leads l ON l.account_id = o.account_id AND l.created_at <= o.actual_close
  WHERE o.status = 'won' AND o.account_id IN (SELECT account_id FROM accounts))
SELECT campaign_id, source, CAST(spend AS DECIMAL(22,2)) AS spend,
       (SELECT COUNT(DISTINCT account_id) FROM leads l SEMI JOIN accounts USING (account_id) WHERE l.campaign_id = c.campaign_id) AS reached_accounts,
       COALESCE(deals, 0) AS influenced_deals, CAST(COALESCE(booked, 0) AS DECIMAL(22,2)) AS influenced_bookings,
       CASE WHEN spend > 0 THEN CAST(COALESCE(booked, 0) AS DOUBLE) / CAST(spend AS DOUBLE) END AS return_on_spend
FROM campaigns c LEFT JOIN (SELECT campaign_id, SUM(amount) AS spend FROM marketing_spend GROUP BY 1) USING (campaign_id)
LEFT JOIN (SELECT campaign_id, COUNT(*) AS deals, SUM(amount) AS booked FROM influenced GROUP BY 1) USING (campaign_id)
"""
