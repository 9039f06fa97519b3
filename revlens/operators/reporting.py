"""Cross-domain reports: fiscal-year KPIs, the headline measures and their reconciliation, calendar and
date hierarchy helpers, dimension slicing and the data profile."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import in_half_open, in_years
from revlens.functions.money import fraction, mean


def fiscal_year_kpis(funnel: DataFrame, deals: DataFrame, finance: DataFrame, years=config.YEARS) -> DataFrame:
    """One row per year of the finance mart: funnel counts and conversions, bookings, mean deal, ARR, NDR.

    New leads are 0 in a year without any; MQLs and SQLs are NULL when no lead qualifies; with no win, bookings are 0 and the
    mean deal is NULL. Each source is aggregated to one row per year before the three meet on the year.
    """
    leads = (funnel.where(in_years(F.col("lead_created"), years))
             .groupBy(F.year("lead_created").alias("fiscal_year"))
             .agg(F.count_distinct("lead_id").alias("new_leads"), F.sum(F.when(F.col("mql_flag"), 1)).alias("mqls"),
                  F.sum(F.when(F.col("sql_flag"), 1)).alias("sqls")))
    won = (deals.where((F.col("status") == "won") & in_years(F.col("actual_close"), years))
           .groupBy(F.year("actual_close").alias("fiscal_year"))
           .agg(F.sum("amount_usd").alias("pipeline_bookings"), mean("amount_usd").alias("avg_deal_size")))
    fin = finance.where(F.col("fiscal_year").isin([int(y) for y in years]))
    out = fin.join(leads, "fiscal_year", "left").join(won, "fiscal_year", "left")
    return out.select(
        F.col("fiscal_year").cast("int"), F.coalesce("new_leads", F.lit(0)).cast("bigint").alias("new_leads"),
        "mqls", "sqls",
        fraction(F.col("mqls"), F.col("new_leads")).alias("lead_to_mql_pct"),
        fraction(F.col("sqls"), F.col("mqls")).alias("mql_to_sql_pct"),
        F.coalesce(F.col("pipeline_bookings"), F.lit(0)).cast("decimal(22,2)").alias("pipeline_bookings"),
        "avg_deal_size", F.col("starting_arr").alias("arr_start"), "arr_end",
        F.col("net_retention_pct").alias("net_dollar_retention_pct"),
    ).orderBy("fiscal_year")


def measures_from(df: DataFrame, measures: dict[str, Column | str]) -> DataFrame:
    """Rows (measure, value) from a one-row frame: each name maps to a column of it, as a double."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("value"))
        for name, c in measures.items()])))


# The validation page's cards and the values it displays, with the display precision as tolerance.
VALIDATION_CARDS = [
    ("ARR Growth %", 0.789, 0.0005),
    ("ARR Lost S Q3", 1617202.0, 0.5),
    ("Bookings FY24", 54442029.0, 0.5),
    ("Churned Customers S Q3", 39.0, 0.0),
    ("Ended ARR FY24", 10081509.0, 0.5),
    ("Ending ARR FY24", 69302724.0, 0.5),
    ("Flagged Renewals", 15.0, 0.0),
    ("Median Velocity Days", 62.0, 0.5),
    ("NDR FY24", 0.815, 0.0005),
    ("NPS FY24", 7.1, 0.05),
    ("Open Pipe $", 112038699.0, 0.5),
    ("Open Pipe Fresh $", 29347593.0, 0.5),
    ("Qualified Coverage", 2.0, 0.05),
    ("Renewal ARR Q1-25", 3061829.0, 0.5),
    ("Renewing Customers Q1-25", 73.0, 0.0),
    ("SQLs FY24", 5780.0, 0.0),
    ("Spend $", 16667266.0, 0.5),
    ("Started ARR FY24", 40641704.0, 0.5),
    ("Touches per Won Deal", 10.7, 0.05),
    ("Win Rate FY24", 0.786, 0.0005),
]


def kpi_reconciliation(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Computed measures beside expected (measure, expected, tolerance) rows with a PASS/FAIL verdict.

    Every expected row gives a row, repeated ones included; an unknown measure or NULL value fails.
    """
    a = actual.select(F.col("measure").alias("_m"), F.col("value").alias("actual"))
    joined = expected.join(a, expected["measure"] == a["_m"], "left")
    diff = F.col("actual") - F.col("expected")
    return joined.select(
        "measure", "actual", F.col("expected").cast("double").alias("expected"), diff.alias("difference"),
        F.when(F.abs(diff) <= F.col("tolerance"), "PASS").otherwise("FAIL").alias("verdict"))


def calendar_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Every day from Jan 1 of the column's first year to Dec 31 of its last, with calendar attributes."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)), F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("date"))
    return days.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month_no"),
        F.date_format("date", "MMMM").alias("month_name"), F.quarter("date").alias("quarter_no"),
        F.concat(F.lit("Qtr "), F.quarter("date").cast("string")).alias("quarter"),
        F.dayofmonth("date").alias("day"))


def date_rollup(df: DataFrame, date_col: str, measure: Column | None = None) -> DataFrame:
    """A measure (default: row count) at every level of year > quarter > month > day, plus a grand total.

    Rows with a NULL date count only in the total.
    """
    measure = measure if measure is not None else F.count(F.lit(1)).cast("bigint")
    d = F.col(date_col)
    keyed = df.withColumns({"_year": F.year(d), "_quarter": F.quarter(d), "_month": F.month(d), "_day": d})
    rolled = keyed.rollup("_year", "_quarter", "_month", "_day").agg(measure.alias("value"), F.grouping_id().alias("_gid"))
    rolled = rolled.withColumnsRenamed({"_year": "year", "_quarter": "quarter", "_month": "month", "_day": "day"})
    level = (F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month")
             .when(F.col("_gid") == 3, "quarter").when(F.col("_gid") == 7, "year").otherwise("total"))
    return (rolled.withColumn("level", level)
            .where((F.col("level") == "total") | F.col("year").isNotNull())
            .select("level", F.col("year").cast("int"), F.col("quarter").cast("int"), F.col("month").cast("int"),
                    "day", "value"))


def slice_by_dimension(fact: DataFrame, dimension: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Fact rows whose key matches at least one dimension row satisfying `predicate`, each kept once.

    A semi-join: a fact row is never repeated however many dimension rows match, and NULL or unknown keys
    drop out, as a report slicer narrows a fact through its dimension.
    """
    return fact.join(dimension.where(predicate).select(key), key, "left_semi").select(*fact.columns)


# Facts narrowed by each dimension through its key, one direction only, as the report model relates them.
SLICE_RELATIONSHIPS: dict[str, tuple[str, tuple[str, ...]]] = {
    "campaigns": ("campaign_id", ("leads", "marketing_spend")),
    "customers": ("customer_id", ("subscriptions", "churn_events", "product_usage", "nps_scores", "support_tickets")),
    "opportunities": ("opportunity_id", ("sales_activities",)),
}


def slice_facts(tables: dict[str, DataFrame], dimension: str, predicate: Column) -> dict[str, DataFrame]:
    """Every fact related to `dimension`, narrowed to rows whose key matches a dimension row satisfying
    `predicate`; the dimension itself is filtered too. Tables not related to it are returned unchanged."""
    key, facts = SLICE_RELATIONSHIPS[dimension]
    out = dict(tables)
    out[dimension] = tables[dimension].where(predicate)
    for fact in facts:
        if fact in tables:
            out[fact] = slice_by_dimension(tables[fact], tables[dimension], key, predicate)
    return out


def _pct(num: Column, den: Column) -> Column:
    return F.when(den != 0, F.round(num.cast("decimal(20,0)") * 100 / den.cast("decimal(20,0)"), 2)).cast("double")


def _rounded_mean(c: Column) -> Column:
    """Mean rounded half-up to 2 places from the exact decimal quotient (rounded once)."""
    return F.round(F.sum(c) / F.count(c).cast("decimal(20,0)"), 2).cast("double")


def profile_tables(tables: dict[str, DataFrame], as_of: date = config.AS_OF) -> DataFrame:
    """(table, metric, value) rows: every table's row count and the generation-report metrics.

    Each table is scanned once, by one aggregate that computes all of its metrics.
    """
    n = F.count(F.lit(1))
    metrics: dict[str, dict[str, Column]] = {
        "campaigns": {"evergreen_pct": _pct(F.count_if(F.col("end_date").isNull()), n)},
        "accounts": {"dup_domain_pct": _pct(F.count("domain") - F.count_distinct("domain"), n)},
        "marketing_spend": {"media_rows": F.count_if(F.col("channel_cost_type") == "media").cast("double")},
        "leads": {"pct_no_campaign": _pct(F.count_if(F.col("campaign_id").isNull()), n),
                  "pct_linked_account": _pct(F.count_if(F.col("account_id").isNotNull()), n)},
        "opportunities": {"win_rate": _pct(F.count_if(F.col("status") == "won"), n),
                          "stale_next_step_pct": _pct(F.count_if(F.col("next_step_date") < F.lit(as_of)), n)},
        "customers": {"churned_pct": _pct(F.count_if(F.col("status") == "churned"), n)},
        "nps_scores": {"q4_24_avg": _rounded_mean(F.when(
            in_half_open(F.col("date"), date(2024, 10, 1), date(2025, 1, 1)), F.col("score")))},
        "churn_events": {"south_spike_pct": _pct(F.count_if(F.col("region") == "South"), n)},
    }
    parts = []
    for name, df in tables.items():
        cols = {"row_count": n.cast("double"), **metrics.get(name, {})}
        parts.append(df.agg(*[c.alias(k) for k, c in cols.items()]).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table"), F.lit(k).alias("metric"), F.col(k).alias("value")) for k in cols]))))
    if "leads" in tables and "campaigns" in tables:
        leads, camps = tables["leads"], tables["campaigns"].select("campaign_id")
        orphan = (leads.join(camps.withColumn("_known", F.lit(True)), "campaign_id", "left")
                  .agg(_pct(F.count_if(F.col("_known").isNull()), n).alias("v")))
        parts.append(orphan.select(F.lit("leads").alias("table"), F.lit("orphan_campaign_ratio").alias("metric"),
                                   F.col("v").alias("value")))
    if "sales_activities" in tables and "opportunities" in tables:
        acts = tables["sales_activities"].agg(n.alias("a"))
        opps = tables["opportunities"].agg(n.alias("o"))
        ratio_row = acts.unionByName(opps.select(F.lit(None).cast("bigint").alias("a"), "o"), allowMissingColumns=True)
        parts.append(ratio_row.agg(F.round(F.try_divide(F.sum("a").cast("decimal(20,0)"),
                                                        F.sum("o").cast("decimal(20,0)")), 2).cast("double").alias("v"))
                     .select(F.lit("sales_activities").alias("table"), F.lit("avg_touches_per_opp").alias("metric"),
                             F.col("v").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def headline_measures(subs: DataFrame, churn_events: DataFrame, opps: DataFrame, accounts: DataFrame,
                      leads: DataFrame, spend: DataFrame, activities: DataFrame, customers: DataFrame,
                      nps: DataFrame, tickets: DataFrame, year: int = config.YEAR) -> DataFrame:
    """The twenty headline measures of the validation page, one (measure, value) row each.

    Each measure comes from the operator that defines it, at its default parameters for `year`.
    """
    from revlens.operators import churn, finance, health, marketing, sales

    yy = f"FY{year % 100:02d}"
    deals = sales.sales_opportunities(opps, accounts)
    funnel = marketing.marketing_funnel(leads, accounts, opps, spend)
    flags = health.renewal_flags(customers, subs, nps, tickets)
    headline = finance.arr_headline(subs, churn_events, year)
    one_year = [year]
    parts = [
        measures_from(headline, {"ARR Growth %": "arr_growth_pct", f"NDR {yy}": "ndr",
                                 f"Ending ARR {yy}": "ending_arr"}),
        measures_from(finance.arr_movements(subs, one_year),
                      {f"Started ARR {yy}": "started_arr", f"Ended ARR {yy}": "ended_arr"}),
        measures_from(churn.churn_deep_dive(churn_events, subs),
                      {"ARR Lost S Q3": "arr_lost", "Churned Customers S Q3": "churned_customers"}),
        measures_from(sales.bookings(deals, one_year), {f"Bookings {yy}": "bookings"}),
        measures_from(sales.win_rate(deals, one_year), {f"Win Rate {yy}": "win_rate"}),
        measures_from(sales.sales_velocity(deals, one_year), {"Median Velocity Days": "median_velocity_days"}),
        measures_from(sales.touches_per_won_deal(deals, activities, one_year),
                      {"Touches per Won Deal": "touches_per_won_deal"}),
        measures_from(sales.open_deal_coverage(deals), {"Open Pipe $": "open_amount",
                                                           "Open Pipe Fresh $": "fresh_open_amount",
                                                           "Qualified Coverage": "qualified_coverage"}),
        measures_from(health.renewal_exposure(subs), {"Renewal ARR Q1-25": "renewal_arr",
                                                      "Renewing Customers Q1-25": "renewing_customers"}),
        measures_from(health.renewal_call_list(flags).agg(F.count(F.lit(1)).alias("n")), {"Flagged Renewals": "n"}),
        measures_from(health.average_nps(nps, one_year), {f"NPS {yy}": "avg_score"}),
        measures_from(marketing.qualified_lead_growth(funnel, one_year), {f"SQLs {yy}": "sqls"}),
        measures_from(spend.agg(F.sum("amount").alias("spend")), {"Spend $": "spend"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expected_cards(spark) -> DataFrame:
    """The validation page's expected values as (measure, expected, tolerance) rows."""
    return spark.createDataFrame(VALIDATION_CARDS, "measure string, expected double, tolerance double")


# Reference SQL (DuckDB, tables registered as views under their names) at the default parameters.

def _fiscal_year_kpis_sql() -> str:
    from revlens.operators.finance import FINANCE_OVERVIEW_SQL
    from revlens.operators.marketing import MARKETING_FUNNEL_SQL
    from revlens.operators.sales import SALES_OPPORTUNITIES_SQL
    return f"""
WITH fin AS ({FINANCE_OVERVIEW_SQL}),
l AS (SELECT year(lead_created) AS y, COUNT(DISTINCT lead_id) AS new_leads, NULLIF(COUNT(*) FILTER (WHERE mql_flag), 0) AS mqls,
             NULLIF(COUNT(*) FILTER (WHERE sql_flag), 0) AS sqls
      FROM ({MARKETING_FUNNEL_SQL}) WHERE year(lead_created) IN (2023, 2024) GROUP BY 1),
d AS (SELECT year(actual_close) AS y, SUM(amount_usd) AS bookings, AVG(CAST(amount_usd AS DOUBLE)) AS avg_deal
      FROM ({SALES_OPPORTUNITIES_SQL}) WHERE status = 'won' AND year(actual_close) IN (2023, 2024) GROUP BY 1)
SELECT fin.fiscal_year, COALESCE(l.new_leads, 0) AS new_leads, l.mqls, l.sqls,
       CAST(round(CAST(l.mqls AS DECIMAL(20,0)) / NULLIF(COALESCE(l.new_leads, 0), 0), 4) AS DECIMAL(10,4)) AS lead_to_mql_pct,
       CAST(round(CAST(l.sqls AS DECIMAL(20,0)) / NULLIF(l.mqls, 0), 4) AS DECIMAL(10,4)) AS mql_to_sql_pct,
       CAST(COALESCE(d.bookings, 0) AS DECIMAL(22,2)) AS pipeline_bookings, d.avg_deal AS avg_deal_size,
       fin.starting_arr AS arr_start, fin.arr_end, fin.net_retention_pct AS net_dollar_retention_pct
FROM fin LEFT JOIN l ON l.y = fin.fiscal_year LEFT JOIN d ON d.y = fin.fiscal_year ORDER BY 1
"""


FISCAL_YEAR_KPIS_SQL = _fiscal_year_kpis_sql()

CALENDAR_DIMENSION_SQL = """
WITH b AS (SELECT MIN(start_date) AS lo, MAX(start_date) AS hi FROM subscriptions)
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_no,
       monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_no, 'Qtr ' || quarter(d) AS quarter,
       CAST(day(d) AS INTEGER) AS day
FROM b, generate_series(make_date(year(b.lo), 1, 1), make_date(year(b.hi), 12, 31), INTERVAL 1 DAY) g(d)
WHERE b.lo IS NOT NULL
"""

DATE_ROLLUP_SQL = """
SELECT 'year' AS level, CAST(year(created_at) AS INTEGER) AS year, CAST(NULL AS INTEGER) AS quarter,
       CAST(NULL AS INTEGER) AS month, CAST(NULL AS DATE) AS day, COUNT(*) AS value
FROM leads WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'quarter', CAST(year(created_at) AS INTEGER), CAST(quarter(created_at) AS INTEGER), NULL, NULL, COUNT(*)
FROM leads WHERE created_at IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'month', CAST(year(created_at) AS INTEGER), CAST(quarter(created_at) AS INTEGER),
       CAST(month(created_at) AS INTEGER), NULL, COUNT(*)
FROM leads WHERE created_at IS NOT NULL GROUP BY 2, 3, 4
UNION ALL
SELECT 'day', CAST(year(created_at) AS INTEGER), CAST(quarter(created_at) AS INTEGER),
       CAST(month(created_at) AS INTEGER), created_at, COUNT(*)
FROM leads WHERE created_at IS NOT NULL GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, COUNT(*) FROM leads
"""

SLICE_BY_DIMENSION_SQL = """
SELECT * FROM subscriptions s
WHERE EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id AND c.segment = 'Enterprise')
"""

PROFILE_TABLES_SQL = """
SELECT 'campaigns' AS "table", 'row_count' AS metric, CAST(COUNT(*) AS DOUBLE) AS value FROM campaigns
UNION ALL SELECT 'marketing_spend', 'row_count', COUNT(*) FROM marketing_spend
UNION ALL SELECT 'accounts', 'row_count', COUNT(*) FROM accounts
UNION ALL SELECT 'customers', 'row_count', COUNT(*) FROM customers
UNION ALL SELECT 'subscriptions', 'row_count', COUNT(*) FROM subscriptions
UNION ALL SELECT 'product_usage', 'row_count', COUNT(*) FROM product_usage
UNION ALL SELECT 'support_tickets', 'row_count', COUNT(*) FROM support_tickets
UNION ALL SELECT 'nps_scores', 'row_count', COUNT(*) FROM nps_scores
UNION ALL SELECT 'churn_events', 'row_count', COUNT(*) FROM churn_events
UNION ALL SELECT 'leads', 'row_count', COUNT(*) FROM leads
UNION ALL SELECT 'opportunities', 'row_count', COUNT(*) FROM opportunities
UNION ALL SELECT 'sales_activities', 'row_count', COUNT(*) FROM sales_activities
UNION ALL SELECT 'campaigns', 'evergreen_pct',
  round(CAST(COUNT(*) FILTER (WHERE end_date IS NULL) AS DECIMAL(20,0)) * 100 / COUNT(*), 2) FROM campaigns
UNION ALL SELECT 'accounts', 'dup_domain_pct',
  round(CAST((SELECT COUNT(*) FROM accounts a WHERE a.domain IS NOT NULL AND EXISTS (
     SELECT 1 FROM accounts b WHERE b.domain = a.domain AND b.account_id < a.account_id)) AS DECIMAL(20,0)) * 100
     / (SELECT COUNT(*) FROM accounts), 2)
UNION ALL SELECT 'marketing_spend', 'media_rows', COUNT(*) FILTER (WHERE channel_cost_type = 'media') FROM marketing_spend
UNION ALL SELECT 'leads', 'pct_no_campaign',
  round(CAST(COUNT(*) FILTER (WHERE campaign_id IS NULL) AS DECIMAL(20,0)) * 100 / COUNT(*), 2) FROM leads
UNION ALL SELECT 'leads', 'pct_linked_account',
  round(CAST(COUNT(*) FILTER (WHERE account_id IS NOT NULL) AS DECIMAL(20,0)) * 100 / COUNT(*), 2) FROM leads
UNION ALL SELECT 'leads', 'orphan_campaign_ratio',
  round(CAST(COUNT(*) FILTER (WHERE campaign_id IS NULL OR campaign_id NOT IN (SELECT campaign_id FROM campaigns))
        AS DECIMAL(20,0)) * 100 / COUNT(*), 2) FROM leads
UNION ALL SELECT 'opportunities', 'win_rate',
  round(CAST(COUNT(*) FILTER (WHERE status = 'won') AS DECIMAL(20,0)) * 100 / COUNT(*), 2) FROM opportunities
UNION ALL SELECT 'opportunities', 'stale_next_step_pct',
  round(CAST(COUNT(*) FILTER (WHERE next_step_date < DATE '2024-12-31') AS DECIMAL(20,0)) * 100 / COUNT(*), 2)
  FROM opportunities
UNION ALL SELECT 'sales_activities', 'avg_touches_per_opp',
  round(CAST((SELECT COUNT(*) FROM sales_activities) AS DECIMAL(20,0)) / (SELECT COUNT(*) FROM opportunities), 2)
UNION ALL SELECT 'customers', 'churned_pct',
  round(CAST(COUNT(*) FILTER (WHERE status = 'churned') AS DECIMAL(20,0)) * 100 / COUNT(*), 2) FROM customers
UNION ALL SELECT 'nps_scores', 'q4_24_avg',
  round(AVG(score) FILTER (WHERE date >= DATE '2024-10-01' AND date <= DATE '2024-12-31'), 2) FROM nps_scores
UNION ALL SELECT 'churn_events', 'south_spike_pct',
  round(CAST(COUNT(*) FILTER (WHERE region = 'South') AS DECIMAL(20,0)) * 100 / COUNT(*), 2) FROM churn_events
"""
