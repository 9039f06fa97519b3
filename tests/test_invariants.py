"""Laws that tie the reports together, checked on the test tables."""

from datetime import date

from pyspark.sql import functions as F

from revlens.operators import marketing, reporting, sales
from revlens.plans.marts import funnel_mart, deals_mart
from revlens.sources.tables import Warehouse
from tests.conftest import data_dir


def test_funnel_and_deal_laws(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    funnel = funnel_mart(wh)
    overall = marketing.funnel_conversion(funnel).first()
    assert overall.leads >= overall.mqls >= overall.sqls
    assert overall.leads == wh.leads.count()
    monthly = marketing.monthly_funnel(funnel).agg(F.sum("leads"), F.sum("mqls"), F.sum("sqls")).first()
    assert tuple(monthly) == (overall.leads, overall.mqls, overall.sqls)
    deals = deals_mart(wh)
    aging = sales.open_deal_aging(sales.deal_age_buckets(deals))
    coverage = sales.open_deal_coverage(deals).first()
    assert aging.agg(F.sum("open_amount")).first()[0] == coverage.open_amount
    assert abs(aging.agg(F.sum("amount_share")).first()[0] - 1.0) < 1e-9


def test_approximations_stay_within_bounds(spark):
    wh = Warehouse(spark, data_dir("sf0.1"))
    approx = {r.month: r for r in marketing.approx_monthly_leads(wh.leads).collect()}
    exact = (wh.leads.where(F.col("created_at").isNotNull()).groupBy(F.trunc("created_at", "month").alias("month"))
             .agg(F.count_distinct("lead_id").alias("leads"), F.count_distinct("account_id").alias("accounts")))
    for r in exact.collect():
        a = approx[r.month]
        assert abs(a.leads - r.leads) <= 0.05 * r.leads
        assert abs(a.accounts - r.accounts) <= 0.05 * r.accounts
    deals = deals_mart(wh)
    days = (deals.where((F.col("status") == "won") & F.col("created_at").isNotNull() & F.col("actual_close").isNotNull())
            .select(F.year("actual_close").alias("y"), F.datediff("actual_close", "created_at").alias("d")))
    for q in sales.approx_deal_velocity(deals).collect():
        values = sorted(r.d for r in days.where(F.col("y") == q.fiscal_year).collect())
        n = len(values)
        for frac, v in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75)):
            below = sum(1 for x in values if x < v)
            assert abs(below - frac * n) <= max(1, 0.01 * n)


def test_calendar_and_rollup_cover_their_ranges(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    cal = reporting.calendar_dimension(wh.subscriptions, "start_date")
    bounds = cal.agg(F.min("date"), F.max("date"), F.count("*")).first()
    assert bounds[0].month == 1 and bounds[0].day == 1 and bounds[1] == date(bounds[1].year, 12, 31)
    assert bounds[2] == (bounds[1] - bounds[0]).days + 1
    roll = reporting.date_rollup(wh.leads, "created_at")
    total = roll.where("level = 'total'").first().value
    dated = wh.leads.where("created_at IS NOT NULL").count()
    for level in ("year", "quarter", "month", "day"):
        assert roll.where(F.col("level") == level).agg(F.sum("value")).first()[0] == dated
    assert total == wh.leads.count()


def test_support_quartiles_sit_near_their_exact_ranks(spark):
    from revlens.operators import health
    tickets = Warehouse(spark, data_dir("sf0.01")).support_tickets
    got = health.support_response_times(tickets).where("category IS NOT NULL").collect()
    assert got
    for r in got[:10]:
        values = sorted(x.first_response_mins for x in tickets.where(
            (F.lower(F.trim("category")) == r.category) & (F.trunc("created_at", "month") == r.month)
            & F.col("first_response_mins").isNotNull()).collect())
        if not values:
            continue
        n = len(values)
        for frac, v in ((0.25, r.first_response_p25), (0.5, r.first_response_p50), (0.75, r.first_response_p75)):
            below = sum(1 for x in values if x < v)
            assert v in values and abs(below - frac * n) <= max(1, 0.01 * n) + values.count(v)


def test_slicing_narrows_every_linked_fact(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    tables = wh.tables()
    sliced = reporting.slice_facts(tables, "customers", F.col("segment") == "Enterprise")
    keep = {r.customer_id for r in wh.customers.where("segment = 'Enterprise'").collect()}
    for fact in ("subscriptions", "churn_events", "product_usage", "nps_scores", "support_tickets"):
        got = sliced[fact]
        assert {r.customer_id for r in got.select("customer_id").collect()} <= keep
        assert got.count() == tables[fact].where(F.col("customer_id").isin(list(keep))).count()
    assert sliced["leads"] is tables["leads"]
