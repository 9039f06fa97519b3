"""Hand-made rows with known answers for the boundaries, ties and NULLs of the definitions."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from revlens.functions.dates import week_index
from revlens.operators import health, marketing, quality, sales
from revlens.sources.tables import RAW_SCHEMAS, ForeignKey

SUBS = [
    (1, 1, "Growth", date(2023, 1, 1), date(2024, 12, 31), D("100")),
    (2, 1, "Starter", date(2023, 1, 1), date(2023, 12, 31), D("50")),
    (3, 2, "Scale", date(2023, 6, 1), None, D("200")),
    (4, 2, "Growth", date(2024, 1, 1), date(2025, 3, 31), D("25")),
    (5, 3, "Starter", date(2024, 9, 1), date(2025, 4, 1), D("10")),
]
CHURN = [(1, 1, date(2024, 12, 31), "South", "SMB", "competitor"), (2, 3, date(2024, 8, 1), "South", "SMB", "budget_cut")]


@pytest.fixture
def subs(spark):
    return spark.createDataFrame(SUBS, RAW_SCHEMAS["subscriptions"])


@pytest.fixture
def churn(spark):
    return spark.createDataFrame(CHURN, RAW_SCHEMAS["churn_events"])


def test_renewal_exposure_window(subs):
    row = health.renewal_exposure(subs).first()
    assert (row.renewal_arr, row.renewing_customers, row.renewing_subscriptions) == (D("300.00"), 1, 1)


def test_week_index_truncates_toward_zero(spark):
    days = [date(2022, 12, 26), date(2022, 12, 27), date(2023, 1, 8), date(2023, 1, 9), date(2024, 12, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r.w for r in df.select(week_index(F.col("d")).alias("w")).collect()] == [-1, 0, 0, 1, 104]


def _health_inputs(spark, usage_rows, nps_rows=(), ticket_rows=(), sub_rows=()):
    usage = spark.createDataFrame(usage_rows, RAW_SCHEMAS["product_usage"])
    customers = spark.createDataFrame([(1, 10, date(2023, 1, 1), "SMB", "active")], RAW_SCHEMAS["customers"])
    tickets = spark.createDataFrame(list(ticket_rows), RAW_SCHEMAS["support_tickets"])
    nps = spark.createDataFrame(list(nps_rows), RAW_SCHEMAS["nps_scores"])
    subs = spark.createDataFrame(list(sub_rows), RAW_SCHEMAS["subscriptions"])
    return health.customer_health(usage, customers, tickets, nps, subs)


def test_active_share_rounds_half_up_in_decimal(spark):
    usage = [(1, 0, 1.0, 23, 160, 0, 0, 0), (1, 1, 1.0, 5, 0, 0, 0, 0), (1, 2, 1.0, 6, 4, 0, 0, 0),
             (1, 2, 1.0, 6, 4, 0, 0, 0)]
    got = {r.week_idx: r.active_users_pct for r in _health_inputs(spark, usage).collect()}
    assert got == {0: D("14.38"), 1: None, 2: D("150.00")}


def test_same_day_survey_ties(spark):
    nps_rows = [(1, 1, date(2023, 1, 3), D("9"), None, None), (2, 1, date(2023, 1, 3), D("4"), None, None)]
    usage = [(1, 0, 1.0, 1, 1, 0, 0, 0)]
    weekly = _health_inputs(spark, usage, nps_rows).first().latest_nps_score
    customers = spark.createDataFrame([(1, 10, None, "SMB", "active")], RAW_SCHEMAS["customers"])
    latest = health.latest_nps(customers, spark.createDataFrame(nps_rows, RAW_SCHEMAS["nps_scores"])).first()
    assert weekly == D("4") and latest.latest_nps == D("9")


def test_latest_plan_prefers_null_start_then_highest_id(spark):
    subs = [(1, 1, "A", date(2024, 1, 1), None, D("1")), (2, 1, "B", None, None, D("2")),
            (3, 1, "C", None, None, D("3")), (4, 1, "D", date(2025, 1, 1), None, D("4"))]
    usage = [(1, 0, 1.0, 1, 1, 0, 0, 0)]
    assert _health_inputs(spark, usage, sub_rows=subs).first().plan == "C"


def test_renewal_flag_cases(spark):
    customers = spark.createDataFrame([(i, i, None, "SMB", "active") for i in range(1, 5)], RAW_SCHEMAS["customers"])
    subs = spark.createDataFrame([(i, i, "A", date(2024, 1, 1), date(2025, 2, 1), D("10")) for i in range(1, 5)],
                                 RAW_SCHEMAS["subscriptions"])
    nps = spark.createDataFrame([(1, 1, date(2024, 6, 1), D("5"), None, None), (2, 2, date(2024, 6, 1), D("6"), None, None)],
                                RAW_SCHEMAS["nps_scores"])
    tickets = spark.createDataFrame(
        [(10, 2, date(2024, 12, 5), None, None, None, None, None, None),
         (11, 3, date(2024, 12, 5), None, None, None, None, None, None),
         (12, 3, date(2025, 2, 5), None, None, None, None, None, None)], RAW_SCHEMAS["support_tickets"])
    flags = {r.customer_id: r.renewal_flag for r in health.renewal_flags(customers, subs, nps, tickets).collect()}
    assert flags == {1: "FLAG", 2: None, 3: "FLAG", 4: None}
    reasons = {r.customer_id: r.reason for r in
               health.renewal_flag_reasons(health.renewal_flags(customers, subs, nps, tickets)).collect()}
    assert reasons == {1: "low_nps", 3: "tickets"}


def _deals(spark, rows):
    schema = ("opportunity_id bigint, created_at date, status string, amount_usd decimal(12,2), "
              "actual_close date, current_stage string")
    return spark.createDataFrame(rows, schema)


def test_age_bucket_edges(spark):
    ages = [-1, 90, 91, 180, 181]
    as_of = date(2024, 12, 31)
    rows = [(i, date.fromordinal(as_of.toordinal() - a), "open", D("1"), None, "x") for i, a in enumerate(ages)]
    got = [r.age_order for r in sales.deal_age_buckets(_deals(spark, rows)).orderBy("opportunity_id").collect()]
    assert got == [1, 1, 2, 2, 3]


def test_exact_median_of_even_count(spark):
    rows = [(i, date(2024, 1, 1), "won", D("1"), date.fromordinal(date(2024, 1, 1).toordinal() + d), "x")
            for i, d in enumerate([1, 2, 3, 10])]
    got = sales.sales_velocity(_deals(spark, rows), [2024]).first()
    assert (got.median_velocity_days, got.wins) == (2.5, 4)


def test_touches_count_wins_without_activity(spark):
    deals = _deals(spark, [(1, date(2024, 1, 1), "won", D("1"), date(2024, 2, 1), "x"),
                           (2, date(2024, 1, 1), "won", D("1"), date(2024, 2, 1), "x")])
    acts = spark.createDataFrame([(i, 1, 1, 1, "email", None, None, None, None, None) for i in range(3)]
                                 + [(0, 1, 1, 1, "email", None, None, None, None, None)],
                                 RAW_SCHEMAS["sales_activities"])
    assert sales.touches_per_won_deal(deals, acts, [2024]).first().touches_per_won_deal == 1.5


def test_spend_repeats_per_lead_and_cost_uses_raw_spend(spark):
    leads = spark.createDataFrame(
        [("a", date(2024, 3, 5), None, None, None, 7, 1, None, None, None, None),
         ("b", date(2024, 3, 9), None, None, None, 7, 1, None, None, None, None)], RAW_SCHEMAS["leads"])
    accounts = spark.createDataFrame([(1, "x", None, "SMB", None, None, date(2024, 1, 1), None, None, None, None, None)],
                                     RAW_SCHEMAS["accounts"])
    opps = spark.createDataFrame([(1, 1, None, None, date(2024, 2, 1), D("5"), 1, None, None, None, "open", None, None)],
                                 RAW_SCHEMAS["opportunities"])
    spend = spark.createDataFrame([(7, date(2024, 3, 1), "media", D("100"), None)], RAW_SCHEMAS["marketing_spend"])
    campaigns = spark.createDataFrame([(7, "email", None, None, None, None)], RAW_SCHEMAS["campaigns"])
    funnel = marketing.marketing_funnel(leads, accounts, opps, spend)
    assert [r.spend_usd for r in funnel.collect()] == [D("100.00"), D("100.00")]
    cost = marketing.cost_per_qualified_lead(funnel, spend, campaigns).collect()
    assert [(r.source, r.spend, r.sqls, r.cost_per_sql) for r in cost] == [("email", D("100.00"), 2, 50.0)]


def test_orphans_count_every_repeated_child_row(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    assert quality.orphan_keys(child, parent, ForeignKey("c", "k", "p", "k")).agg({"n": "sum"}).first()[0] == 2


def test_campaign_date_text_forms(spark):
    df = spark.createDataFrame(
        [(1, None, "5/26/2024", None, None, None), (2, None, "2024-05-06", None, None, None),
         (3, None, "05/06/2024", None, None, None), (4, None, "2/30/2024", None, None, None),
         (5, None, " 5/6/2024", None, None, None), (6, None, None, None, None, None)], RAW_SCHEMAS["campaigns"])
    got = {r.campaign_id: r.start_date for r in quality.campaign_dates(df).collect()}
    assert got == {1: date(2024, 5, 26), 2: date(2024, 5, 6), 3: date(2024, 5, 6), 4: None, 5: None, 6: None}
