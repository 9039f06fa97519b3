"""Where NULLs and fractions must show in a result: made-up rows for single rules."""

from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from revlens.operators import churn, reporting
from revlens.sources.export import compare_round_trip


def test_qualified_leads_are_null_when_none_qualify(spark):
    funnel = spark.createDataFrame([("a", date(2024, 2, 1), False, False)], "lead_id string, lead_created date, mql_flag boolean, sql_flag boolean")
    deals = spark.createDataFrame([], "status string, actual_close date, amount_usd decimal(12,2)")
    finance = spark.createDataFrame([(2024, D(1), D(2), D(3))], "fiscal_year int, starting_arr decimal(38,2), arr_end decimal(38,2), net_retention_pct decimal(38,2)")
    row = reporting.fiscal_year_kpis(funnel, deals, finance, years=[2024]).first()
    assert row.new_leads == 1 and row.mqls is None and row.sqls is None and row.lead_to_mql_pct is None


def test_moved_nulls_are_a_difference(spark):
    left, right = (spark.createDataFrame([row], "a string, b string") for row in (("x", None), (None, "x")))
    assert compare_round_trip(left, left)[2] and not compare_round_trip(left, right)[2]


def test_rollup_keeps_fractions(spark):
    df = spark.createDataFrame([(date(2024, 1, 1), D("1.25")), (date(2024, 1, 2), D("0.50"))], "day_of date, amount decimal(10,2)")
    values = {r.level: r.value for r in reporting.date_rollup(df, "day_of", F.sum("amount")).where("level != 'day'").collect()}
    assert set(values) == {"month", "quarter", "year", "total"} and set(values.values()) == {D("1.75")}


def test_deep_dive_lists_reasons_without_a_customer(spark):
    events = spark.createDataFrame([(1, 7, date(2024, 8, 1), "South", "SMB", "support"), (2, None, date(2024, 8, 2), "South", "SMB", "other")],
                                   "churn_event_id long, customer_id long, churn_date date, region string, segment string, reason string")
    subs = spark.createDataFrame([], "subscription_id long, customer_id long, plan string, start_date date, end_date date, monthly_value decimal(10,2)")
    assert churn.churn_deep_dive(events, subs).first().top_reasons == ["support", "other"]
    assert [r.reason for r in churn.top_churn_reasons(events).collect()] == ["support"]
