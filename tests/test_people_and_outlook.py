"""Hand-made rows for lead matching, link checks, forecasts and cohorts; the date rollup and the funnel's plan."""

from datetime import date

from pyspark.sql import functions as F

from revlens.operators import outlook, people, reporting
from revlens.plans import marketing as marketing_jobs
from tests.conftest import data_dir

D = date.fromisoformat


def test_leads_find_their_account_by_address(spark):
    # made-up addresses; one is shared by a third of the leads
    contacts = spark.createDataFrame([(1, " Ann@x.example "), (1, "ann@x.example"), (2, "two@x.example"), (3, "TWO@x.example"), (99, "lost@x.example"),
                                      (3, "desk@x.example"), (2, None), (2, "  ")], "account_id long, email string")
    accounts = spark.createDataFrame([(1,), (2,), (3,)], "account_id long")
    few = [("a", None, "ANN@X.example"), ("b", 77, "ann@x.example"), ("c", None, "two@x.example"), ("d", None, "lost@x.example"), ("e", None, None), ("f", None, " ")]
    leads = few + [(f"g{i}", None, " Desk@x.example") for i in range(2000)] + [(f"h{i}", None, f"h{i}@x.example") for i in range(4000)]
    got = {r[0]: tuple(r)[1:] for r in people.lead_account_matching(spark.createDataFrame(leads, "lead_id string, account_id long, email string"), contacts, accounts).collect()}
    assert len(got) == len(leads)
    assert [got[x] for x in "abcdef"] == [(1, "contact", 1), (77, "given", None), (None, "ambiguous", 2), *[(None, "none", 0)] * 3]
    assert {got[f"g{i}"] for i in range(2000)} == {(3, "contact", 1)} and {got[f"h{i}"] for i in range(4000)} == {(None, "none", 0)}


def test_every_kind_of_faulty_link_is_listed_once(spark):
    accounts = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 50)], "account_id long, owner_id long")
    contacts = spark.createDataFrame([(5, 1), (6, 9), (7, None)], "contact_id long, account_id long")
    reps = spark.createDataFrame([(10, True), (11, False), (12, None)], "rep_id long, is_active boolean")
    opps = spark.createDataFrame([(1, 1, 5, 11, "open"), (2, 2, 5, 11, "won"), (3, 2, 8, 12, "open"), (4, None, 5, None, "open"), (5, 1, 7, 11, "Open")],
                                 "opportunity_id long, account_id long, contact_id long, sales_rep_id long, status string")
    activities = spark.createDataFrame([(1, 11), (2, 60), (2, 60), (3, None)], "activity_id long, rep_id long")
    got = sorted(tuple(r) for r in people.people_link_audit(accounts, contacts, reps, opps, activities).collect())
    assert got == [("accounts", 2, "owner_id", 11, "inactive"), ("accounts", 4, "owner_id", 50, "unknown"), ("contacts", 6, "account_id", 9, "unknown"),
                   ("opportunities", 1, "sales_rep_id", 11, "inactive"), ("opportunities", 2, "contact_id", 5, "other_account"),
                   ("opportunities", 3, "contact_id", 8, "unknown"), ("sales_activities", 2, "rep_id", 60, "unknown")]


def test_forecast_counts_past_deals_of_the_same_age(spark):
    rows = [(1, "open", "2024-12-01", None, 900), (2, "won", "2024-01-01", "2024-03-01", 1), (3, "lost", "2024-01-01", "2024-06-01", 1), (4, "open", "2024-02-01", None, None),
            (5, "won", "2024-01-01", "2024-01-20", 1), (6, "won", "2024-01-01", None, 1), (7, "Won", "2024-01-01", "2024-03-01", 1), (8, "open", "2025-01-05", None, 5)]
    deals = spark.createDataFrame([(i, s, D(c), x and D(x), a) for i, s, c, x, a in rows], "opportunity_id long, status string, created_at date, actual_close date, amount_usd int")
    got = {r[0]: tuple(r)[1:] for r in outlook.bookings_forecast(deals.withColumn("amount_usd", F.col("amount_usd").cast("decimal(12,2)"))).collect()}
    assert got[1] == (900, 30, 3, 1 / 3, 300.0)  # won in time, lost later, still open
    assert got[4] == (None, 334, 0, None, None) and set(got) == {1, 4}
    plan = outlook.bookings_forecast(deals)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_cohorts_count_customers_once_through_overlaps_and_gaps(spark):
    rows = [(1, "2024-01-10", "2024-08-01", 10), (1, "2024-03-01", "2024-05-01", 5), (1, "2024-11-01", None, 7), (2, "2024-02-01", "2024-02-20", 3), (3, "2024-04-01", "2024-06-30", 2),
            (None, "2024-01-01", None, 100), (4, None, None, 1), (5, "2024-10-01", "2024-09-01", 1)]
    subs = spark.createDataFrame([(c, s and D(s), e and D(e), m) for c, s, e, m in rows], "customer_id long, start_date date, end_date date, monthly_value int")
    got = {(r[0].isoformat(), r[2]): (r[3], r[4], int(r[5]), r[6]) for r in outlook.arr_cohort_retention(subs).collect()}
    first, second, fourth = "2024-01-01", "2024-04-01", "2024-10-01"
    assert got == {(first, 0): (2, 1, 180, 1.0), (first, 1): (2, 1, 120, 120 / 180), (first, 2): (2, 0, 0, 0.0), (first, 3): (2, 1, 84, 84 / 180),
                   (second, 0): (1, 0, 0, None), (second, 1): (1, 0, 0, None), (second, 2): (1, 0, 0, None), (fourth, 0): (1, 0, 0, None)}
    earlier = outlook.arr_cohort_retention(subs, as_of=D("2024-09-29"))  # the third quarter isn't over
    assert {r["quarter"] for r in earlier.collect()} == {D("2024-01-01"), D("2024-04-01")}


def test_rollup_of_a_table_with_calendar_columns(spark):
    rows = spark.createDataFrame([(D("2024-02-03"), 1, 5), (D("2024-03-03"), 2, 6), (None, 3, 7)], "day date, month int, year int")
    got = {(r["level"], r["month"]): r["value"] for r in reporting.date_rollup(rows, "day", F.sum("year")).collect()}
    assert got[("month", 2)] == 5 and got[("month", 3)] == 6 and got[("total", None)] == 18 and got[("year", None)] == 11


def test_funnel_counts_do_not_read_spend(spark):
    for job in (marketing_jobs.monthly_funnel, marketing_jobs.funnel_conversion):
        assert "marketing_spend" not in job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "amount" not in job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "amount" in marketing_jobs.marketing_funnel(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
