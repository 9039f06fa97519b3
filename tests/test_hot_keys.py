"""One customer holding a third of the rows: results must match a brute-force pairwise computation."""

import contextlib
import io
from datetime import date, timedelta
from decimal import Decimal as D

from pyspark.sql import functions as F

from revlens.functions.keys import key_text, spread_key
from revlens.operators import arr, health
from revlens.sources.tables import RAW_SCHEMAS


def _made_up_tables(spark):
    """Made-up subscriptions and churn events: customer 1 holds a third of both."""
    subs, events = [], []
    base = date(2023, 1, 1)
    for i in range(900):
        cid = 1 if i % 3 == 0 else 2 + i % 50
        start = base + timedelta(days=(i * 37) % 700)
        end = None if i % 7 == 0 else start + timedelta(days=30 + (i * 11) % 400)
        if i % 29 == 0:
            end = start - timedelta(days=3)
        subs.append((i, cid, "Growth", start, end, D(f"{10 + i % 90}.25") if i % 13 else None))
    for j in range(300):
        cid = 1 if j % 3 == 0 else 2 + j % 50
        events.append((j, cid, base + timedelta(days=(j * 53) % 730), "South", "SMB", "budget_cut"))
    return (spark.createDataFrame(subs, RAW_SCHEMAS["subscriptions"]),
            spark.createDataFrame(events, RAW_SCHEMAS["churn_events"]), subs, events)


def _brute_force(subs, events):
    out = {}
    for (eid, cid, d, *_rest) in events:
        total = D("0")
        for (_sid, scid, start, end, _plan_value, value) in [(s[0], s[1], s[3], s[4], s[2], s[5]) for s in subs]:
            if scid == cid and start <= d and (end is None or end >= d) and value is not None:
                total += value * 12
        out[eid] = total
    return out


def test_arr_in_force_at_churn_with_a_hot_customer(spark):
    subs_df, events_df, subs, events = _made_up_tables(spark)
    got = {r.churn_event_id: r.arr_in_force for r in
           arr.arr_in_force_at_events(events_df, subs_df, "churn_date").collect()}
    assert got == _brute_force(subs, events)


def test_latest_weekly_score_with_a_hot_customer(spark):
    rows = [(i, 1 if i % 3 == 0 else 2, date(2023, 1, 2) + timedelta(days=i % 20), D(i % 10), None, None)
            for i in range(600)]
    nps = spark.createDataFrame(rows, RAW_SCHEMAS["nps_scores"])
    got = {(r.customer_id, r.week_idx): r.latest_nps_score for r in health.weekly_latest_nps(nps).collect()}
    expected = {}
    for (nid, cid, d, score, *_r) in rows:
        key = (cid, (d - date(2023, 1, 2)).days // 7)
        best = expected.get(key)
        if best is None or (d, nid) > best[0]:
            expected[key] = ((d, nid), score)
    assert got == {k: v[1] for k, v in expected.items()}


def test_churn_plan_joins_on_equality_only(spark):
    """Events meet subscriptions only through equi-joins on (customer, day): no range condition is evaluated
    per event-subscription pair and no nested-loop join appears."""
    subs_df, events_df, _subs, _events = _made_up_tables(spark)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        arr.arr_in_force_at_events(events_df, subs_df, "churn_date").explain(mode="formatted")
    plan = out.getvalue()
    assert "NestedLoopJoin" not in plan
    conditions = [line for line in plan.splitlines() if line.startswith("Join condition:")]
    assert all("<" not in c and ">" not in c for c in conditions), conditions


def test_rows_without_a_key_spread_over_the_tasks_of_a_join(spark):
    leads = spark.range(4000).select(F.col("id").alias("lead_id"), F.when(F.col("id") % 5 == 0, F.col("id") % 100).alias("account_id"))
    accounts = spark.range(0, 100, 10).select(key_text("id").alias("_key"), F.lit(True).alias("known"))
    joined = leads.withColumn("_key", spread_key("account_id", "lead_id")).join(accounts.hint("merge"), "_key", "left")
    plain = {r.lead_id for r in leads.where("account_id % 10 = 0").collect()}
    assert {r.lead_id for r in joined.where("known").collect()} == plain and joined.count() == 4000
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in joined.select("*").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(sizes) < 2000
