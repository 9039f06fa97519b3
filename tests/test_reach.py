"""Reach from stored sketches against exact distinct counts."""

from datetime import date

from pyspark.sql import functions as F

from revlens.operators import reach
from revlens.operators.people import normal_email
from revlens.sources.tables import Warehouse
from tests.conftest import data_dir


def within(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def exact_counts(leads, *keys):
    rows = leads.groupBy(*keys).agg(F.count_distinct("account_id"), F.count_distinct(normal_email("email"))).collect()
    return {tuple(r)[:-2]: tuple(r)[-2:] for r in rows}


def test_every_period_is_answered_from_monthly_summaries(spark, scratch):
    wh = Warehouse(spark, data_dir("sf0.1"))
    leads = wh.leads.join(wh.campaigns.select("campaign_id", "source"), "campaign_id", "left").where("created_at is not null")
    last = F.col("created_at") >= F.lit(date(2024, 12, 1))
    folder = scratch + "/reach"
    reach.add_leads(wh.leads.where(~last), wh.campaigns, folder)
    reach.add_leads(wh.leads.where(last), wh.campaigns, folder)  # a new month; earlier summaries stay as they are
    reach.add_leads(wh.leads.where(last), wh.campaigns, folder)  # sent twice: counts once
    summaries = reach.stored_summaries(spark, folder)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reach.campaign_reach(summaries).collect()}
    expected = {}
    for period in ("month", "quarter", "year"):
        expected |= {(period, *k): v for k, v in exact_counts(leads, F.trunc("created_at", period).alias("start"), "source").items()}
    expected |= {("all", None, *k): v for k, v in exact_counts(leads, "source").items()}
    assert set(got) == set(expected)
    assert all(within(e, x) for k in got for e, x in zip(got[k], expected[k]))
    spring = exact_counts(leads.where("created_at >= '2024-02-01' and created_at < '2024-06-01'"), "source")
    for row in reach.reach_between(summaries, date(2024, 2, 1), date(2024, 6, 1)).collect():
        assert within(row["accounts"], spring[row["source"],][0]) and within(row["people"], spring[row["source"],][1])
