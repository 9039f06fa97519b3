"""Headline measures by segment and region against those of tables cut down to one segment or region."""

import math

import pytest
from pyspark.sql import functions as F

from revlens.operators import reporting
from revlens.plans import reporting as jobs
from revlens.sources.tables import Warehouse
from tests.conftest import data_dir

ADDITIVE = ("Ending ARR FY24", "Started ARR FY24", "Ended ARR FY24", "ARR Lost S Q3", "Churned Customers S Q3", "Bookings FY24", "Open Pipe $", "Open Pipe Fresh $",
            "Renewal ARR Q1-25", "Renewing Customers Q1-25", "Flagged Renewals", "SQLs FY24")


@pytest.fixture(scope="module")
def sliced(spark):
    rows = jobs.headline_measures_by_dimension(spark, data_dir("sf0.01")).collect()
    return {(r["dimension"], r["dimension_value"], r["measure"]): r["value"] for r in rows}


def close(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_slices_add_up_to_the_company(spark, sliced):
    whole = {r["measure"]: r["value"] for r in jobs.headline_measures(spark, data_dir("sf0.01")).collect()}
    assert {m for _, _, m in sliced} == set(whole) - {"Spend $"}
    for dimension in ("segment", "region"):
        assert (dimension, None, "NPS FY24") in sliced
        for measure in ADDITIVE:
            assert close(sum(v or 0 for (d, _, m), v in sliced.items() if (d, m) == (dimension, measure)), whole[measure]), (dimension, measure)


@pytest.mark.parametrize("dimension, value", [("segment", "SMB"), ("region", "South"), ("region", None)])
def test_a_slice_equals_the_measures_of_its_own_rows(spark, sliced, dimension, value):
    wh = Warehouse(spark, data_dir("sf0.01"))
    known = wh.accounts.select("account_id", F.col(dimension).alias("_value"))
    wanted = F.col("_value").eqNullSafe(F.lit(value))

    def cut(facts, keys, key):
        return facts.join(keys, key, "left").where(wanted).select(*facts.columns)

    of_customer = wh.customers.join(known, "account_id", "left").select("customer_id", "_value")
    of_deal = wh.opportunities.join(known, "account_id", "left").select("opportunity_id", "_value")
    opps = cut(wh.opportunities, known, "account_id")
    by_customer = [cut(t, of_customer, "customer_id") for t in (wh.subscriptions, wh.churn_events, wh.nps_scores, wh.support_tickets)]
    expected = reporting.headline_measures(
        by_customer[0], by_customer[1], opps, cut(wh.accounts, known, "account_id"), cut(wh.leads, known, "account_id"), wh.marketing_spend,
        cut(wh.sales_activities, of_deal, "opportunity_id"), cut(wh.customers, known, "account_id"), by_customer[2], by_customer[3])
    for row in expected.where("measure != 'Spend $'").collect():
        assert close(sliced[dimension, value, row["measure"]], row["value"]), (row, sliced[dimension, value, row["measure"]])
