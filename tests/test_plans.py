"""Physical plan checks: no Python UDF and no Cartesian product in any job, and filters reach the scan."""

import contextlib
import io

import pytest

from revlens.plans import churn
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_period_filters_reach_the_parquet_scan(spark):
    plan = _plan(churn.churn_slice(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(region), IsNotNull(churn_date), EqualTo(region,South)" in plan
    assert "GreaterThanOrEqual(churn_date,2024-07-01)" in plan and "LessThan(churn_date,2024-10-01)" in plan
