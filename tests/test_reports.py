"""Headline measures, their reconciliation, type checks, registered marts and KPI files."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from revlens.operators import  quality, reporting
from revlens.plans import io
from revlens.plans import reporting as jobs
from revlens.plans.marts import all_marts
from revlens.sources.tables import Warehouse
from tests.conftest import data_dir


def test_reconciliation_judges_every_expected_row(spark):
    actual = spark.createDataFrame([("a", 1.04), ("b", None)], "measure string, value double")
    expected = spark.createDataFrame([("a", 1.0, 0.05), ("a", 1.0, 0.03), ("b", 0.0, 1.0), ("c", 0.0, 1.0), (None, 0.0, 1.0)],
                                     "measure string, expected double, tolerance double")
    rows = sorted((str(r.measure), r.verdict) for r in reporting.kpi_reconciliation(actual, expected).collect())
    assert rows == [("None", "FAIL"), ("a", "FAIL"), ("a", "PASS"), ("b", "FAIL"), ("c", "FAIL")]


def test_type_check_counts_values_that_do_not_convert(spark):
    table = spark.createDataFrame([("1", "x"), ("one", "y"), (None, None), ("2.5.1", "z")], "n string, t string")
    declared = {"made_up": spark.createDataFrame([], "n int, t string").schema}
    got = {r.column_name: (r.bad_values, r.status) for r in quality.check_types(spark, {"made_up": table}, declared).collect()}
    assert got == {"n": (2, "BAD"), "t": (0, "OK")}


def test_registered_marts_can_be_queried_by_name(spark):
    folder = data_dir("sf0.001")
    marts = all_marts(Warehouse(spark, folder))
    counts = {r.view_name: r.row_count for r in io.register_marts(spark, folder).collect()}
    assert counts == {name: mart.count() for name, mart in marts.items()}
    assert all(spark.sql(f"SELECT * FROM {name}").columns == mart.columns for name, mart in marts.items())


def test_each_year_has_its_own_kpi_file(spark, scratch):
    combined = jobs.fiscal_year_kpis(spark, data_dir("sf0.001"), os.path.join(scratch, "kpis")).orderBy("fiscal_year").collect()
    assert [r.fiscal_year for r in combined] == [2023, 2024]
    for row in combined:
        year = spark.read.csv(os.path.join(scratch, "kpis", "by_year", f"year={row.fiscal_year}"), header=True)
        assert year.count() == 1 and int(year.select(F.col("new_leads")).first()[0]) == row.new_leads
